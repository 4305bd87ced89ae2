"""Entity resolution on bank vertices: alias matching and merges.

Matching computes a normalised key per vertex first and then equi-joins on
(country, key), so candidate pairs come from hash partitions of equal keys
rather than from comparing every pair of banks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.bank_graph import edge_key
from ledgerlens.session import materialize, shuffled

# Legal-form words removed by the suffix key: n.a. (dots optional), ltd, llc, inc, corp, ag, plc, branch.
LEGAL_SUFFIX_PATTERN = r"(?<![a-z0-9])(n\.?a\.?|ltd|llc|inc|corp|ag|plc|branch)(?![a-z0-9])"


def strict_key(name) -> F.Column:
    """Name lower-cased with everything outside a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")


def suffix_key(name) -> F.Column:
    """Strict key after removing legal-form words anywhere in the name."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), LEGAL_SUFFIX_PATTERN, ""), "[^a-z0-9]", "")


#: Parts in which the pairs of one group are found.
PAIR_PARTS = 64


def _pairs_within(rows: DataFrame, keys: list[str]) -> DataFrame:
    """All pairs ``src`` < ``dst`` of ``id`` with equal ``keys``.

    A group has quadratically many pairs, so the lower ids are dealt to parts
    that each meet all of the group: many tasks share even a single group.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(PAIR_PARTS)).cast("int")
    low = rows.select(*keys, F.col("id").alias("src"), part.alias("_part"))
    high = rows.select(*keys, F.col("id").alias("dst"), F.explode(F.sequence(F.lit(0), F.lit(PAIR_PARTS - 1))).alias("_part"))
    # A fixed number of tasks: the input of a part is small whatever the number of its pairs.
    dealt = [side.repartition(PAIR_PARTS, *keys, "_part") for side in (low, high)]
    return dealt[0].join(shuffled(dealt[1]), [*keys, "_part"]).filter(F.col("src") < F.col("dst")).select(*keys, "src", "dst")


def _pairs_on(v: DataFrame, key: F.Column, tier: str, order: int) -> DataFrame:
    k = v.select("id", "country", key.alias("k")).filter(F.col("k").isNotNull() & F.col("country").isNotNull())
    return _pairs_within(k, ["country", "k"]).select("src", "dst", F.lit(tier).alias("tier"), F.lit(order).alias("o"))


def alias_edges(vertices: DataFrame, min_suffix_key: int = 4, extra: DataFrame | None = None) -> DataFrame:
    """SAME_AS edges between same-country banks whose names match strictly or after suffix removal.

    One edge per pair ``src < dst``; ``resolution_tier`` is the last matching
    tier in the order strict, smart, then the tiers of ``extra`` pairs
    (``src, dst, tier``, e.g. investigator overrides from ``match_override``).
    Null names, null countries and empty keys never match; a suffix key must
    have at least ``min_suffix_key`` characters.
    """
    v = vertices.filter(F.col("name").isNotNull())
    sk = strict_key(F.col("name"))
    strict = _pairs_on(v, F.when(sk != "", sk), "strict", 0)
    xk = suffix_key(F.col("name"))
    smart = _pairs_on(v, F.when(F.length(xk) >= min_suffix_key, xk), "smart", 1)
    both = strict.unionByName(smart)
    if extra is not None:
        both = both.unionByName(extra.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"),
                                             "tier", F.lit(2).alias("o")).filter(F.col("src") != F.col("dst")))
    both = both.groupBy("src", "dst").agg(F.max_by("tier", "o").alias("resolution_tier"))
    return both.select("src", "dst", F.lit("SAME_AS").alias("rel"), "resolution_tier",
                       edge_key(F.col("src"), F.col("dst")).alias("edge_id"))


def star_links(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Links (``src``, ``dst``) from the smallest id of each group with equal non-null ``keys`` to its other ids.

    Chains over these links join the same ids as all pairs of a group would,
    with one link per row.  The smallest ids are stored first, so that a join
    with them can split a group that holds a large share of the rows.
    """
    keyed = rows.dropna(subset=["id", *keys]).select("id", *keys)
    smallest = materialize(keyed.groupBy(*keys).agg(F.min("id").alias("src"), F.max("id").alias("_last"))
                           .filter(F.col("src") < F.col("_last")).drop("_last"), "group-centres")
    return keyed.join(smallest, keys).filter(F.col("id") != F.col("src")).select("src", F.col("id").alias("dst"))


def alias_links(vertices: DataFrame, min_suffix_key: int = 4) -> DataFrame:
    """Links over which banks reach exactly the banks that chains of ``alias_edges`` join, one or two per bank."""
    strict, suffix = strict_key(F.col("name")), suffix_key(F.col("name"))
    keyed = vertices.select("id", "country", F.when(strict != "", strict).alias("strict"),
                            F.when(F.length(suffix) >= min_suffix_key, suffix).alias("suffix"))
    return star_links(keyed, ["country", "strict"]).unionByName(star_links(keyed, ["country", "suffix"]))


def duplicate_vertices(vertices: DataFrame, aliases: DataFrame) -> DataFrame:
    """Vertices whose exact non-null name is shared by another vertex, with group size and aliases.

    Group sizes are a grouped count joined back by name, so a very common
    name costs a partial aggregate rather than one oversized window task; they
    are stored, so that the join can split such a name.
    """
    named = vertices.filter(F.col("name").isNotNull())
    sizes = materialize(named.groupBy("name").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
                        .filter(F.col("group_size") > 1), "name-sizes")
    return (named.join(sizes, "name").join(aliases.select("id", "aliases"), "id", "left")
            .select("id", "name", "country", "group_size", F.coalesce("aliases", F.lit(0)).cast("bigint")
                    .alias("aliases")))


def match_override(vertices: DataFrame, components: DataFrame, needles=("Capital", "Merchant"),
                   tier: str = "investigative") -> DataFrame:
    """Pairs of banks in one component whose names both contain a watched word (no country test)."""
    cond = None
    for n in needles:
        c = F.col("name").contains(n)
        cond = c if cond is None else (cond | c)
    q = (vertices.filter(F.col("name").isNotNull() & cond).select("id")
         .join(components.select("id", "component"), "id"))
    return _pairs_within(q, ["component"]).select("component", "src", "dst", F.lit(tier).alias("tier"))


def survivor_map(vertices: DataFrame, keys) -> DataFrame:
    """(id, survivor) for every vertex in a group of ≥ 2 sharing the non-null ``keys``; survivor = smallest id."""
    keyed = vertices.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    groups = materialize(keyed.groupBy(*keys).agg(F.min("id").alias("survivor"), F.count(F.lit(1)).alias("n"))
                         .filter(F.col("n") > 1), "name-groups")
    return keyed.join(groups, list(keys)).select("id", "survivor")


def redirect_edges(edges: DataFrame, mapping: DataFrame, prefer_unmoved: bool = True, directed: bool = True) -> DataFrame:
    """Replace each edge end by its survivor; parallel results keep one edge.

    With ``prefer_unmoved`` the survivor's own original edge wins; otherwise,
    and among moved edges, the edge with the smallest original (src, dst).
    Edges that are not ``directed`` run from the smaller id to the larger one.
    """
    m_src = mapping.select(F.col("id").alias("src"), F.col("survivor").alias("new_src"))
    m_dst = mapping.select(F.col("id").alias("dst"), F.col("survivor").alias("new_dst"))
    e = (edges.join(m_src, "src", "left").join(m_dst, "dst", "left")
         .withColumn("new_src", F.coalesce("new_src", "src"))
         .withColumn("new_dst", F.coalesce("new_dst", "dst")))
    if not directed:
        e = e.withColumns({"new_src": F.least("new_src", "new_dst"), "new_dst": F.greatest("new_src", "new_dst")})
    moved = ~((F.col("new_src") == F.col("src")) & (F.col("new_dst") == F.col("dst")))
    if not prefer_unmoved:
        moved = F.lit(False)
    rank_key = F.struct(moved.alias("moved"), F.col("src").alias("s"), F.col("dst").alias("d"))
    payload = [c for c in edges.columns if c not in ("src", "dst")]
    g = e.groupBy("new_src", "new_dst").agg(F.min_by(F.struct(*payload), rank_key).alias("kept"))
    return g.select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"),
                    *[F.col(f"kept.{c}").alias(c) for c in payload])


def merge_redirect(vertices: DataFrame, sent: DataFrame, same_as: DataFrame | None = None,
                   keys=("name", "country")):
    """Collapse banks with equal (name, country) onto the smallest id and redirect their edges.

    Returns (vertices without the removed ids, redirected SENT_TO edges,
    SAME_AS edges with those inside a group removed and the rest redirected).
    """
    mapping = survivor_map(vertices, list(keys))
    removed = mapping.filter(F.col("id") != F.col("survivor")).select("id")
    kept_v = vertices.join(removed, "id", "left_anti")
    new_sent = redirect_edges(sent, mapping)
    new_alias = None
    if same_as is not None:
        r = redirect_edges(same_as.select("src", "dst", "rel", "resolution_tier"), mapping, directed=False)
        new_alias = r.filter(F.col("src") != F.col("dst"))
    return kept_v, new_sent, new_alias


def merge_combine(vertices: DataFrame, sent: DataFrame, keys=("name",)):
    """Fuse vertices sharing an exact non-null name, keeping every differing value.

    Returns (one row per bank left, with its id, sorted merged ids, sorted
    distinct countries and highest tier; the SENT_TO edges re-pointed to
    survivors with parallels merged).  A bank that was not fused has itself as
    its only merged id.
    """
    mapping = survivor_map(vertices, list(keys))
    members = vertices.join(mapping, "id", "left").withColumn("survivor", F.coalesce("survivor", "id"))
    groups = members.groupBy("survivor", *keys).agg(
        F.sort_array(F.collect_list("id")).alias("merged_ids"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.max("fatf_risk").cast("int").alias("fatf_risk"))
    groups = groups.select(F.col("survivor").alias("id"), *keys, "merged_ids", "countries", "fatf_risk")
    return groups, redirect_edges(sent, mapping, prefer_unmoved=False)
