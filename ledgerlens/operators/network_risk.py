"""Watch-list risk propagation, risk bands and community labelling on the bank graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.signals import count_if
from ledgerlens.operators.accounts import top_k
from ledgerlens.session import materialize, shuffled


def _band(score) -> F.Column:
    return F.when(score >= 80, "HIGH").when(score >= 50, "MEDIUM").otherwise("LOW")


def propagate_risk(vertices: DataFrame, edges: DataFrame, seed_tier: int = 2, hop1: int = 40, hop2: int = 20,
                   cap: int | None = 100, eligible_below: int = 60) -> DataFrame:
    """Spread watch-list risk two hops over the undirected graph; each edge counts separately.

    Base score is 10 × tier; seeds (tier exactly ``seed_tier``) score 100.  A
    non-seed with k edges to seeds gets s1 = min(100, base + hop1 × k).  A
    non-seed with s1 below ``eligible_below`` gains ``hop2`` for every path
    seed–m–v over two distinct edges from a seed it has no edge to.

    The two-hop paths are counted, never listed: the number of seed edges at
    m is k(m), so the paths into v are Σ over v's edges to m of k(m), minus
    those starting at seeds adjacent to v.  Self-loops never start such a
    path, so they are dropped.  Every joined table can hold a row for each bank
    or edge, so all are shuffled.  Returns (id, score, band, is_seed).
    """
    seeds = shuffled(vertices.filter(F.col("fatf_risk") == seed_tier).select(F.col("id").alias("other")))
    e = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    inc = e.select(F.col("src").alias("v"), F.col("dst").alias("other")).unionByName(
        e.select(F.col("dst").alias("v"), F.col("src").alias("other")))
    to_seed = inc.join(seeds, "other", "left_semi")                       # (v, seed) per edge
    # Edges from v to seeds; stored, so that joins with them can split a hub's edges.
    k = shuffled(materialize(to_seed.groupBy("v").agg(F.count(F.lit(1)).alias("k")), "seed-edges"))
    base = vertices.select(F.col("id").alias("v"), (F.col("fatf_risk") * 10).alias("base"),
                           (F.col("fatf_risk") == seed_tier).alias("is_seed"))
    s1 = (base.join(k, "v", "left")
          .select("v", "base", "is_seed",
                  F.least(F.lit(100), F.col("base") + F.lit(hop1) * F.coalesce(F.col("k"), F.lit(0))).alias("s1")))
    eligible = shuffled(s1.filter(~F.col("is_seed") & (F.col("s1") < eligible_below)).select("v"))
    # All two-hop paths seed–m–v: Σ k(m) over v's edges to m.
    v_edges = inc.join(eligible, "v", "left_semi")
    km = k.select(F.col("v").alias("other"), F.col("k").alias("km"))
    paths_all = v_edges.join(km, "other").groupBy("v").agg(F.sum("km").alias("p_all"))
    # Paths from seeds adjacent to v: seed s with an edge to v, then edges m–s for each of v's edges v–m.
    adj_seed = to_seed.join(eligible, "v", "left_semi").select("v", F.col("other").alias("s")).distinct()
    pair_count = to_seed.groupBy(F.col("v").alias("m"), F.col("other").alias("s")).agg(
        F.count(F.lit(1)).alias("c"))                                      # edges between m and seed s
    own = (v_edges.select("v", F.col("other").alias("m")).join(shuffled(adj_seed), "v")
           .join(shuffled(pair_count), ["m", "s"]).groupBy("v").agg(F.sum("c").alias("p_own")))
    gain = (paths_all.join(shuffled(own), "v", "left")
            .select("v", (F.col("p_all") - F.coalesce(F.col("p_own"), F.lit(0))).alias("paths")))
    scored = s1.join(shuffled(gain), "v", "left").select(
        "v", "is_seed",
        F.when(F.col("is_seed"), F.lit(100))
        .when(F.col("s1") < eligible_below, F.col("s1") + F.lit(hop2) * F.coalesce(F.col("paths"), F.lit(0)))
        .otherwise(F.col("s1")).alias("raw"))
    score = F.least(F.col("raw"), F.lit(cap)) if cap is not None else F.col("raw")
    return scored.select(F.col("v").alias("id"), score.cast("int").alias("score"),
                         _band(score).alias("band"), "is_seed")


def risk_bands(risk: DataFrame) -> DataFrame:
    """Banks per band."""
    return risk.groupBy("band").agg(F.count(F.lit(1)).cast("bigint").alias("banks"))


def elevated_entities(risk: DataFrame, vertices: DataFrame, floor: int = 50, k: int = 20) -> DataFrame:
    """Banks scoring ≥ ``floor``, marked SEED or ELEVATED, top k by score."""
    r = (risk.filter(F.col("score") >= floor).join(vertices.select("id", "name", "country"), "id")
         .select("id", "name", "country", "score",
                 F.when(F.col("is_seed"), "SEED").otherwise("ELEVATED").alias("status")))
    return top_k(r, k, [F.desc("score"), F.asc("id")])


# Community label rules: (label, words that must all occur in the seeds' names).
COMMUNITY_RULES = (("harbour_cluster", ("Harbour",)), ("capital_trust_cluster", ("Capital", "Trust")))


def first_word_communities(vertices: DataFrame) -> DataFrame:
    """Stand-in communities: the first word of the name; a null name is its own community."""
    return vertices.select("id", F.coalesce(F.substring_index("name", " ", 1), F.col("id")).alias("community"))


def label_communities(vertices: DataFrame, communities: DataFrame, rules=COMMUNITY_RULES,
                      seed_tier: int = 2) -> DataFrame:
    """Label every community holding a seed: the first rule all of whose words occur in some seed's name.

    Word tests are per-community aggregates (any seed containing the word),
    so no community's names are ever gathered into one list.
    """
    m = vertices.join(communities, "id")
    seed = F.col("fatf_risk") == seed_tier
    words = sorted({w for _, ws in rules for w in ws})
    aggs = [F.count(F.lit(1)).cast("bigint").alias("members"), count_if(seed).alias("seeds")]
    aggs += [F.max(F.when(seed & F.col("name").contains(w), 1).otherwise(0)).alias(f"w{i}")
             for i, w in enumerate(words)]
    g = m.groupBy("community").agg(*aggs)
    label = None
    for name, ws in rules:
        cond = None
        for w in ws:
            c = F.col(f"w{words.index(w)}") == 1
            cond = c if cond is None else (cond & c)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    label = label.otherwise(F.concat(F.lit("other_risk_"), F.col("community"))) if label is not None else \
        F.concat(F.lit("other_risk_"), F.col("community"))
    return g.select("community", F.when(F.col("seeds") > 0, label).alias("label"), "members", "seeds")


def member_role(fatf_risk, aliases) -> F.Column:
    """HIGH-RISK SEED (tier > 1), else RESOLVED_ALIAS (has an alias), else INTERMEDIARY."""
    return (F.when(fatf_risk > 1, "HIGH-RISK SEED").when(aliases > 0, "RESOLVED_ALIAS").otherwise("INTERMEDIARY"))


def community_profile(vertices: DataFrame, communities: DataFrame, labels: DataFrame, ranks: DataFrame,
                      degrees: DataFrame) -> DataFrame:
    """Members of labelled communities with rank (4 dp), degrees and investigative role."""
    lab = labels.filter(F.col("label").isNotNull()).select("community", "label")
    m = (communities.join(lab, "community").join(vertices.select("id", "name", "fatf_risk"), "id")
         .join(ranks, "id", "left").join(degrees, "id", "left"))
    return m.select("community", "label", "id", "name",
                    F.round(F.col("pagerank").cast("decimal(38,12)"), 4).cast("double").alias("pagerank"),
                    "in_degree", "out_degree", "aliases", member_role(F.col("fatf_risk"), F.col("aliases"))
                    .alias("role"))


def endpoint_role(fatf_risk, in_degree, out_degree, seed_tier: int = 2) -> F.Column:
    """seed, else sink (sends nothing, receives from > 1), else intermediary."""
    return (F.when(fatf_risk == seed_tier, "seed").when((out_degree == 0) & (in_degree > 1), "sink")
            .otherwise("intermediary"))


def community_subgraph(vertices: DataFrame, communities: DataFrame, labels: DataFrame, sent: DataFrame,
                       degrees: DataFrame, k: int = 50, extra_targets: tuple[str, ...] = ()) -> DataFrame:
    """The k largest transfers inside the most-seeded community, with each end's degrees and role.

    Transfers from members to outsiders named in ``extra_targets`` (bank ids) count as well.
    """
    pick = labels.orderBy(F.desc("seeds"), F.asc("community")).limit(1).select("community")
    members = communities.join(pick, "community").select("id")
    info = vertices.select("id", "fatf_risk").join(degrees, "id")
    role = endpoint_role(F.col("fatf_risk"), F.col("in_degree"), F.col("out_degree"))

    def ends(banks: DataFrame, end: str) -> DataFrame:
        return info.join(banks.distinct(), "id", "left_semi").select(
            F.col("id").alias(end), F.col("in_degree").alias(f"{end}_in"), F.col("out_degree").alias(f"{end}_out"),
            role.alias(f"{end}_role"))

    targets = members.unionByName(vertices.filter(F.col("id").isin(*extra_targets)).select("id")) if extra_targets else members
    e = sent.select("src", "dst", "amount").join(ends(members, "src"), "src").join(ends(targets, "dst"), "dst")
    e = e.select("src", "dst", "amount", "src_in", "src_out", "src_role", "dst_in", "dst_out", "dst_role")
    return top_k(e, k, [F.desc("amount"), F.asc("src"), F.asc("dst")])


def community_exits(vertices: DataFrame, communities: DataFrame, labels: DataFrame, sent: DataFrame,
                    degrees: DataFrame, seed_tier: int = 2) -> DataFrame:
    """Every outside bank that members of a labelled community pay, with the payers, amount, degrees and role."""
    labelled = labels.filter(F.col("label").isNotNull()).select("community", "label")
    members = communities.join(labelled, "community").join(vertices.select("id", "fatf_risk"), "id").select(
        F.col("id").alias("src"), "community", "label", (F.col("fatf_risk") == seed_tier).alias("_seed"))
    other = communities.select(F.col("id").alias("dst"), F.col("community").alias("_other"))
    # Edges are unique per ordered pair, so each is a payer of its own.
    exits = (sent.select("src", "dst", "amount").join(members, "src").join(other, "dst")
             .filter(F.col("community") != F.col("_other")).groupBy("community", "label", F.col("dst").alias("id"))
             .agg(F.count(F.lit(1)).alias("payers"), count_if(F.col("_seed")).alias("seed_payers"),
                  F.sum("amount").alias("amount")))
    role = endpoint_role(F.col("fatf_risk"), F.col("in_degree"), F.col("out_degree"), seed_tier)
    return exits.join(vertices.select("id", "name", "country", "fatf_risk"), "id").join(degrees, "id").select(
        "community", "label", "id", "name", "country", "payers", "seed_payers", "amount", "in_degree", "out_degree",
        role.alias("role"))
