"""Money-flow patterns on the bank graph: flows from seeds, traces, loops, U-turns, sinks.

Pattern rules: within one pattern an edge is never used twice but a vertex
may repeat; results are bags.  Walks that are only counted are counted by
multiplying edge counts; expansions start from the edges that can matter, and
loops are closed with a two-column equi-join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.accounts import top_k
from ledgerlens.operators.bank_graph import undirected_incidence
from ledgerlens.session import materialize

#: Times that edges on no large loop are dropped before loops are searched; more would only save work.
TRIMS = 2

#: Edges of a bank, each way, over which a first bound for the largest loops is sought.
FEW = 8


def seeds_of(vertices: DataFrame, seed_tier: int = 2) -> DataFrame:
    return vertices.filter(F.col("fatf_risk") == seed_tier)


def outbound_flows(vertices: DataFrame, sent: DataFrame, components: DataFrame, seed_tier: int = 2) -> DataFrame:
    """Every SENT_TO edge leaving a seed, with the recipient's name, country and component."""
    s = seeds_of(vertices, seed_tier).select(F.col("id").alias("src"), F.col("name").alias("seed_name"))
    r = vertices.select(F.col("id").alias("dst"), F.col("name").alias("recipient_name"),
                        F.col("country").alias("recipient_country"))
    c = components.select(F.col("id").alias("dst"), "component")
    return (sent.join(s, "src").join(r, "dst", "left").join(c, "dst", "left")
            .select(F.col("src").alias("seed_id"), "seed_name", F.col("dst").alias("recipient_id"),
                    "recipient_name", "recipient_country", "component", "amount", "date"))


def forward_trace(vertices: DataFrame, sent: DataFrame, degrees: DataFrame, k: int = 10,
                  seed_tier: int = 2) -> DataFrame:
    """Seed → m → next over two different edges; the k largest second amounts.

    Each onward edge with a first edge before it ends at least one path, so the
    k-th largest of them bounds what can be reported; only edges up to it are
    expanded into paths.
    """
    s = seeds_of(vertices, seed_tier).select(F.col("id").alias("seed_id"))
    first = sent.select(F.col("src").alias("seed_id"), F.col("dst").alias("via_id"),
                        F.col("edge_id").alias("e1")).join(s, "seed_id", "left_semi")
    second = sent.select(F.col("src").alias("via_id"), F.col("dst").alias("next_id"), "amount", "date",
                         F.col("edge_id").alias("e2"))
    # Two different first edges always leave one that is not the onward edge itself.
    before = first.groupBy("via_id").agg(F.min("e1").alias("lo"), F.max("e1").alias("hi"))
    onward = (second.join(before, "via_id").filter((F.col("lo") != F.col("e2")) | (F.col("hi") != F.col("e2")))
              .drop("lo", "hi"))
    bound = onward.orderBy(F.desc("amount")).limit(k).agg(F.min("amount")).scalar()
    paths = onward.filter(F.col("amount") >= bound).join(first, "via_id").filter(F.col("e1") != F.col("e2"))
    top = top_k(paths.select("seed_id", "via_id", "next_id", "amount", "date"), k,
                [F.desc("amount"), F.asc("seed_id"), F.asc("via_id"), F.asc("next_id")])
    names = vertices.select("id", "name")
    return (top.join(names.select(F.col("id").alias("via_id"), F.col("name").alias("via_name")), "via_id", "left")
            .join(names.select(F.col("id").alias("next_id"), F.col("name").alias("next_name")), "next_id", "left")
            .join(degrees.select(F.col("id").alias("via_id"), F.col("in_degree").alias("via_in_degree"),
                                 F.col("out_degree").alias("via_out_degree")), "via_id", "left")
            .select("rank", "seed_id", "via_id", "via_name", "next_id", "next_name", "amount", "date",
                    "via_in_degree", "via_out_degree"))


def most_paid(degrees: DataFrame) -> DataFrame:
    """The vertex with the highest in-degree, ties by smaller id (one row: id)."""
    return degrees.orderBy(F.desc("in_degree"), F.asc("id")).limit(1).select("id")


def counterparties(sent: DataFrame, target: DataFrame, k: int = 10) -> DataFrame:
    """The target's k largest inbound and outbound edges, paired to show pass-through.

    Each side is trimmed to k rows before pairing, so at most k × k rows are
    formed; an empty side is null-padded.
    """
    t = target.select(F.col("id").alias("target_id"))
    inbound = (sent.join(t, sent["dst"] == t["target_id"])
               .select("target_id", F.col("src").alias("in_src"), F.col("amount").alias("in_amount")))
    inbound = inbound.orderBy(F.desc("in_amount"), F.asc("in_src")).limit(k)
    outbound = (sent.join(t, sent["src"] == t["target_id"])
                .select("target_id", F.col("dst").alias("out_dst"), F.col("amount").alias("out_amount")))
    outbound = outbound.orderBy(F.desc("out_amount"), F.asc("out_dst")).limit(k)
    return (inbound.join(outbound, "target_id", "full")
            .select("target_id", "in_src", "in_amount", "out_dst", "out_amount"))


def seed_paths(vertices: DataFrame, edges: DataFrame, target: DataFrame, seed_tier: int = 2) -> DataFrame:
    """Walks of one to three edges from each seed to the target, direction ignored.

    No edge is used twice; vertices may repeat.  Walks are counted, not
    listed: with n(v, w) edges between two vertices, all walks of a length are
    sums of products of n, and those that use an edge twice are taken off
    again.  A seed with no walk gets one NOT CONNECTED row.
    """
    inc = undirected_incidence(edges)
    n = inc.groupBy("v", "other").agg(F.count(F.lit(1)).alias("n"))
    tgt = target.select(F.col("id").alias("t"))
    last = n.join(tgt, n["other"] == F.col("t")).select("v", F.col("n").alias("one"))
    last_two = (n.join(last.select(F.col("v").alias("other"), "one"), "other")
                .groupBy("v").agg(F.sum(F.col("n") * F.col("one")).alias("two")))
    loops = n.filter(F.col("v") == F.col("other")).select("v", F.col("n").alias("loops"))
    onward = (last.join(last_two, "v", "full").join(loops, "v", "full").withColumnRenamed("v", "other"))
    seeds = seeds_of(vertices, seed_tier).select(F.col("id").alias("seed_id"))
    total = lambda c: F.sum(F.col("n") * F.coalesce(F.col(c), F.lit(0)))
    walks = (seeds.join(n.withColumnRenamed("v", "seed_id"), "seed_id").join(onward, "other", "left")
             .groupBy("seed_id").agg(F.sum("n").alias("degree"), total("one").alias("two"), total("two").alias("three"),
                                     total("loops").alias("beside_loops")))
    target_degree = inc.join(tgt, inc["v"] == F.col("t")).agg(F.count(F.lit(1))).scalar()
    at_target = F.col("t").isNotNull()
    one, degree = F.coalesce(F.col("one"), F.lit(0)), F.col("degree")
    # Walks of three edges whose first two, last two, or first and last are the same edge.
    twice = (degree * one + one * target_degree + F.when(at_target, F.col("beside_loops")).otherwise(one * one)
             - 2 * one)
    counted = (walks.join(last.withColumnRenamed("v", "seed_id"), "seed_id", "left")
               .join(tgt, F.col("seed_id") == F.col("t"), "left")
               .select("seed_id", F.inline(F.array(*[
                   F.struct(F.lit(hops).alias("hops"), paths.cast("bigint").alias("paths")) for hops, paths in (
                       (1, one), (2, F.col("two") - F.when(at_target, degree).otherwise(0)),
                       (3, F.col("three") - twice))]))).filter(F.col("paths") > 0))
    # A seed without a walk keeps its row, with nulls from the join.
    return seeds.join(counted, "seed_id", "left").select(
        "seed_id", F.col("hops").cast("int").alias("hops"), F.coalesce("paths", F.lit(0)).cast("bigint").alias("paths"),
        F.when(F.col("hops").isNull(), "NOT CONNECTED").otherwise("CONNECTED").alias("status"))


def _closed_walks(edges: DataFrame, least: Decimal) -> DataFrame:
    """Closed walks of 2 to 4 different edges (``anchor_id``, ``hops``, ``path``, ``total``) that total ``least`` or more.

    Two-hop walks are built once and closed against single edges (3 hops) or
    against two-hop walks (4 hops) with an equi-join on (end, start).  Those
    that the best edges at both ends cannot lift to ``least`` are left out.
    """
    into = edges.groupBy(F.col("dst").alias("a")).agg(F.max("amount").alias("_in"))
    out = edges.groupBy(F.col("src").alias("c")).agg(F.max("amount").alias("_out"))
    e1 = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("amount").alias("x1")).join(into, "a")
    e2 = edges.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("amount").alias("x2")).join(out, "c")
    two = (e1.join(e2, "b").filter(~((F.col("a") == F.col("b")) & (F.col("b") == F.col("c"))))
           .filter(F.col("x1") + F.col("_in") + F.col("x2") + F.col("_out") >= F.lit(least)))
    two = two.select("a", "b", "c", (F.col("x1") + F.col("x2")).alias("x"))
    back = edges.select(F.col("src").alias("c"), F.col("dst").alias("a"), F.col("amount").alias("y"))
    half = two.select(F.col("a").alias("c"), F.col("b").alias("d"), F.col("c").alias("a"), F.col("x").alias("y"))

    def closed(walks: DataFrame, path: list[str], total: Column) -> DataFrame:
        steps = [F.struct(F.col(x).alias("s"), F.col(y).alias("t")) for x, y in zip(path, [*path[1:], "a"], strict=True)]
        return (walks.filter(F.array_size(F.array_distinct(F.array(*steps))) == len(path))
                .select(F.col("a").alias("anchor_id"), F.lit(len(path)).alias("hops"), F.array(*path).alias("path"),
                        total.cast("decimal(20,2)").alias("total")))

    found = (closed(two.filter(F.col("c") == F.col("a")), ["a", "b"], F.col("x"))
             .unionByName(closed(two.join(back, ["c", "a"]), ["a", "b", "c"], F.col("x") + F.col("y")))
             .unionByName(closed(two.join(half, ["c", "a"]), ["a", "b", "c", "d"], F.col("x") + F.col("y"))))
    return found.filter(F.col("total") >= F.lit(least))


def _within_reach(edges: DataFrame, least: Decimal) -> DataFrame:
    """Edges that up to three more can close to a walk of ``least`` or more, by the best edges around their ends."""

    def best(start: str, end: str) -> DataFrame:
        """Per vertex, the most that one and that two edges from it carry."""
        one = edges.groupBy(F.col(start).alias("v")).agg(F.max("amount").alias("one"))
        on = edges.join(one.select(F.col("v").alias(end), F.col("one").alias("next")), end, "left")
        return materialize(on.groupBy(F.col(start).alias("v")).agg(
            F.max("amount").alias("one"), F.max(F.col("amount") + F.coalesce("next", F.lit(0))).alias("two")), "best-edges")

    out = best("src", "dst").select(F.col("v").alias("dst"), F.col("one").alias("out1"), F.col("two").alias("out2"))
    into = best("dst", "src").select(F.col("v").alias("src"), F.col("one").alias("in1"), F.col("two").alias("in2"))
    rest = F.least(F.col("out2") + F.col("in1"), F.col("out1") + F.col("in2"))
    return materialize(edges.join(out, "dst").join(into, "src").filter(F.col("amount") + rest >= F.lit(least))
                       .select("src", "dst", "amount"), "loop-edges")


def cycles(vertices: DataFrame, sent: DataFrame, over: float = 10000, k: int = 10) -> DataFrame:
    """Directed closed walks of 2 to 4 large transfers, one row per starting position; the k largest totals.

    Branch and bound: loops over the few largest edges of each bank give a
    total that the k-th largest reaches at least.  Edges that cannot be part
    of such a loop are dropped, round by round, before all others are formed;
    so a hub's many edges are never all combined.  Edges are unique per ordered
    pair.  Money is added as decimals, so all starts of a loop tie.
    """
    e = materialize(sent.select("src", "dst", F.col("amount").cast("decimal(18,2)").alias("amount"))
                    .filter(F.col("amount") > over), "loop-edges")
    place = lambda end, other: F.row_number().over(Window.partitionBy(end).orderBy(F.desc("amount"), other))
    few = (e.withColumn("_n", place("src", "dst")).filter(F.col("_n") <= FEW)
           .withColumn("_n", place("dst", "src")).filter(F.col("_n") <= FEW).drop("_n"))
    known = [r["total"] for r in _closed_walks(materialize(few, "largest-edges"), Decimal(0)).select("total")
             .orderBy(F.desc("total")).limit(k).collect()]
    least = known[-1] if len(known) == k else Decimal(0)
    for _ in range(TRIMS):
        e = _within_reach(e, least)
    top = _closed_walks(e, least).orderBy(F.desc("total"), F.asc("anchor_id"), F.asc("hops"), F.asc("path")).limit(k)
    names = vertices.select("id", "name")
    # Names for at most k short paths: explode, look up, and re-assemble in order.
    exploded = top.select("anchor_id", "hops", "path", "total", F.posexplode("path").alias("pos", "id"))
    named = (exploded.join(names, "id", "left")
             .groupBy("anchor_id", "hops", "path", "total")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "name"))).alias("pn")))
    named = named.select("anchor_id", F.col("hops").cast("int").alias("hops"), "path",
                         F.transform("pn", lambda x: x["name"]).alias("names"),
                         F.col("total").cast("double").alias("total"),
                         F.round(F.col("total").cast("decimal(38,6)") / F.col("hops"), 0).cast("double")
                         .alias("mean_hop"))
    return top_k(named, k, [F.desc("total"), F.asc("anchor_id"), F.asc("hops"), F.asc("path")])


def affiliate_uturns(vertices: DataFrame, sent: DataFrame, k: int = 10) -> DataFrame:
    """a → b → c where a and c are different names sharing a first word; walks per name triple.

    Transfers into and out of each middle bank are counted per name, joined on
    (middle bank, first word) and multiplied, so no walk is ever listed.  The
    two edges differ because the names at their ends do.
    """
    v = vertices.filter(F.col("name").isNotNull()).select(
        "id", "name", F.substring_index("name", " ", 1).alias("fw"))
    come = (sent.select(F.col("src").alias("id"), F.col("dst").alias("b")).join(v, "id")
            .groupBy("b", "fw", F.col("name").alias("origin_name")).agg(F.count(F.lit(1)).alias("n_in")))
    go = (sent.select(F.col("src").alias("b"), F.col("dst").alias("id")).join(v, "id")
          .groupBy("b", "fw", F.col("name").alias("return_name")).agg(F.count(F.lit(1)).alias("n_out")))
    walks = (come.join(go, ["b", "fw"]).filter(F.col("origin_name") != F.col("return_name"))
             .join(vertices.select(F.col("id").alias("b"), F.col("name").alias("via_name")), "b", "left"))
    g = walks.groupBy("origin_name", "via_name", "return_name").agg(
        F.sum(F.col("n_in") * F.col("n_out")).cast("bigint").alias("walks"))
    return top_k(g, k, [F.desc("walks"), F.asc("origin_name"), F.asc_nulls_last("via_name"), F.asc("return_name")])


def sinks(vertices: DataFrame, degrees: DataFrame, ranks: DataFrame, min_in: int = 3, k: int = 10) -> DataFrame:
    """Banks receiving from ≥ ``min_in`` banks and sending nothing; top k by in-degree."""
    s = (degrees.filter((F.col("in_degree") >= min_in) & (F.col("out_degree") == 0))
         .join(vertices.select("id", "name", "country"), "id").join(ranks, "id", "left")
         .select("id", "name", "country", "in_degree", "pagerank"))
    return top_k(s, k, [F.desc("in_degree"), F.asc("id")])


def component_summary(vertices: DataFrame, components: DataFrame, k: int = 10) -> DataFrame:
    """The k largest components of more than one vertex: size, top tier and sorted member names.

    Sizes are counted first and the member lists are gathered only for the
    k components that are reported.
    """
    m = components.join(vertices.select("id", "name", "fatf_risk"), "id")
    sizes = m.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"),
                                       F.max("fatf_risk").cast("int").alias("max_tier")).filter(F.col("size") > 1)
    top = sizes.orderBy(F.desc("size"), F.asc("component")).limit(k)
    names = (m.join(top.select("component"), "component", "left_semi").groupBy("component")
             .agg(F.sort_array(F.collect_list("name")).alias("members")))
    out = top.join(names, "component", "left").select("component", "size", "max_tier",
                                                      F.coalesce("members", F.array().cast("array<string>"))
                                                      .alias("members"))
    return top_k(out, k, [F.desc("size"), F.asc("component")])


def vertex_search(vertices: DataFrame, degrees: DataFrame, risk: DataFrame, needle: str = "Harbour") -> DataFrame:
    """Banks whose name contains ``needle`` (case-sensitive) with degrees and network risk."""
    v = vertices.filter(F.col("name").contains(needle)).select("id", "name", "country", "fatf_risk")
    return (v.join(degrees, "id", "left").join(risk.select("id", F.col("score").alias("risk_score"), "band"),
                                              "id", "left")
            .select("id", "name", "country", "fatf_risk", "in_degree", "out_degree", "aliases", "risk_score", "band"))
