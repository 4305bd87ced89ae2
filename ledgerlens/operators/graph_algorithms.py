"""Graph algorithms as DataFrame loops: components, PageRank, betweenness.

Each round is a handful of joins and partial aggregates; the driver only
holds loop counters and convergence counts.  Rounds cut their lineage by
writing their state as a Parquet table under the session's checkpoint
folder, so a long loop neither grows its plan without bound nor loses more
than one round when an executor dies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import random_rank
from ledgerlens.session import materialize, release, shuffled


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and cut its lineage; joins with it never go through the driver."""
    return shuffled(materialize(df, "graph-round"))


# --- connected components --------------------------------------------------

def _canonical(e: DataFrame, a: str, b: str) -> DataFrame:
    return (e.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _smallest(e: DataFrame, by: str, of: str) -> DataFrame:
    """The smallest ``of`` beside each ``by``, stored so that a join with it splits hot keys.

    A join whose side is an aggregate reuses that aggregate's shuffle, which
    adaptive execution cannot split; a stored table gets a shuffle of its own.
    """
    return _cut(e.groupBy(by).agg(F.min(of).alias("m")))


def _edge_state(e: DataFrame) -> tuple:
    """Count and checksum of an edge set; equal for equal sets."""
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003))
                 .first())


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Weakly connected components, each named by its smallest vertex id.

    Alternates the large-star and small-star operations of Kiveris et al.
    (2014) on the undirected edge set until it stops changing; the result is
    a set of stars centred on each component's smallest id.  Converges in
    O(log² n) rounds; raises if ``max_rounds`` is not enough.  Each round's
    tables are deleted once the next round has been written.
    """
    e = _cut(_canonical(edges, "src", "dst"))
    state = _edge_state(e)
    for _ in range(max_rounds if state[0] else 0):
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: connect every larger neighbour of u to the smallest vertex around u.
        near = _smallest(both, "u", "v")
        large = (both.filter(F.col("v") > F.col("u")).join(near, "u")
                 .select("v", F.least("m", "u").alias("m")))
        e1 = _cut(_canonical(large, "v", "m"))
        # Small star: connect v and its smaller neighbours to the smallest of them.
        low = _smallest(e1, "v", "u")
        small = (e1.join(low, "v").select(F.col("u").alias("x"), "m")
                 .unionByName(low.select(F.col("v").alias("x"), "m")))
        e2 = _cut(_canonical(small, "x", "m"))
        before, state = state, _edge_state(e2)
        release(e, near, e1, low)
        e = e2
        if state == before:
            break
    else:
        if state[0]:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Each vertex but the centres is now the larger end of exactly one edge.
    centre = e.select(F.col("v").alias("_v"), F.col("u").alias("_c"))
    return (vertices.select("id").join(centre, F.col("id") == F.col("_v"), "left")
            .select("id", F.coalesce("_c", "id").alias("component")))


# --- PageRank --------------------------------------------------------------

def pagerank(vertices: DataFrame, arcs: DataFrame, damping: float = 0.85, iterations: int = 20) -> DataFrame:
    """Unnormalised PageRank: r = (1 − d) + d × Σ r(u) / outdeg(u), from r = 1 − d.

    Runs exactly ``iterations`` updates; vertices without arcs keep 1 − d and
    nothing is redistributed from them.  Parallel arcs each count.  The
    weighted arc table is built once and written; each round is one join
    and one partial-aggregated sum per target.  Ranks are stored between
    rounds, so the join shuffles them afresh and splits a hub's many arcs.
    """
    base = round(1.0 - damping, 15)  # 0.15 exactly, not 0.15000000000000002
    ids = vertices.select("id")
    # Stored, so that the join with it can split a hub's arcs.
    outdeg = _cut(arcs.groupBy("src").agg(F.count(F.lit(1)).alias("deg")))
    w = _cut(arcs.select("src", "dst").join(outdeg, "src")
             .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    release(outdeg)
    zeros = ids.select("id", F.lit(0.0).alias("c"))
    ranks = ids.select("id", F.lit(base).alias("pagerank"))
    for _ in range(iterations):
        contrib = w.join(ranks, w["src"] == ranks["id"]).select(F.col("dst").alias("id"),
                                                                (F.col("pagerank") * F.col("w")).alias("c"))
        before, ranks = ranks, _cut(contrib.unionByName(zeros).groupBy("id")
                                    .agg((F.lit(base) + F.lit(damping) * F.sum("c")).alias("pagerank")))
        release(before)
    release(w)
    return ranks


# --- betweenness (Brandes) -------------------------------------------------

def multiplicity_adjacency(edges: DataFrame) -> DataFrame:
    """Undirected adjacency (v, w, m): m parallel edges join v and w; self-loops dropped."""
    e = edges.filter(F.col("src") != F.col("dst"))
    both = e.select(F.col("src").alias("v"), F.col("dst").alias("w")).unionByName(
        e.select(F.col("dst").alias("v"), F.col("src").alias("w")))
    return both.groupBy("v", "w").agg(F.count(F.lit(1)).cast("double").alias("m"))


def _fold_leaves(ids: DataFrame, adj: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Fold vertices with a single neighbour into it, round by round: (core adjacency, core masses, folded vertices).

    A vertex's ``mass`` counts itself and all that hangs on it; ``squares`` sums
    the squared masses of its branches.  Folded vertices also name their
    ``parent``.  Rounds end once one would fold less than a hundredth of what
    is left; the scores are exact wherever they end.
    """
    mass = _cut(ids.select(F.col("n").alias("v"), F.lit(1.0).alias("mass"), F.lit(0.0).alias("squares")))
    left, folded = mass.count(), []
    while True:
        single = _cut(adj.groupBy("v").agg(F.count(F.lit(1)).alias("near"), F.min("w").alias("parent"))
                      .filter("near = 1").select("v", "parent"))
        # Of two vertices that have only each other, one stays.
        mutual = single.select(F.col("v").alias("parent"), F.lit(True).alias("_mutual"))
        leaves = _cut(single.join(mutual, "parent", "left").filter(F.col("_mutual").isNull() | (F.col("v") > F.col("parent")))
                      .join(mass, "v").select("v", "parent", "mass", "squares"))
        release(single)
        n = leaves.count()
        if n == 0 or n * 100 < left:
            release(leaves)
            return adj, mass, folded
        gone = leaves.select("v")
        gained = _cut(leaves.groupBy(F.col("parent").alias("v")).agg(
            F.sum("mass").alias("_mass"), F.sum(F.col("mass") * F.col("mass")).alias("_squares")))
        before = adj, mass
        mass = _cut(mass.join(gone, "v", "left_anti").join(gained, "v", "left").select(
            "v", (F.col("mass") + F.coalesce("_mass", F.lit(0.0))).alias("mass"),
            (F.col("squares") + F.coalesce("_squares", F.lit(0.0))).alias("squares")))
        adj = _cut(adj.join(gone, "v", "left_anti").join(gone.withColumnRenamed("v", "w"), "w", "left_anti")
                   .select("v", "w", "m"))
        release(gained, *before)
        folded.append(leaves)
        left -= n


#: A core of up to so many arcs (about 50 MB in memory) is sent whole to the tasks that search it.
SMALL_CORE = 1_000_000


def _search_arcs(adj: DataFrame) -> DataFrame:
    """``adj`` as the arcs that a search follows from (``at``), with two loops for each vertex v.

    A search stands at v while v is new and at -v one round later.  The loops
    bring v up again in both rounds (``seen`` 1 and 2), so one aggregate finds
    new vertices and drops known ones.
    """
    ends = adj.select("v", "mv").distinct()
    loop = lambda at, seen: ends.select(at.alias("at"), F.col("v").alias("w"), F.lit(None).cast("double").alias("m"),
                                        "mv", F.lit(seen).alias("seen"))
    return _cut(adj.select(F.col("v").alias("at"), "w", "m", "mv", F.lit(None).cast("int").alias("seen"))
                .unionByName(loop(F.col("v"), 1)).unionByName(loop(-F.col("v"), 2)))


def _follow(state: DataFrame, arcs: DataFrame, small: bool) -> DataFrame:
    """Each row of ``state`` beside each arc from where it stands; for a small core all rows of a source stay in one task."""
    return state.repartition("s").join(F.broadcast(arcs), "at") if small else state.join(arcs, "at")


def _brandes_batch(arcs: DataFrame, small: bool, sources: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """Dependency sums Σ_s δ_s(v) for one batch of sources, as (v, dep), and each source's own, as (v, own).

    A pair of vertices counts as often as the product of their masses, of
    which ``ms`` is the source's and ``mv`` that of the vertex an arc leaves.
    """
    new = F.col("at") > 0
    levels = [_cut(sources.select("s", F.col("s").alias("at"), F.lit(1.0).alias("sigma"), F.col("mass").alias("ms")))]
    while True:
        # In an undirected BFS a neighbour of level k lies on level k-1, k or k+1.
        found = _follow(levels[-1], arcs, small).groupBy("s", "w").agg(
            F.sum(F.col("sigma") * F.col("m")).alias("sigma"), F.max("ms").alias("ms"), F.max("seen").alias("seen"))
        level = _cut(found.filter("seen IS NULL OR seen = 1").select(
            "s", F.when(F.col("seen").isNull(), F.col("w")).otherwise(-F.col("w")).alias("at"), "sigma", "ms"))
        if level.filter(new).isEmpty():
            release(level)
            break
        levels.append(level)
    if len(levels) == 1:
        release(*levels)
        return None, None
    deltas = [levels[-1].filter(new).withColumn("delta", F.lit(0.0))]
    for level in reversed(levels[:-1]):
        # The level before stands at its second loops, which bring up its own vertices only.
        state = deltas[-1].unionByName(level.filter(new).select(
            "s", (-F.col("at")).alias("at"), "sigma", "ms", F.lit(0.0).alias("delta")))
        share = (F.col("ms") * F.col("mv") + F.col("delta")) / F.col("sigma") * F.col("m")
        back = _follow(state, arcs.filter("seen IS NULL OR seen = 2"), small).groupBy("s", "w").agg(
            F.sum(share).alias("acc"), F.max(F.when(F.col("seen") == 2, F.col("sigma"))).alias("sigma"), F.max("ms").alias("ms"))
        deltas.append(_cut(back.filter(F.col("sigma").isNotNull()).select(
            "s", F.col("w").alias("at"), "sigma", "ms", (F.col("sigma") * F.coalesce("acc", F.lit(0.0))).alias("delta"))))
    own = _cut(deltas[-1].select(F.col("at").alias("v"), F.col("delta").alias("own")))
    between = deltas[1:-1]
    deps = _cut(reduce(DataFrame.unionByName, between).groupBy(F.col("at").alias("v")).agg(F.sum("delta").alias("dep"))) \
        if between else None
    release(*levels, *deltas[1:])
    return deps, own


def _hanging_scores(mass: DataFrame, own: list[DataFrame], folded: list[DataFrame]) -> DataFrame:
    """For each vertex (v, tied): the pairs it separates of which at least one hangs on it."""
    tied = (F.col("whole") - F.col("mass")) * (F.col("mass") - 1) + ((F.col("mass") - 1) ** 2 - F.col("squares")) / 2
    rest = reduce(DataFrame.unionByName, own) if own else None
    core = mass.join(rest, "v", "left") if own else mass.withColumn("own", F.lit(None).cast("double"))
    # A source's own dependency is its mass times that of all others in its component.
    sized = [_cut(core.withColumn("whole", F.col("mass") + F.coalesce(F.col("own") / F.col("mass"), F.lit(0.0)))
                  .select("v", "whole", tied.alias("tied")))]
    for leaves in reversed(folded):  # a parent stayed longer than its leaves
        known = reduce(DataFrame.unionByName, sized).select(F.col("v").alias("parent"), "whole")
        sized.append(_cut(leaves.join(known, "parent").select("v", "whole", tied.alias("tied"))))
    return reduce(DataFrame.unionByName, sized).select("v", "tied")


def betweenness(vertices: DataFrame, edges: DataFrame, sources: DataFrame | None = None,
                batch_rows: int = 50_000_000, directed: bool = False) -> DataFrame:
    """Shortest-path betweenness by Brandes' algorithm as batched multi-source BFS.

    Unweighted and unnormalised; endpoints excluded; parallel edges count as
    separate paths; the undirected score is halved.  ``sources`` (column
    ``s``, vertex ids) restricts the sources; by default every vertex is one
    (exact).  Then vertices that hang on a single neighbour are first folded
    into it: their scores follow from the sizes of what they separate, and
    only the core that remains is searched, each vertex standing for all that
    hangs on it.  Vertex ids are first mapped to dense integers, so the BFS
    state rows are four numbers; the dense ids come from hash-bucketed
    ranks, so they work for ids of any type.  Sources run in batches of about
    ``batch_rows`` / |core| so a level holds at most ``batch_rows`` rows.
    """
    if directed:
        raise NotImplementedError("only undirected betweenness is supported")
    ids = _cut(random_rank(vertices.select("id").distinct(), "id", seed=0).select("id", F.col("_rank").alias("n")))
    num = ids.select(F.col("id").alias("src"), F.col("n").alias("a"))
    e = (edges.select("src", "dst").join(num, "src")
         .join(num.select(F.col("src").alias("dst"), F.col("a").alias("b")), "dst").select("a", "b"))
    adj = _cut(multiplicity_adjacency(e.select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    if sources is None:
        adj, mass, folded = _fold_leaves(ids, adj)
        src, n = mass.select(F.col("v").alias("s"), "mass"), mass.count()
        adj = adj.join(mass.select("v", F.col("mass").alias("mv")), "v")
    else:
        src, n = sources.join(ids.select(F.col("id").alias("s"), "n"), "s").select(
            F.col("n").alias("s"), F.lit(1.0).alias("mass")), ids.count()
        adj = adj.withColumn("mv", F.lit(1.0))
    per_batch = max(1, batch_rows // max(n, 1))
    total = src.count()
    batches = max(1, -(-total // per_batch))
    src = src.withColumn("_b", F.pmod(F.xxhash64("s"), F.lit(batches)))
    arcs = _search_arcs(adj)
    small = arcs.count() <= SMALL_CORE
    acc, owns = None, []
    for b in range(batches):
        part, own = _brandes_batch(arcs, small, src.filter(F.col("_b") == b).select("s", "mass"))
        if own is not None:
            owns.append(own)
        if part is not None:
            before, acc = acc, part if acc is None else _cut(
                acc.unionByName(part).groupBy("v").agg(F.sum("dep").alias("dep")))
            if before is not None:
                release(before, part)
    scores = ids.withColumnRenamed("n", "v")
    scores = scores.join(acc, "v", "left") if acc is not None else scores.withColumn("dep", F.lit(None).cast("double"))
    score = F.coalesce(F.col("dep"), F.lit(0.0)) / 2.0
    if sources is None:
        scores = scores.join(_hanging_scores(mass, owns, folded), "v")
        score = score + F.col("tied")
    return scores.select("id", score.alias("betweenness"))


def sampled_betweenness(vertices: DataFrame, edges: DataFrame, samples: int = 64, seed: int = 42) -> DataFrame:
    """Betweenness estimated from ``samples`` hash-chosen sources, scaled by |V| / samples.

    The estimator of Brandes and Pich (2007): uniform random sources give an
    unbiased estimate of the exact score.  Returns (id, betweenness, sources).
    """
    ids = vertices.select("id")
    n = ids.count()
    k = min(samples, n)
    chosen = (ids.select(F.col("id").alias("s"), F.xxhash64(F.col("id"), F.lit(seed)).alias("_h"))
              .orderBy("_h", "s").limit(k).select("s"))
    exact = betweenness(vertices, edges, sources=chosen)
    scale = float(n) / float(k) if k else 0.0
    return exact.select("id", (F.col("betweenness") * F.lit(scale)).alias("betweenness"),
                        F.lit(k).cast("bigint").alias("sources"))


# --- Louvain communities ---------------------------------------------------------

def _settle(adj: DataFrame, start: DataFrame, two_m: int, loops: int, seed: int, max_rounds: int,
            rough: bool = False) -> tuple[DataFrame, bool, float]:
    """Move vertices to neighbouring communities until no single move raises modularity.

    A ``rough`` call ends at the first round that adds less than a hundredth;
    it only prepares a start for an exact one.

    ``adj`` has symmetric rows (``u``, ``v``, ``w``), ``start`` (``node``,
    ``c``, ``k``: degree).  A round moves a hashed share of the vertices that
    would gain, and always the one that would gain most.  Moves at once can
    spoil each other; a round that does not raise modularity is taken back and
    the share halved.  In the end the best vertex moves alone, which always
    helps, so only a true optimum ends the rounds.  Weights are whole numbers
    and gains are compared times 2m², so nothing is lost to rounding.
    Returns the stored communities, whether anyone moved, and the modularity.
    """
    state, kept, best, leader, halvings, moved, spent = start, None, None, None, 1, False, []
    for r in range(max_rounds):
        totals = state.groupBy("c").agg(F.sum("k").alias("t"))
        now = _cut(state.join(totals, "c").select("node", "c", "k", "t"))
        near = (adj.filter(F.col("u") != F.col("v"))
                .join(now.select(F.col("node").alias("v"), F.col("c").alias("b"), F.col("t").alias("tb")), "v")
                .groupBy("u", "b").agg(F.sum("w").alias("w"), F.first("tb").alias("tb")))
        score = F.lit(float(two_m)) * F.col("w") - F.col("k").cast("double") * F.col("tb")
        other = F.col("b") != F.col("c")
        seen = (now.join(near, F.col("node") == F.col("u"), "left").groupBy("node", "c", "k", "t")
                .agg(F.coalesce(F.sum(F.when(~other, F.col("w"))), F.lit(0)).alias("own"),
                     F.min(F.when(other, F.struct((-score).alias("loss"), F.col("b").alias("to")))).alias("best")))
        gain = (-F.col("best.loss") - F.lit(float(two_m)) * F.col("own")
                + F.col("k").cast("double") * (F.col("t") - F.col("k")))
        seen = _cut(seen.select("node", "c", "k", "t", "own", F.col("best.to").alias("to"), gain.alias("gain")))
        release(now)
        square = F.sum(F.col("k").cast("decimal(19,0)") * F.col("t").cast("decimal(19,0)"))
        gains = F.col("gain") > 0
        inside, squares, top = seen.agg(F.sum("own"), square, F.max(F.when(gains, F.struct("gain", "node")))).first()
        quality = two_m * (int(inside) + loops) - int(squares)
        if best is None or quality > best:
            spent += [kept] if kept is not None else []
            moved, halvings = best is not None, max(1, halvings - 1)
            little = rough and moved and quality - best < abs(quality) // 100
            kept, best, leader = seen, quality, top
            if top is None or little:
                release(*spent)
                return kept.select("node", "c", "k"), moved, best / two_m ** 2
        else:
            release(seen)
            halvings += 1
        goes = gains & ((F.pmod(F.xxhash64("node", F.lit(seed), F.lit(r)), F.lit(1 << min(halvings, 40))) == 0)
                                      | (F.col("node") == F.lit(leader["node"])))
        state = kept.select("node", F.when(goes, F.col("to")).otherwise(F.col("c")).alias("c"), "k")
    raise RuntimeError(f"communities did not settle in {max_rounds} rounds")


def louvain(vertices: DataFrame, edges: DataFrame, max_rounds: int = 1000, seed: int = 42) -> DataFrame:
    """Modularity communities (Blondel et al., 2008) on the undirected, unit-weight graph.

    Vertices move while that gains much, communities become the vertices of a
    smaller graph, and so on until no two communities gain by joining.  The
    original vertices are then tried again from there, until neither a single
    move nor a merge raises modularity at all.  Parallel edges add weight and self-loops
    count to their vertex.  Each community is named by its smallest vertex id.
    Returns (id, community, modularity).
    """
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    whole = _cut(e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
                 .groupBy("u", "v").agg(F.count(F.lit(1)).alias("w")))
    two_m = int(whole.agg(F.sum("w")).first()[0] or 0)
    if not two_m:
        return vertices.select("id", F.col("id").alias("community"), F.lit(0.0).alias("modularity"))
    degree = whole.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("k"))
    start = _cut(vertices.select(F.col("id").alias("node")).distinct().join(degree, "node", "left")
                 .select("node", F.col("node").alias("c"), F.coalesce("k", F.lit(0)).alias("k")))
    first = True
    while True:
        loops = int(whole.filter("u = v").agg(F.sum("w")).first()[0] or 0)
        member, moved, quality = _settle(whole, start, two_m, loops, seed, max_rounds, rough=first)
        if not moved and not first:
            break
        adj, level = whole, member
        while moved or first:
            first = False
            of = lambda c: level.select(F.col("node").alias(c), F.col("c").alias(f"_{c}"))
            adj = _cut(adj.join(of("u"), "u").join(of("v"), "v").groupBy(F.col("_u").alias("u"), F.col("_v").alias("v"))
                       .agg(F.sum("w").alias("w")))
            nodes = level.groupBy("c").agg(F.sum("k").alias("k")).select(F.col("c").alias("node"), "c", "k")
            loops = int(adj.filter("u = v").agg(F.sum("w")).first()[0] or 0)
            level, moved, quality = _settle(adj, nodes, two_m, loops, seed, max_rounds)
            if moved:
                member = _cut(member.join(level.select(F.col("node").alias("c"), F.col("c").alias("_c")), "c")
                              .select("node", F.col("_c").alias("c"), "k"))
        start = member
    names = member.groupBy("c").agg(F.min("node").alias("community"))
    return member.join(names, "c").select(F.col("node").alias("id"), "community", F.lit(quality).alias("modularity"))


def grouping_quality(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """How well ``groups`` (``id``, ``community``) split the undirected graph of ``edges``, in one row.

    ``modularity`` is Σ L/m − (D/2m)² over groups, with L the edges inside, D
    the summed degrees and m all edges; a self-loop is 1 in L and 2 in D.
    """
    sizes = groups.groupBy("community").agg(F.count(F.lit(1)).alias("n"))
    shape = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("members"), F.count(F.lit(1)).alias("communities"),
                      F.count_if(F.col("n") == 1).alias("singletons"), F.median("n").alias("median_size"),
                      F.max("n").alias("largest"))
    end = lambda c: groups.select(F.col("id").alias(c), F.col("community").alias(f"_{c}"))
    placed = edges.select("src", "dst").join(end("src"), "src").join(end("dst"), "dst")
    inside = (F.col("_src") == F.col("_dst")).cast("long")
    per = placed.select(F.inline(F.array(F.struct(F.col("_src").alias("c"), inside.alias("l")),
                                         F.struct(F.col("_dst").alias("c"), F.lit(0).cast("long").alias("l"))))) \
        .groupBy("c").agg(F.sum("l").alias("l"), F.count(F.lit(1)).cast("double").alias("d"))
    sums = per.agg(F.sum("l").alias("l"), F.sum("d").alias("d"), F.sum(F.col("d") * F.col("d")).alias("dd"))
    q = sums.select((2 * F.col("l") / F.col("d") - F.col("dd") / (F.col("d") * F.col("d"))).alias("q"))
    return shape.withColumn("modularity", q.scalar())
