"""Co-occurrence pairs, connected components and PageRank as iterative DataFrame jobs.

The iterative operators cut their lineage with ``DataFrame.checkpoint()`` into the session's
checkpoint folder, so a lost executor recomputes one iteration, not the whole history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigtable.sources.tables import materialize, storage_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder, cutting its lineage."""
    return _checkpoint(df)


def item_sets(df: DataFrame, items: str) -> DataFrame:
    """Distinct sorted item sets with their multiplicity ``w``.

    Identical sets (repeated listings, shared bills) are merged before any explode, so a set
    repeated across a large share of all rows costs one row.
    """
    s = F.array_sort(F.array_distinct(F.col(items)))
    return df.where(F.size(F.col(items)) > 0).groupBy(s.alias("items")).agg(F.count(F.lit(1)).alias("w"))


def numbered(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct ``items`` sets with a number for each item, and which ``item`` each ``id`` stands for.

    Pairs of numbers take less room than pairs of names, which counts where there are many more pairs than items.
    """
    members = _checkpoint(sets.select(F.monotonically_increasing_id().alias("set"), "items")).select("set", F.explode("items").alias("item"))
    names = _checkpoint(members.select("item").distinct().select(F.monotonically_increasing_id().alias("id"), "item"))
    return members.join(names, "item").groupBy("set").agg(F.array_sort(F.collect_list("id")).alias("items")), names


def pairs_of(items: Column) -> Column:
    """All unordered pairs (a < b) of a sorted, distinct array, as an array of structs."""
    return F.flatten(F.transform(items, lambda a, i: F.transform(
        F.slice(items, i + 2, F.greatest(F.size(items), F.lit(1))),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))


def pair_counts(df: DataFrame, items: str) -> DataFrame:
    """(a, b, events): rows whose ``items`` contain both a and b, for every co-occurring pair.

    Work is linear in the pairs each distinct set holds; counts combine map-side.
    """
    firsts = item_sets(df, items).select("items", "w", F.posexplode("items").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"), "w")
    return pairs.groupBy("a", "b").agg(F.sum("w").alias("events"))


def star_edges(sets: DataFrame, items: str = "items") -> DataFrame:
    """Edges joining each set's smallest item to its other items: the same connectivity as all
    pairs of the set, with one edge per member instead of one per pair."""
    return sets.select(F.col(items)[0].alias("src"), F.explode(F.slice(F.col(items), 2, 1 << 30)).alias("dst"))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that computes ``df`` once: the rows are persisted while the
    checkpoint files are written (otherwise writing them would recompute the plan), then
    released, since the result depends only on the checkpoint files."""
    storage_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id of each node's connected component.

    Edges (``src``, ``dst``) are rewired until every node hangs directly on its component's smallest
    id: in turn, a node hands its larger and then its smaller neighbours to the smallest id it knows.
    Edges only ever move to smaller ids, so this ends, after a number of rounds that grows with
    the logarithm of the graph's size. Each round is written to the storage folder. Nodes
    without edges are their own component.
    """
    e = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).where("a != b").distinct()
    e, before = materialize(e, "edges"), None
    while True:
        state = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if state == before:
            break
        before = state
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        e = materialize(small.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "edges")
    ids = nodes.select("id").distinct()
    return ids.join(e, ids["id"] == e["a"], "left").select("id", F.coalesce("b", "id").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 5e-4, check_every: int = 5) -> DataFrame:
    """(id, rank) of an undirected graph: rank(i) = (1-d)/N + d*(sum of rank(j)/deg(j) over
    neighbours j + S/N), S the rank held by nodes without neighbours; ranks sum to 1.

    Nodes without neighbours all share one rank c = (1-d)/(N - d*D) (D of them), so S = D*c is
    known up front and only connected nodes iterate, starting from degree-proportional ranks.
    Edges go both ways, so Chebyshev's acceleration applies: each step also moves on from the ranks before the
    last, and the error shrinks by 0.56 a step instead of 0.85. Every node has an edge to itself
    that carries its last two ranks, so a step reads the edges once, where they lie by source.

    Every ``check_every`` steps the ranks are checkpointed. Iteration stops once no rank misses its own
    equation by more than ``tol`` of the rank that every node has at least; then all are within ``tol`` of their limits.
    """
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    e = _checkpoint(e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    deg = _checkpoint(e.groupBy("u").agg(F.count(F.lit(1)).alias("deg")))
    ids = nodes.select("id").distinct()
    counts = ids.join(deg, ids["id"] == deg["u"], "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("deg").isNull()).alias("d"), F.sum("deg").alias("ends")).first()
    n, d_count = counts["n"], counts["d"]
    if n == 0:
        return ids.withColumn("rank", F.lit(None).cast("double"))
    lone = (1 - damping) / (n - damping * d_count)
    lonely = ids.join(deg, ids["id"] == deg["u"], "left_anti").withColumn("rank", F.lit(lone))
    if d_count == n:
        return lonely
    base = ((1 - damping) + damping * d_count * lone) / n
    own = deg.select("u", F.col("u").alias("v"), F.lit(None).cast("double").alias("w"))
    weighted = _checkpoint(e.join(deg, "u").select("u", "v", (F.lit(1.0) / F.col("deg")).alias("w")).unionByName(own).repartition("u"))
    spread = 1.0 - d_count * lone - (n - d_count) * base
    start = F.lit(base) + F.lit(spread) * F.col("deg") / F.lit(counts["ends"])
    ranks = deg.select(F.col("u").alias("id"), start.alias("rank"), start.alias("before"))
    step, pace = 0, 1.0
    while True:
        step += 1
        sums = weighted.join(ranks.withColumnRenamed("id", "u"), "u").groupBy("v").agg(
            F.coalesce(F.sum(F.col("rank") * F.col("w")), F.lit(0.0)).alias("c"),
            F.max(F.when(F.col("w").isNull(), F.col("rank"))).alias("last"), F.max(F.when(F.col("w").isNull(), F.col("before"))).alias("older"))
        due = F.lit(base) + F.lit(damping) * F.col("c")
        ranks = sums.select(F.col("v").alias("id"), (F.lit(pace) * (due - F.col("older")) + F.col("older")).alias("rank"),
                            F.col("last").alias("before"), F.abs(due - F.col("last")).alias("miss"))
        pace = 1 / (1 - damping ** 2 * pace / (2 if step == 1 else 4))
        if step % check_every == 0:
            ranks = _checkpoint(ranks)
            if ranks.agg(F.max("miss")).first()[0] <= tol * base:
                break
        ranks = ranks.drop("miss")
    return ranks.select("id", F.col("before").alias("rank")).unionByName(lonely)
