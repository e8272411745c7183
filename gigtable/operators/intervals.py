"""Interval arithmetic over events, without pairing rows.

What is counted per group is reduced to counts per (group, instant) before any window, so a group that
holds a large share of all rows (a hall hosting many events) is summarised map-side and the
windows only see one row per distinct instant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIECE = 4096  #: slots written out at a time


def _instants(df: DataFrame, by: Sequence[str], start: str, end: str) -> DataFrame:
    """(by, _t, _ns, _ne, _started, _ended): intervals that start and end at each instant, and those that did so up to it."""
    marks = df.select(*by, F.col(end).alias("_t"), F.lit(1).alias("_ne"), F.lit(0).alias("_ns")).unionByName(
        df.select(*by, F.col(start).alias("_t"), F.lit(0).alias("_ne"), F.lit(1).alias("_ns")))
    w = Window.partitionBy(*by).orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marks.groupBy(*by, "_t").agg(F.sum("_ne").alias("_ne"), F.sum("_ns").alias("_ns")) \
        .withColumns({"_started": F.sum("_ns").over(w), "_ended": F.sum("_ne").over(w)})


def overlaps_of_each(df: DataFrame, by: Sequence[str], start: str, end: str, name: str) -> DataFrame:
    """``df`` with ``name``: how many other rows of its group each row's [start, end) intersects.

    Intervals must be non-empty and no group column NULL. Those that intersect a row's start before its
    end and don't end by its start. So a row leaves a mark at either instant, and running counts over its group's marks
    answer both. Rows are shuffled by group once, and not again for a finer grouping of the result.
    """
    marks = F.array(F.struct((F.col(start) * 2 + 1).alias("_t"), F.lit(False).alias("_ends")), F.struct((F.col(end) * 2).alias("_t"), F.lit(True).alias("_ends")))
    w = Window.partitionBy(*by).orderBy("_t")
    seen = F.when(F.col("_ends"), F.count_if(~F.col("_ends")).over(w)).otherwise(-F.count_if("_ends").over(w))
    # Equal rows have equal counts.
    each = df.select("*", F.inline(marks)).withColumn("_seen", seen).groupBy(*df.columns).agg(F.sum("_seen").alias("_seen"), F.count_if("_ends").alias("_rows"))
    return each.select(*df.columns, F.explode(F.array_repeat((F.col("_seen") / F.col("_rows")).cast("long") - 1, F.col("_rows").cast("int"))).alias(name))


def overlapping_pairs(df: DataFrame, by: Sequence[str], start: str, end: str) -> DataFrame:
    """Number of unordered pairs of rows per group whose [start, end) intervals intersect.

    Intervals must be non-empty (start < end). A pair does not overlap exactly when one ends at
    or before the other starts, so overlaps = n(n-1)/2 - sum over rows j of #{i : end_i <= start_j}.
    """
    by = list(by)
    per_group = _instants(df, by, start, end).groupBy(*by).agg(
        F.sum("_ns").alias("_n"), F.sum(F.col("_ns") * F.col("_ended")).alias("_apart"))
    pairs = F.shiftright(F.col("_n") * (F.col("_n") - 1), 1) - F.col("_apart")
    return per_group.select(*by, pairs.alias("overlapping_pairs"))


def running_per_slot(df: DataFrame, by: str, start: str, end: str, slot: int) -> DataFrame:
    """For integer instants, count intervals [start, end) intersecting each slot [k*slot, (k+1)*slot).

    Each interval adds +1 at its first slot and -1 after its last; a running sum over a group's changes
    gives the count that holds until the next one, and only then are slots written out, in
    short pieces, so that an interval of centuries needs no long array. Returns (by, slot_index, running) for
    slots with running > 0.
    """
    first = F.floor(F.col(start) / slot)
    last = F.ceil(F.col(end) / slot) - 1
    deltas = df.select(by, first.alias("_k"), F.lit(1).alias("_d")).unionByName(
        df.select(by, (last + 1).alias("_k"), F.lit(-1).alias("_d")))
    deltas = deltas.groupBy(by, "_k").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(by).orderBy("_k")
    steps = deltas.withColumns({"running": F.sum("_d").over(w), "_last": F.lead("_k").over(w) - 1}).where("running > 0 and _k <= _last")
    pieces = steps.select(by, "running", "_last", F.explode(F.sequence("_k", "_last", F.lit(PIECE).cast("long"))).alias("_k"))
    slots = F.sequence("_k", F.least("_last", F.col("_k") + PIECE - 1))
    return pieces.select(by, F.explode(slots).alias("slot_index"), "running")
