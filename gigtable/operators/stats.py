"""Exact and approximate statistics that stay skew-safe on large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_quantiles(df: DataFrame, by: str | Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation, per group of ``by``.

    The value at fraction q sits at position q*(n-1) of the sorted values and is interpolated
    between its two neighbours. Values are first counted per (group, value): a decimal price
    has few distinct values, so even an edition holding most of the rows becomes a short
    frequency table, and no group's values are ever gathered in one buffer.
    """
    keys = [by] if isinstance(by, str) else list(by)
    freq = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    freq = freq.withColumn("_cum", F.sum("_c").over(w))
    n = F.sum("_c")
    out = freq.groupBy(*keys).agg(n.alias("n"), F.min(value).alias("_min"), F.max(value).alias("_max"),
                                F.collect_list(F.struct("_cum", F.col(value).alias("v"))).alias("_steps"))
    cols = []
    for q in qs:
        pos = F.lit(q) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)

        def value_at(k: Column) -> Column:
            # the smallest value whose cumulative count exceeds index k
            later = F.filter("_steps", lambda st: st["_cum"] > k)
            return F.array_min(F.transform(later, lambda st: st["v"].cast("double")))
        v_lo, v_hi = value_at(lo), value_at(hi)
        cols.append((v_lo + (pos - lo) * (v_hi - v_lo)).alias(f"q{q}"))
    return out.select(*keys, "n", F.col("_min").cast("double").alias("min"), *cols,
                      F.col("_max").cast("double").alias("max"))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], limit: int, name: str = "rank") -> DataFrame:
    """Top ``limit`` rows per group with a 1-based rank; groups are already aggregated rows."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= limit)


def global_top(df: DataFrame, order: Sequence[Column], limit: int, name: str = "rank") -> DataFrame:
    """Top ``limit`` rows overall: each partition keeps its own top rows before one merge."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
