"""Canonical venue names: one name per street address, chosen over all editions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortest_per_key(df: DataFrame, key: str = "Address", value: str = "LocationLabel",
                     out: str = "VenueName", skip_nulls: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the shortest ``value`` seen, ties to the smallest.

    A NULL value counts as shorter than any text, so a key with any NULL value maps to NULL;
    ``skip_nulls=True`` ignores NULL values instead (a key with only NULLs maps to NULL).
    Rows are first reduced to distinct pairs, by hashing and map-side, so that a hot key (one hall
    holding a large share of all listings) costs a few rows and only the pairs are ever sorted.
    """
    v = F.col(value)
    null_len = F.lit(1 << 30) if skip_nulls else F.lit(-1)
    order = F.struct(F.coalesce(F.length(v), null_len).alias("len"), v.alias("v"))
    return (df.where(F.col(key).isNotNull())
              .select(key, value).distinct()
              .groupBy(key)
              .agg(F.min_by(v, order).alias(out)))


def attach_canonical(df: DataFrame, lookup: DataFrame, key: str = "Address", out: str = "VenueName",
                     fallback: str | None = None) -> DataFrame:
    """Left join to the lookup: every row keeps its place, NULL keys get a NULL name.

    With ``fallback`` (for example the row's own venue label), a row whose key is NULL or maps
    to NULL takes that column's value instead.

    No broadcast is forced: the lookup grows with the number of distinct addresses, so the
    adaptive planner picks a broadcast from the lookup's measured size at run time and keeps a
    sort-merge join (with skew splitting of the hot address) beyond the threshold.
    """
    joined = df.join(lookup, on=key, how="left")
    if fallback is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.col(fallback)))
    return joined
