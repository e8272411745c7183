"""Carrying along columns that an operator doesn't use, whatever their names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, used: Sequence[str]) -> DataFrame:
    """``df`` with its columns among ``used``, and all others inside one struct ``others``, so that their names clash with none."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*[c for c in df.columns if c in used], (F.struct(*others) if others else F.lit(None).cast("string")).alias("others"))


def unpacked(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` from ``packed`` with ``columns`` in this order, and whatever was added since. A name that was added replaces its old column."""
    now = {c.lower(): c for c in df.columns if c != "others"}
    old = [F.col(now[c.lower()]) if c.lower() in now else F.col("others")[c].alias(c) for c in columns]
    return df.select(*old, *[c for k, c in now.items() if k not in {c.lower() for c in columns}])
