"""Small stored summaries of each edition that answer questions about any range of editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gigtable.plans.clean import clean_events
from gigtable.sources.tables import materialize

#: 2 ** 14 registers: distinct counts are off by 0.8 % as a rule. Medians are off by at most 0.3 % of the ranks.
REGISTERS, RANK_ITEMS = 14, 1000


def edition_summaries(events: DataFrame) -> DataFrame:
    """One row per Edition of clean ``events``: its rows and prices counted, and sketches of performers, titles and door prices.

    Sketches merge, and take the same few kilobytes however many events an edition has. An event becomes one row and each of its
    performers another, so a single pass fills all sketches, most of it before the shuffle.
    """
    none = F.lit(None)
    event = F.struct(F.lit(1).alias("event"), F.xxhash64("EventName").alias("title"), F.col("EventName").isNotNull().alias("titled"),
                     (F.col("PriceDoor") * 100).cast("long").alias("cents"), none.cast("string").alias("performer"))
    played = F.transform(F.coalesce("Lineup", F.array().cast("array<string>")), lambda p: F.struct(
        F.lit(0).alias("event"), none.cast("long").alias("title"), F.lit(False).alias("titled"), none.cast("long").alias("cents"), p.alias("performer")))
    rows = events.where("Edition is not null").select("Edition", F.inline(F.concat(F.array(event), played)))
    return rows.groupBy("Edition").agg(
        F.sum("event").alias("events"), F.count("cents").alias("prices"),
        F.hll_sketch_agg(F.when(F.col("performer").isNotNull(), F.xxhash64("performer")), REGISTERS).alias("performers"),
        F.hll_sketch_agg(F.when(F.col("titled"), F.col("title")), REGISTERS).alias("titles"),
        F.expr(f"kll_sketch_agg_bigint(cents, {RANK_ITEMS})").alias("door_cents"))


def summarize_ranges(summaries: DataFrame) -> DataFrame:
    """Figures of every range of editions, from ``edition_summaries`` alone.

    Ranges with the same first edition grow by one edition at a time, so each takes one merge.
    """
    earlier = F.collect_list("Edition").over(Window.orderBy("Edition"))
    starts = summaries.select("*", earlier.alias("starts")).select("*", F.explode("starts").alias("from_edition"))
    w = Window.partitionBy("from_edition").orderBy("Edition")
    merged = starts.select(
        "from_edition", F.col("Edition").alias("to_edition"), F.sum("events").over(w).alias("events"), F.sum("prices").over(w).alias("prices"),
        F.hll_union_agg("performers").over(w).alias("performers"), F.hll_union_agg("titles").over(w).alias("titles"),
        F.expr("kll_merge_agg_bigint(door_cents) over (partition by from_edition order by Edition)").alias("door_cents"))
    median = F.when(F.col("prices") > 0, F.expr("kll_sketch_get_quantile_bigint(door_cents, 0.5D)") / 100)
    return merged.select("from_edition", "to_edition", "events", F.hll_sketch_estimate("performers").cast("double").alias("approx_performers"),
                         F.hll_sketch_estimate("titles").cast("double").alias("approx_titles"), median.alias("median_price"))


def edition_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the summary table and answers every range of editions from it."""
    return summarize_ranges(materialize(edition_summaries(clean_events(spark, tables_dir)), "edition_summaries"))
