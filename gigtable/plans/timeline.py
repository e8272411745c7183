"""Time and place reports: concurrent events, double bookings, nearby venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.functions import dates
from gigtable.operators import frames, intervals, spatial
from gigtable.plans.clean import clean_events
from gigtable.plans.preset import SITE


def timed_events(clean: DataFrame) -> DataFrame:
    """Rows with all four date and time parts and a positive duration, as wall-clock minutes."""
    c = clean.where(F.col("StartDate").isNotNull() & F.col("StartTime").isNotNull()
                    & F.col("EndDate").isNotNull() & F.col("EndTime").isNotNull()
                    & (F.col("EventDurationMin") > 0))
    return c.withColumns({"_s": dates.wall_minutes(F.col("StartDate"), F.col("StartTime")),
                          "_e": dates.wall_minutes(F.col("EndDate"), F.col("EndTime"))})


def concurrent_events_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events running in each clock hour of each edition."""
    ev = timed_events(clean_events(spark, tables_dir)).where(F.col("Edition").isNotNull())
    running = intervals.running_per_slot(ev, "Edition", "_s", "_e", 60)
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return running.select("Edition", F.timestamp_add("HOUR", F.col("slot_index"), base).alias("hour"), "running")


def venue_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of events at one venue whose times overlap, per edition."""
    ev = timed_events(clean_events(spark, tables_dir)).where(
        F.col("Edition").isNotNull() & F.col("VenueName").isNotNull())
    out = intervals.overlapping_pairs(ev, ["Edition", "VenueName"], "_s", "_e")
    return out.where(F.col("overlapping_pairs") > 0)


def performer_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings of a performer that overlap another of theirs at a different address, with how many those are.

    A booking is a distinct performer, address, start and end. Those at other addresses are all that
    overlap less those at the same address, so no two bookings are ever paired.
    """
    ev = timed_events(clean_events(spark, tables_dir)).where("Address is not null")
    booked = ev.select(F.explode("Lineup").alias("performer"), "Address", "_s", "_e").where("performer is not null").distinct()
    everywhere = intervals.overlaps_of_each(booked, ["performer"], "_s", "_e", "_all")
    both = intervals.overlaps_of_each(everywhere, ["performer", "Address"], "_s", "_e", "_here")
    return both.select("performer", "Address", dates.wall_date(F.col("_s")).alias("StartDate"), dates.wall_time(F.col("_s")).alias("StartTime"),
                       dates.wall_date(F.col("_e")).alias("EndDate"), dates.wall_time(F.col("_e")).alias("EndTime"),
                       (F.col("_all") - F.col("_here")).alias("clashes")).where("clashes > 0")


def venues_within_100m(spark: SparkSession, tables_dir: str, max_m: float = 100.0) -> DataFrame:
    """Distinct canonical venues whose mean positions lie within ``max_m`` metres."""
    box = SITE.city
    c = frames.bbox_filter(clean_events(spark, tables_dir).where(F.col("VenueName").isNotNull()), box)
    pos = c.groupBy("VenueName").agg(F.avg("Latitude").alias("lat"), F.avg("Longitude").alias("lon"))
    pairs = spatial.pairs_within(pos, "VenueName", "lat", "lon", max_m, max(abs(box.lat_low), abs(box.lat_high)))
    return pairs.select(F.col("a").alias("venue_a"), F.col("b").alias("venue_b"), "distance_m")


# ---- reference SQL (DuckDB) over the clean relation of clean.with_clean_sql ----------------

DOUBLE_BOOKINGS_SQL = (
    "WITH b AS (SELECT DISTINCT unnest(Lineup) AS performer, Address, StartDate, StartTime, EndDate, EndTime FROM clean "
    "WHERE Address IS NOT NULL AND StartDate IS NOT NULL AND StartTime IS NOT NULL AND EndDate IS NOT NULL "
    "AND EndTime IS NOT NULL AND EventDurationMin > 0), "
    "t AS (SELECT *, StartDate + CAST(StartTime AS TIME) AS s, EndDate + CAST(EndTime AS TIME) AS e FROM b) "
    "SELECT x.performer, x.Address, x.StartDate, x.StartTime, x.EndDate, x.EndTime, count(*) AS clashes FROM t AS x "
    "JOIN t AS y ON x.performer = y.performer AND x.Address <> y.Address AND x.s < y.e AND y.s < x.e GROUP BY ALL")
