"""Jobs on the raw record store: round trips, re-crawl overwrites and merges, crawl audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gigtable.plans.clean import featured_rows
from gigtable.plans.preset import RAW_FIELDS
from gigtable.sources import stores
from gigtable.sources.tables import new_location, read_table, read_written


EVENT_KEY = ["year", "_k_name", "_k_start", "_k_address"]


def with_event_key(raw: DataFrame) -> DataFrame:
    """An event is (year, name, start_date, address), the texts trimmed of spaces; NULL = NULL."""
    return raw.withColumns({"_k_name": F.trim("name"), "_k_start": F.trim("start_date"),
                            "_k_address": F.trim("address")})


def raw_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every raw record to the CSV store by year and read the whole store back."""
    path = new_location(spark, "raw_store")
    stores.write_raw_store(read_table(spark, tables_dir, "raw_listings"), path)
    return stores.read_raw_store(spark, path)


def recrawl_year_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First crawl by year, then the re-crawl replaces exactly the years it covers."""
    raw = read_table(spark, tables_dir, "raw_listings")
    path = new_location(spark, "raw_store")
    stores.write_raw_store(raw.where(F.col("source_file").endswith("_c1.csv")), path)
    stores.write_raw_store(raw.where(F.col("source_file").endswith("_c2.csv")), path)
    return stores.read_raw_store(spark, path)


def latest_versions(raw: DataFrame) -> DataFrame:
    """Each event's rows from its most recent crawl, exact repeats collapsed.

    Of records that differ only in their crawl the last one stands for all, so they collapse before the
    shuffle. An event is told apart by 128 bits of hash, so that its texts are shuffled once per row.
    """
    cols = RAW_FIELDS + ["year", "crawled_at"]
    rows = with_event_key(raw.groupBy(*RAW_FIELDS, "year").agg(F.max("crawled_at").alias("crawled_at")))
    hashed = [F.xxhash64(F.lit(seed), *EVENT_KEY, F.array(*[F.isnull(c) for c in EVENT_KEY])) for seed in (1, 2)]
    keyed = rows.select(*cols, F.struct(*[h.alias(n) for h, n in zip(hashed, "ab", strict=True)]).alias("_event"))
    latest = keyed.withColumn("_latest", F.max("crawled_at").over(Window.partitionBy("_event")))
    return latest.where(F.col("crawled_at") == F.col("_latest")).select(*cols)


def all_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all crawls, the latest re-crawls included."""
    return read_table(spark, tables_dir, "raw_listings").unionByName(read_table(spark, tables_dir, "recrawled_listings"))


def write_merged(raw: DataFrame) -> DataFrame:
    """A new raw store, by year, with each event's latest crawled version."""
    merged = latest_versions(raw)
    path = new_location(raw.sparkSession, "raw_merged")
    merged.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    return read_written(merged, path).select(*RAW_FIELDS, "year", "crawled_at")


def merge_recrawled_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert re-crawls: the merged store keeps each event's latest crawled version."""
    return write_merged(read_table(spark, tables_dir, "raw_listings"))


def crawl_files_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_listings")
    cols = RAW_FIELDS + ["year", "crawled_at", "source_file"]
    per_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("source_file").agg(
        F.min("year").alias("year"), F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"), F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def recrawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and price changes between an event's first and latest crawl."""
    raw = read_table(spark, tables_dir, "raw_listings")
    rows = with_event_key(raw.select(*RAW_FIELDS, "year", "crawled_at").distinct())
    per_crawl = rows.groupBy(*EVENT_KEY, "crawled_at").agg(
        F.count(F.lit(1)).alias("n"), F.first(F.trim("state")).alias("state"), F.first(F.trim("price")).alias("price"))
    snap = F.struct("n", "state", "price")
    per_event = per_crawl.groupBy(*EVENT_KEY).agg(
        F.min_by(snap, F.col("crawled_at")).alias("old"), F.max_by(snap, F.col("crawled_at")).alias("new"),
        F.min("crawled_at").alias("first_crawled_at"), F.max("crawled_at").alias("last_crawled_at"),
        F.count(F.lit(1)).alias("crawls"))
    usable = per_event.where((F.col("crawls") >= 2) & (F.col("old.n") == 1) & (F.col("new.n") == 1))
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"),
                                F.col(f"new.{f}").alias("new_value")) for f in ("state", "price")])
    out = usable.select("year", F.col("_k_name").alias("name"), F.col("_k_start").alias("start_date"),
                        F.col("_k_address").alias("address"), F.inline(fields), "first_crawled_at", "last_crawled_at")
    return out.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def price_drift(raw: DataFrame) -> DataFrame:
    """Per edition, how often a re-crawl changed an event's door price and by how much on average.

    An event's price in one crawl is its lowest; each crawl is compared with the event's crawl before.
    """
    event = ["year", "raw_name", "raw_start_date", "raw_address", "Edition"]
    prices = featured_rows(raw, keep=("year", "crawled_at")).groupBy(*event, "crawled_at").agg(F.min("PriceDoor").alias("price"))
    w = Window.partitionBy(*event).orderBy("crawled_at")
    steps = prices.select("Edition", F.row_number().over(w).alias("crawl"), (F.col("price") - F.lag("price").over(w)).alias("change"))
    counts = steps.where(F.col("crawl") > 1).groupBy("Edition").agg(
        F.count(F.lit(1)).alias("recrawls"), F.count("change").alias("compared"), F.count_if(F.col("change") != 0).alias("changed"),
        F.sum("change").cast("double").alias("_sum"))
    return counts.select("Edition", "recrawls", "compared", "changed",
                         F.try_divide("changed", "compared").alias("change_share"), F.try_divide("_sum", "changed").alias("avg_change"))


def recrawl_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_drift(all_crawls(spark, tables_dir))


# Expected shapes of raw texts (whole value, ASCII digits).
RAW_FORMATS = {
    "start_date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z",
    "end_date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z",
    "latitude": r"^-?[0-9]+(\.[0-9]+)?\z",
    "longitude": r"^-?[0-9]+(\.[0-9]+)?\z",
    "capacity": r"^[0-9]+\z",
}


def raw_format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing year and field: non-NULL values checked and those breaking the format."""
    raw = read_table(spark, tables_dir, "raw_listings")
    aggs: list[Column] = []
    for i, (f, pattern) in enumerate(RAW_FORMATS.items()):
        v = F.trim(F.col(f))
        aggs += [F.count(v).alias(f"_c{i}"), F.count_if(v.isNotNull() & ~v.rlike(pattern)).alias(f"_v{i}")]
    counts = raw.groupBy("year").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_c{i}").alias("checked"), F.col(f"_v{i}").alias("violations"))
                      for i, f in enumerate(RAW_FORMATS)])
    return counts.select("year", F.inline(pairs))


# ---- reference SQL (DuckDB) over a table named raw_listings ---------------------------------

RAW_FORMAT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT year, '{f}' AS field, count(trim({f}, ' ')) AS checked, "
    f"count_if(trim({f}, ' ') IS NOT NULL AND NOT regexp_full_match(trim({f}, ' '), '{p[1:-2]}')) AS violations "
    "FROM raw_listings GROUP BY year"
    for f, p in RAW_FORMATS.items())
