"""Reports over the clean event table: editions, venues, days and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gigtable.functions import text
from gigtable.functions.numbers import haversine_m
from gigtable.operators import frames, stats, venues
from gigtable.plans.clean import clean_events, clean_listings, featured_rows, raw_listings
from gigtable.sources.tables import new_location, read_written


def venue_edition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and lowest door price per edition and canonical venue."""
    return (clean_events(spark, tables_dir).groupBy("Edition", "VenueName")
            .agg(F.count(F.lit(1)).alias("events"), F.min("PriceDoor").alias("min_door_price")))


def edition_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per edition."""
    c = clean_events(spark, tables_dir)
    free = (F.col("PricePresale") == 0) & (F.col("PriceDoor") == 0)
    return c.groupBy("Edition").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("VenueName").alias("venues"),
        F.count_if("IsSoldOut").alias("sold_out"), F.count_if("IsCancelled").alias("cancelled"),
        F.count_if(F.coalesce(free, F.lit(False))).alias("free_events"),
        F.avg("EventDurationMin").alias("avg_duration_min"))


def venue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_events(spark, tables_dir).where(F.col("VenueName").isNotNull())
    return c.groupBy("VenueName").agg(
        F.min("Edition").alias("first_edition"), F.max("Edition").alias("last_edition"),
        F.count_distinct("Edition").alias("editions"), F.count(F.lit(1)).alias("events"))


def venue_events(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("Edition").isNotNull() & F.col("VenueName").isNotNull())
                 .groupBy("Edition", "VenueName").agg(F.count(F.lit(1)).alias("events")))


def top_venues_per_edition(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    counts = venue_events(clean_events(spark, tables_dir))
    ranked = stats.rank_within(counts, ["Edition"], [F.desc("events"), F.asc("VenueName")], top)
    return ranked.select("Edition", "rank", "VenueName", "events")


def venue_event_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in a venue's events since the venue's previous edition (gaps allowed)."""
    counts = venue_events(clean_events(spark, tables_dir))
    w = Window.partitionBy("VenueName").orderBy("Edition")
    return counts.select(
        "VenueName", "Edition", "events",
        F.lag("Edition").over(w).alias("prev_edition"), F.lag("events").over(w).alias("prev_events"),
    ).withColumn("change", F.col("events") - F.col("prev_events"))


def venue_status_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_events(spark, tables_dir).where(F.col("VenueName").isNotNull())
    return c.groupBy("VenueName").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("IsSoldOut").alias("sold_out"), F.count_if("IsCancelled").alias("cancelled"),
    ).withColumns({"sold_out_rate": F.col("sold_out") / F.col("events"),
                   "cancel_rate": F.col("cancelled") / F.col("events")})


def start_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_events(spark, tables_dir).where(F.col("Edition").isNotNull() & F.col("StartTime").isNotNull())
    counts = c.groupBy("Edition", F.substring("StartTime", 1, 2).cast("int").alias("start_hour")).agg(F.count(F.lit(1)).alias("events"))
    return counts.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("Edition")))


def festival_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_events(spark, tables_dir).where(F.col("StartDate").isNotNull())
    return c.groupBy("StartDate").agg(F.count(F.lit(1)).alias("events"), F.count_if("IsSoldOut").alias("sold_out")).select(
        "StartDate", F.year("StartDate").alias("Edition"), (F.weekday("StartDate") + 1).alias("weekday"),
        "events", "sold_out")


def title_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies in clean event names; a word counts once per row."""
    c = clean_events(spark, tables_dir).where(F.col("EventName").isNotNull())
    words = c.select("Edition", F.explode(F.array_distinct(text.title_words(F.col("EventName")))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("Edition").alias("editions"))


def price_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact door-price quartiles per edition (linear interpolation)."""
    c = clean_events(spark, tables_dir).where(F.col("Edition").isNotNull())
    q = stats.exact_quantiles(c, "Edition", "PriceDoor", [0.25, 0.5, 0.75])
    return q.select("Edition", F.col("n").alias("priced_events"), F.col("min").alias("min_price"),
                    F.col("`q0.25`").alias("p25"), F.col("`q0.5`").alias("p50"), F.col("`q0.75`").alias("p75"),
                    F.col("max").alias("max_price"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Door-price quartiles from a bounded-memory quantile sketch (rank error n/accuracy)."""
    c = clean_events(spark, tables_dir).where(F.col("Edition").isNotNull() & F.col("PriceDoor").isNotNull())
    qs = F.percentile_approx(F.col("PriceDoor").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return c.groupBy("Edition").agg(F.count(F.lit(1)).alias("n"), qs.alias("q")).select(
        "Edition", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


EVENT_KEY = ["Edition", "EventName", "StartDate", "StartTime", "VenueName"]


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events listed more than once: copies, and distinct versions among the copies.

    Identical rows are collapsed first, so a heavily repeated listing costs one row. Versions are told apart by 128 bits
    of hash, so no task holds whole rows.
    """
    c = clean_events(spark, tables_dir)
    versions = c.groupBy(*EVENT_KEY, frames.clean_row_hash(1).alias("_h1"), frames.clean_row_hash(2).alias("_h2")).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(*EVENT_KEY)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2))


def merged_events(clean: DataFrame) -> DataFrame:
    return clean.groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.bool_or("IsSoldOut").alias("IsSoldOut"), F.bool_or("IsCancelled").alias("IsCancelled"),
        F.min("PricePresale").alias("PricePresale"), F.min("PriceDoor").alias("PriceDoor"),
        F.max("Capacity").alias("Capacity"))


def merged_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per event with the most informative values; written as the merged table."""
    path = new_location(spark, "merged_events")
    merged = merged_events(clean_events(spark, tables_dir))
    merged.hint("rebalance", "Edition").write.mode("overwrite").partitionBy("Edition").parquet(path)
    return read_written(merged, path).select(*EVENT_KEY, "copies", "IsSoldOut", "IsCancelled",
                                           "PricePresale", "PriceDoor", "Capacity")


def lineup_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_events(spark, tables_dir).where(F.col("Edition").isNotNull())
    size = F.when(F.col("Lineup").isNotNull(), F.size("Lineup"))
    return c.groupBy("Edition").agg(
        F.count("Lineup").alias("with_lineup"), F.count_if(size == 0).alias("empty_lineups"),
        F.avg(size).alias("avg_performers"), F.max(size).alias("max_performers"))


def price_capacity_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_events(spark, tables_dir).where(
        F.col("Edition").isNotNull() & F.col("PriceDoor").isNotNull() & F.col("Capacity").isNotNull())
    return c.groupBy("Edition").agg(
        F.count(F.lit(1)).alias("n"), F.corr(F.col("PriceDoor").cast("double"), F.col("Capacity").cast("double")).alias("corr"))


def edition_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20241017) -> DataFrame:
    """Reproducible Bernoulli sample of clean rows (each row kept independently).

    A row's draw is a hash of the seed and its place in the raw table (file name and row number),
    so it depends neither on cores nor on partitions, and repeated rows are drawn on their own.
    Venue names still come from all rows.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    raw = raw_listings(spark, tables_dir).withColumn("_draw", F.pmod(place, F.lit(1_000_000_007)) / 1_000_000_007)
    return clean_listings(raw, keep=("_draw",)).where(F.col("_draw") < fraction).drop("_draw")


def address_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address spellings that differ only in case, spacing or punctuation."""
    rows = featured_rows(raw_listings(spark, tables_dir)).where(F.col("Address").isNotNull())
    keyed = rows.select(text.address_match_key(F.col("Address")).alias("match_key"), "Address")
    per_spelling = keyed.groupBy("match_key", "Address").agg(F.count(F.lit(1)).alias("_n"))
    return (per_spelling.groupBy("match_key")
            .agg(F.array_sort(F.collect_list("Address")).alias("variants"), F.sum("_n").alias("rows"))
            .where(F.size("variants") >= 2))


def venue_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edition and canonical venue, each raw venue label merged into it and its events, so
    that canonical choices (rooms, spellings, different venues sharing an address) can be
    reviewed."""
    rows = featured_rows(raw_listings(spark, tables_dir)).select("Edition", "Address", "LocationLabel")
    named = venues.attach_canonical(rows, venues.shortest_per_key(rows))
    return (named.where(F.col("VenueName").isNotNull())
                 .groupBy("Edition", "VenueName", "LocationLabel").agg(F.count(F.lit(1)).alias("events")))


def price_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact door-price quartiles per edition and genre tag (a listing counts once per tag)."""
    c = clean_events(spark, tables_dir).where(F.col("Edition").isNotNull() & F.col("PriceDoor").isNotNull())
    tagged = c.select("Edition", F.explode(F.array_distinct("Genre")).alias("tag"), "PriceDoor")
    q = stats.exact_quantiles(tagged, ["Edition", "tag"], "PriceDoor", [0.25, 0.5, 0.75])
    return q.select("Edition", "tag", F.col("n").alias("priced_events"), F.col("min").alias("min_price"),
                    F.col("`q0.25`").alias("p25"), F.col("`q0.5`").alias("p50"), F.col("`q0.75`").alias("p75"),
                    F.col("max").alias("max_price"))


def fill_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events whose missing coordinates are taken from other events at the same address.

    The pair that most rows of the address carry wins (ties to the smaller one); ``filled`` marks
    the rows that took it. Pairs are counted before one is chosen, so a hot address costs few rows.
    """
    clean = clean_events(spark, tables_dir)
    point = F.struct((-F.count(F.lit(1))).alias("_n"), "Latitude", "Longitude").alias("point")
    known = clean.where(F.col("Address").isNotNull() & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()) \
                 .groupBy("Address", "Latitude", "Longitude").agg(point).groupBy("Address").agg(F.min("point").alias("_known"))
    missing = F.col("Latitude").isNull() | F.col("Longitude").isNull()
    rows = clean.join(known, "Address", "left").withColumn("filled", missing & F.col("_known").isNotNull())
    return rows.select("Edition", "EventName", "StartDate", "VenueName", "Address",
                       *[F.when(F.col("filled"), F.col(f"_known.{c}")).otherwise(F.col(c)).alias(c) for c in ("Latitude", "Longitude")],
                       "filled")


def venue_coordinate_outliers(spark: SparkSession, tables_dir: str, far_m: float = 1000) -> DataFrame:
    """Listings more than ``far_m`` metres from the median position of their address, or with impossible coordinates.

    Exact medians merge counts of distinct values, so an address with very many listings stays small.
    """
    clean = clean_events(spark, tables_dir).where("Address is not null and Latitude is not null and Longitude is not null")
    possible = F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
    centres = clean.where(possible).groupBy("Address").agg(F.median("Latitude").alias("lat"), F.median("Longitude").alias("lon"))
    distance = F.when(possible, haversine_m(F.col("Latitude"), F.col("Longitude"), F.col("lat"), F.col("lon")))
    return clean.join(centres, "Address", "left").withColumn("distance_m", distance).where(~possible | (F.col("distance_m") > far_m)).select(
        "Edition", "EventName", "StartDate", "StartTime", "VenueName", "Address", "Latitude", "Longitude", "distance_m")


# ---- reference SQL (DuckDB) over the clean relation of clean.with_clean_sql ----------------

VENUE_EDITION_SUMMARY_SQL = ("SELECT Edition, VenueName, count(*) AS events, min(PriceDoor) AS min_door_price "
                             "FROM clean GROUP BY Edition, VenueName")
EDITION_OVERVIEW_SQL = ("SELECT Edition, count(*) AS events, count(DISTINCT VenueName) AS venues, "
                        "count_if(IsSoldOut) AS sold_out, count_if(IsCancelled) AS cancelled, "
                        "count_if(coalesce(PricePresale = 0 AND PriceDoor = 0, false)) AS free_events, "
                        "avg(EventDurationMin) AS avg_duration_min FROM clean GROUP BY Edition")
VENUE_HISTORY_SQL = ("SELECT VenueName, min(Edition) AS first_edition, max(Edition) AS last_edition, "
                     "count(DISTINCT Edition) AS editions, count(*) AS events FROM clean "
                     "WHERE VenueName IS NOT NULL GROUP BY VenueName")
TOP_VENUES_SQL = ("SELECT Edition, CAST(rank AS INTEGER) AS rank, VenueName, events FROM ("
                  "SELECT Edition, VenueName, count(*) AS events, row_number() OVER "
                  "(PARTITION BY Edition ORDER BY count(*) DESC, VenueName) AS rank FROM clean "
                  "WHERE Edition IS NOT NULL AND VenueName IS NOT NULL GROUP BY Edition, VenueName) WHERE rank <= 10")
VENUE_GROWTH_SQL = ("WITH v AS (SELECT VenueName, Edition, count(*) AS events FROM clean "
                    "WHERE Edition IS NOT NULL AND VenueName IS NOT NULL GROUP BY VenueName, Edition) "
                    "SELECT VenueName, Edition, events, lag(Edition) OVER w AS prev_edition, "
                    "lag(events) OVER w AS prev_events, events - lag(events) OVER w AS change FROM v "
                    "WINDOW w AS (PARTITION BY VenueName ORDER BY Edition)")
VENUE_STATUS_SQL = ("SELECT VenueName, count(*) AS events, count_if(IsSoldOut) AS sold_out, "
                    "count_if(IsCancelled) AS cancelled, count_if(IsSoldOut) / count(*) AS sold_out_rate, "
                    "count_if(IsCancelled) / count(*) AS cancel_rate FROM clean WHERE VenueName IS NOT NULL "
                    "GROUP BY VenueName")
START_HOURS_SQL = ("SELECT Edition, start_hour, events, events / sum(events) OVER (PARTITION BY Edition) AS share "
                   "FROM (SELECT Edition, CAST(substr(StartTime, 1, 2) AS INTEGER) AS start_hour, count(*) AS events "
                   "FROM clean WHERE Edition IS NOT NULL AND StartTime IS NOT NULL GROUP BY ALL)")
FESTIVAL_DAYS_SQL = ("SELECT StartDate, CAST(year(StartDate) AS INTEGER) AS Edition, "
                     "CAST(isodow(StartDate) AS INTEGER) AS weekday, count(*) AS events, "
                     "count_if(IsSoldOut) AS sold_out FROM clean WHERE StartDate IS NOT NULL GROUP BY StartDate")
TITLE_TERMS_SQL = ("SELECT word, count(*) AS events, count(DISTINCT Edition) AS editions FROM ("
                   "SELECT Edition, unnest(list_distinct(list_filter(string_split_regex(EventName, ' +'), "
                   "lambda x: x <> ''))) AS word FROM clean WHERE EventName IS NOT NULL) GROUP BY word")
DOOR_PRICE_QUARTILES_SQL = ("SELECT Edition, count(*) AS priced_events, CAST(min(PriceDoor) AS DOUBLE) AS min_price, "
                            "quantile_cont(CAST(PriceDoor AS DOUBLE), 0.25) AS p25, "
                            "quantile_cont(CAST(PriceDoor AS DOUBLE), 0.5) AS p50, "
                            "quantile_cont(CAST(PriceDoor AS DOUBLE), 0.75) AS p75, "
                            "CAST(max(PriceDoor) AS DOUBLE) AS max_price FROM clean "
                            "WHERE Edition IS NOT NULL AND PriceDoor IS NOT NULL GROUP BY Edition")
DUPLICATE_LISTINGS_SQL = ("SELECT Edition, EventName, StartDate, StartTime, VenueName, sum(n) AS copies, "
                          "count(*) AS versions FROM (SELECT Edition, EventName, StartDate, StartTime, EndDate, "
                          "EndTime, EventDurationMin, VenueName, Address, Latitude, Longitude, PricePresale, "
                          "PriceDoor, Capacity, Genre, Lineup, IsSoldOut, IsCancelled, count(*) AS n FROM clean "
                          "GROUP BY ALL) GROUP BY Edition, EventName, StartDate, StartTime, VenueName "
                          "HAVING sum(n) >= 2")
MERGED_EVENTS_SQL = ("SELECT Edition, EventName, StartDate, StartTime, VenueName, count(*) AS copies, "
                     "bool_or(IsSoldOut) AS IsSoldOut, bool_or(IsCancelled) AS IsCancelled, "
                     "min(PricePresale) AS PricePresale, min(PriceDoor) AS PriceDoor, max(Capacity) AS Capacity "
                     "FROM clean GROUP BY Edition, EventName, StartDate, StartTime, VenueName")
LINEUP_SIZES_SQL = ("SELECT Edition, count(Lineup) AS with_lineup, count_if(len(Lineup) = 0) AS empty_lineups, "
                    "avg(len(Lineup)) AS avg_performers, CAST(max(len(Lineup)) AS INTEGER) AS max_performers "
                    "FROM clean WHERE Edition IS NOT NULL GROUP BY Edition")
PRICE_CAPACITY_SQL = ("SELECT Edition, count(*) AS n, CASE WHEN count(*) < 2 OR var_pop(CAST(PriceDoor AS DOUBLE)) = 0 "
                      "OR var_pop(CAST(Capacity AS DOUBLE)) = 0 THEN NULL "
                      "ELSE corr(CAST(PriceDoor AS DOUBLE), CAST(Capacity AS DOUBLE)) END AS corr FROM clean "
                      "WHERE Edition IS NOT NULL AND PriceDoor IS NOT NULL AND Capacity IS NOT NULL GROUP BY Edition")
ADDRESS_VARIANTS_SQL = ("SELECT match_key, list_sort(list(DISTINCT Address)) AS variants, count(*) AS rows FROM ("
                        "SELECT regexp_replace(lower(Address), '[^\\p{L}\\p{N}]', '', 'g') AS match_key, Address "
                        "FROM clean WHERE Address IS NOT NULL) GROUP BY match_key HAVING count(DISTINCT Address) >= 2")
VENUE_NAME_HISTORY_SQL = ("SELECT Edition, VenueName, LocationLabel, count(*) AS events FROM clean "
                          "WHERE VenueName IS NOT NULL GROUP BY Edition, VenueName, LocationLabel")
PRICE_BY_GENRE_SQL = ("SELECT Edition, tag, count(*) AS priced_events, min(p) AS min_price, "
                      "quantile_cont(p, 0.25) AS p25, quantile_cont(p, 0.5) AS p50, quantile_cont(p, 0.75) AS p75, "
                      "max(p) AS max_price FROM (SELECT Edition, unnest(list_distinct(Genre)) AS tag, "
                      "CAST(PriceDoor AS DOUBLE) AS p FROM clean WHERE Edition IS NOT NULL AND PriceDoor IS NOT NULL) "
                      "GROUP BY Edition, tag")
FILLED_COORDINATES_SQL = (
    "WITH known AS (SELECT Address, Latitude AS la, Longitude AS lo, row_number() OVER (PARTITION BY Address "
    "ORDER BY count(*) DESC, Latitude, Longitude) AS k FROM clean WHERE Address IS NOT NULL AND Latitude IS NOT NULL "
    "AND Longitude IS NOT NULL GROUP BY Address, Latitude, Longitude), "
    "r AS (SELECT c.*, la, lo, (Latitude IS NULL OR Longitude IS NULL) AND la IS NOT NULL AS filled "
    "FROM clean AS c LEFT JOIN known ON known.Address = c.Address AND k = 1) "
    "SELECT Edition, EventName, StartDate, VenueName, Address, CASE WHEN filled THEN la ELSE Latitude END AS Latitude, "
    "CASE WHEN filled THEN lo ELSE Longitude END AS Longitude, filled FROM r")
COORDINATE_OUTLIERS_SQL = """
WITH placed AS (SELECT *, Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180 AS possible FROM clean
                WHERE Address IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL),
centres AS (SELECT Address, median(Latitude) AS lat, median(Longitude) AS lon FROM placed WHERE possible GROUP BY Address),
far AS (SELECT placed.*, CASE WHEN possible THEN 2 * 6371000 * asin(least(1, sqrt(
          pow(sin(radians(lat - Latitude) / 2), 2) + cos(radians(Latitude)) * cos(radians(lat)) * pow(sin(radians(lon - Longitude) / 2), 2)))) END AS distance_m
        FROM placed LEFT JOIN centres USING (Address))
SELECT Edition, EventName, StartDate, StartTime, VenueName, Address, Latitude, Longitude, distance_m FROM far WHERE NOT possible OR distance_m > 1000"""
