"""The cleaning job: raw listings -> the 18-column typed event table, and its single steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.functions import dates
from gigtable.operators import frames, venues
from gigtable.plans.preset import CLEAN_NAMES, KEPT_FIELDS, SITE, ListingSite
from gigtable.sources import stores
from gigtable.sources.tables import case_sensitive, new_location, read_table


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings")


def kept_rows(raw: DataFrame, site: ListingSite = SITE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed raw fields without umbrella rows or untitled records."""
    return frames.drop_umbrella_rows(frames.trim_fields(raw, KEPT_FIELDS, keep), site)


def featured_rows(raw: DataFrame, site: ListingSite = SITE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept rows with every per-row clean column (all but VenueName)."""
    return frames.with_row_features(kept_rows(raw, site, keep), site)


def clean_listings(raw: DataFrame, site: ListingSite = SITE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw records -> clean event table (18 columns, plus ``keep`` raw columns if asked).

    The venue lookup is always built from all rows of ``raw`` (all editions): cleaning one
    year alone would choose different canonical names.
    """
    rows = featured_rows(raw, site, keep)
    lookup = venues.shortest_per_key(rows.select("Address", "LocationLabel"))
    return venues.attach_canonical(rows, lookup).select(*CLEAN_NAMES, *keep)


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_listings(raw_listings(spark, tables_dir))


def run_cleaning_job(spark: SparkSession, raw_store: str, clean_path: str, site: ListingSite = SITE) -> DataFrame:
    """Whole job: read the raw CSV store with its declared schema, clean every record and
    replace the clean table (Parquet, one folder per Edition). Returns the written table."""
    raw = stores.read_raw_store(spark, raw_store)
    stores.write_clean_table(clean_listings(raw, site), clean_path)
    return stores.read_clean_table(spark, clean_path)


# ---- single steps, each over the rows the cleaning job sees at that point ----------------
# Where a raw and a clean column differ only in case, the step runs in a case-sensitive session, so that its rows can be written.

def _raw(field: str):
    """A trimmed raw field under its own name (the feature step carries it as raw_<field>)."""
    return F.col(f"raw_{field}").alias(field)


def trim_rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.trim_fields(raw_listings(spark, tables_dir))


def drop_umbrella_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_rows(raw_listings(spark, tables_dir))


def normalize_event_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(spark, tables_dir)).select(_raw("name"), "EventName")


def split_start_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(spark, tables_dir)).select(
        _raw("start_date"), _raw("end_date"), "StartDate", "StartTime", "EndDate", "EndTime")


def event_duration_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(spark, tables_dir)).select(_raw("start_date"), _raw("end_date"), "EventDurationMin")


def elapsed_event_minutes(spark: SparkSession, tables_dir: str, tz: str = SITE.time_zone) -> DataFrame:
    """Each event's real length in the festival's time zone, so that clock changes at night count."""
    elapsed = dates.duration_minutes(F.col("StartDate"), F.col("StartTime"), F.col("EndDate"), F.col("EndTime"), tz)
    return featured_rows(raw_listings(spark, tables_dir)).select(_raw("start_date"), _raw("end_date"), elapsed.alias("ElapsedMin"))


def edition_from_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(spark, tables_dir), keep=("year",)).select(_raw("start_date"), "year", "Edition")


def venue_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(case_sensitive(spark), tables_dir)).select(_raw("location"), _raw("address"), "LocationLabel", "Address")


def canonical_venue_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = featured_rows(raw_listings(spark, tables_dir))
    return venues.shortest_per_key(rows.select("Address", "LocationLabel"))


def attach_canonical_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = featured_rows(raw_listings(case_sensitive(spark), tables_dir)).select("raw_location", "raw_address", "Address", "LocationLabel")
    lookup = venues.shortest_per_key(rows)
    return venues.attach_canonical(rows, lookup).select(_raw("location"), _raw("address"), "Address", "VenueName")


def coordinates_and_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(spark, tables_dir)).select(
        "raw_latitude", "raw_longitude", "raw_capacity", "Latitude", "Longitude", "Capacity")


def status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(spark, tables_dir)).select(_raw("state"), "IsSoldOut", "IsCancelled")


def ticket_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(spark, tables_dir)).select(_raw("price"), "PricePresale", "PriceDoor")


def genre_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(case_sensitive(spark), tables_dir)).select(_raw("genre"), "Genre")


def lineup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featured_rows(raw_listings(case_sensitive(spark), tables_dir)).select(_raw("lineup"), "Lineup")


def inside_city_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.bbox_filter(clean_events(spark, tables_dir), SITE.city)


def unparsed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price texts from which no amount could be read, with their frequency."""
    rows = featured_rows(raw_listings(spark, tables_dir))
    return (rows.where(F.col("raw_price").isNotNull() & F.col("PricePresale").isNull() & F.col("PriceDoor").isNull())
                .groupBy(_raw("price")).agg(F.count(F.lit(1)).alias("rows")))


def edition_slice(spark: SparkSession, tables_dir: str, edition: int = 2015) -> DataFrame:
    """Write the clean table partitioned by Edition, then read back only one edition's folder."""
    path = new_location(spark, "clean_events")
    stores.write_clean_table(clean_events(spark, tables_dir), path)
    return stores.read_edition(spark, path, edition)


# ---- reference SQL (DuckDB) of the same steps, over a table named raw_listings -------------

def with_clean_sql(body: str) -> str:
    """Prefix ``body`` with a ``clean`` relation holding the clean rows (plus the trimmed raw
    fields as t_name, t_start, ... and LocationLabel), computed by ``clean_listings.sql``."""
    from pathlib import Path
    clean = Path(__file__).with_name("clean_listings.sql").read_text()
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH clean AS ({clean}), {body[5:]}"
    return f"WITH clean AS ({clean}) {body}"


CLEAN_COLUMNS_SQL = ("Edition, EventName, StartDate, StartTime, EndDate, EndTime, EventDurationMin, VenueName, "
                     "Address, Latitude, Longitude, PricePresale, PriceDoor, Capacity, Genre, Lineup, IsSoldOut, "
                     "IsCancelled")
KEPT_FIELDS_SQL = ("t_name AS name, t_start AS start_date, t_end AS end_date, t_location AS location, "
                   "t_address AS address, t_latitude AS latitude, t_longitude AS longitude, t_capacity AS capacity, "
                   "t_price AS price, t_genre AS genre, t_lineup AS lineup, t_state AS state")

TRIMMED_FIELDS_SQL = ("SELECT trim(name, ' ') AS name, trim(start_date, ' ') AS start_date, trim(end_date, ' ') AS end_date, "
                      "trim(location, ' ') AS location, trim(address, ' ') AS address, trim(latitude, ' ') AS latitude, "
                      "trim(longitude, ' ') AS longitude, trim(capacity, ' ') AS capacity, trim(price, ' ') AS price, "
                      "trim(genre, ' ') AS genre, trim(lineup, ' ') AS lineup, trim(state, ' ') AS state FROM raw_listings")
KEPT_ROWS_SQL = f"SELECT {KEPT_FIELDS_SQL} FROM clean"
TITLES_SQL = "SELECT t_name AS name, EventName FROM clean"
DATE_PARTS_SQL = "SELECT t_start AS start_date, t_end AS end_date, StartDate, StartTime, EndDate, EndTime FROM clean"
DURATIONS_SQL = "SELECT t_start AS start_date, t_end AS end_date, EventDurationMin FROM clean"
EDITIONS_SQL = "SELECT t_start AS start_date, t_year AS year, Edition FROM clean"
LABELS_SQL = "SELECT t_location AS location, t_address AS address, LocationLabel, Address FROM clean"
VENUE_LOOKUP_SQL = "SELECT DISTINCT Address, VenueName FROM clean WHERE Address IS NOT NULL"
ATTACHED_VENUES_SQL = "SELECT t_location AS location, t_address AS address, Address, VenueName FROM clean"
TYPED_NUMBERS_SQL = ("SELECT t_latitude AS raw_latitude, t_longitude AS raw_longitude, t_capacity AS raw_capacity, "
                     "Latitude, Longitude, Capacity FROM clean")
FLAGS_SQL = "SELECT t_state AS state, IsSoldOut, IsCancelled FROM clean"
PRICES_SQL = "SELECT t_price AS price, PricePresale, PriceDoor FROM clean"
GENRE_TAGS_SQL = "SELECT t_genre AS genre, Genre FROM clean"
LINEUP_NAMES_SQL = "SELECT t_lineup AS lineup, Lineup FROM clean"
CLEAN_TABLE_SQL = f"SELECT {CLEAN_COLUMNS_SQL} FROM clean"
CITY_BOX_SQL = (f"SELECT {CLEAN_COLUMNS_SQL} FROM clean "
                "WHERE Latitude BETWEEN 52.28 AND 52.50 AND Longitude BETWEEN 4.63 AND 5.08")
EDITION_2015_SQL = f"SELECT {CLEAN_COLUMNS_SQL} FROM clean WHERE Edition = 2015"
UNPARSED_PRICES_SQL = ("SELECT t_price AS price, count(*) AS rows FROM clean "
                       "WHERE t_price IS NOT NULL AND PricePresale IS NULL AND PriceDoor IS NULL GROUP BY t_price")
