"""Jobs that build and maintain whole tables: pages to clean events, refresh, history, star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gigtable.operators import frames
from gigtable.plans import checks, rawstore, scrape
from gigtable.plans.clean import clean_events, clean_listings
from gigtable.plans.preset import CLEAN_NAMES, RAW_FIELDS
from gigtable.sources import stores
from gigtable.sources.tables import materialize, new_location, read_table, read_written


def pages_to_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From stored agenda and detail pages to the typed event table, with its rules evaluated.

    Writes the raw CSV store by agenda year, the clean table by Edition, the rule results, and the
    links without a usable page with their error. Returns the clean table and each row's link.
    """
    scraped = scrape.pages_to_raw_records(spark, tables_dir)
    materialize(scraped.where(F.col("error").isNotNull()).select("page_id", "pos", "year", "event_url", "error"), "failed_links")
    link = ("page_id", "pos", "event_url")
    clean = clean_listings(scraped.where(F.col("error").isNull()), keep=link)
    path = new_location(spark, "clean_events")
    stores.write_clean_table(clean, path)
    written = read_written(clean, path).select(*link, *CLEAN_NAMES)
    materialize(checks.rule_results(written, checks.load_rules(spark, tables_dir)), "rule_results")
    return written


def changed_editions(old: DataFrame, new: DataFrame) -> list[int | None]:
    """The editions whose rows differ between two clean tables, repeated rows counted.

    An edition's rows are compared by their number and two sums of 64-bit hashes, so no row is shuffled.
    """
    def sums(df: DataFrame, sign: int) -> DataFrame:
        hashes = [(frames.clean_row_hash(seed).cast("decimal(20,0)") * sign).alias(f"_h{seed}") for seed in (1, 2)]
        return df.select("Edition", F.lit(sign).alias("_n"), *hashes)

    both = sums(old, 1).unionByName(sums(new, -1))
    totals = both.groupBy("Edition").agg(*[F.sum(c).alias(c) for c in ("_n", "_h1", "_h2")])
    return [r["Edition"] for r in totals.where("_n != 0 or _h1 != 0 or _h2 != 0").select("Edition").collect()]


def refresh_clean_table(store: DataFrame, crawled: DataFrame, clean_path: str) -> DataFrame:
    """Merge newly crawled records into the raw store and bring the clean table up to date.

    The clean rows are computed anew from all years, as one new venue label can rename events of any
    edition, but only editions with a changed row are rewritten. Returns the merged store, a new
    table: the old one is left as it is, so a refresh that was interrupted can simply run again.
    Merging keeps at least one version of every event, so no edition can become empty.
    """
    spark = store.sparkSession
    merged = rawstore.write_merged(store.unionByName(crawled.select(*store.columns)))
    fresh = materialize(clean_listings(merged), "fresh_events")
    changed = changed_editions(stores.read_clean_table(spark, clean_path), fresh)
    years = [e for e in changed if e is not None]
    stores.replace_editions(fresh.where(F.col("Edition").isin(years) | (F.col("Edition").isNull() & F.lit(None in changed))), clean_path)
    return merged


def clean_table_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table of the first crawls, written and then refreshed with the re-crawled records."""
    store = rawstore.merge_recrawled_listings(spark, tables_dir)
    path = new_location(spark, "clean_events")
    stores.write_clean_table(clean_listings(store), path)
    refresh_clean_table(store, read_table(spark, tables_dir, "recrawled_listings"), path)
    return stores.read_clean_table(spark, path)


def version_history(raw: DataFrame) -> DataFrame:
    """Every version of each event with the period in which the crawls showed it.

    A version is a distinct record of trimmed fields. One row per unbroken run of its event's
    crawls: ``valid_from`` is the run's first crawl, ``valid_to`` the event's next crawl after it,
    NULL while the version is current. Repeated rows are merged before anything is sorted.
    """
    version = [*RAW_FIELDS, "year"]
    rows = raw.select(*[F.trim(F.col(c)).alias(c) for c in RAW_FIELDS], "year", "crawled_at").distinct()
    event = Window.partitionBy("year", "name", "start_date", "address")
    rows = rows.withColumn("_crawl", F.dense_rank().over(event.orderBy("crawled_at")))
    rows = rows.withColumn("_next", F.min("crawled_at").over(event.orderBy("_crawl").rangeBetween(1, 1)))
    run = F.col("_crawl") - F.row_number().over(Window.partitionBy(*version).orderBy("_crawl"))
    runs = rows.withColumn("_run", run).groupBy(*version, "_run").agg(
        F.min("crawled_at").alias("valid_from"), F.max_by("_next", "_crawl").alias("valid_to"))
    return runs.select(*version, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def event_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(version_history(rawstore.all_crawls(spark, tables_dir)), "event_history")


def dimension(values: DataFrame, name: str) -> DataFrame:
    """Each distinct non-NULL value of a one-column table with its own integer key.

    Keys are drawn while the dimension is written; all that follows reads the written table.
    """
    value = values.columns[0]
    distinct = values.where(F.col(value).isNotNull()).distinct()
    return materialize(distinct.select(F.monotonically_increasing_id().alias(f"{name}_key"), value), f"dim_{name}")


def event_links(facts: DataFrame, items: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The dimension of an array column's elements, and the table that links events to it:
    event_key, position and the element's key."""
    exploded = facts.select("event_key", F.posexplode(items).alias("position", name))
    keys = dimension(exploded.select(name), name)
    links = exploded.join(keys, name).select("event_key", "position", f"{name}_key")
    return keys, materialize(links, f"event_{name}")


def _keys_in_order(links: DataFrame, name: str) -> DataFrame:
    pairs = F.array_sort(F.collect_list(F.struct("position", f"{name}_key")))
    return links.groupBy("event_key").agg(pairs.getField(f"{name}_key").alias(f"{name}_keys"))


def _or_empty(keys: str, items: str) -> Column:
    return F.when(F.col(items).isNotNull(), F.coalesce(F.col(keys), F.array().cast("array<bigint>"))).alias(keys)


def dashboard_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table as facts with venue, performer and genre dimensions and two link tables.

    Each is written as a table of its own. Returns the facts with the keys of all three dimensions,
    in the order of the line-up and the tags.
    """
    events = materialize(clean_events(spark, tables_dir).withColumn("event_key", F.monotonically_increasing_id()), "keyed_events")
    venues = dimension(events.select("VenueName"), "venue")
    facts = materialize(events.drop("Lineup", "Genre").join(venues, "VenueName", "left"), "fact_events")
    _, performers = event_links(events, "Lineup", "performer")
    _, genres = event_links(events, "Genre", "genre")
    return (facts.join(events.select("event_key", "Lineup", "Genre"), "event_key")
                 .join(_keys_in_order(performers, "performer"), "event_key", "left")
                 .join(_keys_in_order(genres, "genre"), "event_key", "left")
                 .select("Edition", "EventName", "VenueName", "venue_key", "Lineup", _or_empty("performer_keys", "Lineup"),
                         "Genre", _or_empty("genre_keys", "Genre")))
