"""The scrape job on stored pages, and the crawl-monitoring reports around it.

Agenda pages list event links; detail pages carry the event's fields. Both are stored tables
(``listing_pages``, ``detail_pages``), so the scrape parses each stored page once where it is read
and joins the links to the short result of each url's latest fetch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gigtable.operators import html
from gigtable.plans.preset import EVENT_PAGE, RAW_FIELDS, SITE, ListingSite
from gigtable.sources import stores
from gigtable.sources.tables import new_location, read_table, read_written


def listing_links_of(listing_pages: DataFrame, site: ListingSite = SITE) -> DataFrame:
    """Event links of agenda pages in page order: page_id, year, pos, href, event_url."""
    found = html.extract_links(listing_pages, site.link_class, site.link_prefix, keep=("page_id", "year"))
    return found.withColumn("event_url", F.concat(F.lit(site.origin), F.col("href")))


def latest_pages(detail_pages: DataFrame) -> DataFrame:
    """One row per url: its most recent fetch (ties to the larger page_id) and fetch_count.

    ``max_by`` keeps one candidate per url per task before the shuffle, so a url fetched very
    often costs one row per task, not all its pages.
    """
    latest = F.max_by(F.struct("page_id", "fetched_at", "http_status", "html"), F.struct("fetched_at", "page_id"))
    return (detail_pages.groupBy("url").agg(latest.alias("p"), F.count(F.lit(1)).alias("fetch_count"))
            .select("url", "p.page_id", "p.fetched_at", "p.http_status", "p.html", "fetch_count"))


def latest_parsed(detail_pages: DataFrame, spec: html.PageSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per url: ``error``, ``keep`` and the fields of its most recent fetch (ties to the
    larger page_id). Pages are parsed where they are read, so no page source is ever shuffled."""
    parsed = html.extract_fields(detail_pages, spec, keep=("url", "page_id", "fetched_at", *keep))
    short = F.struct("error", *keep, *[f.name for f in spec.fields])
    order = F.struct("fetched_at", "page_id")
    return parsed.groupBy("url").agg(F.max_by(short, order).alias("p"), F.max("fetched_at").alias("fetched_at")) \
                 .select("url", "fetched_at", "p.*")


def page_fields(detail_pages: DataFrame) -> DataFrame:
    return html.extract_fields(detail_pages, EVENT_PAGE, keep=("page_id", "url"))


def listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_links_of(read_table(spark, tables_dir, "listing_pages"))


def event_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_fields(read_table(spark, tables_dir, "detail_pages"))


def latest_page_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pages table: one fetch per url, written over older fetches."""
    path = new_location(spark, "current_pages")
    latest = latest_pages(read_table(spark, tables_dir, "detail_pages"))
    latest.write.mode("overwrite").parquet(path)
    return read_written(latest, path)


def agenda_crawl_plan(spark: SparkSession, tables_dir: str, years: Iterable[int] = range(2005, 2025),
                      site: ListingSite = SITE) -> DataFrame:
    """The first agenda page of every year to crawl, how often it was stored and when last."""
    urls = [(year, site.origin + site.agenda_path.format(year=year)) for year in sorted(set(years))]
    plan = spark.createDataFrame(urls, "year int, agenda_url string")
    stored = read_table(spark, tables_dir, "listing_pages").groupBy(F.col("url").alias("agenda_url")).agg(
        F.count(F.lit(1)).alias("fetches"), F.max("fetched_at").alias("last_fetched_at"))
    return plan.join(stored, "agenda_url", "left").select(
        "year", "agenda_url", F.coalesce("fetches", F.lit(0)).alias("fetches"), "last_fetched_at")


def crawl_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked events whose detail page was never stored."""
    links = listing_links(spark, tables_dir)
    stored = read_table(spark, tables_dir, "detail_pages").select(F.col("url").alias("event_url"))
    per_url = links.groupBy("event_url").agg(F.min("year").alias("year"), F.count(F.lit(1)).alias("link_count"))
    return per_url.join(stored, "event_url", "left_anti")


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored detail pages that no agenda page links to."""
    linked = listing_links(spark, tables_dir).select(F.col("event_url").alias("url"))
    pages = read_table(spark, tables_dir, "detail_pages")
    per_url = pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"), F.max("fetched_at").alias("last_fetched_at"))
    return per_url.join(linked, "url", "left_anti")


def refetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls to fetch again: failed, empty or unparseable latest fetches, and never-fetched links."""
    pages = read_table(spark, tables_dir, "detail_pages")
    latest = latest_parsed(pages, html.PageSpec(fields=(), scope=EVENT_PAGE.scope), keep=("http_status",))
    reason = F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string"))) \
              .otherwise(F.col("error"))
    failed = latest.select("url", reason.alias("reason"), F.col("fetched_at").alias("last_fetched_at")) \
                   .where(F.col("reason").isNotNull())
    links = listing_links(spark, tables_dir).select(F.col("event_url").alias("url")).distinct()
    never = links.join(pages.select("url"), "url", "left_anti").select(
        "url", F.lit("never_fetched").alias("reason"), F.lit(None).cast("timestamp").alias("last_fetched_at"))
    return failed.unionByName(never)


def duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = listing_links(spark, tables_dir)
    return (links.groupBy("page_id", "event_url").agg(F.count(F.lit(1)).alias("occurrences"), F.min("pos").alias("first_pos"))
                 .where(F.col("occurrences") >= 2))


def page_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive successful fetches of one url whose trimmed state differs."""
    pages = read_table(spark, tables_dir, "detail_pages").where(
        (F.col("http_status") == 200) & F.col("html").isNotNull())
    spec = html.PageSpec(fields=tuple(f for f in EVENT_PAGE.fields if f.name == "state"), scope=EVENT_PAGE.scope)
    states = html.extract_fields(pages, spec, keep=("page_id", "url", "fetched_at")) \
        .withColumn("state", F.trim("state"))
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    paired = states.select("url", "page_id", "fetched_at", "state",
                           F.lag("page_id").over(w).alias("from_page_id"), F.lag("state").over(w).alias("old_state"))
    return paired.where(F.col("from_page_id").isNotNull() & ~F.col("old_state").eqNullSafe(F.col("state"))).select(
        "url", "from_page_id", F.col("page_id").alias("to_page_id"), "old_state",
        F.col("state").alias("new_state"), F.col("fetched_at").alias("changed_at"))


def links_per_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    lp = read_table(spark, tables_dir, "listing_pages")
    pages = lp.groupBy("year").agg(F.count(F.lit(1)).alias("pages"))
    links = listing_links_of(lp).groupBy("year").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("event_url").alias("distinct_events"))
    return pages.join(links, "year", "left").select(
        "year", "pages", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("distinct_events", F.lit(0)).alias("distinct_events"))


def scrape_records(listing_pages: DataFrame, detail_pages: DataFrame, site: ListingSite = SITE,
                   spec=EVENT_PAGE) -> DataFrame:
    """Every agenda link with the fields of its latest stored page: page_id, pos, year,
    event_url, error ('no_page' when the link's page was never stored) and the raw fields.

    Each stored page is parsed once, however often it is linked; the links then join the
    parsed pages on the url.
    """
    links = listing_links_of(listing_pages, site)
    names = [f.name for f in spec.fields]
    parsed = latest_parsed(detail_pages, spec).select(F.col("url").alias("event_url"), F.lit(True).alias("_found"), "error", *names)
    return links.join(parsed, "event_url", "left").select(
        "page_id", "pos", "year", "event_url",
        F.when(F.col("_found").isNull(), F.lit("no_page")).otherwise(F.col("error")).alias("error"), *names)


def pages_to_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole scrape job: records from stored pages, written to the raw CSV store by year.

    Records are materialised once; the CSV store (one folder per listing year, only the years
    of this run replaced) is written from them, and the records are returned with their errors.
    """
    records = scrape_records(read_table(spark, tables_dir, "listing_pages"),
                             read_table(spark, tables_dir, "detail_pages"))
    staged = new_location(spark, "scraped_records")
    records.write.mode("overwrite").parquet(staged)
    scraped = read_written(records, staged)
    stores.write_raw_store(scraped.where(F.col("error").isNull()), new_location(spark, "raw_store"))
    return scraped


def extraction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing year and raw field: parsed records and how many found the field."""
    rec = scrape_records(read_table(spark, tables_dir, "listing_pages"),
                         read_table(spark, tables_dir, "detail_pages")).where(F.col("error").isNull())
    counts = rec.groupBy("year").agg(F.count(F.lit(1)).alias("records"), *[F.count(c).alias(c) for c in RAW_FIELDS])
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("present")) for c in RAW_FIELDS])
    return counts.select("year", "records", F.inline(pairs)).select(
        "year", "field", "records", "present", (F.col("present") / F.col("records")).alias("share"))
