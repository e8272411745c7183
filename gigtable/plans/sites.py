"""Jobs over the stored event pages of many listing sites, each read by its own field specifications.

A specification (a row of the table ``field_specs``) names one element of a site's pages and the raw field it gives.
The specifications are settings: there are a few per site, and the driver reads them like the quality rules.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gigtable.operators import html, phases
from gigtable.plans.clean import clean_listings
from gigtable.plans.preset import RAW_FIELDS
from gigtable.sources import stores
from gigtable.sources.tables import new_location, read_table, read_written

#: What a further phase must save, in variance, to count as a change of layout.
PHASE_COST = 3.0


def specified_values(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Every usable fetch (status 200, with HTML) with ``values``: an array of (spec_id, field, value), by spec_id.

    Each page is parsed once for all specifications of its site. A site without specifications gives no rows.
    """
    elements, names = defaultdict(list), defaultdict(list)
    for s in sorted(specs.collect(), key=lambda s: s["spec_id"]):
        elements[s["site"]].append(html.Element(s["tag"], s["attr"], s["attr_value"], s["nth"], s["value_attr"]))
        names[s["site"]].append((s["spec_id"], s["field"]))
    usable = pages.where("http_status = 200 and html is not null")
    found = html.extract_elements(usable, elements, by="site", keep=("site", "url", "page_id", "fetched_at"))
    named = pages.sparkSession.createDataFrame(list(names.items()), "site string, names array<struct<spec_id: string, field: string>>")
    values = F.zip_with("names", "found", lambda n, v: F.struct(n["spec_id"].alias("spec_id"), n["field"].alias("field"), v.alias("value")))
    return found.join(named, "site").select("site", "url", "page_id", "fetched_at", values.alias("values"))


def site_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return specified_values(read_table(spark, tables_dir, "site_pages"), read_table(spark, tables_dir, "field_specs"))


def page_value_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each specification's values that differ between successive usable fetches of a page.

    Fetches are compared as whole rows, so a page's values are shuffled once and only differences become rows.
    """
    w = Window.partitionBy("site", "url").orderBy("fetched_at", "page_id")
    pairs = site_values(spark, tables_dir).select("*", F.lag("page_id").over(w).alias("from_page_id"), F.lag("values").over(w).alias("before"))
    both = F.zip_with("before", "values", lambda old, new: F.struct(
        new["spec_id"].alias("spec_id"), new["field"].alias("field"), old["value"].alias("old_value"), new["value"].alias("new_value")))
    changed = F.filter(both, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.where("from_page_id is not null").select("site", "url", "from_page_id", "page_id", "fetched_at", F.inline(changed)).select(
        "site", "spec_id", "field", "url", "from_page_id", F.col("page_id").alias("to_page_id"), "old_value", "new_value",
        F.col("fetched_at").alias("changed_at"))


def site_layout_changes(spark: SparkSession, tables_dir: str, phase_cost: float = PHASE_COST) -> DataFrame:
    """Phases in which a specification finds a value on a steady share of the fetches. A new phase hints at a new layout."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))  # UTC, whatever the session's zone
    daily = site_values(spark, tables_dir).select("site", day.alias("day"), F.inline("values")) \
        .groupBy("site", "spec_id", "field", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") != "").alias("hits"))
    return phases.share_phases(daily, ("site", "spec_id", "field"), phase_cost) \
        .withColumnsRenamed({"n": "fetches", "share": "found_share"})


def site_records(values: DataFrame) -> DataFrame:
    """site, url and the raw fields of each page's latest fetch. A field is its first specification's value that isn't empty."""
    latest = values.groupBy("site", "url").agg(F.max_by("values", F.struct("fetched_at", "page_id")).alias("values"))

    def first_value(field: str):
        given = F.filter("values", lambda v: (v["field"] == field) & (v["value"] != ""))
        return F.get(given, F.lit(0))["value"].alias(field)

    return latest.select("site", "url", *[first_value(f) for f in RAW_FIELDS])


def merged_sites(listings: DataFrame) -> DataFrame:
    """Clean rows with their ``site`` -> one row per event (name, start and address), with the sites that list it."""
    merged = listings.groupBy("EventName", "StartDate", "StartTime", "Address").agg(
        F.max("Edition").alias("Edition"), F.max("VenueName").alias("VenueName"),
        F.min("PricePresale").alias("PricePresale"), F.min("PriceDoor").alias("PriceDoor"),
        F.bool_or("IsSoldOut").alias("IsSoldOut"), F.bool_or("IsCancelled").alias("IsCancelled"),
        F.sort_array(F.collect_set("site")).alias("sites"), F.count(F.lit(1)).alias("listings"))
    return merged.select("Edition", "EventName", "StartDate", "StartTime", "VenueName", "Address", "PricePresale", "PriceDoor",
                         "IsSoldOut", "IsCancelled", "sites", "listings")


def sites_to_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: pages of all sites -> raw records -> clean rows -> one table of events, written by Edition."""
    events = merged_sites(clean_listings(site_records(site_values(spark, tables_dir)), keep=("site",)))
    path = new_location(spark, "site_events")
    stores.write_clean_table(events, path)
    return read_written(events, path).select(*events.columns)
