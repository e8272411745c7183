"""Field extraction driven by per-site specifications instead of one fixed selector set."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.operators import html, selectors
from gigtable.plans.preset import EVENT_PAGE, RAW_FIELDS
from gigtable.sources.tables import materialize, read_table

# Specification of the agenda site's detail pages as plain data: the page title, the event
# block's schema.org microdata, and the first paragraph of the description.
AGENDA_SITE_SPEC = {
    "scope": None,
    "fields": [
        {"name": "page_title", "steps": [{"tag": "title"}]},
        {"name": "event_name", "steps": [{"tag": "div", "attrs": {"id": "eventinfo"}},
                                         {"tag": "div", "attrs": {"class": "titlewithnav"}}]},
        {"name": "starts", "steps": [{"tag": "div", "attrs": {"id": "eventinfo"}},
                                     {"tag": "meta", "attrs": {"itemprop": "startDate"}}], "attr": "content"},
        {"name": "ends", "steps": [{"tag": "div", "attrs": {"id": "eventinfo"}},
                                   {"tag": "meta", "attrs": {"itemprop": "endDate"}}], "attr": "content"},
        {"name": "venue", "steps": [{"tag": "div", "attrs": {"id": "eventinfo"}},
                                    {"tag": "div", "attrs": {"itemprop": "location"}},
                                    {"tag": "span", "attrs": {"itemprop": "name"}}]},
        {"name": "street", "steps": [{"tag": "div", "attrs": {"id": "eventinfo"}},
                                     {"tag": "span", "attrs": {"itemprop": "streetAddress"}}]},
        {"name": "offers", "steps": [{"tag": "div", "attrs": {"id": "eventinfo"}},
                                     {"tag": "div", "attrs": {"itemprop": "offers"}}]},
        {"name": "description", "steps": [{"tag": "div", "attrs": {"class": "description"}}, {"tag": "p"}]},
    ],
}

SITE_SPECS = {"agenda.example.org": AGENDA_SITE_SPEC}


def extract_by_site(pages: DataFrame, specs: Mapping[str, dict]) -> DataFrame:
    """Long table (page_id, url, site, error, field, value): each page parsed with the spec of
    its url's host. A page of a host without a spec is one row with the error ``no_spec``."""
    host = F.regexp_extract(F.col("url"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)", 1)
    keyed = pages.withColumn("site", F.lower(host))
    parsed = {site.lower(): html.spec_from_dict(spec) for site, spec in specs.items()}
    return html.extract_values(keyed, parsed, by="site", keep=("page_id", "url", "site"))


def configurable_page_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_by_site(read_table(spark, tables_dir, "detail_pages"), SITE_SPECS)


def learned_page_selectors(spark: SparkSession, tables_dir: str, known_until: str = "2024-05-01 00:00:00") -> DataFrame:
    """The raw fields of newer event pages, found where they stood on older ones.

    The values known of pages fetched before ``known_until`` (UTC) teach where each field stands. The learnt places are
    written as a table, and all later pages are read with that table alone.
    """
    pages = read_table(spark, tables_dir, "detail_pages").where("http_status = 200 and html is not null")
    fetched, split = F.col("fetched_at"), F.lit(f"{known_until}+00:00").cast("timestamp")
    known = html.extract_fields(pages.where(fetched < split).withColumn("page", F.col("html")), EVENT_PAGE, keep=("page",)) \
        .where("error is null").withColumnRenamed("page", "html")
    learnt = materialize(selectors.learn_places(known, RAW_FIELDS, digits=("capacity",)), "page_selectors")
    return selectors.extract_places(pages.where(fetched >= split), learnt, RAW_FIELDS, digits=("capacity",))
