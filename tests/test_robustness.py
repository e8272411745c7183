"""Jobs on empty tables, retried batches, and results that must not depend on partitions."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from gigtable.operators import html
from gigtable.plans import extraction, rawstore, reports
from gigtable.plans.preset import EVENT_PAGE, RAW_FIELDS


def bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.fixture
def empty_tables(spark, small, tmp_path):
    for name in ("raw_listings", "recrawled_listings"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{small}/dq_rules.parquet").write.parquet(f"{tmp_path}/dq_rules.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [reports.merged_duplicate_events, rawstore.merge_recrawled_listings])
def test_written_tables_read_back_empty(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_sample_is_the_same_in_any_partitioning(spark, small):
    sizes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first = bag(reports.edition_sample(spark, small, fraction=0.1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert first and bag(reports.edition_sample(spark, small, fraction=0.1)) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", sizes)


def test_latest_versions_take_no_join(spark, small):
    latest = rawstore.latest_versions(spark.read.parquet(f"{small}/raw_listings.parquet"))
    assert "Join" not in latest._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_tell_null_from_empty(spark):
    # Made-up records: one event without an address, one with an empty one.
    fields = dict.fromkeys(RAW_FIELDS) | {"name": "Night Walk", "year": 2020}
    schema = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", year int, crawled_at timestamp"
    rows = [fields | {"address": a, "state": s, "crawled_at": dt.datetime(2024, 3, day)} for a, s, day in (
        (None, "open", 1), (None, "open", 2), (None, "full", 2), ("", "open", 1), (" ", "open", 1))]
    got = rawstore.latest_versions(spark.createDataFrame(rows, schema)).collect()
    assert sorted((repr(r.address), r.state, r.crawled_at.day) for r in got) == [("' '", "open", 1), ("''", "open", 1), ("None", "full", 2), ("None", "open", 2)]


def test_event_block_may_be_any_element(spark):
    # Made-up page whose event block is a section.
    page = '<section id="eventinfo"><div class="titlewithnav">Night Walk</div></section>'
    pages = spark.createDataFrame([(1, "https://a.example/1", page)], "page_id long, url string, html string")
    row = html.extract_fields(pages, EVENT_PAGE).first()
    assert row["error"] != "no_scope"


def test_pages_of_unknown_sites_are_reported(spark):
    pages = spark.createDataFrame([(1, "https://unknown.example/1", "<p>x</p>"), (2, None, None)], "page_id long, url string, html string")
    got = extraction.extract_by_site(pages, extraction.SITE_SPECS).where(F.col("error") == "no_spec")
    assert sorted(r["page_id"] for r in got.collect()) == [1, 2]
