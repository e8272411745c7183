"""The cleaning job on small invented raw records and on the given tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gigtable.plans import clean
from gigtable.plans.preset import CLEAN_NAMES, RAW_FIELDS
from gigtable.sources.tables import case_sensitive

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", year int"


def raw_row(**kw):
    base = {c: None for c in RAW_FIELDS}
    base.update(kw)
    return tuple(base[c] for c in RAW_FIELDS) + (kw.get("year", 2006),)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_canonical_venue_rules(spark):
    rows = [
        raw_row(name="A ", location="Dock", address="canal 1", year=2005),
        raw_row(name="B", location="Dock Annex", address="Canal 1", year=2007),
        raw_row(name="C", location="Dock", address="canal 2"),
        raw_row(name="D", location="Barn", address="canal 2"),
        raw_row(name="E", location="Dock", address="canal 3"),
        raw_row(name="F", location=None, address="canal 3"),
        raw_row(name="G", location="Dock", address=None),
        raw_row(name="Night Harbour Festival", location="A", address="canal 2"),
        raw_row(name=None, location="A", address="canal 2"),
    ]
    out = clean.clean_listings(frame(spark, rows)).select("EventName", "VenueName", "Address").collect()
    got = sorted((r.EventName, r.VenueName, r.Address) for r in out)
    assert got == [("A", "Dock", "Canal 1"), ("B", "Dock", "Canal 1"), ("C", "Barn", "Canal 2"),
                   ("D", "Barn", "Canal 2"), ("E", None, "Canal 3"), ("F", None, "Canal 3"), ("G", None, None)]


def test_repeated_rows_are_kept(spark):
    r = raw_row(name="X", start_date="2006-10-20T22:00", location="Dock", address="a 1")
    assert clean.clean_listings(frame(spark, [r, r, r])).count() == 3


def test_full_row(spark):
    r = raw_row(name="NHF: Low Tide @ Dock ", start_date="2006-10-28T23:00", end_date="2006-10-29T05:00",
                location=" DOCK (upper) ", address="canal 5 (rear)", latitude="52.3", longitude="4.9",
                capacity="450", price="Presale: 9,50 excl. feeDoor:  14,00", genre="Dub,  house",
                lineup="Ana vs Bo (live)", state="Sold out, cancelled")
    got = clean.clean_listings(frame(spark, [r])).first().asDict()
    assert got["EventName"] == "LOW TIDE" and got["Edition"] == 2006
    assert (got["StartDate"], got["StartTime"], got["EndDate"], got["EndTime"]) == (
        dt.date(2006, 10, 28), "23:00", dt.date(2006, 10, 29), "05:00")
    assert got["EventDurationMin"] == 360.0
    assert (got["VenueName"], got["Address"]) == ("Dock", "Canal 5")
    assert (got["Latitude"], got["Longitude"], got["Capacity"]) == (52.3, 4.9, 450)
    assert (str(got["PricePresale"]), str(got["PriceDoor"])) == ("9.50", "14.00")
    assert got["Genre"] == ["DUB", " HOUSE"] and got["Lineup"] == ["ANA", "BO"]
    assert got["IsSoldOut"] and got["IsCancelled"]


def _sorted(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_clean_table_on_odd_rows(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "raw_listings.parquet"))
    out = clean.clean_listings(raw)
    assert out.columns == CLEAN_NAMES
    kept = clean.kept_rows(raw).count()
    assert out.count() == kept
    # the same result from a differently partitioned input and with ANSI mode off
    again = clean.clean_listings(raw.repartition(7))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = _sorted(clean.clean_listings(raw))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    base = _sorted(out)
    assert base == _sorted(again) == lenient


def test_every_step_keeps_the_kept_rows(spark, small):
    n = clean.drop_umbrella_rows(spark, small).count()
    for step in (clean.normalize_event_titles, clean.split_start_end, clean.venue_labels,
                 clean.attach_canonical_venue, clean.ticket_prices, clean.lineup_names):
        assert step(spark, small).count() == n
    assert clean.trim_rename_columns(spark, small).count() == spark.read.parquet(
        os.path.join(small, "raw_listings.parquet")).count()


def test_edition_slice_reads_one_partition(spark, small):
    df = clean.edition_slice(spark, small, 2015)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Edition" in plan and "= 2015" in plan
    assert df.where(F.col("Edition") != 2015).count() == 0
    expected = clean.clean_events(spark, small).where(F.col("Edition") == 2015).count()
    assert df.count() == expected


def test_no_python_in_cleaning_plan(spark, small):
    plan = clean.clean_events(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_venue_options(spark):
    from gigtable.operators import venues
    df = spark.createDataFrame([("a", "Dock"), ("a", None), ("b", None), (None, "Barn")], "Address string, LocationLabel string")
    skip = {r.Address: r.VenueName for r in venues.shortest_per_key(df, skip_nulls=True).collect()}
    assert skip == {"a": "Dock", "b": None}
    plain = venues.shortest_per_key(df)
    own = venues.attach_canonical(df, plain, fallback="LocationLabel").collect()
    assert sorted((r.Address or "", r.VenueName or "") for r in own) == [("", "Barn"), ("a", ""), ("a", "Dock"), ("b", "")]


@pytest.mark.parametrize("step", [clean.genre_tags, clean.lineup_names, clean.venue_labels, clean.attach_canonical_venue])
def test_columns_differing_in_case_can_be_written(spark, small, tmp_path, step):
    rows = step(spark, small)
    rows.write.parquet(f"{tmp_path}/rows")
    back = rows.sparkSession.read.parquet(f"{tmp_path}/rows")
    assert back.columns == rows.columns and _sorted(back) == _sorted(rows)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_case_sensitive_session_takes_over_settings(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        own = case_sensitive(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert (own.conf.get("spark.sql.shuffle.partitions"), own.conf.get("spark.sql.caseSensitive")) == ("5", "true")
