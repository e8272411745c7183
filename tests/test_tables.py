"""Jobs that build or maintain whole tables, against brute-force Python on the odd tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from gigtable.functions import dates
from gigtable.plans import clean, rawstore, scrape, warehouse
from gigtable.plans.preset import CLEAN_COLUMNS, CLEAN_NAMES, RAW_FIELDS


def bag(df, cols=None):
    return Counter(repr(tuple(r)) for r in df.select(*(cols or df.columns)).collect())


def crawls_by_event(rows):
    """{event: {crawled_at: rows}}, an event being year, name, start and address."""
    out = defaultdict(lambda: defaultdict(list))
    for r in rows:
        out[r["year"], r["name"], r["start_date"], r["address"]][r["crawled_at"]].append(r)
    return out


def test_elapsed_minutes_across_clock_changes(spark):
    nights = [("2023-10-28", "23:00", "2023-10-29", "05:00"), ("2023-03-25", "23:00", "2023-03-26", "05:00"),
              ("2023-10-29", "02:30", "2023-10-29", "03:00"), ("2023-03-26", "02:30", "2023-03-26", "04:00"),
              ("2023-06-01", "12:00", "2023-06-01", "11:00"), ("2023-06-01", None, "2023-06-01", "11:00")]
    df = spark.createDataFrame(nights, "a string, b string, c string, d string")
    start, end = F.col("a").cast("date"), F.col("c").cast("date")
    got = df.select(*[dates.duration_minutes(start, F.col("b"), end, F.col("d"), tz) for tz in ("Europe/Brussels", "UTC", None)]).collect()
    assert [r[0] for r in got] == [420.0, 300.0, 90.0, 30.0, -60.0, None]
    assert [r[1] for r in got] == [r[2] for r in got] == [360.0, 360.0, 30.0, 90.0, -60.0, None]


def test_elapsed_event_minutes(spark, odd):
    zone = ZoneInfo("Europe/Brussels")
    want = Counter()
    for r in clean.featured_rows(clean.raw_listings(spark, odd)).collect():
        parts = [r.StartDate, r.StartTime, r.EndDate, r.EndTime]
        minutes = None
        if None not in parts:
            a, b = (dt.datetime.combine(d, dt.time.fromisoformat(t), zone).timestamp() for d, t in (parts[:2], parts[2:]))
            minutes = (b - a) / 60
        want[repr((r.raw_start_date, r.raw_end_date, minutes))] += 1
    assert bag(clean.elapsed_event_minutes(spark, odd)) == want


def test_refresh_equals_rebuild_and_keeps_unchanged_editions(spark, odd):
    rebuilt = clean.clean_listings(rawstore.latest_versions(rawstore.all_crawls(spark, odd)))
    assert bag(warehouse.clean_table_refresh(spark, odd)) == bag(rebuilt)


def test_refresh_rewrites_only_changed_editions(spark, odd, tmp_path):
    store = rawstore.merge_recrawled_listings(spark, odd)
    path = str(tmp_path / "clean")
    warehouse.stores.write_clean_table(clean.clean_listings(store), path)

    def files():
        return {(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    before = files()
    one = store.where(F.col("start_date").startswith("2015-") & F.col("name").isNotNull() & F.col("price").isNotNull()).limit(1)
    crawled = one.withColumns({"state": F.lit("SOLD OUT CANCELLED"), "price": F.lit("Door: 98,76"), "crawled_at": F.lit("2030-01-01").cast("timestamp")})
    merged = warehouse.refresh_clean_table(store, crawled, path)
    after = files()
    assert {os.path.basename(d) for d, _ in before ^ after} == {"Edition=2015"}
    warehouse.refresh_clean_table(merged, crawled, path)
    assert files() == after


def test_version_history(spark, odd):
    rows = [r.asDict() for r in rawstore.all_crawls(spark, odd).select(
        *[F.trim(F.col(c)).alias(c) for c in RAW_FIELDS], "year", "crawled_at").collect()]
    want = Counter()
    for crawls in crawls_by_event(rows).values():
        times = sorted(crawls)
        seen = {t: {tuple(r[c] for c in [*RAW_FIELDS, "year"]) for r in crawls[t]} for t in times}
        for version in set().union(*seen.values()):
            start = None
            for t in [*times, None]:
                if t is not None and version in seen[t]:
                    start = start or t
                elif start is not None:
                    want[repr((*version, start, t, t is None))] += 1
                    start = None
    assert bag(warehouse.event_version_history(spark, odd)) == want


def test_version_that_returns_gets_a_new_row(spark):
    cols = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", year int, crawled_at timestamp"
    day = [dt.datetime(2020, 1, d) for d in range(1, 5)]
    rows = [("Show ", *[None] * 12, state, 2020, t) for state, t in
            [("open", day[0]), ("open", day[0]), ("full", day[1]), ("open", day[2]), ("open", day[3])]]
    got = {(r.state, r.valid_from, r.valid_to, r.is_current) for r in warehouse.version_history(spark.createDataFrame(rows, cols)).collect()}
    assert got == {("open", day[0], day[1], False), ("full", day[1], day[2], False), ("open", day[2], None, True)}


def test_price_drift(spark, odd):
    rows = [{"year": r.year, "name": r.raw_name, "start_date": r.raw_start_date, "address": r.raw_address, "crawled_at": r.crawled_at,
             "price": r.PriceDoor, "edition": r.Edition}
            for r in clean.featured_rows(rawstore.all_crawls(spark, odd), keep=("year", "crawled_at")).collect()]
    steps = defaultdict(list)
    for crawls in crawls_by_event(rows).values():
        prices = [min((r["price"] for r in crawls[t] if r["price"] is not None), default=None) for t in sorted(crawls)]
        edition = next(iter(crawls.values()))[0]["edition"]
        steps[edition] += [None if None in pair else float(pair[1] - pair[0]) for pair in zip(prices, prices[1:])]
    want = {}
    for edition, changes in steps.items():
        compared = [c for c in changes if c is not None]
        changed = [c for c in compared if c]
        if changes:
            want[edition] = (len(changes), len(compared), len(changed), len(changed) / len(compared) if compared else None,
                             pytest.approx(sum(changed) / len(changed)) if changed else None)
    assert {r.Edition: tuple(r)[1:] for r in rawstore.recrawl_price_drift(spark, odd).collect()} == want


def test_pages_to_clean_events(spark, odd):
    got = warehouse.pages_to_clean_events(spark, odd)
    records = scrape.pages_to_raw_records(spark, odd).where(F.col("error").isNull())
    assert bag(got, CLEAN_NAMES) == bag(clean.clean_listings(records))
    assert bag(got, ["page_id", "pos", "event_url"]) == bag(clean.kept_rows(records, keep=("page_id", "pos", "event_url")), ["page_id", "pos", "event_url"])


def test_star_schema_keys_stand_for_values(spark, odd):
    got = warehouse.dashboard_star_schema(spark, odd)
    values = ["Edition", "EventName", "VenueName", "Lineup", "Genre"]
    assert bag(got, values) == bag(clean.clean_events(spark, odd), values)
    pairs = {"venue": set(), "performer": set(), "genre": set()}
    for r in got.collect():
        pairs["venue"].add((r.VenueName, r.venue_key))
        for name, items, keys in (("performer", r.Lineup, r.performer_keys), ("genre", r.Genre, r.genre_keys)):
            assert (items is None) == (keys is None) and len(items or []) == len(keys or [])
            pairs[name] |= set(zip(items or [], keys or []))
    for found in pairs.values():
        assert len({v for v, _ in found}) == len({k for _, k in found}) == len(found)


def test_changed_editions_count_repeats_and_places_of_values(spark):
    columns = ", ".join(f"{name} {kind}" for name, kind in CLEAN_COLUMNS)
    event = lambda edition, **values: tuple({"Edition": edition, "Genre": ["DUB"], "Lineup": ["A"], **values}.get(name) for name, _ in CLEAN_COLUMNS)
    old = spark.createDataFrame([event(2015), event(2016), event(2017, StartTime="20:00"), event(2018, Genre=["DUB", "A"], Lineup=[]), event(None)], columns)
    new = spark.createDataFrame([event(2015), event(2016), event(2016), event(2017, EndTime="20:00"), event(2018), event(None, Capacity=1)], columns)
    assert set(warehouse.changed_editions(old, new)) == {2016, 2017, 2018, None}
    assert warehouse.changed_editions(old, old) == []
