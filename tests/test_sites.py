"""Jobs over the pages of many sites, and summaries of editions. All pages and events are made up for the tests."""

import bisect
import datetime as dt
import itertools
import random

import numpy as np
import pytest

from gigtable.operators.phases import phase_starts
from gigtable.plans import clean, sites, summaries

DAY = [dt.datetime(2024, 1, d) for d in range(1, 29)]
SPECS = [("a.name.1", "a", "name", "B", "class", "t", 1, None), ("a.price.1", "a", "price", "data", "id", "p", 1, "Value"),
         ("a.price.2", "a", "price", "b", "class", "t", 2, None), ("b.name.1", "b", "name", "h1", "data-x", "n", 1, None),
         ("b.start_date.1", "b", "start_date", "h1", "data-x", "n", 2, None), ("a.start_date.1", "a", "start_date", "i", "id", "s", 1, None)]


def page(name, price="", start="2024-10-17T20:00"):
    return (f'<!-- <b class="t">no</b> --><script>"<b class=t>no</b>"</script><b class="t u">no</b><b class="t"> {name}&amp;<i>Co</i> </b>'
            f'<data id="p" value="{price}"></data><b class="t">Door: 9,00</b><i id="s">{start}</i>')


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("sites"))
    b = '<h1 data-x="n">ONE&amp;co</h1><h1 data-x="n">2024-10-17T20:00</h1>'
    pages = [(1, "a", "u1", DAY[0], 200, page("One")), (2, "a", "u1", DAY[1], 200, page("One", "Door: 7,50")), (3, "a", "u1", DAY[2], 404, None),
             (4, "a", "u1", DAY[3], 200, "<p>"), (5, "a", "u2", DAY[3], 200, page("One", "Door: 7,50")), (6, "b", "u1", DAY[3], 200, b),
             (7, "b", "u1", DAY[3], 200, b), (8, "c", "u1", DAY[3], 200, b), (9, "b", "u9", DAY[3], 200, None)]
    spark.createDataFrame(pages, "page_id long, site string, url string, fetched_at timestamp, http_status int, html string").write.parquet(f"{root}/site_pages.parquet")
    spark.createDataFrame(SPECS, "spec_id string, site string, field string, tag string, attr string, attr_value string, nth int, value_attr string") \
        .write.parquet(f"{root}/field_specs.parquet")
    return root


def test_value_changes(spark, tables):
    got = {(r.spec_id, r.from_page_id, r.to_page_id, r.old_value, r.new_value) for r in sites.page_value_changes(spark, tables).collect()}
    assert got == {("a.price.1", 1, 2, "", "Door: 7,50"), ("a.name.1", 2, 4, "One&Co", None), ("a.price.1", 2, 4, "Door: 7,50", None),
                   ("a.price.2", 2, 4, "Door: 9,00", None), ("a.start_date.1", 2, 4, "2024-10-17T20:00", None)}


def test_events_of_all_sites(spark, tables):
    events = sites.sites_to_clean_events(spark, tables).collect()
    assert [(r.Edition, r.EventName, r.StartTime, float(r.PriceDoor), r.IsSoldOut, r.sites, r.listings) for r in events] == [
        (2024, "ONE&CO", "20:00", 7.5, False, ["a", "b"], 2)]


def test_layout_phases(spark, tables):
    got = {(r.spec_id, r.first_day.day, r.last_day.day, r.fetches, r.found_share) for r in sites.site_layout_changes(spark, tables).collect()}
    assert got == {("a.name.1", 1, 4, 4, 0.75), ("a.price.1", 1, 4, 4, 0.5), ("a.price.2", 1, 4, 4, 0.75), ("a.start_date.1", 1, 4, 4, 0.75),
                   ("b.name.1", 4, 4, 2, 1.0), ("b.start_date.1", 4, 4, 2, 1.0)}


def test_phases_against_all_divisions():
    rng = random.Random(3)
    for _ in range(300):
        days, penalty = rng.randrange(1, 9), rng.choice([0.25, 0.5, 1.0, 3.0])
        n = [rng.randrange(1, 6) for _ in range(days)]
        hits = [rng.choice([0, k, rng.randrange(k + 1)]) for k in n]
        found = []
        for size in range(days):
            for cuts in itertools.combinations(range(1, days), size):
                starts = [0, *cuts]
                parts = [(sum(n[a:b]), sum(hits[a:b])) for a, b in zip(starts, [*cuts, days])]
                found.append((round(sum(h * (k - h) / k + penalty for k, h in parts), 9), len(starts), starts))
        assert phase_starts(np.array(n), np.array(hits), penalty) == min(found)[2]


def test_ranges_of_editions(spark, odd):
    rows = [r for r in clean.clean_events(spark, odd).collect() if r.Edition is not None]
    got = summaries.edition_range_summary(spark, odd).collect()
    editions = sorted({r.Edition for r in rows})
    assert {(r.from_edition, r.to_edition) for r in got} == set(itertools.combinations_with_replacement(editions, 2))
    for r in got:
        own = [e for e in rows if r.from_edition <= e.Edition <= r.to_edition]
        assert r.events == len(own)
        performers, titles = {p for e in own for p in e.Lineup or () if p is not None}, {e.EventName for e in own if e.EventName is not None}
        assert abs(r.approx_performers - len(performers)) <= 0.05 * len(performers)
        assert abs(r.approx_titles - len(titles)) <= 0.05 * len(titles)
        prices = sorted(float(e.PriceDoor) for e in own if e.PriceDoor is not None)
        if not prices:
            assert r.median_price is None
            continue
        low, high = bisect.bisect_left(prices, r.median_price) + 1, bisect.bisect_right(prices, r.median_price)
        middle, slack = (len(prices) + 1) // 2, max(1, 0.02 * len(prices))
        assert low <= high and low - slack <= middle <= high + slack
