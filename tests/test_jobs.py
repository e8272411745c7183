"""Jobs without reference SQL, checked against brute-force Python on the small and odd tables."""

import datetime as dt
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from gigtable.plans import clean, lineups, network, reports, scrape, timeline


@pytest.fixture(scope="module")
def odd_clean(spark, odd):
    return [r.asDict() for r in clean.clean_events(spark, odd).collect()]


def wall(d, t):
    return dt.datetime.combine(d, dt.time(int(t[:2]), int(t[3:])))


def timed(rows):
    return [r for r in rows if r["StartDate"] and r["StartTime"] and r["EndDate"] and r["EndTime"]
            and r["EventDurationMin"] is not None and r["EventDurationMin"] > 0]


def test_venue_overlaps(spark, odd, odd_clean):
    got = {(r.Edition, r.VenueName): r.overlapping_pairs for r in timeline.venue_overlaps(spark, odd).collect()}
    rows = [r for r in timed(odd_clean) if r["Edition"] is not None and r["VenueName"] is not None]
    want = {}
    for a, b in itertools.combinations(rows, 2):
        if (a["Edition"], a["VenueName"]) != (b["Edition"], b["VenueName"]):
            continue
        if wall(a["StartDate"], a["StartTime"]) < wall(b["EndDate"], b["EndTime"]) and \
                wall(b["StartDate"], b["StartTime"]) < wall(a["EndDate"], a["EndTime"]):
            key = (a["Edition"], a["VenueName"])
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_concurrent_events_by_hour(spark, odd, odd_clean):
    got = {(r.Edition, r.hour): r.running for r in timeline.concurrent_events_by_hour(spark, odd).collect()}
    want = {}
    for r in timed(odd_clean):
        if r["Edition"] is None:
            continue
        s, e = wall(r["StartDate"], r["StartTime"]), wall(r["EndDate"], r["EndTime"])
        h = s.replace(minute=0)
        while h < e:
            want[(r["Edition"], h)] = want.get((r["Edition"], h), 0) + 1
            h += dt.timedelta(hours=1)
    assert got == want


def test_venues_within_100m(spark, odd, odd_clean):
    pos = {}
    for r in odd_clean:
        if r["VenueName"] and r["Latitude"] is not None and r["Longitude"] is not None \
                and 52.28 <= r["Latitude"] <= 52.50 and 4.63 <= r["Longitude"] <= 5.08:
            pos.setdefault(r["VenueName"], []).append((r["Latitude"], r["Longitude"]))
    mean = {v: (sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps)) for v, ps in pos.items()}

    def dist(p, q):
        p1, p2 = math.radians(p[0]), math.radians(q[0])
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(q[1] - p[1]) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(a))
    want = {(a, b) for a, b in itertools.combinations(sorted(mean), 2) if dist(mean[a], mean[b]) <= 100}
    got = {(r.venue_a, r.venue_b) for r in timeline.venues_within_100m(spark, odd).collect()}
    assert got == want


def test_near_duplicate_titles(spark, odd, odd_clean):
    names = {}
    for r in odd_clean:
        if r["Edition"] is not None and r["EventName"] is not None:
            names.setdefault(r["Edition"], set()).add(r["EventName"])
    want = {}
    for ed, ns in names.items():
        for a, b in itertools.combinations(sorted(ns), 2):
            sa, sb = set(a.split()), set(b.split())
            if sa | sb and len(sa & sb) / len(sa | sb) >= 0.8:
                want[(ed, a, b)] = len(sa & sb) / len(sa | sb)
    got = {(r.Edition, r.name_a, r.name_b): r.jaccard for r in network.near_duplicate_titles(spark, odd).collect()}
    assert got == want


def test_communities_and_ranks(spark, small):
    comm = {r.performer: (r.community, r.size) for r in network.performer_communities(spark, small).collect()}
    rows = [r.Lineup for r in clean.clean_events(spark, small).select("Lineup").collect() if r.Lineup]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for lineup in rows:
        for p in lineup:
            find(p)
        for a, b in zip(lineup, lineup[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), set()).add(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    assert comm == want
    ranks = {r.performer: r.rank for r in network.performer_rank(spark, small).collect()}
    assert set(ranks) == set(want) and abs(sum(ranks.values()) - 1) < 1e-6


def test_approximations_within_bounds(spark, small):
    c = clean.clean_events(spark, small)
    perf = c.where(F.col("Edition").isNotNull()).select("Edition", F.explode(F.array_distinct("Lineup")).alias("p"))
    exact = {r.Edition: r.n for r in perf.groupBy("Edition").agg(F.count_distinct("p").alias("n")).collect()}
    approx = {r.Edition: r.approx_performers for r in lineups.approx_distinct_performers(spark, small).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[e] - exact[e]) <= 0.05 * exact[e] for e in exact)
    for r in reports.approx_price_quantiles(spark, small).collect():
        vals = sorted(float(x.PriceDoor) for x in c.where((F.col("Edition") == r.Edition) & F.col("PriceDoor").isNotNull())
                      .select("PriceDoor").collect())
        assert r.n == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1


def test_top_performers_thresholds(spark, small):
    app = lineups.performer_appearances(spark, small).where(F.col("Edition").isNotNull()).collect()
    totals, counts = {}, {}
    for r in app:
        totals[r.Edition] = totals.get(r.Edition, 0) + r.events
        counts[(r.Edition, r.performer)] = r.events
    got = {(r.Edition, r.performer): r.approx_events for r in lineups.approx_top_performers(spark, small).collect()}
    for key, n in counts.items():
        t = totals[key[0]]
        if n >= 0.005 * t:
            assert key in got
        if n < 0.004 * t:
            assert key not in got
    assert all(abs(v - counts[k]) <= 0.001 * totals[k[0]] for k, v in got.items())


def test_edition_sample_bounds_and_repeatability(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    sample = reports.edition_sample(spark, d)
    again = reports.edition_sample(spark, d)
    def key(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())
    assert key(sample) == key(again)
    n = {r.Edition: r["count"] for r in clean.clean_events(spark, d).groupBy("Edition").count().collect()}
    k = {r.Edition: r["count"] for r in sample.groupBy("Edition").count().collect()}
    for e, total in n.items():
        assert abs(k.get(e, 0) - 0.01 * total) <= 4 * math.sqrt(total * 0.01 * 0.99) + 1


def test_crawl_reports_agree(spark, small):
    links = scrape.listing_links(spark, small)
    pages = spark.read.parquet(os.path.join(small, "detail_pages.parquet"))
    stored = {r.url for r in pages.select("url").collect()}
    linked = {r.event_url for r in links.select("event_url").collect()}
    assert {r.event_url for r in scrape.crawl_gaps(spark, small).collect()} == linked - stored
    assert {r.url for r in scrape.orphan_pages(spark, small).collect()} == stored - linked
    records = scrape.pages_to_raw_records(spark, small)
    assert records.count() == links.count()
    assert records.where(F.col("error") == "no_page").count() == links.where(~F.col("event_url").isin(list(stored))).count()


def test_venue_address_clusters(spark, odd):
    rows = clean.featured_rows(clean.raw_listings(spark, odd)).select(
        "Address", "LocationLabel", "Latitude", "Longitude").collect()
    addrs = sorted({r.Address for r in rows if r.Address is not None})
    parent = {a: a for a in addrs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = {}
    for r in rows:
        if r.Address is None:
            continue
        if r.LocationLabel is not None:
            by_key.setdefault(("label", r.LocationLabel), set()).add(r.Address)
        if r.Latitude is not None and r.Longitude is not None:
            by_key.setdefault(("coord", r.Latitude, r.Longitude), set()).add(r.Address)
    for members in by_key.values():
        first, *rest = sorted(members)
        for m in rest:
            ra, rb = find(first), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in addrs:
        groups.setdefault(find(a), []).append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.Address: (r.cluster, r.cluster_size) for r in network.venue_address_clusters(spark, odd).collect()}
    assert got == want


def test_versions_of_a_listing_are_counted_without_whole_rows(spark, small):
    plan = reports.duplicate_listings(spark, small)._jdf.queryExecution().executedPlan().toString()
    by = [line for line in plan.splitlines() if "hashpartitioning(Edition#" in line]
    assert by and not any("Lineup#" in line for line in by)
