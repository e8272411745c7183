"""Crawl and quality reports over small tables written here, with the expected rows by hand.

All pages, prices and events are made up for the tests.
"""

import datetime as dt

import pytest

from gigtable.operators import html
from gigtable.plans import extraction, rawstore, scrape
from gigtable.plans.preset import EVENT_PAGE, RAW_FIELDS

ORIGIN = "https://agenda.example.org"
DAY = [dt.datetime(2020, 1, d) for d in range(1, 10)]
RAW = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", year int, crawled_at timestamp, source_file string"


def event(name, state=None, block="section"):
    red = f'<span class="red smallfont">{state}</span>' if state else ""
    return f'<{block} id="eventinfo"><div class="titlewithnav">{name}</div>{red}</{block}>'


def agenda(*hrefs):
    return "".join(f'<a class="list-group-item agendaitem" href="{h}">x</a>' for h in hrefs)


def listing(**values):
    fields = dict.fromkeys(RAW_FIELDS) | {"year": 2020, "crawled_at": DAY[0], "source_file": "a"} | values
    return tuple(fields.values())


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("crawl"))
    agendas = [(1, f"{ORIGIN}/agenda/2019?page=1", 2019, DAY[0], agenda("/party.php?p=1", "/party.php?p=2", "/party.php?p=1")),
               (2, f"{ORIGIN}/agenda/2019?page=1", 2019, DAY[3], agenda("/party.php?p=3")),
               (3, f"{ORIGIN}/agenda/2020?page=1", 2020, DAY[1], "<p>no links</p>")]
    pages = [(1, f"{ORIGIN}/party.php?p=1", DAY[0], 200, event("One")),
             (2, f"{ORIGIN}/party.php?p=1", DAY[1], 200, event("One", "SOLD OUT")),
             (3, f"{ORIGIN}/party.php?p=1", DAY[1], 200, event("One again", "SOLD OUT ")),
             (4, f"{ORIGIN}/party.php?p=2", DAY[0], 200, event("Two")),
             (5, f"{ORIGIN}/party.php?p=2", DAY[2], 404, None),
             (6, "https://other.example.net/x", DAY[0], 200, "<p>no event</p>"),
             (7, "https://other.example.net/y", DAY[0], 200, None)]
    spark.createDataFrame(agendas, "page_id long, url string, year int, fetched_at timestamp, html string").write.parquet(f"{root}/listing_pages.parquet")
    spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, http_status int, html string").write.parquet(f"{root}/detail_pages.parquet")
    return root


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols or df.columns).collect()), key=repr)


def test_latest_page_per_url(spark, crawl):
    assert rows(scrape.latest_page_per_url(spark, crawl), "page_id", "fetched_at", "http_status", "fetch_count") == [
        (3, DAY[1], 200, 3), (5, DAY[2], 404, 2), (6, DAY[0], 200, 1), (7, DAY[0], 200, 1)]


def test_refetch_queue(spark, crawl):
    assert rows(scrape.refetch_queue(spark, crawl)) == [
        (f"{ORIGIN}/party.php?p=2", "http_404", DAY[2]), (f"{ORIGIN}/party.php?p=3", "never_fetched", None),
        ("https://other.example.net/x", "no_scope", DAY[0]), ("https://other.example.net/y", "no_html", DAY[0])]


def test_records_come_from_the_latest_fetch(spark, crawl):
    assert rows(scrape.pages_to_raw_records(spark, crawl), "page_id", "pos", "error", "name", "state") == [
        (1, 0, None, "One again", "SOLD OUT "), (1, 1, "no_html", None, None), (1, 2, None, "One again", "SOLD OUT "),
        (2, 0, "no_page", None, None)]


def test_no_page_source_is_shuffled(spark, crawl):
    latest = scrape.latest_parsed(spark.read.parquet(f"{crawl}/detail_pages.parquet"), EVENT_PAGE)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "html" not in plan[:plan.index("MapInArrow")]


def test_duplicate_links_and_links_per_edition(spark, crawl):
    assert rows(scrape.duplicate_links(spark, crawl)) == [(1, f"{ORIGIN}/party.php?p=1", 2, 0)]
    assert rows(scrape.links_per_edition(spark, crawl)) == [(2019, 2, 4, 3), (2020, 1, 0, 0)]


def test_page_state_changes(spark, crawl):
    assert rows(scrape.page_state_changes(spark, crawl)) == [(f"{ORIGIN}/party.php?p=1", 1, 2, None, "SOLD OUT", DAY[1])]


def test_extraction_coverage(spark, crawl):
    got = {r.field: (r.year, r.records, r.present, r.share) for r in scrape.extraction_coverage(spark, crawl).collect()}
    assert set(got) == set(RAW_FIELDS)
    assert got["name"] == got["state"] == (2019, 2, 2, 1.0) and got["genre"] == (2019, 2, 0, 0.0)


def test_agenda_crawl_plan(spark, crawl):
    assert rows(scrape.agenda_crawl_plan(spark, crawl, [2020, 2019, 2021, 2019])) == [
        (2019, f"{ORIGIN}/agenda/2019?page=1", 2, DAY[3]), (2020, f"{ORIGIN}/agenda/2020?page=1", 1, DAY[1]),
        (2021, f"{ORIGIN}/agenda/2021?page=1", 0, None)]


def test_extraction_by_site(spark, crawl):
    spec = {"fields": [{"name": "first", "steps": [{"tag": "p"}]}, {"name": "second", "steps": [{"tag": "p", "nth": 1}]}]}
    got = extraction.extract_by_site(spark.read.parquet(f"{crawl}/detail_pages.parquet"), {"Other.example.net": spec})
    assert rows(got.where("page_id in (1, 6, 7)"), "page_id", "site", "error", "field", "value") == [
        (1, "agenda.example.org", "no_spec", None, None), (6, "other.example.net", None, "first", "no event"),
        (6, "other.example.net", None, "second", None), (7, "other.example.net", "no_html", "first", None),
        (7, "other.example.net", "no_html", "second", None)]
    everything = extraction.configurable_page_extraction(spark, crawl)
    assert rows(everything.where("field = 'page_title' or field is null"), "page_id") == [(i,) for i in range(1, 8)]


def test_pages_without_fields_still_report_errors():
    assert html.extract_record("<p></p>", html.PageSpec(fields=(), scope=EVENT_PAGE.scope)) == ("no_scope", [])


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    data = [listing(name="A", state="open", price="Door: 10,00"), listing(name="A", state="open", price="Door: 10,00"),
            listing(name="B", state="open"),
            listing(name=" A", state="SOLD OUT", price="Door: 10,00 ", crawled_at=DAY[1], source_file="b"),
            listing(name="B", state="open ", crawled_at=DAY[1], source_file="b")]
    spark.createDataFrame(data, RAW).write.parquet(f"{root}/raw_listings.parquet")
    return root


def test_crawl_files_summary(spark, store):
    assert rows(rawstore.crawl_files_summary(spark, store)) == [("a", 2020, DAY[0], DAY[0], 3, 2), ("b", 2020, DAY[1], DAY[1], 2, 2)]


def test_recrawl_changes(spark, store):
    changes = rawstore.recrawl_changes(spark, store)
    assert rows(changes, "name", "field", "old_value", "new_value", "first_crawled_at", "last_crawled_at") == [
        ("A", "state", "open", "SOLD OUT", DAY[0], DAY[1])]


def test_merge_keeps_the_latest_version(spark, store):
    assert rows(rawstore.merge_recrawled_listings(spark, store), "name", "state", "crawled_at") == [
        (" A", "SOLD OUT", DAY[1]), ("B", "open ", DAY[1])]
