"""Extraction from invented agenda and detail pages."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from gigtable.operators import html
from gigtable.plans.preset import EVENT_PAGE, RAW_FIELDS, SITE
from gigtable.plans.scrape import listing_links_of, page_fields

# Invented pages in the agenda site's layout, with look-alike elements outside the event block.
FULL_PAGE = """<html><head><script>var t = "<div id='eventinfo'><span itemprop='name'>no</span></div>";</script></head>
<body><div class="sidebar"><div class="titlewithnav">Sidebar</div><span itemprop="name">Elsewhere</span></div>
<div id="eventinfo"><div class="titlewithnav">NHF Night &amp; Day </div>
<meta itemprop="startDate" content="2006-10-20T22:00"><meta itemprop="endDate" content="2006-10-21T05:00">
<span itemprop="name">Not the venue</span>
<div itemprop="location"><span itemprop="name">Dock</span><div itemprop="address">
<span itemprop="streetAddress">Canal 1</span><br><span itemprop="addressLocality">Havenstad</span><br>
<span itemprop="addressRegion">NL</span></div>
<meta itemprop="latitude" content="52.3"><meta itemprop="longitude" content="4.9"></div>
<div class="table-partydetail"><div class="label-partydetail" title="Genre indication">Genre</div>
<div class="value-partydetail">Dub, house</div></div>
<div class="table-partydetail"><div class="label-partydetail">Capacity</div><div class="value-partydetail">ca. 1.200 people</div></div>
<div itemprop="offers">Presale: <b>9,50</b> excl. fee<span>Door:  14,00</span></div>
<div class="lineup-partydetail"><div>Ana, Bo<br>Cy</div><p>more acts tba</div>
<span class="red smallfont">SOLD OUT</span><p>unclosed paragraph</div></body></html>"""

BARE_PAGE = """<html><body><div id="eventinfo"><div class="titlewithnav">Only a title</div>
<div class="table-partydetail"><div class="value-partydetail">first table</div></div></div></body></html>"""


def test_full_page_fields():
    err, vals = html.extract_record(FULL_PAGE, EVENT_PAGE)
    got = dict(zip(RAW_FIELDS, vals))
    assert err is None
    assert got["name"] == "NHF Night & Day "
    assert (got["start_date"], got["end_date"]) == ("2006-10-20T22:00", "2006-10-21T05:00")
    assert (got["location"], got["address"], got["locality"], got["country"]) == ("Dock", "Canal 1", "Havenstad", "NL")
    assert (got["latitude"], got["longitude"]) == ("52.3", "4.9")
    assert got["capacity"] == "1200"
    assert got["price"] == "Presale: 9,50 excl. feeDoor:  14,00"
    assert got["genre"] == "Dub, house"
    assert got["lineup"] == "Ana, BoCy"
    assert got["state"] == "SOLD OUT"


def test_missing_blocks_give_nulls():
    err, vals = html.extract_record(BARE_PAGE, EVENT_PAGE)
    got = dict(zip(RAW_FIELDS, vals))
    assert err is None and got["name"] == "Only a title"
    assert all(got[f] is None for f in RAW_FIELDS if f != "name")
    assert html.extract_record(None, EVENT_PAGE)[0] == "no_html"
    # the script holds markup that looks like the event block; it is not an element
    assert html.extract_record("<script>'<div id=\"eventinfo\"></div>'</script><p>x", EVENT_PAGE)[0] == "no_scope"


def test_links_on_a_listing_page(spark):
    page = ('<div><a class="list-group-item agendaitem" href="/party.p/1/a">A</a>'
            '<a class="list-group-item agendaitem" href="/party.p/1/a">A again</a>'
            '<a class="list-group-item" href="/party.p/2/b">wrong class</a>'
            '<a class="list-group-item agendaitem" href="/other/3">wrong prefix</a>'
            '<a class="list-group-item agendaitem">no href</a>'
            '<!-- <a class="list-group-item agendaitem" href="/party.p/9/c">commented</a> -->'
            '<a class="list-group-item agendaitem" href="/party.p/4/d?x=1&amp;y=2">D</a></div>')
    df = spark.createDataFrame([(7, 2006, page), (8, 2007, None)], "page_id long, year int, html string")
    got = [tuple(r) for r in listing_links_of(df, SITE).orderBy("page_id", "pos").collect()]
    assert got == [(7, 2006, 0, "/party.p/1/a", "https://agenda.example.org/party.p/1/a"),
                   (7, 2006, 1, "/party.p/1/a", "https://agenda.example.org/party.p/1/a"),
                   (7, 2006, 2, "/party.p/4/d?x=1&y=2", "https://agenda.example.org/party.p/4/d?x=1&y=2")]


def render(rec):
    """An invented detail page carrying one raw record."""
    esc = lambda v: v.replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;")
    parts = ['<html><body><div id="eventinfo">']
    if rec["name"] is not None:
        parts.append(f'<div class="titlewithnav">{esc(rec["name"])}</div>')
    for f, prop in (("start_date", "startDate"), ("end_date", "endDate")):
        if rec[f] is not None:
            parts.append(f'<meta itemprop="{prop}" content="{esc(rec[f])}">')
    parts.append('<div itemprop="location">')
    if rec["location"] is not None:
        parts.append(f'<span itemprop="name">{esc(rec["location"])}</span>')
    parts.append("</div>")
    return "".join(parts) + "</div></body></html>"


def test_round_trip_through_pages(spark):
    recs = [{"name": "NHF A & B <3 ", "start_date": "2006-10-20T22:00", "end_date": None, "location": "Dock"},
            {"name": None, "start_date": None, "end_date": "x", "location": None},
            {"name": " spaced  ", "start_date": "2006-10-20", "end_date": "2006-10-21T--:--", "location": "Café"}]
    pages = spark.createDataFrame([(i, f"u{i}", render(r)) for i, r in enumerate(recs)], "page_id long, url string, html string")
    out = {r.page_id: r for r in page_fields(pages).collect()}
    for i, r in enumerate(recs):
        for f in ("name", "start_date", "end_date", "location"):
            assert getattr(out[i], f) == r[f]


def test_pages_of_a_batch_are_taken_one_at_a_time():
    batch = pa.record_batch({"html": ["x" * 100_000] * 100})
    for texts in (html.in_turn(batch.column("html")), (row["html"] for row in html.rows_in_turn(batch))):
        tracemalloc.start()
        length = sum(map(len, texts))
        _, most = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert length == 10_000_000 and most < 1_000_000
