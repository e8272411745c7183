"""Learnt page selectors: against the hand-written ones on held-out pages, and on small made-up pages."""

import pytest

from gigtable.operators import selectors
from gigtable.plans import extraction, scrape
from gigtable.plans.preset import RAW_FIELDS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_learnt_places_find_what_written_selectors_find(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = {r["page_id"]: r for r in scrape.event_page_fields(spark, d).where("error is null").collect()}
    found = [(r, want[r["page_id"]]) for r in extraction.learned_page_selectors(spark, d).collect() if r["page_id"] in want]
    same = lambda f, a, b: selectors.comparable(a, f == "capacity") == selectors.comparable(b, f == "capacity")
    for known in (True, False):
        pairs = [same(f, got[f], page[f]) for got, page in found for f in RAW_FIELDS if (page[f] is not None) == known]
        assert len(pairs) > 100 and sum(pairs) >= 0.98 * len(pairs)


def test_a_changed_layout_gets_its_own_place(spark):
    # Made-up pages: the price moved from a list to a table; a look-alike stands in the side column.
    old = '<div class="side"><b class="p">9</b></div><ul id="e"><li>Door<li class="p">{}</ul>'
    new = '<div class="side"><b class="p">9</b></div><table id="e"><tr><td>Price</td><td>{}</td></tr></table>'
    rows = [(i, (old if i % 3 else new).format(f"{i},00"), f" {i},00") for i in range(60)] + [(99, "<p>nothing here", None), (98, None, "5")]
    pages = spark.createDataFrame(rows, "page_id long, html string, price string")
    learnt = selectors.learn_places(pages, ["price"])
    assert learnt.count() == 2
    got = selectors.extract_places(pages, learnt, ["price", "other"], keep=["page_id"]).collect()
    assert {r["page_id"]: r["price"] for r in got} == {i: f"{i},00" for i in range(60)} | {99: None, 98: None}


def test_no_known_pages(spark):
    assert selectors.learn_places(spark.createDataFrame([], "html string, price string"), ["price"]).collect() == []
