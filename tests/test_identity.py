"""Venue identity, judged over all pairs of records."""

from itertools import combinations

import numpy as np
import pytest

from gigtable.operators import linkage
from gigtable.plans import clean, identity


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_of_each_kind(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = clean.featured_rows(clean.raw_listings(spark, d)).select("LocationLabel", "Address", "Latitude", "Longitude").collect()
    at = {}
    for label, address, lat, lon in rows:
        if label and label.strip(" ") and address is not None:
            at.setdefault((label, address), set()).update([(lat, lon)] if lat is not None and lon is not None else [])
    got = {(r["LocationLabel"], r["Address"]): r["venue_id"] for r in identity.venue_identity(spark, d).collect()}
    assert got.keys() == at.keys()
    kinds = {"contained": [], "same place": [], "no common word": [], "elsewhere": []}
    words = {k: set(k[0].upper().split(" ")) - {""} for k in at}
    for a, b in combinations(at, 2):
        one = got[a] == got[b]
        if a[1] == b[1] and (words[a] <= words[b] or words[b] <= words[a]):
            kinds["contained"].append(one)
        if a[0] == b[0] and at[a] & at[b]:
            kinds["same place"].append(one)
        if a[1] == b[1] and not words[a] & words[b]:
            kinds["no common word"].append(not one)
        if a[1] != b[1] and a[0] != b[0]:
            kinds["elsewhere"].append(not one)
    assert len(kinds["contained"]) >= 20
    assert all(np.mean(v) >= (0.99 if k == "elsewhere" else 0.95) for k, v in kinds.items() if len(v) >= 20), {k: (len(v), np.mean(v)) for k, v in kinds.items() if v}


def test_two_venues_at_one_address_stay_apart(spark):
    # Made-up venues: every address has a bar and a club, each also with an annex.
    rows = [(f"{kind} Name{i}{kind}{annex}", f"Street {i}", 1.0 + i, 2.0) for i in range(30) for kind in ("Bar", "Club") for annex in ("", " Annex")]
    rows += [("Club Name0Club", "Street 0 Rear", 1.0, 2.0), (None, "Street 1", 1.0, 2.0), ("  ", "Street 1", 1.0, 2.0), ("Bar", None, None, None)]
    got = {(r[0], r[1]): r[2] for r in identity.identify_venues(spark.createDataFrame(rows, "LocationLabel string, Address string, Latitude double, Longitude double")).collect()}
    assert len(got) == 121 and len(set(got.values())) == 60
    assert got["Club Name0Club", "Street 0 Rear"] == got["Club Name0Club Annex", "Street 0"] != got["Bar Name0Bar Annex", "Street 0"]


def test_weights_of_a_known_mixture(spark):
    # Of 1,000 made-up candidate pairs 600 are matches, which agree in nine of ten cases; others agree in one of ten.
    pairs = spark.createDataFrame([(int(i < 540 or 600 <= i < 640), int(i % 10 < 9 if i < 600 else i % 10 < 1)) for i in range(1000)], "x int, y int")
    chance = spark.createDataFrame([(int(i % 10 == 0), int(i // 10 % 10 == 0)) for i in range(1000)], "x int, y int")
    prior, added = linkage.match_weights(pairs, chance, {"x": 2, "y": 2})
    assert prior == pytest.approx(np.log(1.5), abs=0.2) and added["x"] == pytest.approx([np.log(1 / 9), np.log(9)], abs=0.3)
