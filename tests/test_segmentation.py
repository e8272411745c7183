"""Whole names in line-ups, against a search through every way to cut a part. All names are made up."""

import re
from collections import Counter
from itertools import combinations
from math import log

import pytest

from gigtable.plans import clean, lineups


def plain_parts(text):
    t = re.sub(r"[ \t\n\x0b\f\r]+", " ", re.sub(r"\(.*?\)", "", re.sub("[’�']", "", text)).upper()).replace("|-|", ",")
    return [x.strip(" ") for x in re.sub(r"(?:(?<=[ ,])|^)(?:VS\.?|EN|B2B)(?=$|[ ,])", ",", t).split(",") if x.strip(" ")]


def plain_names(part, counts, total):
    words, ways = part.split(" "), []
    for k in range(len(words)):
        for cuts in combinations(range(1, len(words)), k):
            ends = [0, *cuts, len(words)]
            names = [" ".join(words[a:b]) for a, b in zip(ends, ends[1:])]
            names = [x for x in names if x != "&"] if k else names
            if names and all(counts[x] for x in names):
                ways.append((sum(log(counts[x] / total) for x in names), names))
    best = max(w[0] for w in ways)
    equal = [names for chance, names in ways if chance >= best - 1e-9]
    return max(equal, key=lambda names: (-len(names), [len(x) for x in names]))


def check(rows):
    rows = [(r["raw_lineup"], r["performers"]) for r in rows]
    parts = {t: plain_parts(t) for t, _ in rows}
    counts = Counter(p for t, _ in rows for p in parts[t])
    total = sum(counts.values())
    cut = {p: plain_names(p, counts, total) if p.count(" ") < 12 else None for p in counts}
    for text, names in rows:
        if all(cut[p] for p in parts[text]):
            assert names == [x for p in parts[text] for x in cut[p]], text
    return {t: n for t, n in rows}


def test_cut_names_match_a_full_search(spark):
    texts = ["Mia Enders, Kolo", "Mia Enders", "Kolo", "Kolo", "Mia Enders Kolo", "Kolo & Mia Enders", "Kolo &", "&", "& &", "", "  ,vs", "DJ Ü vs. Kolo|-|Mia  Enders (live) EN",
             "A", "B", "A B", "A B A B", "C D", "C", "D", "A & B", "Kolo b2b\tTen vs", "VSOP en Enya"] + ["A", "B", "Mia Enders", "Kolo"] * 9
    got = check(lineups.whole_names(spark.createDataFrame([(t,) for t in texts], "raw_lineup string")).collect())
    assert got["Mia Enders Kolo"] == ["MIA ENDERS", "KOLO"] and got["VSOP en Enya"] == ["VSOP", "ENYA"] and got[""] == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_line_ups(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = lineups.whole_lineup_names(spark, d).collect()
    assert len(rows) == clean.drop_umbrella_rows(spark, d).where("lineup is not null").count()
    check(rows)
