"""The comparison of sources against a plain version over all terms and pairs."""

import re
from collections import Counter, defaultdict

import pytest

from gigtable.llm.divergence import compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(text.translate(LOWER))
        groups[lang].add(source)
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(q[t] - p[s][t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(30, 50), (2, 3), (10_000, 50)])
def test_sources_match_a_plain_version(spark, odd, least, top):
    # Made-up rows: nulls, a group without terms, copies within and between sources, other letters.
    more = [(None, None, None), ("xx", "only digits", "123 456"), ("en", None, "the The THE thé"), *[("en", s, "copied Text") for s in "abab" for _ in range(20)]]
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "source", "text").unionByName(spark.createDataFrame(more, "lang string, source string, text string"))
    got = compare_sources(docs, least, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain([tuple(r) for r in docs.collect()], least, top)


def test_no_documents(spark):
    assert compare_sources(spark.createDataFrame([], "lang string, source string, text string, term int")).collect() == []
