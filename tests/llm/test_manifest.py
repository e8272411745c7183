"""The manifest against a plain version that keeps every level. All rows are made up."""

from collections import defaultdict
from hashlib import sha256

import pytest

from gigtable.llm import manifest

DOC = "doc_id long, text string, lang string, source string, n_chars long, received string, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """Root of all nodes, and the siblings of each on every level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, own, strict=True):
            run = i // 16 * 16
            path += nodes[run:i] + nodes[i + 1:run + 16]
        own = [i // 16 for i in own]
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r[3]].append((r[0] is not None, r[0] or 0, leaf(*r[:5]), r))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[2] for x in sorted(sources[s], key=lambda x: x[:3])]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    return sorted((str(x[3][0]), x[2], trees[s][0], root, h(*path, *up), (x[3][5] == x[3][1]))
                  for s, up in zip(names, above, strict=True) for x, path in zip(sorted(sources[s], key=lambda x: x[:3]), trees[s][1], strict=True))


@pytest.mark.parametrize("sizes", [[1], [16, 17], [4097, 1, 300, *[1] * 20]])
def test_proofs_match_a_plain_version(spark, sizes):
    rows = []
    for k, n in enumerate(sizes):
        source = None if k == 1 else "" if k == 2 else f"é{k}"
        rows += [(i * len(sizes) + k, f"Text {i}", None if i % 7 else "en", source, i, "changed" if i % 5 == 0 else f"Text {i}", "clash") for i in range(n)]
    if len(sizes) > 2:
        rows += [(None, None, None, None, None, None, None), (5, "twice", "en", "é0", 1, "twice", "x"), (5, "twice", "en", "é0", 1, "twice", "x")]
    got = manifest.verified_documents(spark.createDataFrame(rows, DOC).repartition(4), "received").collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got) == plain(rows)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_no_documents(spark):
    assert manifest.verified_documents(spark.createDataFrame([], DOC), "received").collect() == []
