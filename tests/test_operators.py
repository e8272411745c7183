"""Distributed operators checked against brute-force Python on small invented inputs."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from gigtable.functions.numbers import haversine_m
from gigtable.operators import graph, intervals, similarity, spatial, stats


def test_pair_counts(spark):
    lineups = [["A", "B", "C"], ["A", "B"], ["B", "A", "A"], ["C"], [], None, ["A", "B", "C"]]
    df = spark.createDataFrame([(x,) for x in lineups], "Lineup array<string>")
    got = {(r.a, r.b): r.events for r in graph.pair_counts(df, "Lineup").collect()}
    want = {}
    for x in lineups:
        for a, b in itertools.combinations(sorted(set(x or [])), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_pairs_are_made_by_generated_code(spark):
    df = spark.createDataFrame([(["A", "B", "C"],)], "Lineup array<string>")
    plan = graph.pair_counts(df, "Lineup")._jdf.queryExecution().executedPlan().toString()
    assert "transform(" not in plan


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    # a long chain (large diameter) plus random extra edges and isolated nodes
    edges = [(nodes[i], nodes[i + 1]) for i in range(40)]
    edges += [(rng.choice(nodes[50:100]), rng.choice(nodes[50:100])) for _ in range(30)]
    got = graph.connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                                     spark.createDataFrame(edges, "src string, dst string"))
    assert {r.id: r.component for r in got.collect()} == union_find(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    nodes = [f"p{i}" for i in range(40)]
    edges = {tuple(sorted((rng.choice(nodes[:30]), rng.choice(nodes[:30])))) for _ in range(70)}
    edges = [e for e in edges if e[0] != e[1]]
    got = {r.id: r.rank for r in graph.pagerank(spark.createDataFrame([(n,) for n in nodes], "id string"),
                                                spark.createDataFrame(edges, "src string, dst string"),
                                                tol=1e-9).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for a, b in edges:
        adj[idx[a], idx[b]] = adj[idx[b], idx[a]] = 1
    deg = adj.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        s = r[deg == 0].sum()
        contrib = adj.T @ np.where(deg > 0, r / np.maximum(deg, 1), 0)
        r = 0.15 / n + 0.85 * (contrib + s / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for name, i in idx.items():
        assert abs(got[name] - r[i]) / r[i] < 1e-6


def test_pagerank_settles_in_few_steps(spark, monkeypatch):
    # A made-up star with a long tail, on which plain iteration needs over 40 steps.
    edges = [(0, i) for i in range(1, 30)] + [(i, i + 1) for i in range(30, 60)] + [(29, 30)]
    states, keep = [], graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: states.append("miss" in df.columns) or keep(df))
    ranks = graph.pagerank(spark.range(62), spark.createDataFrame(edges, "src long, dst long"))
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 5e-4
    assert 5 * sum(states) <= 25


def test_overlapping_pairs(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(200):
        g = rng.choice(["x", "y", "z"])
        s = rng.randrange(0, 300)
        rows.append((g, s, s + rng.randrange(1, 60)))
    rows += [("x", 10, 20), ("x", 10, 20), ("x", 20, 30)]
    df = spark.createDataFrame(rows, "g string, s long, e long")
    got = {r.g: r.overlapping_pairs for r in intervals.overlapping_pairs(df, ["g"], "s", "e").collect()}
    want = {}
    for (g1, s1, e1), (g2, s2, e2) in itertools.combinations(rows, 2):
        if g1 == g2 and s1 < e2 and s2 < e1:
            want[g1] = want.get(g1, 0) + 1
    assert {k: v for k, v in got.items() if v} == want


def test_running_per_slot(spark):
    rows = [("e", 0, 60), ("e", 30, 61), ("e", 125, 130), ("f", 59, 61)]
    df = spark.createDataFrame(rows, "g string, s long, e long")
    got = {(r.g, r.slot_index): r.running for r in intervals.running_per_slot(df, "g", "s", "e", 60).collect()}
    assert got == {("e", 0): 2, ("e", 1): 1, ("e", 2): 1, ("f", 0): 1, ("f", 1): 1}


def test_slots_of_a_very_long_interval(spark):
    # Made-up minutes: an interval of about 1,000 years beside short ones, with a gap before the last.
    rows = [("e", 0, 60 * 8_766_000), ("e", 60 * 5000, 60 * 5002), ("f", 0, 1), ("f", 60 * 9, 60 * 10)]
    got = intervals.running_per_slot(spark.createDataFrame(rows, "g string, s long, e long"), "g", "s", "e", 60)
    assert {(r.g, r.running): r.n for r in got.groupBy("g", "running").agg(F.count_distinct("slot_index").alias("n")).collect()} == {
        ("e", 1): 8_765_998, ("e", 2): 2, ("f", 1): 2}


def test_overlaps_of_each_interval(spark):
    rng = random.Random(12)
    rows = [(i, rng.choice("xyz"), s := rng.randrange(0, 300), s + rng.randrange(1, 60)) for i in range(200)]
    rows += [(200, "x", 10, 20), (201, "x", 10, 20), (202, "x", 20, 30), (203, "alone", 1, 2)]
    df = spark.createDataFrame(rows, "i long, g string, s long, e long")
    got = {r.i: r.n for r in intervals.overlaps_of_each(df, ["g"], "s", "e", "n").collect()}
    assert got == {i: sum(i != j and g == h and s < f and t < e for j, h, t, f in rows) for i, g, s, e in rows}


def test_pairs_within_distance(spark):
    rng = random.Random(2)
    pts = [(f"v{i:02d}", 52.3 + rng.random() * 0.004, 4.9 + rng.random() * 0.006) for i in range(60)]
    df = spark.createDataFrame(pts, "k string, lat double, lon double")
    got = {(r.a, r.b) for r in spatial.pairs_within(df, "k", "lat", "lon", 100.0, 52.5).collect()}

    def dist(p, q):
        p1, p2 = math.radians(p[1]), math.radians(q[1])
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(q[2] - p[2]) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(a))
    want = {(p[0], q[0]) for p, q in itertools.combinations(pts, 2) if dist(p, q) <= 100.0}
    assert got == want and want


def test_similar_pairs_are_exact_and_complete(spark):
    rng = random.Random(9)
    vocab = [f"W{i}" for i in range(12)]
    names = set()
    while len(names) < 150:
        k = rng.randrange(1, 7)
        names.add(" ".join(rng.choice(vocab) for _ in range(k)))
    names = sorted(names)
    df = spark.createDataFrame([(1, n) for n in names], "g int, name string") \
        .withColumn("w", F.array_remove(F.split("name", " +"), ""))
    got = {(r.key_a, r.key_b): r.jaccard for r in similarity.similar_pairs(df, "g", "name", "w").collect()}
    want = {}
    for a, b in itertools.combinations(names, 2):
        sa, sb = set(a.split()), set(b.split())
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want[(a, b)] = j
    assert got == want and want


def test_similar_pairs_of_long_sets(spark):
    rng = random.Random(4)
    vocab = [f"W{i:02d}" for i in range(14)]
    sets = {f"n{i:03d}": frozenset(rng.sample(vocab, rng.randrange(7, 14))) for i in range(120)}
    df = spark.createDataFrame([(1, n, sorted(s)) for n, s in sets.items()], "g int, name string, w array<string>")
    for num, den in ((4, 5), (2, 3)):
        got = sorted(tuple(r) for r in similarity.similar_pairs(df, "g", "name", "w", num, den).drop("g").collect())
        assert got == [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in itertools.combinations(sets, 2)
                       if den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])]


def test_many_names_of_few_words(spark):
    """Comparing all names that share a word would take hundreds of millions of comparisons here."""
    sets = list(itertools.islice(itertools.combinations([f"W{i:02d}" for i in range(40)], 4), 0, None, 2))
    rows = [(" ".join(s), list(s)) for s in sets] + [(" ".join(reversed(sets[0])), list(sets[0]))]
    df = spark.createDataFrame(rows, "name string, w array<string>").withColumn("g", F.lit(1))
    assert [tuple(r) for r in similarity.similar_pairs(df, "g", "name", "w").collect()] == [(1, "W00 W01 W02 W03", "W03 W02 W01 W00", 1.0)]


def test_exact_quantiles(spark):
    rng = random.Random(4)
    rows = [(g, round(rng.random() * 40, 2)) for g in (1, 2) for _ in range(rng.randrange(1, 60))] + [(3, 5.0)]
    df = spark.createDataFrame(rows, "g int, v double").withColumn("v", F.col("v").cast("decimal(4,2)"))
    out = {r.g: r for r in stats.exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for g in (1, 2, 3):
        vals = [float(v) for gg, v in rows if gg == g]
        assert out[g].n == len(vals)
        for q in (0.25, 0.5, 0.75):
            assert abs(out[g][f"q{q}"] - float(np.percentile(vals, q * 100))) < 1e-9


def test_haversine_known_distance(spark):
    d = spark.range(1).select(haversine_m(F.lit(52.0), F.lit(4.0), F.lit(52.0), F.lit(4.001))).first()[0]
    assert abs(d - 68.46) < 0.1


def test_overlaps_shuffle_rows_once(spark):
    df = spark.createDataFrame([("a", "x", 1, 3), ("a", "y", 2, 4)], "g string, h string, s long, e long")
    both = intervals.overlaps_of_each(intervals.overlaps_of_each(df, ["g"], "s", "e", "n"), ["g", "h"], "s", "e", "m")
    assert both._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.h, r.n, r.m) for r in both.collect()) == [("x", 1, 0), ("y", 1, 0)]
