"""Dependencies between columns and dense areas, against plain versions over all sets and pairs."""

from collections import Counter, defaultdict
from itertools import combinations
from math import asin, cos, radians, sin, sqrt

from gigtable.plans import clean, dependencies, network


def plain_dependencies(rows, names, most):
    found = {}
    for size in (1, 2):
        for left in combinations(range(len(names)), size):
            for d in set(range(len(names))) - set(left):
                if size == 2 and any(((c,), d) in found for c in left):
                    continue
                groups, n = defaultdict(Counter), 0
                for r in rows:
                    if r[d] is not None:
                        groups[tuple(repr(r[c]) for c in left)][repr(r[d])] += 1
                        n += 1
                if n and (error := 1 - sum(max(g.values()) for g in groups.values()) / n) <= most + 1e-12:
                    found[left, d] = (n, round(error, 9))
    return {(",".join(names[c] for c in left), names[d]): v for (left, d), v in found.items()}


def test_dependencies_match_a_plain_search(spark, odd):
    df = clean.clean_events(spark, odd).limit(1500).persist()
    rows = [tuple(r) for r in df.collect()]
    got = {(r[0], r[1]): (r[2], round(r[3], 9)) for r in dependencies.find_dependencies(df).collect()}
    assert got == plain_dependencies(rows, df.columns, 0.01)
    # Made-up rows: an empty array is a value, NULL is none; b follows from a but for one row in a hundred.
    made = spark.createDataFrame([(i % 7, i % 7 if i != 50 else 9, [] if i % 7 else None, None) for i in range(100)], "a int, b int, c array<int>, d int")
    assert {(r[0], r[1]): r[2:] for r in dependencies.find_dependencies(made).collect()}["a", "b"] == (100, 0.01)


def listings(spark, n=1500):
    """Made-up rows: a place has one town but for a few rows, day and place together have one price, most names are rare or NULL."""
    rows = [(i % 5, i * 7 % 23, (i * 7 % 23) // 4 if i % 97 else 9, (i % 5) * (i * 7 % 23) % 11, f"name {i * i % 701}" if i % 4 else None, i % 89 == 0) for i in range(n)]
    return spark.createDataFrame(rows, "day int, place int, town int, price int, name string, closed boolean")


def test_dependencies_of_common_and_rare_values(spark, monkeypatch):
    df = listings(spark)
    monkeypatch.setattr(dependencies, "TOGETHER", 20)
    got = {(r[0], r[1]): (r[2], round(r[3], 9)) for r in dependencies.find_dependencies(df, 0.05).collect()}
    assert got == plain_dependencies([tuple(r) for r in df.collect()], df.columns, 0.05)
    assert {("place", "town"), ("day,place", "price")} <= got.keys()


def test_hopeless_tries_end_without_a_shuffle(spark, monkeypatch):
    counted, whole = [], dependencies.exceptions
    monkeypatch.setattr(dependencies, "exceptions", lambda values, tries, most: counted.extend(tries) or whole(values, tries, most))
    dependencies.find_dependencies(listings(spark))
    assert (0, 1, 3) in counted
    assert not {(0, 0, 1), (0, 0, 4), (2, 3, 4)} & set(counted)


def test_hotspots_match_all_pairs(spark, odd):
    rows = network.event_hotspots(spark, odd).collect()
    places = Counter((r["Latitude"], r["Longitude"]) for r in clean.inside_city_box(spark, odd).collect())

    def distance(a, b):
        h = sin(radians(b[0] - a[0]) / 2) ** 2 + cos(radians(a[0])) * cos(radians(b[0])) * sin(radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6_371_000 * asin(min(1, sqrt(h)))

    near = {a: [b for b in places if distance(a, b) <= 400] for a in places}
    cores = {a for a, bs in near.items() if len(bs) >= 5}
    area = {}
    for core in sorted(cores):
        todo = [core] if core not in area else []
        while todo:
            if (at := todo.pop()) not in area:
                area[at] = core
                todo += [b for b in near[at] if b in cores]
    for a in places.keys() - cores:
        area[a] = area[min((distance(a, b), b) for b in near[a] if b in cores)[1]] if cores & set(near[a]) else None
    assert cores and {(r[0], r[1]): (r[2], r[3], (r[4], r[5]) if r[4] else None) for r in rows} == {a: (n, a in cores, area[a]) for a, n in places.items()}
