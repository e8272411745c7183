"""Cutting run-together names where the parts are names that occur elsewhere."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from math import log

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOINER = "&"  #: dropped where it stands alone between two names


def best_cut(words: Sequence[str], known: dict[tuple[int, int], float]) -> list[str]:
    """The most likely names that ``words`` consist of, by dynamic programming from the end.

    ``known`` has the log-probability of every run of words (first, end) that is a name. Probabilities within a billionth
    of each other are equal; then fewer names win, then the longer first one.
    """
    n = len(words)
    best: list[tuple[float, int, int] | None] = [None] * n + [(0.0, 0, n)]
    for i in reversed(range(n)):
        tries = [(known[i, j] + rest[0], -rest[1] - 1, j) for j in range(i + 1, n + 1) if (i, j) in known and (rest := best[j])]
        if words[i] == JOINER and n > 1:
            # Alone at a cut it is no name; the names after it stay as they are.
            tries = [t for t in tries if t[2] > i + 1]
            if rest := best[i + 1]:
                tries.append((rest[0], -rest[1], i + 1))
        if tries:
            top = max(t[0] for t in tries)
            chance, names, end = max((t for t in tries if t[0] >= top - 1e-9), key=lambda t: t[1:])
            best[i] = (chance, -names, end)
    names, i = [], 0
    while i < n:
        end = best[i][2]
        if end > i + 1 or words[i] != JOINER or n == 1:
            names.append(" ".join(words[i:end]))
        i = end
    return names or [" ".join(words)]


def cut_joined_names(parts: DataFrame) -> DataFrame:
    """(part, names) for each distinct ``part`` that is better read as several names.

    ``parts`` has a column ``part`` with a row for every occurrence. A name's probability is its share of all rows, so a part is
    cut where the product of its names' shares is greater than its own share. Only runs of words that are
    themselves parts are gathered, found by a join; no dictionary goes to the tasks. No rows give no rows.
    """
    counts = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    total = F.broadcast(parts.agg(F.count(F.lit(1)).alias("total")))  # a single row
    words = counts.where(F.contains("part", F.lit(" "))).select("part", F.split("part", " ").alias("words"))
    starts = words.select("part", "words", F.posexplode("words").alias("first", "_"))
    runs = starts.select("part", "first", F.explode(F.transform(F.sequence(F.col("first") + 1, F.size("words")), lambda end: F.struct(
        end.alias("end"), F.array_join(F.slice("words", F.col("first") + 1, end - F.col("first")), " ").alias("name")))).alias("run"))
    found = runs.select("part", "first", "run.*").join(counts.withColumnRenamed("part", "name"), "name").crossJoin(total)
    known = found.groupBy("part").agg(F.collect_list(F.struct("first", "end", (F.col("n") / F.col("total")).alias("share"))).alias("known"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, runs in zip(batch.column("part").to_pylist(), batch.column("known").to_pylist(), strict=True):
                names = best_cut(part.split(" "), {(r["first"], r["end"]): log(r["share"]) for r in runs})
                if names != [part]:
                    rows.append((part, names))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.string()))], ["part", "names"])

    return known.where(F.size("known") > 1).mapInArrow(cut, "part string, names array<string>")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
