"""Which clean columns determine others, as proposals for new quality rules.

A try is a determinant's first and second column (the same one twice for a single column) and a dependent. Its exceptions are
the fewest rows to leave out so that rows equal in the determinant are equal in the dependent.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from gigtable.plans.clean import clean_events
from gigtable.sources.tables import materialize

Try = tuple[int, int, int]
COUNTS = "a int, b int, d int, left_out long"
#: One row in so many tells which tries are hopeless.
SUBSET = 16
#: About so many rows are compared together; a value in more rows than that is common.
TOGETHER = 50_000


def exceptions_within(table: pa.Table | pa.RecordBatch, tries: Collection[Try], only: dict[int, list[int]] | None = None) -> pa.Table:
    """The exceptions of each try among these rows of value hashes, in which 0 is NULL.

    For a determinant with a column in ``only``, just the rows with one of the values given there count.
    """
    codes, sizes, null, inside = {}, {}, {}, {}
    for c in {c for t in tries for c in t}:
        values, codes[c] = np.unique(table.column(f"v{c}").to_numpy(), return_inverse=True)
        sizes[c] = len(values)
        null[c] = int(np.searchsorted(values, 0)) if 0 in values else -1
        if only and c in only:
            inside[c] = np.isin(values, only[c])[codes[c]]
    dependents = defaultdict(list)
    for a, b, d in tries:
        dependents[a, b].append(d)
    found = []
    for (a, b), wanted in dependents.items():
        order = np.flatnonzero(np.logical_and.reduce([np.ones(table.num_rows, dtype=bool), *(inside[c] for c in {a, b} & inside.keys())]))
        key = codes[a][order] * sizes[b] + codes[b][order]
        order, key = order[np.argsort(key)], np.sort(key)
        new = np.flatnonzero(np.diff(key, prepend=-1))
        several = np.diff(new, append=len(key)) > 1
        group = np.repeat(np.arange(len(new)), np.diff(new, append=len(key)))
        rows, group = order[several[group]], group[several[group]]
        for d in wanted:
            value = codes[d][rows]
            given = value != null[d]
            pair, n = np.unique(group[given] * sizes[d] + value[given], return_counts=True)
            if len(pair):
                most = np.maximum.reduceat(n, np.flatnonzero(np.diff(pair // sizes[d], prepend=-1)))
                found.append((a, b, d, int(n.sum() - most.sum())))
    columns = [pa.array(x, t) for x, t in zip(zip(*found) if found else [[]] * 4, (pa.int32(), pa.int32(), pa.int32(), pa.int64()), strict=True)]
    return pa.table(columns, names=["a", "b", "d", "left_out"])


def summed(counts: DataFrame) -> Counter[Try]:
    rows = counts.groupBy("a", "b", "d").agg(F.sum("left_out").alias("n")).collect()
    return Counter({(r["a"], r["b"], r["d"]): r["n"] for r in rows})


def least_exceptions(values: DataFrame, tries: Collection[Try]) -> Counter[Try]:
    """At least so many exceptions has each try: those inside the batches of rows as they lie, so that nothing is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from exceptions_within(batch, tries).to_batches()

    return summed(values.mapInArrow(count, COUNTS)) if tries else Counter()


def common_values(values: DataFrame, columns: Collection[int]) -> dict[int, list[int]]:
    """Those values of each column that stand in more than ``TOGETHER`` rows."""
    each = values.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"v{c}").alias("value")) for c in columns])).alias("e"))
    often = each.groupBy("e.c", "e.value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TOGETHER).collect()
    return {c: [r["value"] for r in often if r["c"] == c] for c in columns}


def exceptions_by_count(values: DataFrame, tries: Collection[Try], common: dict[int, list[int]]) -> Counter[Try]:
    """The exceptions of each try where its determinant's values are common. Those are few, so only counts are shuffled."""
    known = F.array(*[F.col(c).isin(common.get(i, [])) for i, c in enumerate(values.columns)])
    each = F.explode(F.from_json(F.lit(str([list(t) for t in tries])), "array<array<int>>"))
    rows = values.select(F.array(*values.columns).alias("v"), known.alias("common")).select("v", "common", each.alias("t"))
    at = lambda i, of="v": F.get(of, F.get("t", F.lit(i)))
    counts = rows.where(at(0, "common") & at(1, "common") & (at(2) != 0)).groupBy(
        "t", at(0).alias("k1"), at(1).alias("k2"), at(2).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy("t", "k1", "k2").agg((F.sum("n") - F.max("n")).alias("left_out"))
    return summed(groups.select(*[F.get("t", F.lit(i)).alias(name) for i, name in enumerate("abd")], "left_out"))


def dealt_exceptions(parts: GroupedData, tries: Collection[Try], only: dict[int, list[int]]) -> Counter[Try]:
    return summed(parts.applyInArrow(lambda rows: exceptions_within(rows, tries, only), COUNTS))


def exceptions(values: DataFrame, tries: Collection[Try], most: dict[int, float]) -> Counter[Try]:
    """The exceptions of each try; of one with more than ``most`` of its dependent, perhaps only some of them, but more than that.

    Rows are dealt by one column for all determinants with it, so that equal rows meet. Those in which its value is common
    are dealt by the determinants' other column instead, and where that is common too, they are counted.
    """
    uses = Counter(c for a, b, _ in tries for c in {a, b})
    common = common_values(values, list(uses)) if tries else {}
    found, dealt, left = Counter(), {}, set(tries)
    for by in sorted(uses, key=lambda c: (len(common[c]), -uses[c], c)):
        mine = {t for t in left if by in t[:2]}
        rows = values.where(~F.col(f"v{by}").isin(common[by]))
        if mine and (n := rows.count()):
            rows = rows.select(*[f"v{c}" for c in sorted({c for t in mine for c in t})])
            found += dealt_exceptions(rows.groupBy(F.pmod(f"v{by}", F.lit(n // TOGETHER + 1))), mine, dict(dealt))
            left = {t for t in left if found[t] <= most[t[2]]}
        dealt[by] = common[by]
    left = {t for t in left if common[t[0]] and common[t[1]]}
    return found + exceptions_by_count(values, left, common) if left else found


def find_dependencies(df: DataFrame, most_error: float = 0.01) -> DataFrame:
    """(determinant, dependent, rows_checked, error) for every column that one or two others determine in all but ``most_error`` of the rows.

    A determinant's NULLs equal each other; rows count for a dependent where it is not NULL. Two columns are left out where one of
    them is enough. Values are compared by 64 bits of hash. Exceptions among some of the rows are exceptions among all, so whatever
    has too many of them inside single batches is settled without a shuffle. The driver holds a number per try.
    """
    names = df.columns
    value = lambda c: F.when(F.isnotnull(c), F.xxhash64(c)).otherwise(F.lit(0))
    values = materialize(df.select(*[value(c).alias(f"v{i}") for i, c in enumerate(names)]), "hashed_values")
    checked = values.agg(*[F.count_if(F.col(c) != 0) for c in values.columns]).first()
    most = {d: most_error * n for d, n in enumerate(checked)}
    few = values.where(F.pmod(F.hash(*values.columns), F.lit(SUBSET)) == 0)
    found: dict[Try, float] = {}
    for size in (1, 2):
        sets = [(c[0], c[-1]) for c in combinations(range(len(names)), size)]
        tries = {(a, b, d) for a, b in sets for d in range(len(names)) if d not in (a, b) and checked[d] and not {(a, a, d), (b, b, d)} & found.keys()}
        for rows in (few, values):
            least = least_exceptions(rows, tries)
            tries = {t for t in tries if least[t] <= most[t[2]]}
        counted = exceptions(values, tries, most)
        found |= {t: counted[t] / checked[t[2]] for t in tries if counted[t] / checked[t[2]] <= most_error}
    rows = [(names[a] if a == b else f"{names[a]},{names[b]}", names[d], checked[d], e) for (a, b, d), e in sorted(found.items())]
    return df.sparkSession.createDataFrame(rows, "determinant string, dependent string, rows_checked long, error double")


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_dependencies(clean_events(spark, tables_dir))


cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package
