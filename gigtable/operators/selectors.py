"""Learning where fields stand on the pages of a site, from pages whose values are known.

A *place* names an element by the elements around it, such as
``div[id=eventinfo]/div/meta[itemprop=startDate] @content #1``: the path from the nearest element with an
id, an attribute (or the text), and either its number among the elements with that path or the text of the
element before it. Places that hold known values are counted over all pages, the most frequent are tried on every
page, and each field keeps a short list: the best place, then those that find what the ones before them miss.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from gigtable.operators.html import _Page, in_turn, rows_in_turn

#: Attributes that say what an element is for.
MARKS = ("id", "class", "itemprop", "property", "name", "title")
LONGEST_PATH, LONGEST_LABEL = 8, 40
_NO_DIGIT = re.compile(r"\D")


def element_places(page: _Page) -> Iterator[tuple[int, str, str]]:
    """(element, path with its number, path with the label before it) of every element."""
    steps: list[tuple[str, ...]] = []
    seen: Counter[tuple[str, ...]] = Counter()
    last_child: dict[int, int] = {}
    for i, tag in enumerate(page.tag):
        above, attrs = page.parent[i], page.attrs[i]
        step = tag + "".join(f"[{k}={attrs[k]}]" for k in MARKS if k in attrs)
        path = (step,) if "id" in attrs or above < 0 else (*steps[above], step)[-LONGEST_PATH:]
        steps.append(path)
        seen[path] += 1
        before = last_child.get(above)
        last_child[above] = i
        label = page.text(before).strip() if before is not None and page.t1[before] - page.t0[before] == 1 else ""
        name = "/".join(path)
        yield i, f"{name} #{seen[path]}", f"{name} after {label}" if 0 < len(label) <= LONGEST_LABEL else ""


def comparable(value: str | None, digits: bool) -> str | None:
    """``value`` as it counts for equality: without outer spaces, or only its digits."""
    return value if value is None else _NO_DIGIT.sub("", value) if digits else value.strip(" ")


def holding_places(html: str, known: dict[str, str | None], digits: frozenset[str]) -> set[tuple[str, str]]:
    """(field, place) for every place on the page that holds the known value of a field."""
    page, wanted = _Page(html), defaultdict(list)
    for field, value in known.items():
        if value := comparable(value, field in digits):
            wanted[value].append(field)
    longest = max(map(len, wanted), default=0) + 40
    size = np.concatenate(([0], np.cumsum([len(c) for c in page.chunks], dtype=np.int64)))
    found = set()
    for i, *places in element_places(page):
        texts = {f" @{k}": v for k, v in page.attrs[i].items()}
        if size[page.t1[i]] - size[page.t0[i]] <= longest:
            texts[""] = page.text(i)
        for part, text in texts.items():
            for value in {comparable(text, False), comparable(text, True)}:
                for field in wanted.get(value, ()):
                    if comparable(text, field in digits) == value:
                        found |= {(field, p + part) for p in places if p}
    return found


def values_at(html: str, places: Sequence[str]) -> list[str | None]:
    """What stands at each of ``places`` on the page; None where nothing does."""
    page, at, wanted = _Page(html), {}, {p.rpartition(" @")[0] or p for p in places}
    for i, *names in element_places(page):
        for name in names:
            if name in wanted:
                at.setdefault(name, i)
    out = []
    for place in places:
        name, _, attr = place.rpartition(" @")
        i = at.get(name or place)
        out.append(None if i is None else page.attrs[i].get(attr) if name else page.text(i))
    return out


def best_list(outcomes: pd.DataFrame, places: Sequence[str], most: int, least_gain: float) -> list[str]:
    """The places to try in turn. ``outcomes`` counts pages ``n`` by ``outcome``: per place ``r`` (the known value), ``w`` (something
    else) or ``-`` (nothing), and at the end ``v`` if the page has a value, else ``-``."""
    n = outcomes["n"].to_numpy()
    table = np.array([list(o) for o in outcomes["outcome"]])
    found, valued = table[:, :-1], table[:, -1] == "v"
    open_, chosen = np.ones(len(n), dtype=bool), []
    while len(chosen) < most:
        # A page still open counts as right if it has no value; a place gains what it finds and loses what it makes up.
        gain = (n[:, None] * open_[:, None] * ((found == "r").astype(int) - ((found == "w") & ~valued[:, None]))).sum(axis=0)
        best = int(gain.argmax())
        if gain[best] <= least_gain * max(n[valued].sum(), 1):
            break
        chosen.append(places[best])
        open_ &= found[:, best] == "-"
    return chosen


def learn_places(pages: DataFrame, fields: Sequence[str], digits: Sequence[str] = (), tried: int = 30, most: int = 3, least_gain: float = 0.01) -> DataFrame:
    """(field, choice, place): where each of ``fields`` stands, learnt from ``pages`` (html and a column of known values per field).

    ``choice`` counts from 1; a later place serves pages on which the earlier ones find nothing. Fields in ``digits`` are compared by
    their digits only. ``tried`` places per field, those that hold the known value most often, are tried on all pages. Pages
    without html are left out; a field that is never known, or stands nowhere, gives no row.
    """
    fields, numeric = list(fields), frozenset(digits)
    usable = pages.where("html is not null").select("html", *fields)

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[str, str]] = Counter()
            for row in rows_in_turn(batch):
                counts.update(holding_places(row.pop("html"), row, numeric))
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in counts], pa.string()), pa.array([p for _, p in counts], pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], ["field", "place", "n"])

    support = usable.mapInArrow(propose, "field string, place string, n long").groupBy("field", "place").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(W.partitionBy("field").orderBy(F.desc("n"), F.length("place"), "place"))
    places: dict[str, list[str]] = defaultdict(list)
    for r in support.withColumn("rank", rank).where(F.col("rank") <= tried).orderBy("field", "rank").collect():
        places[r["field"]].append(r["place"])
    every = sorted({p for ps in places.values() for p in ps})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[str, str]] = Counter()
            for row in rows_in_turn(batch):
                there = dict(zip(every, values_at(row["html"], every), strict=True))
                for field, tries in places.items():
                    known = comparable(row[field], field in numeric)
                    outcome = ["-" if (v := comparable(there[p], field in numeric)) is None else "r" if v == known else "w" for p in tries]
                    counts[field, "".join(outcome) + ("-" if known is None else "v")] += 1
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in counts], pa.string()), pa.array([o for _, o in counts], pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], ["field", "outcome", "n"])

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        field = group["field"].iloc[0]
        chosen = best_list(group, places[field], most, least_gain)
        return pd.DataFrame({"field": field, "choice": range(1, len(chosen) + 1), "place": chosen})

    outcomes = usable.mapInArrow(judge, "field string, outcome string, n long").groupBy("field", "outcome").agg(F.sum("n").alias("n"))
    return outcomes.groupBy("field").applyInPandas(choose, "field string, choice int, place string")


def extract_places(pages: DataFrame, learnt: DataFrame, fields: Sequence[str], digits: Sequence[str] = (), keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """One row per page: ``keep`` and each field's value at its first learnt place that exists; NULL if none does."""
    lists: dict[str, list[str]] = defaultdict(list)
    for r in learnt.orderBy("field", "choice").collect():
        lists[r["field"]].append(r["place"])
    every, fields, numeric, keep = sorted({p for ps in lists.values() for p in ps}), list(fields), frozenset(digits), list(keep)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list[str | None]] = {f: [] for f in fields}
            for html in in_turn(batch.column("html")):
                there = dict(zip(every, values_at(html, every), strict=True)) if html is not None else {}
                for field, values in columns.items():
                    value = next((v for p in lists.get(field, ()) if (v := there.get(p)) is not None), None)
                    values.append(_NO_DIGIT.sub("", value) if value is not None and field in numeric else value)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(v, pa.string()) for v in columns.values())], [*keep, *fields])

    schema = pages.select(*keep).schema
    for f in fields:
        schema = schema.add(f, "string")
    return pages.select(*keep, "html").mapInArrow(extract, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
