"""Finding the passages of benchmark items inside documents.

Every item is cut into windows of ten words. A window can only occur where its rarest shingle (a
run of three words) occurs, so one shingle per window suffices to find it: shingles are ranked by how
often the corpus holds them, documents and windows meet on the rarest, the place of the shingle
bounds where the window must start and end, and the words there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gigtable.llm.words import PLAIN_WORD, Texts, Words, split_words, text_chunks
from gigtable.sources.tables import materialize, read_table

WINDOW = 10
SHINGLE = 3
FILTER_BITS = 1 << 24

PLACES = "array<struct<shingle:long,at:int,from:int,around:string>>"


def spelt(texts: Texts, start: int, end: int) -> str:
    """The words between two bytes, divided by single spaces."""
    return b" ".join(PLAIN_WORD[texts.data[start:end]].tobytes().replace(b"\0", b" ").split()).decode("utf-8", "replace")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, words, shingles) of each item's windows; ``shingles`` has the hash and place of each.

    An item of fewer words is one window, whose shingles are no longer than itself; one without
    words has none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("item_id").to_pylist(), []
            for texts in text_chunks(batch.column("text")):
                words = split_words(texts, PLAIN_WORD)
                runs = {k: dict(zip(*(x.tolist() for x in words.windows(k)), strict=True)) for k in range(1, SHINGLE + 1)}
                for i, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)):
                    size = min(window, b - a)
                    k = min(SHINGLE, size)
                    for w in range(a, b - size + 1 if size else a):
                        rows.append({"item_id": ids[texts.first + i], "size": size, "k": k,
                                     "words": spelt(texts, words.start[w], words.end[w + size - 1]),
                                     "shingles": [{"shingle": _signed(runs[k][w + p]), "place": p} for p in range(size - k + 1)]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("item_id", pa.string()), ("size", pa.int32()), ("k", pa.int32()), ("words", pa.string()),
                        ("shingles", pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int32())])))])
    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        cut, "item_id string, size int, k int, words string, shingles array<struct<shingle:long,place:int>>")


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def shingle_filter(shingles: DataFrame) -> dict[int, np.ndarray]:
    """A bit table of fixed size per shingle length, in which every shingle (``k``, ``shingle``) has its bit set."""
    bit = F.expr(f"shingle & {FILTER_BITS - 1}")
    cells = shingles.groupBy("k", F.shiftright(bit, 3).alias("cell")).agg(F.bit_or(F.expr(f"cast(1 as int) << cast(shingle & 7 as int)")).alias("bits")).toPandas()
    tables = {}
    for k, part in cells.groupby("k"):
        tables[int(k)] = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        tables[int(k)][part["cell"].to_numpy()] = part["bits"].to_numpy()
    return tables


def passing(words: Words, tables: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and hashes of the runs whose bit is set."""
    for k, table in tables.items():
        first, h = words.windows(k)
        low = h & np.uint64(FILTER_BITS - 1)
        hit = table[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8) & 1 > 0
        yield k, first[hit], h[hit]


def corpus_frequency(docs: DataFrame, tables: dict[int, np.ndarray]) -> DataFrame:
    """(k, shingle, n): how often the texts hold each shingle that passes the filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                for k, _, h in passing(split_words(texts, PLAIN_WORD), tables):
                    h, n = np.unique(h, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(h), k, dtype=np.int32)), pa.array(h.view(np.int64)), pa.array(n)],
                                                     ["k", "shingle", "n"])

    return docs.select("text").mapInArrow(count, "k int, shingle long, n long").groupBy("k", "shingle").agg(F.sum("n").alias("n"))


def shingle_places(docs: DataFrame, tables: dict[int, np.ndarray], window: int) -> DataFrame:
    """``docs`` with ``n_words`` and ``places`` instead of ``text``: where shingles that pass the filter stand,
    each with the words around it that a window could hold."""
    kept = [f.name for f in docs.schema.fields if f.name != "text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sizes, flat = [], [], []
            for texts in text_chunks(batch.column("text")):
                words = split_words(texts, PLAIN_WORD)
                owner, found = words.text, np.zeros(len(texts), dtype=np.int64)
                rows = sorted((int(w), k, int(h)) for k, first, hashes in passing(words, tables) for w, h in zip(first, hashes.view(np.int64), strict=True))
                for w, k, h in rows:
                    doc = owner[w]
                    low, high = max(int(words.offsets[doc]), w + k - window), min(int(words.offsets[doc + 1]), w + window)
                    found[doc] += 1
                    flat.append({"shingle": h, "at": w - int(words.offsets[doc]), "from": low - int(words.offsets[doc]),
                                 "around": spelt(texts, words.start[low], words.end[high - 1])})
                counts.append(np.diff(words.offsets))
                sizes.append(found)
            if counts:
                offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
                places = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=place))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.concatenate(counts)), places],
                                                 [*kept, "n_words", "places"])

    place = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("from", pa.int32()), ("around", pa.string())])
    schema = docs.select(*kept).schema.add("n_words", "long")
    return docs.mapInArrow(find, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)}, places {PLACES}")


def covered(start: str, end: str, row: str) -> Column:
    """What an interval adds to those of the row that start earlier; the sum is the length of their union."""
    before = W.partitionBy(row).orderBy(start, end).rowsBetween(W.unboundedPreceding, -1)
    return F.greatest(F.lit(0), F.col(end) - F.greatest(F.col(start), F.coalesce(F.max(end).over(before), F.lit(0))))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each row of ``docs`` shares with the benchmark ``items`` (item_id, text).

    Returns the columns of ``docs`` but ``text``, with n_words, n_hit (words inside any occurrence of
    a window), ``items`` (ids of items with occurring windows, as sorted strings), n_items and
    contaminated. Words are runs of ASCII letters, digits and other characters beyond ASCII, with
    A-Z lower-cased. Null and empty texts have no words; items without id count as one of id
    ``null``; repeated items count once; columns of ``docs`` named like a result are replaced.

    The corpus is read twice: to rank the benchmark's shingles, and to find the rarest of each window.
    What goes to the tasks is a bit table of fixed size; every match is confirmed in a join.
    """
    named = {"n_words", "n_hit", "items", "n_items", "contaminated", "places", "row"}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in named])
    windows = materialize(item_windows(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text"), window), "windows")
    distinct = windows.groupBy("k", "size", "words").agg(F.first("shingles").alias("shingles"))
    parts = distinct.select("k", "size", "words", F.explode("shingles").alias("s")).select("k", "size", "words", "s.shingle", "s.place")
    frequency = corpus_frequency(docs, shingle_filter(parts))
    rarest = parts.join(frequency, ["k", "shingle"], "left").groupBy("k", "size", "words") \
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest"))
    rarest = materialize(rarest.where("rarest.n > 0").select("k", "size", "words", "rarest.shingle", "rarest.place"), "rarest")
    places = shingle_places(docs, shingle_filter(rarest), window).withColumn("row", F.monotonically_increasing_id())
    places = materialize(places, "places")
    tried = places.where(F.size("places") > 0).select("row", "n_words", F.explode("places").alias("p")).join(
        rarest, F.col("p.shingle") == F.col("shingle"))
    start = F.col("p.at") - F.col("place")
    around = F.slice(F.split("p.around", " "), F.greatest(start - F.col("p.from"), F.lit(0)) + 1, F.col("size"))
    hits = tried.where((start >= F.col("p.from")) & (start + F.col("size") <= F.col("n_words"))) \
        .where(F.array_join(around, " ") == F.col("words")) \
        .select("row", "words", start.alias("start"), (start + F.col("size")).alias("end")).distinct()
    length = hits.withColumn("new", covered("start", "end", "row")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    owners = hits.select("row", "words").distinct().join(windows.select("words", "item_id").distinct(), "words") \
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    found = F.coalesce("items", F.array().cast("array<string>"))
    return places.drop("places").join(length, "row", "left").join(owners, "row", "left") \
        .withColumn("n_hit", n_hit).withColumn("items", found).withColumn("n_items", F.size("items").cast("long")) \
        .withColumn("contaminated", F.col("n_hit") > 0).drop("row")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, those inside benchmark windows, and the items these belong to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
