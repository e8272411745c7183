"""Removing passages that the corpus already held: every byte inside a 100-byte string seen before.

Each 100-byte string picks its smallest 32-byte hash as anchor, so equal strings pick the same one
wherever they stand. Only anchors found more than once are looked at again: their surroundings meet
per anchor, and the strings in them are told apart by a hash of all 100 bytes. Where very many texts
share an anchor, no task gathers them: each string's first document is found by a partial aggregate instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gigtable.llm.near_duplicates import whole_parts
from gigtable.llm.words import _BYTE_VALUES, _powers_to, mix, text_chunks
from gigtable.sources.tables import materialize, read_table

LENGTH, GRAM = 100, 32
REACH = LENGTH - GRAM + 1  #: grams in a string
#: An anchor is frequent if it has so many places in this share of the texts. That only decides how its strings are compared.
FREQUENT, LOOKED_AT = 64, 1 / 16


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes that start at each position."""
    up, down = _powers_to(len(data))
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)))
    n = max(len(data) - size + 1, 0)
    return mix((total[size:size + n] - total[:n]) * down[:n])


def running(x: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``REACH`` neighbours."""
    size = 1
    while 2 * size <= REACH:
        x, size = pick(x[:-size], x[size:]), 2 * size
    return pick(x[:len(x) - REACH + size], x[REACH - size:])


def string_anchors(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The anchor of the 100-byte string at each position: its smallest gram; 0 where the text ends before it does."""
    least = running(grams, np.minimum)
    for end in offsets[1:]:
        least[max(end - LENGTH + 1, 0):end] = 0
    return least


def anchor_places(docs: DataFrame) -> DataFrame:
    """(anchor, row_key) for every place of a gram that is the anchor of a string over it.

    A text that repeats itself has one anchor in many places, so places are counted, not strings.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for texts in text_chunks(batch.column("text")):
                if len(texts.data) < LENGTH:
                    continue
                grams, edge = gram_hashes(texts.data, GRAM), np.zeros(REACH - 1, dtype=np.uint64)
                most = running(np.concatenate((edge, string_anchors(grams, texts.offsets), edge)), np.maximum)
                at = np.flatnonzero(most == grams)
                owner = np.searchsorted(texts.offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(grams[at].view(np.int64)), pa.array(keys[texts.first + owner])], ["anchor", "row_key"])

    return docs.select("row_key", "text").mapInArrow(find, "anchor long, row_key long")


def string_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and anchor of each run of neighbouring strings of one text with one anchor."""
    if len(data) < LENGTH:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    anchor = running(gram_hashes(data, GRAM), np.minimum)
    start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    return start, np.concatenate((start[1:], [len(anchor)])), anchor[start].view(np.int64)


def surroundings(docs: DataFrame) -> DataFrame:
    """(part, doc_id, row_key, start, around): the bytes of each run of strings whose anchor is in ``anchors``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, text, found in zip(*(batch.column(c) for c in ("doc_id", "row_key", "text", "anchors")), strict=True):
                data = text.as_py().encode()
                start, end, anchor = string_runs(np.frombuffer(data, dtype=np.uint8))
                shared = np.isin(anchor, found.values.to_numpy())
                start, end, n = start[shared], end[shared], int(shared.sum())
                order = doc_id.as_py() if doc_id.is_valid else -(1 << 63)
                yield pa.RecordBatch.from_arrays([pa.array(anchor[shared]), pa.array(np.full(n, order)), pa.array(np.full(n, key.as_py())), pa.array(start),
                                                  pa.array([data[a:b + LENGTH - 1] for a, b in zip(start, end, strict=True)], pa.binary())],
                                                 ["part", "doc_id", "row_key", "start", "around"])

    return docs.mapInArrow(cut, "part long, doc_id long, row_key long, start long, around binary")


def seen_in_earlier_texts(docs: DataFrame) -> DataFrame:
    """(row_key, start, end) like ``seen_before``, of the strings whose anchor is in ``frequent``.

    Strings are compared one by one, so that an anchor's places stay dealt over all tasks. All strings
    of a text that are equal have one anchor, so repeats inside a text show without the others.
    """
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, text, found in zip(*(batch.column(c) for c in ("doc_id", "row_key", "text", "frequent")), strict=True):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                start, end, anchor = string_runs(data)
                at = np.flatnonzero(np.repeat(np.isin(anchor, found.values.to_numpy()), end - start))
                string = gram_hashes(data, LENGTH)[at].view(np.int64)
                again = np.ones(len(at), dtype=bool)
                again[np.unique(string, return_index=True)[1]] = False
                order = doc_id.as_py() if doc_id.is_valid else -(1 << 63)
                yield pa.RecordBatch.from_arrays([pa.array(string), pa.array(np.full(len(at), order)), pa.array(np.full(len(at), key.as_py())), pa.array(at), pa.array(again)],
                                                 ["string", "doc_id", "row_key", "start", "again"])

    found = docs.mapInArrow(strings, "string long, doc_id long, row_key long, start long, again boolean")
    first = found.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("string", "first")
    later = found.where("not again").join(first, "string").where("doc_id > first")
    return later.select("row_key", "start").unionByName(found.where("again").select("row_key", "start")) \
        .withColumn("end", F.col("start") + LENGTH)


def seen_before(around: DataFrame) -> DataFrame:
    """(row_key, start, end): runs of bytes covered by strings that also start earlier."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_parts(batches):
            pieces = batch.column("around").to_pylist()
            size = np.array([len(x) for x in pieces])
            first = np.concatenate(([0], np.cumsum(size)))[:-1]
            h = gram_hashes(np.frombuffer(b"".join(pieces), dtype=np.uint8), LENGTH)
            n = np.maximum(size - LENGTH + 1, 0)
            piece = np.repeat(np.arange(len(pieces)), n)
            inside = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
            doc, key = batch.column("doc_id").to_numpy()[piece], batch.column("row_key").to_numpy()[piece]
            start = batch.column("start").to_numpy()[piece] + inside
            order = np.lexsort((start, key, doc, h[first[piece] + inside]))
            string, doc_o, key_o, start_o = h[first[piece] + inside][order], doc[order], key[order], start[order]
            new = np.concatenate(([True], string[1:] != string[:-1]))
            lead = np.flatnonzero(new)[np.cumsum(new) - 1]
            own = new | np.concatenate(([True], key_o[1:] != key_o[:-1]))
            own_lead = np.flatnonzero(own)[np.cumsum(own) - 1]
            again = np.zeros(len(order), dtype=bool)
            again[order] = (doc_o != doc_o[lead]) | (start_o > start_o[own_lead])
            hit = np.flatnonzero(again)
            if len(hit):
                cut = np.concatenate(([True], (np.diff(hit) != 1) | (piece[hit][1:] != piece[hit][:-1]), [True]))
                a, b = hit[cut[:-1]], hit[cut[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(key[a]), pa.array(start[a]), pa.array(start[b] + LENGTH)], ["row_key", "start", "end"])

    return around.repartition("part").sortWithinPartitions("part").mapInArrow(judge, "row_key long, start long, end long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` (the remaining bytes) of every row of ``docs`` (doc_id, text).

    A byte goes if a 100-byte string over it also starts earlier: in a row of smaller doc_id, or
    earlier in the same text. Strings are judged on the input and never cross texts. Null texts are empty,
    null ids come first, and rows of one id don't count as earlier than each other.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = anchor_places(keyed.sample(LOOKED_AT, seed=1)).groupBy("anchor").count().where(F.col("count") >= FREQUENT)
    frequent = materialize(frequent.select("anchor", F.lit(True).alias("often")), "frequent_anchors")
    # Frequent anchors are shared anyway, so their places needn't meet to be counted.
    places = anchor_places(keyed).join(frequent, "anchor", "left").withColumn("apart", F.when(F.col("often"), F.col("row_key")))
    shared = places.withColumn("n", F.count(F.lit(1)).over(W.partitionBy("anchor", "apart"))).where("often or n > 1")
    shared = shared.groupBy("row_key").agg(F.collect_set(F.when(F.col("often").isNull(), F.col("anchor"))).alias("anchors"),
                                           F.collect_set(F.when(F.col("often"), F.col("anchor"))).alias("frequent"))
    # All joins read the texts dealt by row_key, so Spark shuffles them once.
    marked = keyed.join(shared, "row_key").select("doc_id", "row_key", "text", "anchors", "frequent")
    runs = seen_before(surroundings(marked.where(F.size("anchors") > 0)))
    if not frequent.isEmpty():
        runs = runs.unionByName(seen_in_earlier_texts(marked.where(F.size("frequent") > 0)))
    runs = runs.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                data, at, kept, spans = text.encode(), 0, [], 0
                for run in found or ():
                    if run["start"] > at or not spans:
                        kept.append(data[at:run["start"]])
                        spans += 1
                    at = max(at, run["end"])
                kept.append(data[at:])
                left = b"".join(kept)
                out.append((len(data), len(data) - len(left), spans, left))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*out), types, strict=True))], names) if out else batch.slice(0, 0).select(["doc_id"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return keyed.join(runs, "row_key", "left").select("doc_id", "text", "runs") \
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its bytes, those removed as repeated, the removed runs, and a digest of what is left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
