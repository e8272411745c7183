"""Near duplicates: texts whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Texts with equal sets are merged first. Sets that share a MinHash band are compared hash by hash,
and a pair is dropped as soon as the posterior probability that it reaches the threshold is
negligible; what survives is grouped, and inside each group the similarity is computed exactly.
Links are counted where they are found and never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.llm.words import PLAIN_WORD, Texts, mix, split_words, text_chunks
from gigtable.operators.graph import connected_components
from gigtable.sources.tables import materialize, read_table

SHINGLE = 5
HASHES = 64
BANDS, BAND_HASHES = 16, 3  #: two texts of similarity 0.8 share no band in one of 100,000 cases
BLOCK = 256  #: larger groups are compared as pairs of blocks of about so many texts
STEP = 16  #: hashes compared between two decisions
DOUBT = 1e-6  #: posterior probability below which a pair is dropped

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles (48-bit hashes) of all texts in a row, and where each text's begin.

    A text of fewer words has one shingle, all of its words; one without words has none.
    """
    words = split_words(texts, PLAIN_WORD)
    first, h = words.windows(size)
    keys = words.text[first].astype(np.uint64) << np.uint64(48) | h >> np.uint64(16)
    n = np.diff(words.offsets)
    for k in range(1, size):
        short = np.flatnonzero(n == k)
        if len(short):
            at, h = words.windows(k)
            whole = h[np.searchsorted(at, words.offsets[short])]
            keys = np.concatenate((keys, short.astype(np.uint64) << np.uint64(48) | whole >> np.uint64(16)))
    keys = np.unique(keys)
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), starts


def set_summaries(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of its shingle set and ``mins``, its MinHash values, instead of ``text``;
    both are null for a text without words."""
    kept = [f.name for f in docs.schema.fields if f.name != "text"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, mins = [], []
            for texts in text_chunks(batch.column("text")):
                shingles, starts = shingle_sets(texts)
                full = np.flatnonzero(np.diff(starts))
                at = starts[full]
                low = np.zeros((len(full), HASHES), dtype=np.uint32)
                name = np.zeros((len(full), 2), dtype=np.uint64)
                if len(full):
                    for k in range(HASHES):
                        low[:, k] = np.minimum.reduceat((shingles * _FACTORS[k] >> np.uint64(32)).astype(np.uint32), at)
                    for k in range(2):
                        name[:, k] = np.add.reduceat(mix(shingles * _FACTORS[k]), at)
                found = np.full(len(texts), -1)
                found[full] = np.arange(len(full))
                keys += [None if i < 0 else name[i].tobytes() for i in found]
                mins += [None if i < 0 else low[i].tobytes() for i in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(keys, pa.binary()), pa.array(mins, pa.binary())],
                                             [*kept, "set", "mins"])

    return docs.mapInArrow(summarise, docs.select(*kept).schema.add("set", "binary").add("mins", "binary"))


def band_rows(sets: DataFrame) -> DataFrame:
    """(grp, set, sketch) for each band of each set; ``sketch`` has a byte of every MinHash value."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = matrix(batch.column("mins"), np.uint32)
            sketch = pa.array([x.tobytes() for x in low.astype(np.uint8)], pa.binary())
            for b in range(BANDS):
                key = np.full(len(low), b, dtype=np.uint64)
                for k in range(BAND_HASHES):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + low[:, b * BAND_HASHES + k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("set"), sketch], ["grp", "set", "sketch"])

    return sets.select("set", "mins").mapInArrow(cut, "grp long, set binary, sketch binary")


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values of equal length as rows of a matrix."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, dtype=kind).reshape(len(column), -1) if len(column) else np.zeros((0, 1), dtype=kind)


def in_blocks(rows: DataFrame, group: str, member: str) -> DataFrame:
    """``rows`` of groups with two or more members, sorted by ``part`` within partitions; every two members of a
    group meet in a part.

    Groups beyond ``BLOCK`` are dealt into blocks, and each two blocks are a part of their own, so no
    task gathers a whole large group. In a part of two blocks ``side`` tells them apart; in a part
    of one it is 0.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = rows.join(sizes, group).withColumn("_blocks", F.ceil(F.col("_n") / BLOCK).cast("int")) \
        .withColumn("_block", F.pmod(F.xxhash64(member, F.lit(3)), F.col("_blocks")).cast("int"))
    met = blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    low, high = F.least("_block", "_other"), F.greatest("_block", "_other")
    parts = met.withColumn("part", F.xxhash64(group, low, high)).withColumn("side", (F.col("_block") > F.col("_other")).cast("int")) \
        .drop("_n", "_blocks", "_block", "_other")
    return parts.repartition(group, "part").sortWithinPartitions(group, "part", "side")


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no part is split between two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        if not len(part):
            continue
        cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
        if rest and rest[-1].column("part")[-1].as_py() != part[0]:
            yield pa.concat_batches(rest)
            rest = []
        if len(cuts):
            yield pa.concat_batches([*rest, batch.slice(0, cuts[-1])])
            rest, batch = [], batch.slice(cuts[-1])
        rest.append(batch)
    if rest:
        yield pa.concat_batches(rest)


def least_matches(n: int, threshold: float, doubt: float = DOUBT) -> int:
    """The fewest matches of ``n`` hashes that leave a pair a chance of ``doubt`` to reach the threshold.

    With every similarity equally likely beforehand, that chance after m matches is the probability
    of at most m successes in n + 1 trials at the threshold.
    """
    chance = 0.0
    for m in range(n + 1):
        chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        if chance >= doubt:
            return m
    return n


def likely_pairs(part: np.ndarray, side: np.ndarray, sketch: np.ndarray, threshold: float, most: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one part that may reach the threshold, in runs of bounded size.

    Hashes are compared ``STEP`` at a time, and a pair goes once its posterior is below ``DOUBT``.
    """
    ends = np.searchsorted(np.flatnonzero(np.concatenate((part[1:] != part[:-1], [True]))), np.arange(len(part)))
    ends = np.flatnonzero(np.concatenate((part[1:] != part[:-1], [True])))[ends] + 1
    after = ends - np.arange(len(part)) - 1
    two = np.maximum.reduceat(side, np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))))
    two = np.repeat(two, np.diff(np.concatenate((np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))), [len(part)]))))
    total = np.concatenate(([0], np.cumsum(after)))
    a = 0
    while a < len(part):
        b = max(int(np.searchsorted(total, total[a] + most, side="right")) - 1, a + 1)
        i = np.repeat(np.arange(a, b), after[a:b])
        j = i + 1 + np.arange(len(i)) - np.repeat(total[a:b] - total[a], after[a:b])
        met = (two[i] == 0) | (side[i] != side[j])
        i, j = i[met], j[met]
        same = np.zeros(len(i), dtype=np.int64)
        for k in range(0, HASHES, STEP):
            same += (sketch[i, k:k + STEP] == sketch[j, k:k + STEP]).sum(axis=1)
            good = same >= least_matches(k + STEP, threshold)
            i, j, same = i[good], j[good], same[good]
        if len(i):
            yield i, j
        a = b


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (the smallest known row of each row's group) after linking rows ``i`` and ``j``."""
    while True:
        a, b = root[i], root[j]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def likely_groups(bands: DataFrame, threshold: float) -> DataFrame:
    """Edges (src, dst) that connect the sets which the sketches leave likely to be similar."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_parts(batches):
            sets, root = batch.column("set"), np.arange(len(batch))
            for i, j in likely_pairs(batch.column("part").to_numpy(), batch.column("side").to_numpy(), matrix(batch.column("sketch"), np.uint8), threshold):
                root = join_roots(root, i, j)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([sets.take(pa.array(moved)), sets.take(pa.array(root[moved]))], ["src", "dst"])

    return in_blocks(bands, "grp", "set").select("set", "sketch", "part", "side").mapInArrow(link, "src binary, dst binary").distinct()


def with_shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles`` (the set's hashes in order) instead of ``text``."""
    kept = [f.name for f in texts.schema.fields if f.name != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: list[bytes] = []
            for chunk in text_chunks(batch.column("text")):
                shingles, starts = shingle_sets(chunk)
                sets += [shingles[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sets, pa.binary())], [*kept, "shingles"])

    return texts.mapInArrow(cut, texts.select(*kept).schema.add("shingles", "binary"))


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """(set, root, links): per set and part, how many texts it links to exactly, and a set it is connected with."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_parts(batches):
            held = [np.frombuffer(x, dtype=np.uint64) for x in batch.column("shingles").to_pylist()]
            size = np.array([len(x) for x in held])
            starts = np.concatenate(([0], np.cumsum(size)))
            ids = np.unique(np.concatenate(held), return_inverse=True)[1]
            copies, root = batch.column("copies").to_numpy(), np.arange(len(batch))
            links, marked = np.zeros(len(batch), dtype=np.int64), np.zeros(len(ids), dtype=bool)
            for i, j in likely_pairs(batch.column("part").to_numpy(), batch.column("side").to_numpy(), matrix(batch.column("sketch"), np.uint8), threshold):
                for a, others in zip(*_runs(i, j), strict=True):
                    own = ids[starts[a]:starts[a + 1]]
                    marked[own] = True
                    shared = np.array([np.count_nonzero(marked[ids[starts[b]:starts[b + 1]]]) for b in others])
                    marked[own] = False
                    others = others[shared >= threshold * (size[a] + size[others] - shared) - 1e-9]
                    if len(others):
                        links[a] += copies[others].sum()
                        links[others] += copies[a]
                        root = join_roots(root, np.full(len(others), a), others)
            linked = pa.array(np.flatnonzero(links))
            sets = batch.column("set")
            yield pa.RecordBatch.from_arrays([sets.take(linked), sets.take(pa.array(root[links > 0])), pa.array(links[links > 0])], ["set", "root", "links"])

    return in_blocks(members, "component", "set").select("set", "copies", "sketch", "shingles", "part", "side") \
        .mapInArrow(verify, "set binary, root binary, links long")


def _runs(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    first = np.flatnonzero(np.concatenate(([True], i[1:] != i[:-1])))
    return i[first], np.split(j, first[1:])


def row_digest() -> Column:
    """128 bits of a document's id and text."""
    return F.md5(F.concat_ws("\n", F.col("doc_id").cast("string"), F.concat(F.lit("="), "text")))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, row_key, class_id, n_links, copies and ``first`` of every row of ``docs`` (doc_id, text).

    n_links counts the other rows whose text is similar, exact copies included. class_id is the smallest
    doc_id among all rows connected by links; ``first`` is the row_key of the row that stands for the
    class, and row_key a hash of id and text. Words are as in ``PLAIN_WORD``; a text of fewer than five is one
    shingle. Null texts and texts without words are similar to nothing and form a class each.
    Repeated rows are copies; null ids are passed over unless a class has no other.
    """
    keyed = docs.select("doc_id", row_digest().alias("row_key"), "text")
    rows = materialize(set_summaries(keyed), "summaries")
    sets = rows.where("set is not null").groupBy("set").agg(
        F.count(F.lit(1)).alias("copies"), F.first("mins").alias("mins"),
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("best"))
    sets = materialize(sets, "sets")
    edges = materialize(likely_groups(band_rows(sets), threshold), "likely")
    likely = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
    groups = connected_components(likely, edges).select(F.col("id").alias("set"), "component")
    members = groups.join(sets, "set").select("set", "component", "copies", "mins", F.col("best.row_key").alias("row_key"))
    texts = keyed.select("row_key", "text").join(members, "row_key").dropDuplicates(["set"])
    sketched = _sketches(with_shingles(texts.drop("row_key")))
    exact = materialize(exact_links(materialize(sketched, "members"), threshold), "exact")
    links = exact.groupBy("set").agg(F.sum("links").alias("links"))
    linked = connected_components(exact.select(F.col("set").alias("id")), exact.select(F.col("set").alias("src"), F.col("root").alias("dst")))
    classes = sets.join(linked, sets["set"] == linked["id"], "left").withColumn("class", F.coalesce("component", "set")).drop("id", "component")
    classes = classes.join(links, "set", "left").select("set", "class", "copies", "best", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    best = classes.groupBy("class").agg(F.min("best").alias("stands"))
    found = classes.join(best, "class").select("set", "copies", "n_links", "stands")
    alone = F.col("set").isNull()
    return rows.select("doc_id", "row_key", "set").join(found, "set", "left").select(
        "doc_id", "row_key", F.when(alone, F.col("doc_id")).otherwise(F.col("stands.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
        F.when(alone, F.col("row_key")).otherwise(F.col("stands.row_key")).alias("first"))


def _sketches(members: DataFrame) -> DataFrame:
    """``members`` with ``sketch`` instead of ``mins``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = pa.array([x.tobytes() for x in matrix(batch.column("mins"), np.uint32).astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sketch], [*kept, "sketch"])

    kept = [f.name for f in members.schema.fields if f.name != "mins"]
    return members.mapInArrow(cut, members.select(*kept).schema.add("sketch", "binary"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates, number of links and number of copies of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "class_id", "n_links", "copies")
