"""Token ids of a corpus in compressed files that can be read from any block.

Ids are written with a canonical Huffman code of limited length, made from their counts over the
whole corpus, so a table lookup decodes one id. Documents lie in order of doc_id in blocks that are
read independently; inside a block, the bit length of every ``LANE`` ids is kept, so that numpy
decodes all those runs side by side.

A folder of token files holds two Parquet tables. ``codes`` has the code length of every id that
occurs. ``blocks`` has per block its ``shard``, ``at`` (the ids before it in the shard), its documents
with their numbers of ids, the bit lengths and the ``bits``. Shards are in order of doc_id, too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gigtable.sources.tables import materialize, new_location, read_table

LANE = 64  #: ids between two checkpoints
BLOCK_IDS = 1 << 18  #: a block ends with the document that reaches this many ids
MOST_WORDS = 1 << 20  #: words whose ids a task remembers at once


class WordIds(dict):
    """Ids of words in UTF-8, encoded when first met, as little-endian numbers of ``width`` bytes.

    It serves tokenizers that lower-case, drop white space, and join ASCII letters with other characters only
    after an apostrophe. Most new words are then known runs of letters with other punctuation. What the tokenizer
    makes of each Latin letter is looked up once, so words of such letters go straight to its model.
    """

    RUNS = re.compile(r"[A-Za-z]+|[^A-Za-z]+")
    ENDINGS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha() and chr(c) != "'")

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.normalize, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        vocabulary = tokenizer.get_vocab_size()
        self.width = 2 if vocabulary <= 1 << 16 else 4
        self.packed = [i.to_bytes(self.width, "little") for i in range(vocabulary)]
        self.special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        pieces = {c: self.cut(self.normalize(chr(c))) for c in range(ord("A"), 0x180) if chr(c).isalpha()}
        self.letters = {c: found[0][0] for c, found in pieces.items() if len(found) == 1}
        self.latin = re.compile(f"[{''.join(map(chr, self.letters))}]+")

    def pack(self, ids: list[int]) -> bytes:
        return b"".join([self.packed[i] for i in ids])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha():
            low = word.lower()
            ids = self.pack([t.id for t in self.tokenize(text)]) if low == word else self[low]
        elif self.latin.fullmatch(text):
            ids = self.pack([t.id for t in self.tokenize(text.translate(self.letters))])
        elif self.special.search(text):
            ids = self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif text != (letters := text.rstrip(self.ENDINGS)) and letters.isalpha():
            ids = self[letters.encode()] + self[text[len(letters):].encode()]
        elif word.isascii() and "'" not in text and len(runs := self.RUNS.findall(text)) > 1:
            ids = b"".join([self[r.encode()] for r in runs])
        else:
            # What the tokenizer does with a text that holds no special token, without keeping track of places.
            ids = self.pack([t.id for piece, _ in self.cut(self.normalize(text)) for t in self.tokenize(piece)])
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = ids
        return ids


@lru_cache(2)
def word_ids(tokenizer: str) -> WordIds:
    """The words met so far by this Python worker, for a tokenizer given as JSON."""
    return WordIds(Tokenizer.from_str(tokenizer))


def encode_words(words: WordIds, text: str) -> bytes:
    """The ids of ``text``: those of its words between ASCII white space."""
    return b"".join(map(words.__getitem__, text.encode().split()))


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, width, ids) of every row of ``docs`` (doc_id, text), with ``end_id`` after each document. Null texts are empty."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        end = words.pack([end_id])
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                ids = [encode_words(words, t.as_py() or "") + end for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([words.width] * len(ids), pa.int32()), pa.array(ids, pa.binary())], ["doc_id", "width", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, width int, ids binary")


def id_counts(encoded: DataFrame) -> DataFrame:
    """(id, n) over all documents. Each task adds up its own ids first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for width, value in zip(batch.column("width"), batch.column("ids"), strict=True):
                found = np.bincount(np.frombuffer(value.as_py(), dtype=f"<u{width}"), minlength=len(totals))
                found[:len(totals)] += totals
                totals = found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["id", "n"])

    return encoded.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code length of each symbol, at most ``limit``, for the shortest total: package-merge."""
    if len(counts) < 2:
        return np.ones(len(counts), dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(float)
    row, is_leaf, from_leaf = leaves, np.ones(len(leaves), dtype=bool), []
    for _ in range(limit):
        from_leaf.append(is_leaf)
        packages = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate((leaves, packages))
        by_weight = np.argsort(merged, kind="stable")
        row, is_leaf = merged[by_weight], by_weight < len(leaves)
    lengths, take = np.zeros(len(counts), dtype=np.int64), 2 * len(counts) - 2
    for flags in reversed(from_leaf):
        n = int(flags[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """A canonical code over ``ids``: shorter codes first, equal lengths by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.longest = int(lengths.max(initial=1))
        reach = 1 << (self.longest - lengths)
        code = (np.cumsum(reach) - reach) >> (self.longest - lengths)
        self.code, self.length = np.zeros((2, int(ids.max(initial=0)) + 1), dtype=np.uint64)
        self.code[ids], self.length[ids] = code, lengths
        # Every bit string of the longest length begins with one code (or none).
        self.id_at, self.length_at = np.zeros(1 << self.longest, dtype=np.uint32), np.ones(1 << self.longest, dtype=np.int64)
        self.id_at[:reach.sum()], self.length_at[:reach.sum()] = np.repeat(ids, reach), np.repeat(lengths, reach)

    def write(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit length of every ``LANE`` ids, and the bits of all."""
        length = self.length[ids].astype(np.int64)
        end = np.cumsum(length)
        start = end - length
        # A code lies in a window of 64 bits that begins with the 32-bit word it starts in.
        window = self.code[ids] << (64 - length - start % 32).astype(np.uint64)
        first = np.flatnonzero(np.concatenate(([True], start[1:] // 32 != start[:-1] // 32)))
        words = np.zeros(len(first) + 1, dtype=np.uint64)
        words[:-1] = np.add.reduceat(window >> np.uint64(32), first)
        words[1:] += np.add.reduceat(window & np.uint64(0xFFFFFFFF), first)
        return np.add.reduceat(length, np.arange(0, len(ids), LANE)), words.astype(">u4").tobytes()[:(int(end[-1]) + 7) // 8]

    def read(self, n: int, lanes: np.ndarray, bits: bytes) -> np.ndarray:
        """The ``n`` ids that ``write`` was given; all lanes advance one id at a time."""
        data = np.frombuffer(bits + bytes(LANE * self.longest // 8 + 8), dtype=np.uint8)
        at = np.cumsum(lanes) - lanes
        out = np.empty((len(lanes), LANE), dtype="<u4")
        for k in range(LANE):
            byte = at >> 3
            window = np.zeros(len(at), dtype=np.int64)
            for j in range(4):
                window = window << 8 | data[byte + j]
            key = window >> (32 - self.longest - (at & 7)) & ((1 << self.longest) - 1)
            out[:, k] = self.id_at[key]
            at = at + self.length_at[key]
        return out.reshape(-1)[:n]


BLOCKS = "shard int, at long, doc_ids array<long>, n_ids array<long>, lanes binary, bits binary"


def coded_blocks(code: Code) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns a shard's documents (shard, doc_id, width, ids), in order, into rows of ``BLOCKS``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, size, shard, docs, held = 0, 0, 0, [], []

        def block() -> pa.RecordBatch:
            lanes, bits = code.write(np.concatenate(held))
            row = {"shard": shard, "at": at, "doc_ids": list(docs), "n_ids": [len(x) for x in held], "lanes": lanes.astype("<u2").tobytes(), "bits": bits}
            docs.clear()
            held.clear()
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("at", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.list_(pa.int64())), ("lanes", pa.binary()), ("bits", pa.binary())]))

        for batch in batches:
            for number, doc_id, width, ids in zip(*(batch.column(c) for c in ("shard", "doc_id", "width", "ids")), strict=True):
                shard = number.as_py()
                docs.append(doc_id.as_py())
                held.append(np.frombuffer(ids.as_py(), dtype=f"<u{width}"))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    at, size = at + size, 0
        if held:
            yield block()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to the folder ``path``, in ascending order of doc_id.

    ``tokenizer`` is the JSON of a tokenizer as ``WordIds`` describes. ``end_id`` follows each document. Null
    texts are empty, null ids come first, and rows of one id are in the order of their token ids. The
    driver holds the counts of the vocabulary, nothing of the documents.
    """
    encoded = materialize(encode_texts(docs, tokenizer, end_id), "token_ids")
    counts = id_counts(encoded).orderBy("id").toPandas()
    ids, n = counts["id"].to_numpy(dtype=np.int64), counts["n"].to_numpy(dtype=np.int64)
    lengths = code_lengths(n, max(16, int(len(ids)).bit_length() + 1))
    spark = docs.sparkSession
    codes = pa.table({"id": ids, "length": lengths})
    spark.createDataFrame(codes).write.parquet(f"{path}/codes")
    shards = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").select(F.spark_partition_id().alias("shard"), "doc_id", "width", "ids")
    shards.mapInArrow(coded_blocks(Code(ids, lengths)), BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the folder ``path``: its token ids, little-endian with 32 bits
    each, and the number of ids in all documents before it."""
    codes = spark.read.schema("id long, length long").parquet(f"{path}/codes").toPandas()
    code = Code(codes["id"].to_numpy(dtype=np.int64), codes["length"].to_numpy(dtype=np.int64))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row per shard, so its window is small however many documents there are.
    shards = blocks.groupBy("shard").agg(F.max(F.col("at") + size).alias("size"))
    before = F.sum("size").over(W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                n = np.array(row["n_ids"])
                ids = code.read(int(n.sum()), np.frombuffer(row["lanes"], dtype="<u2").astype(np.int64), row["bits"])
                ends = np.cumsum(n)
                for a in range(0, len(n), 1024):
                    b = min(a + 1024, len(n))
                    values = [ids[s:e].tobytes() for s, e in zip(ends[a:b] - n[a:b], ends[a:b], strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"][a:b], pa.int64()), pa.array(row["start"] + ends[a:b] - n[a:b]), pa.array(values, pa.binary())],
                                                     ["doc_id", "start", "ids"])

    placed = blocks.join(starts, "shard").withColumn("start", F.col("before") + F.col("at")).select("start", "doc_ids", "n_ids", "lanes", "bits")
    return placed.mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the token ids of all documents to files, and give place, number and checksum of each document's ids as read back.

    ``tokenizer_path`` is a tokenizer's JSON file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = new_location(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
