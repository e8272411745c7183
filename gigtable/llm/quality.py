"""Quality rules: plain text statistics, and how much a text resembles trusted documents.

Two multinomials over hashed word n-grams are counted, one from trusted documents and one from the
whole corpus. A document's score is the mean log-likelihood ratio of its n-grams; one threshold,
set on trusted documents that were not counted, decides on every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.llm.words import NOT_NEWLINE, NOT_SPACE, Texts, Words, mix, split_words, text_chunks
from gigtable.sources.tables import materialize, read_table

BUCKETS = 1 << 14
COUNTED = 1 << 13  #: trusted documents that the model learns from
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngram_buckets(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every single word and every pair of neighbouring words."""
    text = words.text
    first, pairs = words.windows(2)
    return np.concatenate((text, text[first])), np.concatenate((words.hash, pairs)) % np.uint64(BUCKETS)


def statistics(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """The text statistics of each text; see ``quality_verdicts``."""
    n = len(texts)
    lead = (texts.data & 0xC0) != 0x80
    chars = texts.per_text(lead & (NOT_SPACE[texts.data] != 0))
    lines = split_words(texts, NOT_NEWLINE)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text = lines.text[filled]
    seen = mix(lines.hash[filled] + line_text.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    again = np.ones(len(seen), dtype=bool)
    again[np.unique(seen, return_index=True)[1]] = False
    first, window = words.windows(8)
    text = words.text
    key = mix(window + text[first].astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(key), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    steps = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(steps, first[repeated], 1)
    np.add.at(steps, first[repeated] + 8, -1)
    covered = np.cumsum(steps[:-1]) > 0
    return {"n_words": np.diff(words.offsets), "word_chars": chars, "n_symbols": texts.per_text(SYMBOLS[texts.data]),
            "n_dup_lines": np.bincount(line_text[again], minlength=n), "n_repeat_words": np.bincount(text[covered], minlength=n)}


def ngram_counts(docs: DataFrame, trusted: list[int]) -> DataFrame:
    """(bucket, corpus, trusted): n-grams of all texts, and of those whose doc_id is in ``trusted``.

    Each task adds up its own rows first and sends at most one row per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, chosen = np.zeros((2, BUCKETS), dtype=np.int64), pa.array(trusted, pa.int64())
        for batch in batches:
            known = pc.is_in(batch.column("doc_id"), value_set=chosen).to_numpy(zero_copy_only=False)
            for texts in text_chunks(batch.column("text")):
                text, bucket = ngram_buckets(texts, split_words(texts, NOT_SPACE))
                bucket = bucket.astype(np.int64)
                totals[0] += np.bincount(bucket, minlength=BUCKETS)
                totals[1] += np.bincount(bucket[known[texts.first:texts.first + len(texts)][text]], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
                                         ["bucket", "corpus", "trusted"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "bucket long, corpus long, trusted long")
    return counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Per bucket the log of its share in trusted documents over its share in the corpus.

    The driver reads one row per bucket. Shares are smoothed towards the corpus, so a bucket that
    no trusted document tells anything about counts for nothing.
    """
    table = counts.toPandas()
    totals = np.zeros((2, BUCKETS))
    totals[:, table["bucket"].to_numpy(dtype=np.int64)] = table[["corpus", "trusted"]].to_numpy(dtype=float).T
    if not totals[1].any():
        return np.zeros(BUCKETS)
    share = (totals[0] + 1) / (totals[0].sum() + BUCKETS)
    return np.log((totals[1] + BUCKETS * share) / (totals[1].sum() + BUCKETS) / share)


def scored(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with the text statistics and ``score``, instead of the column ``text``."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list[np.ndarray]] = {}
            for texts in text_chunks(batch.column("text")):
                words = split_words(texts, NOT_SPACE)
                text, bucket = ngram_buckets(texts, words)
                total = np.bincount(text, weights=ratios[bucket.astype(np.int64)], minlength=len(texts))
                values = statistics(texts, words) | {"score": total / np.maximum(np.bincount(text, minlength=len(texts)), 1)}
                for k, v in values.items():
                    columns.setdefault(k, []).append(v)
            if columns:
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *(pa.array(np.concatenate(v)) for v in columns.values())],
                                                 [*(f.name for f in kept), *columns])

    schema = docs.select(*[f.name for f in kept]).schema
    for name in STATISTICS:
        schema = schema.add(name, "long")
    return docs.mapInArrow(score, schema.add("score", "double"))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, reject_share: float = 0.002) -> DataFrame:
    """doc_id, text statistics, ``score``, ``base_failed`` and ``kept`` of every row of ``docs`` (doc_id, text).

    Words stand between white space. word_chars counts their code points, n_symbols the characters
    ``#*$%&|<>``, n_dup_lines the lines with a word that equal an earlier line, n_repeat_words the
    words inside runs of 8 words that occur twice or more in the text. base_failed: fewer than 20
    words, or over 30 % of them repeated. A kept document also scores no lower than ``reject_share``
    of the trusted documents do.

    ``trusted`` has the doc_id of documents known to be good. At most ``COUNTED`` of them, half of all if there are fewer,
    are chosen by hash and counted; all others set the threshold. The corpus is counted whole. Without trusted
    documents only the base rules decide. Null texts are empty; repeated rows are judged alike; no rows give no rows.
    """
    docs = docs.select("doc_id", "text")
    known = trusted.where("doc_id is not null").select("doc_id").distinct()
    order = F.xxhash64("doc_id", F.lit(5))
    counted = [r["doc_id"] for r in known.where(order % 2 == 0).orderBy(order, "doc_id").limit(COUNTED).collect()]
    # Scores are written once, so the threshold is found without the texts, which never move.
    scores = materialize(scored(docs, log_ratios(ngram_counts(docs, counted))), "quality_scores")
    sample = docs.sparkSession.createDataFrame([(i,) for i in counted], "doc_id long")
    held_back = scores.where("n_words >= 20").join(known.join(sample, "doc_id", "left_anti"), "doc_id", "left_semi")
    least = held_back.agg(F.percentile_approx("score", reject_share, 1_000_000)).first()[0]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scores.withColumn("base_failed", failed) \
        .withColumn("kept", ~failed & (F.col("score") >= F.lit(float("-inf") if least is None else least)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict of every document; documents labelled good and not toxic are trusted."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return quality_verdicts(read_table(spark, tables_dir, "documents"), good) \
        .select("doc_id", *STATISTICS, "base_failed", "kept", "score")
