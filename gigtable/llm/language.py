"""Language identification: averaged hashed subword embeddings under a linear softmax.

The model learns from a bounded sample of labelled texts by stochastic gradient descent. Embeddings
and softmax multiply into one small table of scores per subword, which is all the tasks need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.llm.words import PLAIN_WORD, Texts, text_chunks
from gigtable.sources.tables import read_table

BUCKETS = 1 << 14
LETTERS = np.where((PLAIN_WORD >= ord("0")) & (PLAIN_WORD <= ord("9")), 0, PLAIN_WORD).astype(np.uint32)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  #: per subword bucket and language
    bias: np.ndarray
    sharpness: float  #: turns score differences into calibrated probabilities
    least: float  #: predictions below this probability are rejected


def subwords(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every run of two, three and four letter bytes; a word's first and
    last run hold its edge."""
    b = LETTERS[texts.data]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.offsets))
    run, whole = b.copy(), np.ones(len(b), dtype=bool)
    for k in (2, 3, 4):
        n = max(len(b) - k + 1, 0)
        run = run[:n] << np.uint32(8) | b[k - 1:]
        # Inner bytes must be letters; an edge may be at either end, not at both.
        whole = whole[:n] & (b[k - 2:k - 2 + n] != 0) if k > 2 else whole[:n]
        good = np.flatnonzero(whole & ((b[:n] != 0) | (b[k - 1:] != 0)) & (text[:n] == text[k - 1:]))
        h = run[good] * np.uint32(0x9E3779B1) + np.uint32(k)
        yield text[good], ((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(18)).astype(np.int64)


def subword_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, buckets, counts) of each whole text, for training."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, counts = [], []
            for texts in text_chunks(batch.column("text")):
                keys = np.concatenate([t.astype(np.int64) * BUCKETS + h for t, h in subwords(texts)])
                keys, n = np.unique(keys, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(1, len(texts)) * BUCKETS)
                buckets += [(x % BUCKETS).astype(np.int32) for x in np.split(keys, cuts)]
                counts += [x.astype(np.int32) for x in np.split(n, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                                             ["doc_id", "lang", "buckets", "counts"])

    return docs.select("doc_id", "lang", "text").mapInArrow(count, "doc_id long, lang string, buckets array<int>, counts array<int>")


def fit(languages: list[str], lang: np.ndarray, buckets: list[np.ndarray], counts: list[np.ndarray],
        dim: int = 8, epochs: int = 12, rate: float = 1.0, reject_share: float = 0.001, seed: int = 5) -> LanguageModel:
    """Train on four fifths of the texts, and calibrate on the rest.

    In every epoch a text shows a random part of its subwords, some of them very few, so that short
    texts are learnt as well. The sharpness is the one that makes the texts held back most likely;
    ``reject_share`` of them fall below the least probability, which is never above one half.
    """
    rng = np.random.default_rng(seed)
    # Subwords start at zero, so those never seen say nothing.
    table, weights, bias = np.zeros((BUCKETS, dim)), rng.normal(0, 0.5, (dim, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(lang))
    held, train = order[:len(order) // 5], order[len(order) // 5:]
    step = {"table": np.full(BUCKETS, 1e-8), "weights": 1e-8, "bias": 1e-8}

    def part(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Subwords shown of each text, the text's place in ``rows``, and their shares of it."""
        shown = []
        for i in rows:
            size = len(buckets[i])
            most = max(1, int(size * rng.random() ** 3))
            pick = rng.integers(0, size, most) if size else np.zeros(0, dtype=np.int64)
            shown.append((buckets[i][pick], counts[i][pick]))
        owner = np.repeat(np.arange(len(rows)), [len(b) for b, _ in shown])
        share = np.concatenate([c / max(c.sum(), 1) for _, c in shown])
        return np.concatenate([b for b, _ in shown]), owner, share

    def means(bucket: np.ndarray, owner: np.ndarray, share: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(owner, weights=table[bucket, d] * share, minlength=n) for d in range(dim)], axis=1)

    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            if not len(rows):
                continue
            bucket, owner, share = part(rows)
            mean = means(bucket, owner, share, len(rows))
            wrong = softmax(mean @ weights + bias)
            wrong[np.arange(len(rows)), lang[rows]] -= 1
            back = (wrong @ weights.T)[owner] * share[:, None]
            grad = np.stack([np.bincount(bucket, weights=back[:, d], minlength=BUCKETS) for d in range(dim)], axis=1)
            to_weights, to_bias = mean.T @ wrong, wrong.sum(axis=0)
            step["table"] += (grad ** 2).mean(axis=1)
            step["weights"] += (to_weights ** 2).mean()
            step["bias"] += (to_bias ** 2).mean()
            table -= 0.3 * rate * grad / np.sqrt(step["table"])[:, None]
            weights -= 0.3 * rate * to_weights / np.sqrt(step["weights"])
            bias -= 0.03 * rate * to_bias / np.sqrt(step["bias"])
    scores = table @ weights
    if not len(held):
        return LanguageModel(languages, scores, bias, 1.0, 0.0)
    raw = np.stack([(scores[buckets[i]] * counts[i][:, None]).sum(axis=0) / max(counts[i].sum(), 1) + bias for i in held])
    loss = {s: -np.log(softmax(s * raw)[np.arange(len(held)), lang[held]] + 1e-12).mean() for s in np.geomspace(0.1, 10, 41)}
    sharpness = min(loss, key=loss.get)
    return LanguageModel(languages, scores, bias, float(sharpness), min(0.5, float(np.quantile(softmax(sharpness * raw).max(axis=1), reject_share))))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_language_model(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """A model of the languages in ``labelled`` (doc_id, text, lang), from a sample of about
    ``per_language`` whole texts of each, chosen by a hash of the id.

    Rows without id, text or language are left out. Without any row the model knows no language.
    """
    rows = labelled.where("doc_id is not null and text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    sample = subword_counts(rows.where(chance < F.element_at(share, F.col("lang")))).where(F.size("buckets") > 0)
    sample = sample.orderBy("doc_id", F.hash("buckets")).toArrow()
    languages = sorted(sizes)
    known = {k: i for i, k in enumerate(languages)}
    lang = np.array([known[x] for x in sample.column("lang").to_pylist()], dtype=np.int64)
    lists = lambda name: [x.values.to_numpy() for x in sample.column(name).combine_chunks()]
    return fit(languages, lang, lists("buckets"), lists("counts"))


def identify_languages(docs: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """``docs`` with lang_pred, its calibrated probability ``score`` (0 to 1), and ``rejected``.

    Null texts and texts without letters are ``und`` with score 0 and rejected, and so is every text
    under a model without languages. Otherwise lang_pred is a learnt language, rejected if its
    score is below the model's least. Rows keep their number; columns of the new names are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("lang_pred", "score", "rejected", "_letters")])
    kept = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for texts in text_chunks(batch.column("text")):
                total, n = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
                for text, bucket in subwords(texts):
                    n += np.bincount(text, minlength=len(texts))
                    for c in range(len(model.languages)):
                        total[:, c] += np.bincount(text, weights=model.scores[bucket, c], minlength=len(texts))
                p = softmax(model.sharpness * (total / np.maximum(n, 1)[:, None] + model.bias)) if model.languages else np.zeros((len(texts), 1))
                best.append(p.argmax(axis=1))
                score.append(p.max(axis=1))
            if best:
                letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                found = np.where(letters, np.concatenate(best), len(model.languages))
                sure = np.where(letters, np.concatenate(score), 0.0)
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(names[found], pa.string()),
                                                  pa.array(sure), pa.array(~letters | (sure < model.least))],
                                                 [*(f.name for f in kept), "lang_pred", "score", "rejected"])

    schema = docs.select(*[f.name for f in kept]).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_letters", letters).mapInArrow(predict, schema)


def fold(doc_id: Column) -> Column:
    """Fold 0 to 3 of a document; fold 2 is never learnt from."""
    return F.crc32(doc_id.cast("string")) % 4


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(fold(F.col("doc_id")) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model, keep_text=False)
    held_out = F.coalesce(fold(F.col("doc_id")) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
