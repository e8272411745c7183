"""Stages that turn raw documents into a training mix.

Each takes documents (doc_id, text, lang, source, n_chars; further columns are carried along) and
returns what it keeps of them, with the same columns. An empty table stays empty at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigtable.llm.columns import packed, unpacked
from gigtable.llm.contamination import find_contamination
from gigtable.llm.language import identify_languages, train_language_model
from gigtable.llm.mixing import mix_sources, mixed_texts
from gigtable.llm.near_duplicates import near_duplicates, row_digest
from gigtable.llm.personal_data import find_personal_data, redact

#: The columns that stages work with; all others pass through them packed away.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(docs: DataFrame) -> DataFrame:
    """Documents whose language the model is sure of; null texts and texts without letters go.

    The model learns from the labelled documents among them; without any label all documents stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    kept = identify_languages(packed(docs, DOCUMENT), model).where("not rejected")
    return unpacked(kept.drop("lang_pred", "score", "rejected"), docs.columns)


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Repeated rows are one document. Documents without words have no duplicates but repeated rows.
    """
    kept = near_duplicates(docs.select("doc_id", "text")).where("row_key = first").select(F.col("row_key").alias("key")).distinct()
    keyed = packed(docs, DOCUMENT).withColumn("key", row_digest())
    return unpacked(keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).drop("key"), docs.columns)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no passage of a benchmark item. Null texts stay."""
    found = find_contamination(docs.select(F.md5("text").alias("key"), "text"), items).where("contaminated").select("key").distinct()
    return unpacked(packed(docs, DOCUMENT).withColumn("key", F.md5("text")).join(found, "key", "left_anti").drop("key"), docs.columns)


def redacted(docs: DataFrame) -> DataFrame:
    """All documents, with personal data replaced by its kind; n_chars is that of the new text."""
    found = find_personal_data(packed(docs, DOCUMENT))
    clean = found.withColumn("text", redact(F.col("text"), F.col("spans"))).drop("spans")
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast("long"))
    return unpacked(clean, docs.columns)


def training_mix(docs: DataFrame) -> DataFrame:
    """The texts of the mix: a row per document and pass over it, with the mix's figures."""
    return mixed_texts(mix_sources(docs))
