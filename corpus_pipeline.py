"""From raw documents to a training mix: language, duplicates, benchmark passages, personal data, mix.

    import corpus_pipeline
    corpus_pipeline.run(spark, "s3a://bucket/tables").write.parquet("s3a://bucket/training_mix")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigtable.llm import corpus_stages
from gigtable.sources.tables import materialize, read_table


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return corpus_stages.known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return corpus_stages.one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return corpus_stages.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return corpus_stages.redacted(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return corpus_stages.training_mix(docs)


#: Each stage takes (spark, docs, tables_dir) and works on all that the one before it kept.
STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the table ``documents``; each stage's result is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
