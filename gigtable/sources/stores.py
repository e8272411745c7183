"""The raw CSV store (one folder per listing year) and the clean Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gigtable.plans.preset import CLEAN_COLUMNS, CLEAN_NAMES, RAW_FIELDS, RAW_SCHEMA

# Options that make CSV writing and reading exact inverses: a header, quotes escaped by
# doubling, no whitespace trimming, quoted fields that may span lines. NULL is an empty
# unquoted field and '' a quoted empty field ("").
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
}
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""'}
# The reader returns this private-use character for a quoted empty field, so that it is told
# apart from NULL (Spark turns any value equal to ``nullValue`` into NULL); it is mapped back
# to '' right after reading.
_EMPTY_MARK = "\ue000"
_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": _EMPTY_MARK}


def write_raw_store(df: DataFrame, path: str, year_col: str = "year", mode: str = "overwrite") -> None:
    """Write the 14 raw fields as CSV, one folder per year (rebalanced so a hot year is split).

    With ``mode='overwrite'`` only the years present in ``df`` are replaced (dynamic partition
    overwrite); every other year keeps its files.
    """
    out = df.select(*RAW_FIELDS, F.col(year_col).cast("int").alias("year"))
    (out.hint("rebalance", "year")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .options(**_WRITE_OPTIONS)
        .partitionBy("year")
        .csv(path))


def read_raw_store(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the raw CSV store with its declared schema (14 strings) plus the folder's year.

    Quoted values may contain line breaks, so by default each file is parsed whole
    (``multiLine``); files written by ``write_raw_store`` are bounded in size by the rebalance
    before writing, so this keeps one task per file. A store known to hold no line breaks can
    pass ``multiline=False`` to let Spark split large files.
    """
    schema = StructType(list(RAW_SCHEMA.fields) + [StructField("year", IntegerType(), True)])
    raw = spark.read.schema(schema).options(**{**_READ_OPTIONS, "multiLine": str(multiline).lower()}).csv(path)
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in RAW_FIELDS],
                      "year")


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Replace the whole clean table, one folder per Edition.

    Rows are rebalanced by Edition first so each edition folder gets a few large files;
    adaptive execution splits a hot edition over several tasks.
    """
    (clean.hint("rebalance", "Edition")
        .write.mode("overwrite")
        .partitionBy("Edition")
        .parquet(path))


def replace_editions(clean: DataFrame, path: str) -> None:
    """Replace exactly the editions that ``clean`` holds; every other edition keeps its files."""
    (clean.hint("rebalance", "Edition")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Edition")
        .parquet(path))


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind in CLEAN_COLUMNS)
    return spark.read.schema(schema).parquet(path).select(*CLEAN_NAMES)


def read_edition(spark: SparkSession, path: str, edition: int) -> DataFrame:
    """One edition of the clean table; the filter on the partition column prunes the folders."""
    return read_clean_table(spark, path).where(F.col("Edition") == F.lit(edition))
