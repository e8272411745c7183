"""Input tables and the job's working storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session that tells column names apart by case, so that a table with both ``genre`` and ``Genre`` can be written.

    It shares tables and executors with ``spark`` and starts from its settings, which stay as they are.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the session's ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor sees. Only a local
    session without one gets a fresh temporary folder, set as its checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="gigtable-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the storage root for one written table."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself in this run."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def read_written(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, to which ``df`` was written. Its schema is declared, so a table
    written from no rows reads back as an empty one."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared storage folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, but computes the plan a single time
    (a reliable checkpoint of an unpersisted plan computes it twice), and the written table
    survives the loss of any executor.
    """
    path = new_location(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return read_written(df, path)
