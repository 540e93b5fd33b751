"""The shared folder for checkpoints and intermediate tables.

On a cluster this must be a file system every executor can reach, named by
the session setting ``spark.checkpoint.dir``. Nothing here invents a local
fallback: if the session names no folder, callers get a clear error.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from the SparkContext or the setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get(SETTING, None) or sc.getConf().get(SETTING, None)
    if not named:
        raise RuntimeError(f"set {SETTING} to a shared folder to run jobs that checkpoint or stage tables")
    return named


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the folder named by the session."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's tables."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/linestats/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back. This cuts its lineage, and Spark
    then knows its size: a small table is sent to the tasks that a join needs it in,
    and the other side of the join stays where it is."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    # An explicit schema, as an empty table may hold no file to tell it.
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written once to a new folder and read back, so that several
    results can be taken from one computation. The folder goes at the end."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    try:
        # An explicit schema, as an empty table may hold no file to tell it.
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
