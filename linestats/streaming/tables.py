"""Result tables that streaming jobs keep current.

A keyed result table is stored as a change log: every micro-batch writes the
rows it changed into its own ``_batch=<id>`` partition of a Parquet folder,
replacing that partition only (dynamic partition overwrite). A batch that is
replayed after a failure writes the same rows again over its own partition,
so nothing is lost or counted twice. The current table is the newest row of
every key.

``compact`` writes the current table of all finished batches into a folder of its
own below the log. Readers start from the newest complete one and add later batches
only. Nothing is removed or replaced, so a reader that has begun isn't disturbed;
``compacted_through`` tells which batch folders a clean-up of the storage may drop.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
DAY = "_day"
COMPACTED = "_compacted"


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows into its own partition of ``path``.

    ``partition_by`` columns come before the batch in the folder layout, so
    readers that filter on them skip whole folders.
    """
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def history(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All logged rows, optionally only those of batches before ``before``.
    None if no batch has written a row yet."""
    if not exists(spark, path):
        return None
    try:
        log = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None  # the folder is there, but holds no data file
    return log if before is None else log.filter(F.col(BATCH) < before)


def _newest_compaction(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, str] | None:
    """The last batch that the newest complete compaction holds, and its folder."""
    # Spark adds the marker once all files are in place.
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{COMPACTED}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [f.getPath().getParent() for f in found]
    complete = [(int(f.getName().split("-")[0]), f.toString()) for f in folders]
    return max((c for c in complete if before is None or c[0] < before), default=None)


def compacted_through(spark: SparkSession, path: str) -> int | None:
    """The last batch whose rows the newest compaction of a change log holds."""
    newest = _newest_compaction(spark, path)
    return newest and newest[0]


def compact(spark: SparkSession, path: str, keys: list[str], before: int) -> None:
    """Write the current table of all batches before ``before``, which must be
    finished, for readers to start from. A batch that is replayed finds it done."""
    done = compacted_through(spark, path)
    if done is not None and done >= before - 1:
        return
    rows = current(spark, path, keys, before)
    if rows is not None:
        rows.write.parquet(f"{path.rstrip('/')}/{COMPACTED}/{before - 1:012d}-{uuid.uuid4().hex}")


def current(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The newest row of every key in a change log (batches before ``before`` only)."""
    log = history(spark, path, before)
    newest = _newest_compaction(spark, path, before)
    if newest:
        through, folder = newest
        start = spark.read.parquet(folder).withColumn(BATCH, F.lit(through).cast("bigint"))
        log = start if log is None else log.filter(F.col(BATCH) > through).unionByName(start)
    if log is None:
        return None
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col("_row." + v).alias(v) for v in values])


def appended(spark: SparkSession, path: str) -> DataFrame | None:
    """Every row of an append-only batch log, without the columns of its folders."""
    log = history(spark, path)
    return None if log is None else log.drop(BATCH, DAY)
