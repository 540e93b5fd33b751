"""Runs of the batch jobs over the input tables, returning what they wrote.

Each function runs one job from ``linestats.plans.jobs`` on a table of the
tables folder, writes into a fresh folder under the session's shared
checkpoint folder, and returns the written result read back as a DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.plans import jobs
from linestats.sources.files import read_pairs
from linestats.sources.scratch import fresh_path


def _table(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def word_count_written(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts written to a new folder, read back: ``word, n``."""
    out = fresh_path(spark, "word-count")
    jobs.word_count_job(spark, _table(tables, "text_files"), out)
    return read_pairs(spark, out, "word", "n")


def word_count_rewritten(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts written twice to one target, the second run replacing the
    first's output, read back: ``word, n``."""
    out = fresh_path(spark, "word-count-rerun")
    jobs.word_count_job(spark, _table(tables, "text_files"), out, replace=True)
    jobs.word_count_job(spark, _table(tables, "text_files"), out, replace=True)
    return read_pairs(spark, out, "word", "n")


def rerun_over_other_job(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts written to a target, then movie key counts written over
    them: only the second job's ``field, n`` lines remain."""
    out = fresh_path(spark, "shared-target")
    jobs.word_count_job(spark, _table(tables, "text_files"), out, replace=True)
    jobs.movie_field_count_job(spark, _table(tables, "movie_ratings"), out)
    return read_pairs(spark, out, "field", "n")


def brand_totals_written(spark: SparkSession, tables: str) -> DataFrame:
    """Routed brand totals read back by bucket folder: ``bucket, brand, total``."""
    out = fresh_path(spark, "brand-totals")
    jobs.brand_totals_job(spark, _table(tables, "phone_sales"), out)
    back = read_pairs(spark, out, "brand", "total")
    return back.select(F.col("bucket").cast("int"), "brand", "total")


def movie_field_counts_written(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per movie key, read back from the job's output: ``field, n``."""
    out = fresh_path(spark, "movie-field-count")
    jobs.movie_field_count_job(spark, _table(tables, "movie_ratings"), out)
    return read_pairs(spark, out, "field", "n")


def browser_counts_written(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per browser, read back from the job's output: ``browser, n``."""
    out = fresh_path(spark, "browser-count")
    jobs.browser_count_job(spark, _table(tables, "access_log"), out)
    return read_pairs(spark, out, "browser", "n")


def request_table_written(spark: SparkSession, tables: str) -> DataFrame:
    """The typed request table as written by the job."""
    out = fresh_path(spark, "requests")
    jobs.request_table_job(spark, _table(tables, "access_log"), out)
    return spark.read.parquet(out)


def ratings_table_written(spark: SparkSession, tables: str) -> DataFrame:
    """The typed ratings table as written by the job."""
    out = fresh_path(spark, "ratings")
    jobs.ratings_table_job(spark, _table(tables, "movie_ratings"), out)
    return spark.read.parquet(out)


def sales_table_written(spark: SparkSession, tables: str) -> DataFrame:
    """Brand and amount of every well-formed sales line, as written by the
    job: ``line_id, brand, amount``; the other lines are in its quarantine."""
    out = fresh_path(spark, "sales")
    jobs.sales_table_job(spark, _table(tables, "phone_sales"), out)
    return spark.read.parquet(out)


def movie_key_table_written(spark: SparkSession, tables: str) -> DataFrame:
    """Rating lines with their keys, as written by the job: ``line_id, line,
    field``; lines without a key are in its quarantine."""
    out = fresh_path(spark, "movie-keys")
    jobs.movie_key_table_job(spark, _table(tables, "movie_ratings"), out)
    return spark.read.parquet(out)


def agent_table_written(spark: SparkSession, tables: str) -> DataFrame:
    """User agents of log lines, as written by the job: ``line_id,
    user_agent``; lines without an agent are in its quarantine."""
    out = fresh_path(spark, "agents")
    jobs.agent_table_job(spark, _table(tables, "access_log"), out)
    return spark.read.parquet(out)


def distinct_log_written(spark: SparkSession, tables: str) -> DataFrame:
    """The log without re-sent copies, as written by the job."""
    out = fresh_path(spark, "distinct-log")
    jobs.distinct_log_job(spark, _table(tables, "access_log"), out)
    return spark.read.parquet(out)


def shared_log_written(spark: SparkSession, tables: str, key: bytes | None = None) -> DataFrame:
    """The request log for outsiders, as written by the job. Without ``key`` a new
    one is drawn and forgotten, so that nobody can tie codes to clients any more."""
    out = fresh_path(spark, "shared-log")
    jobs.shared_log_job(spark, _table(tables, "access_log"), out, key or secrets.token_bytes(32))
    return spark.read.parquet(out)


def recommendations_written(spark: SparkSession, tables: str) -> DataFrame:
    """Movies recommended to every user, as written by the job."""
    out = fresh_path(spark, "recommendations")
    jobs.movie_recommendations_job(spark, _table(tables, "movie_ratings"), out)
    return spark.read.parquet(out)


def incremental_load_result(spark: SparkSession, tables: str) -> DataFrame:
    """The request table after two loads of the same log: the second adds nothing."""
    target = fresh_path(spark, "incremental-load")
    jobs.incremental_log_load(spark, _table(tables, "access_log"), target)
    jobs.incremental_log_load(spark, _table(tables, "access_log"), target)
    return jobs.load_target(spark, target)


def snapshot_result(spark: SparkSession, tables: str) -> DataFrame:
    """The file snapshot after merging the same versions twice."""
    target = fresh_path(spark, "snapshot")
    jobs.snapshot_job(spark, _table(tables, "text_files"), target)
    jobs.snapshot_job(spark, _table(tables, "text_files"), target)
    return spark.read.parquet(target + "/snapshot")
