"""Batch jobs from input paths to output paths.

Each job reads its input (a Parquet table of raw lines or stored files, or
plain text files), computes one result and writes it, keeping malformed
lines apart:

* ``word_count_job``: ``word<TAB>n`` lines sorted by word bytes; fails if the
  target exists (``replace=True`` replaces it instead);
* ``brand_totals_job``: ``brand<TAB>total`` lines in one folder per routed
  bucket, sorted by brand;
* ``movie_field_count_job``: ``field<TAB>n`` lines sorted by field bytes;
* ``browser_count_job``: ``browser<TAB>n`` lines sorted by browser;
* ``request_table_job``, ``ratings_table_job``, ``sales_table_job``,
  ``movie_key_table_job``, ``agent_table_job``: typed Parquet tables;
* ``distinct_log_job``: the log without re-sent copies;
* ``shared_log_job``: requests for outsiders, with codes in place of client addresses;
* ``movie_recommendations_job``: up to ten movies for every user;
* ``incremental_log_load``: merge not-yet-loaded lines into a request table;
* ``snapshot_job``: the newest version of every stored file path.

``on_error`` is ``quarantine`` (malformed lines are written to the
quarantine folder and left out), ``fail`` (the first malformed line stops the
job, as a job that trusts its input would) or ``drop``.

Run from a shell with ``python -m linestats.plans.jobs <job> --input ...
--output ...``.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.operators.aggregate import count_by_key, sum_by_key
from linestats.operators.quarantine import check_mode, malformed, well_formed
from linestats.operators.records import BRAND_ROUTES, route_by_key, with_field, with_rating_fields, with_sales_fields
from linestats.operators.similarity import closest, recommend
from linestats.operators.text import drop_blank, file_word_count, word_count
from linestats.operators.weblog import REQUEST_COLUMNS, distinct_lines, shareable_requests, with_browser, with_request_fields, with_user_agent
from linestats.sources.files import check_target, overwrite_pairs, read_lines, write_pairs, write_routed
from linestats.sources.scratch import staged


def _lines(spark: SparkSession, path: str, fmt: str, *cols: str) -> DataFrame:
    """Raw input lines from a Parquet table with a ``line`` column or from text files."""
    if fmt == "table":
        return spark.read.parquet(path).select(*cols, "line")
    if fmt == "text":
        if cols:
            raise ValueError(f"text input has no columns {cols}")
        return read_lines(spark, path)
    raise ValueError("format must be 'table' or 'text'")


def _quarantine_path(output: str, quarantine: str | None) -> str:
    return quarantine if quarantine else output.rstrip("/") + ".quarantine"


@contextmanager
def _good_rows(parsed: DataFrame, columns: list[str], on_error: str, quarantine: str, overlaps: list[str]) -> Iterator[DataFrame]:
    """``columns`` of the well-formed rows of ``parsed``, with the others dealt
    with as ``on_error`` says.

    For a quarantine the parsed rows are staged once, so that the input is read
    and parsed a single time; raw columns are staged for malformed rows only.
    """
    if on_error != "quarantine":
        yield well_formed(parsed, "reason", on_error, "line").select(columns)
        return
    check_target(parsed.sparkSession, quarantine, overlaps)
    raw = [c for c in ("line_id", "source_file", "line") if c in parsed.columns]
    kept = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(f"bad_{c}") for c in raw]
    with staged(parsed.select(*columns, *kept, "reason"), "parsed") as rows:
        bad = malformed(rows, "reason").select(*[F.col(f"bad_{c}").alias(c) for c in raw], "reason")
        bad.write.mode("overwrite").parquet(quarantine)
        yield rows.filter(F.col("reason").isNull()).select(columns)


def _table_job(spark: SparkSession, input_path: str, output: str, parse: Callable[[DataFrame], DataFrame], columns: list[str], on_error: str, quarantine: str | None) -> None:
    """Parse a table of raw lines and write ``columns`` of the well-formed ones."""
    check_mode(on_error)
    check_target(spark, output, [input_path])
    parsed = parse(spark.read.parquet(input_path).select("line_id", "source_file", "line"))
    with _good_rows(parsed, columns, on_error, _quarantine_path(output, quarantine), [input_path, output]) as good:
        good.write.mode("overwrite").parquet(output)


def word_count_job(spark: SparkSession, input_path: str, output: str, fmt: str = "table", replace: bool = False) -> None:
    """Count every space-separated word and write sorted ``word<TAB>n`` lines.

    ``fmt='table'`` reads a Parquet table of stored files (``content``
    column); ``fmt='text'`` reads text files line by line. Without
    ``replace`` an existing target is an error and is left untouched; with it,
    the whole earlier output is replaced. A target equal to or inside the
    input is refused before anything is read.
    """
    check_target(spark, output, [input_path])
    if fmt == "table":
        counts = file_word_count(spark.read.parquet(input_path).select("content"))
    else:
        counts = word_count(read_lines(spark, input_path), "line")
    if replace:
        overwrite_pairs(counts, output, "word", "n", inputs=[input_path])
    else:
        write_pairs(counts, output, "word", "n", inputs=[input_path])


def brand_totals_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    fmt: str = "table",
    on_error: str = "quarantine",
    quarantine: str | None = None,
    routes: dict[str, int] | None = None,
) -> None:
    """Total amount per brand, one output folder per non-empty bucket.

    Sums run over all tasks first; only the per-brand totals are routed and
    sorted. Earlier output at the target is replaced, stale buckets included.
    """
    check_mode(on_error)
    check_target(spark, output, [input_path])
    cols = ("line_id", "source_file") if fmt == "table" and on_error == "quarantine" else ()
    parsed = with_sales_fields(_lines(spark, input_path, fmt, *cols), "line")
    with _good_rows(parsed, ["brand", "amount"], on_error, _quarantine_path(output, quarantine), [input_path, output]) as good:
        routed = route_by_key(sum_by_key(good, "brand", "amount"), "brand", routes or BRAND_ROUTES)
        write_routed(routed, output, "brand", "total", "bucket", inputs=[input_path])


def movie_field_count_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    fmt: str = "table",
    on_error: str = "quarantine",
    quarantine: str | None = None,
    index: int = 1,
) -> None:
    """Lines per value of one comma-separated field (from 0; the second unless
    ``index`` says otherwise), written as sorted ``field<TAB>n``."""
    check_mode(on_error)
    check_target(spark, output, [input_path])
    cols = ("line_id", "source_file") if fmt == "table" and on_error == "quarantine" else ()
    keyed = with_field(_lines(spark, input_path, fmt, *cols), "line", index=index)
    with _good_rows(keyed, ["field"], on_error, _quarantine_path(output, quarantine), [input_path, output]) as good:
        overwrite_pairs(count_by_key(good, "field"), output, "field", "n", inputs=[input_path])


def browser_count_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    fmt: str = "table",
    on_error: str = "quarantine",
    quarantine: str | None = None,
    quote: int = 7,
    skip_blank: bool = False,
    combined: bool = False,
) -> None:
    """Requests per browser family, written as sorted ``browser<TAB>n``.

    The agent follows the ``quote``-th double quote; ``combined`` also takes
    lines of exactly six quotes, whose layout has no host. With ``skip_blank``,
    blank lines are left out rather than malformed.
    """
    check_mode(on_error)
    check_target(spark, output, [input_path])
    cols = ("line_id", "source_file") if fmt == "table" and on_error == "quarantine" else ()
    lines = _lines(spark, input_path, fmt, *cols)
    agents = with_browser(with_user_agent(drop_blank(lines) if skip_blank else lines, "line", quote, combined))
    with _good_rows(agents, ["browser"], on_error, _quarantine_path(output, quarantine), [input_path, output]) as good:
        overwrite_pairs(count_by_key(good, "browser"), output, "browser", "n", inputs=[input_path])


def request_table_job(spark: SparkSession, input_path: str, output: str, on_error: str = "quarantine", quarantine: str | None = None) -> None:
    """Write the typed request table, copies included."""
    _table_job(spark, input_path, output, with_request_fields, ["line_id", *REQUEST_COLUMNS], on_error, quarantine)


def ratings_table_job(spark: SparkSession, input_path: str, output: str, on_error: str = "quarantine", quarantine: str | None = None) -> None:
    """Write the typed ratings table; headers count as malformed."""
    columns = ["line_id", "user_id", "movie_id", "rating", "rated_at"]
    _table_job(spark, input_path, output, with_rating_fields, columns, on_error, quarantine)


def sales_table_job(spark: SparkSession, input_path: str, output: str, on_error: str = "quarantine", quarantine: str | None = None) -> None:
    """Write the brand and amount of every sales line."""
    _table_job(spark, input_path, output, with_sales_fields, ["line_id", "brand", "amount"], on_error, quarantine)


def movie_key_table_job(spark: SparkSession, input_path: str, output: str, on_error: str = "quarantine", quarantine: str | None = None) -> None:
    """Write every rating line with its key, the second comma-separated field."""
    _table_job(spark, input_path, output, with_field, ["line_id", "line", "field"], on_error, quarantine)


def agent_table_job(spark: SparkSession, input_path: str, output: str, on_error: str = "quarantine", quarantine: str | None = None) -> None:
    """Write the user agent of every log line, copies included."""
    _table_job(spark, input_path, output, with_user_agent, ["line_id", "user_agent"], on_error, quarantine)


def distinct_log_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Write the log with one row per line_id, all columns unchanged.

    Running it again over its own output gives the same rows.
    """
    check_target(spark, output, [input_path])
    distinct_lines(spark.read.parquet(input_path)).write.mode("overwrite").parquet(output)


def shared_log_job(spark: SparkSession, input_path: str, output: str, key: bytes) -> None:
    """Write a copy of the request log for outsiders, replacing an earlier one.

    ``key`` decides the codes that stand for client addresses: keep it secret, and use
    it again where codes must match those of an earlier copy. There is no quarantine, as
    malformed lines may hold addresses anywhere.
    """
    check_target(spark, output, [input_path])
    shareable_requests(spark.read.parquet(input_path), key).write.mode("overwrite").parquet(output)


def movie_recommendations_job(spark: SparkSession, input_path: str, output: str, k: int = 10) -> None:
    """Write up to ``k`` movies that each user hasn't rated, by the ten movies most
    similar to each one they have: ``user_id, rank, movie_id, score``."""
    check_target(spark, output, [input_path])
    typed = with_rating_fields(spark.read.parquet(input_path).select("line")).filter("reason IS NULL")
    with staged(typed.select("user_id", "movie_id").distinct(), "rated") as rated:
        with staged(closest(rated, "movie_id", "user_id", 10), "similar") as similar:
            lists = recommend(rated, similar, "movie_id", "user_id", k)
            lists.toDF("user_id", "rank", "movie_id", "score").write.mode("overwrite").parquet(output)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# The columns the incrementally loaded request table keeps.
LOADED_COLUMNS = ("line_id", "client", "event_time", "status", "bytes", "host", "path", "user_agent")


def incremental_log_load(spark: SparkSession, input_path: str, target: str, quarantine: str | None = None) -> int:
    """Merge well-formed lines whose line_id is not yet in ``target``.

    Insert only: existing rows never change. Every run writes its rows into a
    new ``load_id=<run>`` partition through Spark's commit protocol, so an
    interrupted run leaves nothing a reader sees, and a re-run compares
    against what is committed. ``<target>/_loads`` records each run's id and
    row count. Returns the number of rows added.
    """
    check_target(spark, target, [input_path])
    rows = spark.read.parquet(input_path).select("line_id", "source_file", "line")
    data = target.rstrip("/") + "/data"
    # An explicit schema, as a target that has had no well-formed line holds no file to tell it.
    schema = with_request_fields(rows).select(*LOADED_COLUMNS, F.lit("").alias("load_id")).schema
    if _exists(spark, data):
        # Before the parse, so that only new lines are parsed.
        rows = rows.join(spark.read.schema(schema).parquet(data).select("line_id"), "line_id", "left_anti")
    run = uuid.uuid4().hex
    parsed = with_request_fields(distinct_lines(rows))
    with _good_rows(parsed, list(LOADED_COLUMNS), "quarantine", _quarantine_path(target, quarantine), [input_path, target]) as good:
        good.withColumn("load_id", F.lit(run)).write.mode("append").partitionBy("load_id").parquet(data)
    added = spark.read.schema(schema).parquet(data).filter(F.col("load_id") == run).count()
    log = spark.createDataFrame([(run, added)], "load_id string, n_rows long")
    log.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(target.rstrip("/") + "/_loads")
    return added


def load_target(spark: SparkSession, target: str) -> DataFrame:
    """The request table kept by ``incremental_log_load``."""
    return spark.read.parquet(target.rstrip("/") + "/data").select(*LOADED_COLUMNS)


def snapshot_job(spark: SparkSession, input_path: str, target: str) -> None:
    """Keep the current snapshot of stored files at ``target``.

    ``<target>/versions`` holds every version seen once (upserted on
    ``file_id``); ``<target>/snapshot`` is rewritten from it with one row per
    path, its newest version winning. Running again over the same rows, or
    over rows already merged, gives the same snapshot.
    """
    from linestats.plans.text_files import latest_versions

    check_target(spark, target, [input_path])
    versions = target.rstrip("/") + "/versions"
    incoming = spark.read.parquet(input_path).select("file_id", "path", "modified_at").dropDuplicates(["file_id"])
    if _exists(spark, versions):
        incoming = incoming.join(spark.read.parquet(versions).select("file_id"), "file_id", "left_anti")
    incoming.write.mode("append").parquet(versions)
    snapshot = latest_versions(spark.read.parquet(versions))
    snapshot.write.mode("overwrite").parquet(target.rstrip("/") + "/snapshot")


JOBS = {
    "word-count": lambda s, a: word_count_job(s, a.input, a.output, a.format, replace=a.replace),
    "brand-totals": lambda s, a: brand_totals_job(s, a.input, a.output, a.format, a.on_error, a.quarantine),
    "movie-field-count": lambda s, a: movie_field_count_job(s, a.input, a.output, a.format, a.on_error, a.quarantine, a.index),
    "browser-count": lambda s, a: browser_count_job(
        s, a.input, a.output, a.format, a.on_error, a.quarantine, a.quote, a.skip_blank, a.combined
    ),
    "request-table": lambda s, a: request_table_job(s, a.input, a.output, a.on_error, a.quarantine),
    "ratings-table": lambda s, a: ratings_table_job(s, a.input, a.output, a.on_error, a.quarantine),
    "sales-table": lambda s, a: sales_table_job(s, a.input, a.output, a.on_error, a.quarantine),
    "movie-key-table": lambda s, a: movie_key_table_job(s, a.input, a.output, a.on_error, a.quarantine),
    "agent-table": lambda s, a: agent_table_job(s, a.input, a.output, a.on_error, a.quarantine),
    "distinct-log": lambda s, a: distinct_log_job(s, a.input, a.output),
    "shared-log": lambda s, a: shared_log_job(s, a.input, a.output, Path(a.key_file).read_bytes()),
    "movie-recommendations": lambda s, a: movie_recommendations_job(s, a.input, a.output),
    "incremental-load": lambda s, a: incremental_log_load(s, a.input, a.output, a.quarantine),
    "snapshot": lambda s, a: snapshot_job(s, a.input, a.output),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linestats.plans.jobs", description="Run one batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--format", default="table", choices=["table", "text"])
    parser.add_argument("--on-error", dest="on_error", default="quarantine", choices=["fail", "quarantine", "drop"])
    parser.add_argument("--quarantine", default=None)
    parser.add_argument("--key-file", dest="key_file", help="shared-log: file whose bytes are the secret key")
    parser.add_argument("--replace", action="store_true", help="word-count: replace earlier output")
    parser.add_argument("--index", type=int, default=1, help="movie-field-count: the field to count, from 0")
    parser.add_argument("--quote", type=int, default=7, help="browser-count: the double quote before the agent")
    parser.add_argument("--combined", action="store_true", help="browser-count: also take lines without a host field")
    parser.add_argument("--skip-blank", dest="skip_blank", action="store_true", help="browser-count: leave blank lines out")
    args = parser.parse_args(argv)
    if args.job == "shared-log" and not args.key_file:
        parser.error("shared-log needs --key-file")
    spark = SparkSession.builder.appName(f"linestats-{args.job}").getOrCreate()
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main()
