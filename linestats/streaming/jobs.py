"""Structured Streaming jobs over folders where input files arrive.

Every job reads new Parquet files of raw rows from a folder as a stream,
keeps its result current in a table (see ``linestats.streaming.tables``) and
writes malformed rows to a quarantine folder. Progress and aggregation state
live in the checkpoint folder given to the job, so a job that is stopped and
started again resumes where it left off, losing and repeating nothing.

Jobs run with ``trigger(availableNow=True)`` by default: they take every
file present, in micro-batches of ``files_per_batch`` files, and stop.
Pass ``continuous=True`` to keep them running and polling for new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linestats.functions.clock import day_at_offset, floor_to
from linestats.operators.records import BRAND_ROUTES, route_by_key, with_field, with_sales_fields
from linestats.operators.text import words_of_files
from linestats.operators.weblog import REQUEST_COLUMNS, request_rows, with_browser, with_request_fields, with_user_agent
from linestats.streaming import tables

ACCESS_LOG_SCHEMA = "line_id bigint, source_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"
PHONE_SALES_SCHEMA = "line_id bigint, source_file string, line string, uploaded_at timestamp_ntz"
MOVIE_RATINGS_SCHEMA = "line_id bigint, source_file string, line string"
TEXT_FILES_SCHEMA = "file_id bigint, path string, modified_at timestamp_ntz, content string"

#: Shuffle partitions of a stream for each core of the cluster.
PARTITIONS_PER_CORE = 3

#: Change logs are compacted each time this many batches have been added.
COMPACT_EVERY = 50


def arrivals(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files in ``source`` as a stream of rows, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(spark: SparkSession, writer, checkpoint: str, continuous: bool) -> StreamingQuery:
    """Start a stream with as many shuffle partitions as its cores can use.

    Streams don't merge small partitions, and each one costs several files in every
    micro-batch, for its state or its part of the output, however few rows it has. So
    a number meant for large batch queries makes a stream slow. A query takes its
    settings over when it starts; a restarted one keeps those of its checkpoint.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, usual)


def _finish(queries: list[StreamingQuery], continuous: bool) -> list[StreamingQuery]:
    if not continuous:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return queries


def _quarantine(bad: DataFrame, path: str, checkpoint: str, continuous: bool) -> StreamingQuery:
    """Append malformed rows to a Parquet folder; the file sink commits each
    batch exactly once."""
    writer = bad.writeStream.format("parquet").option("path", path).outputMode("append")
    return _start(bad.sparkSession, writer, checkpoint, continuous)


def _keep_current(rows: DataFrame, batch_id: int, target: str, key: str) -> None:
    """Write one batch's changes to the change log. Every ``COMPACT_EVERY`` batches,
    those before it are compacted, so reading the result doesn't slow down with time."""
    tables.write_batch(rows, batch_id, target)
    if batch_id and batch_id % COMPACT_EVERY == 0:
        tables.compact(rows.sparkSession, target, [key], before=batch_id)


def _keyed(agg: DataFrame, key: str, target: str, checkpoint: str, continuous: bool) -> StreamingQuery:
    """Write the keys an aggregation changed in each batch to the change log."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        _keep_current(batch, batch_id, target, key)

    writer = agg.writeStream.outputMode("update").foreachBatch(sink)
    return _start(agg.sparkSession, writer, checkpoint, continuous)


def _keyed_job(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    key: str,
    target: str,
    checkpoint: str,
    quarantine: str | None,
    continuous: bool,
) -> list[StreamingQuery]:
    """Two queries over one source: a stateful aggregation of the good rows
    kept in ``target``, and the malformed rows appended to ``quarantine``."""
    good = rows.filter(F.col("reason").isNull())
    queries = [_keyed(aggregate(good), key, target, checkpoint.rstrip("/") + "/result", continuous)]
    if quarantine:
        bad = rows.filter(F.col("reason").isNotNull())
        queries.append(_quarantine(bad, quarantine, checkpoint.rstrip("/") + "/quarantine", continuous))
    return _finish(queries, continuous)


def _without_parsed_lines(rows: DataFrame) -> DataFrame:
    """Keep the text of malformed lines only, so that a batch held in memory is small."""
    return rows.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def browser_counts_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    quarantine: str | None = None,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Running requests per browser family (``browser, n``) as log files arrive."""
    raw = arrivals(spark, source, ACCESS_LOG_SCHEMA, files_per_batch).select("line_id", "source_file", "line")
    rows = with_user_agent(raw, "line")
    return _keyed_job(
        rows,
        lambda good: with_browser(good).groupBy("browser").agg(F.count(F.lit(1)).alias("n")),
        "browser",
        target,
        checkpoint,
        quarantine,
        continuous,
    )


def movie_field_counts_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    quarantine: str | None = None,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Running lines per movie key (``field, n``) as rating files arrive."""
    raw = arrivals(spark, source, MOVIE_RATINGS_SCHEMA, files_per_batch)
    rows = with_field(raw, "line")
    return _keyed_job(
        rows,
        lambda good: good.groupBy("field").agg(F.count(F.lit(1)).alias("n")),
        "field",
        target,
        checkpoint,
        quarantine,
        continuous,
    )


def word_counts_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Running word counts (``word, n``) as stored text files arrive."""
    raw = arrivals(spark, source, TEXT_FILES_SCHEMA, files_per_batch)
    rows = words_of_files(raw.select("content")).withColumn("reason", F.lit(None).cast("string"))
    return _keyed_job(
        rows,
        lambda good: good.groupBy("word").agg(F.count(F.lit(1)).alias("n")),
        "word",
        target,
        checkpoint,
        None,
        continuous,
    )


def brand_totals_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    quarantine: str | None = None,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Brand totals (``bucket, brand, total``) upserted as sales files arrive."""
    raw = arrivals(spark, source, PHONE_SALES_SCHEMA, files_per_batch).select("line_id", "source_file", "line")
    rows = with_sales_fields(raw, "line")

    def totals(good: DataFrame) -> DataFrame:
        summed = good.groupBy("brand").agg(F.sum("amount").alias("total"))
        return route_by_key(summed, "brand", BRAND_ROUTES).select("brand", "bucket", "total")

    return _keyed_job(rows, totals, "brand", target, checkpoint, quarantine, continuous)


def log_ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    quarantine: str,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Load arriving log lines into the typed request table exactly once.

    A line that is sent again bears the same ``line_id`` and request time, so each
    batch is compared with what earlier ones loaded for the days it touches, and no
    state grows with the log. A copy adds nothing however late it comes. Malformed
    lines have no day; they are compared with those in ``quarantine``. Each batch
    writes its good rows to ``target`` by day and its malformed rows to
    ``quarantine``, each in its own batch partition.
    """
    raw = arrivals(spark, source, ACCESS_LOG_SCHEMA, files_per_batch).select("line_id", "source_file", "line")

    def new_rows(rows: DataFrame, loaded: DataFrame | None) -> DataFrame:
        if loaded is None:
            return rows
        ids = loaded.select(F.col("line_id").alias("_known"))
        return rows.join(ids, F.col("line_id").eqNullSafe(F.col("_known")), "left_anti")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = _without_parsed_lines(with_request_fields(batch.dropDuplicates(["line_id"]), "line"))
        rows = rows.withColumn(tables.DAY, day_at_offset(F.col("event_time"), 0).cast("string")).persist()
        try:
            good = rows.filter(F.col("reason").isNull()).select("line_id", *REQUEST_COLUMNS, tables.DAY)
            bad = rows.filter(F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")
            loaded = tables.history(batch.sparkSession, target, before=batch_id)
            if loaded is not None:
                days = [r[0] for r in good.select(tables.DAY).distinct().collect()]
                loaded = loaded.filter(F.col(tables.DAY).cast("string").isin(days))
            tables.write_batch(new_rows(good, loaded), batch_id, target, partition_by=(tables.DAY,))
            rejected = tables.history(batch.sparkSession, quarantine, before=batch_id)
            tables.write_batch(new_rows(bad, rejected), batch_id, quarantine)
        finally:
            rows.unpersist()

    writer = raw.writeStream.outputMode("append").foreachBatch(sink)
    return _finish([_start(spark, writer, checkpoint, continuous)], continuous)


def requests_per_minute_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    quarantine: str | None = None,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Requests and distinct clients per minute of request time, kept exact
    while late lines arrive: ``window_start, n, n_clients``.

    A distinct count cannot be updated from a running total, so each batch
    logs its (minute, client, lines) triples to ``<target>/_pairs`` and
    recomputes only the minutes it touched from that log. The log is
    partitioned by day, and the touched minutes are joined on their day, so
    dynamic partition pruning reads only the days a batch touched. Reads of
    the log stop at the batch's own id, so a replayed batch writes the same
    rows.
    """
    raw = arrivals(spark, source, ACCESS_LOG_SCHEMA, files_per_batch).select("line_id", "source_file", "line")
    rows = _without_parsed_lines(with_request_fields(raw, "line", ("client", "event_time")))
    rows = rows.withColumn("window_start", floor_to(F.col("event_time"), 60)).drop("event_time")
    pairs_path = target.rstrip("/") + "/_pairs"
    result_path = target.rstrip("/") + "/windows"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if quarantine:
                bad = batch.filter(F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")
                tables.write_batch(bad, batch_id, quarantine)
            good = batch.filter(F.col("reason").isNull())
            pairs = good.groupBy("window_start", "client").agg(F.count(F.lit(1)).alias("n"))
            pairs = pairs.withColumn("window_day", day_at_offset(F.col("window_start"), 0).cast("string"))
            tables.write_batch(pairs, batch_id, pairs_path, partition_by=("window_day",))
            touched = pairs.select("window_day", "window_start").distinct()
            log = tables.history(spark, pairs_path)
            if log is None:  # no well-formed line so far
                return
            log = log.filter(F.col(tables.BATCH) <= batch_id)
            log = log.withColumn("window_day", F.col("window_day").cast("string"))
            log = log.join(touched, ["window_day", "window_start"], "left_semi")
            windows = log.groupBy("window_start").agg(
                F.sum("n").cast("bigint").alias("n"), F.count_distinct("client").alias("n_clients")
            )
            _keep_current(windows, batch_id, result_path, "window_start")
        finally:
            batch.unpersist()

    writer = rows.writeStream.outputMode("append").foreachBatch(sink)
    return _finish([_start(spark, writer, checkpoint, continuous)], continuous)


def requests_per_minute_closed(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Per-minute request counts emitted once a minute closes:
    ``window_start, window_end, n, n_clients_est``.

    The watermark trails the latest request time seen by ``lateness``; a
    window is written when the watermark passes its end, and lines for
    windows already closed are dropped. The state kept is one row per open
    minute.
    """
    raw = arrivals(spark, source, ACCESS_LOG_SCHEMA, files_per_batch).select("line")
    good = request_rows(raw, "line", ("client", "event_time"))
    counts = (
        good.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 minute"))
        .agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("client").cast("double").alias("n_clients_est"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n", "n_clients_est")
    )
    writer = counts.writeStream.format("parquet").option("path", target).outputMode("append")
    return _finish([_start(spark, writer, checkpoint, continuous)], continuous)


def client_sessions_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    gap: str = "30 minutes",
    lateness: str = "30 minutes",
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Client visits written as they close: ``client, session_start,
    session_end, n_requests, n_pages_est``.

    Session windows merge a client's requests less than ``gap`` apart; a
    visit is final once the watermark (latest request time minus
    ``lateness``) passes its end, and lines later than that are dropped.
    Copies of a line are removed first, within the same lateness bound.
    """
    raw = arrivals(spark, source, ACCESS_LOG_SCHEMA, files_per_batch).select("line_id", "line")
    good = request_rows(raw, "line", ("client", "event_time", "path"))
    once = good.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["line_id"])
    visits = (
        once.groupBy("client", F.session_window("event_time", gap).alias("s"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("n_requests"),
            F.approx_count_distinct("path").cast("double").alias("n_pages_est"),
        )
        .select("client", "session_start", "session_end", "n_requests", "n_pages_est")
    )
    writer = visits.writeStream.format("parquet").option("path", target).outputMode("append")
    return _finish([_start(spark, writer, checkpoint, continuous)], continuous)


def keyed_result(spark: SparkSession, target: str, keys: list[str]) -> DataFrame | None:
    """The current rows of a keyed result table written by these jobs."""
    return tables.current(spark, target, keys)
