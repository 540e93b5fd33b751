"""Streaming jobs on folders where files built here arrive in two waves, with
a stop and restart in between on the same checkpoint."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from linestats.operators.records import with_field
from linestats.operators.weblog import request_rows, with_request_fields
from linestats.streaming import jobs, tables

LOG_SCHEMA = "line_id bigint, source_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"

# Made-up access-log lines in the collectors' layout.
LINE = '10.0.0.{c} - - [01/Nov/2026:00:{m:02d}:00 +0800] "GET /p{m} HTTP/1.1" 200 5 "h" "-" "{ua}"'


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(folder)


def test_browser_counts_resume_without_loss_or_repeat(spark, tmp_path):
    src, target, ckpt, quarantine = (str(tmp_path / n) for n in ("src", "t", "c", "q"))
    first = [(1, "c/f", 0, LINE.format(c=1, m=1, ua="Firefox/1"), None), (2, "c/f", 0, "junk", None)]
    second = [(3, "c/f", 0, LINE.format(c=2, m=2, ua="Firefox/2"), None), (4, "c/f", 0, LINE.format(c=3, m=3, ua="x"), None),
              (1, "c/f", 0, LINE.format(c=1, m=1, ua="Firefox/1"), None)]
    _arrive(spark, src, first)
    jobs.browser_counts_stream(spark, src, target, ckpt, quarantine)
    assert {r.browser: r.n for r in tables.current(spark, target, ["browser"]).collect()} == {"Firefox": 1}
    _arrive(spark, src, second)
    jobs.browser_counts_stream(spark, src, target, ckpt, quarantine)
    jobs.browser_counts_stream(spark, src, target, ckpt, quarantine)
    assert {r.browser: r.n for r in tables.current(spark, target, ["browser"]).collect()} == {"Firefox": 3, "Unknown": 1}
    assert [r.line_id for r in spark.read.parquet(quarantine).collect()] == [2]


def test_log_ingest_drops_late_copies(spark, tmp_path):
    src, target, ckpt, quarantine = (str(tmp_path / n) for n in ("src", "t", "c", "q"))
    a = (1, "c/f", 0, LINE.format(c=1, m=1, ua="UA"), None)
    b = (2, "c/f", 9, LINE.format(c=2, m=2, ua="UA"), None)
    _arrive(spark, src, [a, a, (3, "c/f", 0, None, None)])
    jobs.log_ingest_stream(spark, src, target, ckpt, quarantine)
    next_day = (4, "c/f", 0, LINE.format(c=4, m=1, ua="UA").replace("01/Nov", "03/Nov"), None)
    _arrive(spark, src, [next_day])
    jobs.log_ingest_stream(spark, src, target, ckpt, quarantine)
    _arrive(spark, src, [a, b, (3, "c/f", 0, None, None)])
    done = jobs.log_ingest_stream(spark, src, target, ckpt, quarantine)
    assert not [p for q in done for p in q.recentProgress if p.stateOperators]
    loaded = tables.appended(spark, target)
    assert sorted(r.line_id for r in loaded.collect()) == [1, 2, 4]
    assert [(r.line_id, r.reason) for r in tables.appended(spark, quarantine).collect()] == [(3, "null")]


def test_requests_per_minute_updates_old_windows(spark, tmp_path):
    src, target, ckpt = (str(tmp_path / n) for n in ("src", "t", "c"))
    _arrive(spark, src, [(1, "c/f", 0, LINE.format(c=1, m=5, ua="UA"), None), (2, "c/f", 0, LINE.format(c=2, m=6, ua="UA"), None)])
    jobs.requests_per_minute_stream(spark, src, target, ckpt)
    # a late line for minute 5 from a client already seen, and one from a new client
    _arrive(spark, src, [(3, "c/f", 0, LINE.format(c=1, m=5, ua="UA"), None), (4, "c/f", 0, LINE.format(c=9, m=5, ua="UA"), None)])
    jobs.requests_per_minute_stream(spark, src, target, ckpt)
    got = {r.window_start.minute: (r.n, r.n_clients) for r in tables.current(spark, target + "/windows", ["window_start"]).collect()}
    assert got == {5: (3, 2), 6: (1, 1)}


def test_change_log_keeps_newest_row_per_key(spark, tmp_path):
    path = str(tmp_path / "log")
    tables.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint"), 0, path)
    tables.write_batch(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1, path)
    tables.write_batch(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1, path)
    rows = {r.k: r.n for r in tables.current(spark, path, ["k"]).collect()}
    assert rows == {"a": 5, "b": 2}
    assert tables.current(spark, path, ["k"], before=1).filter(F.col("k") == "a").first().n == 1


def test_requests_per_minute_after_malformed_lines_and_in_another_zone(spark, tmp_path):
    src, target, ckpt = (str(tmp_path / n) for n in ("src", "t", "c"))
    _arrive(spark, src, [(1, "c/f", 0, "junk", None)])
    jobs.requests_per_minute_stream(spark, src, target, ckpt)
    try:
        for i, zone in enumerate(["UTC", "Asia/Tokyo"]):
            spark.conf.set("spark.sql.session.timeZone", zone)
            _arrive(spark, src, [(i + 2, "c/f", 0, LINE.format(c=i, m=1, ua="UA"), None)])
            jobs.requests_per_minute_stream(spark, src, target, ckpt)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = tables.current(spark, target + "/windows", ["window_start"]).collect()
    assert [(r.n, r.n_clients) for r in got] == [(2, 2)]


def test_compaction_leaves_the_result_as_it_is(spark, tmp_path):
    path = str(tmp_path / "log")

    def rows(before=None):
        return {r.k: r.n for r in tables.current(spark, path, ["k"], before).collect()}

    def add(batch_id, *pairs):
        tables.write_batch(spark.createDataFrame(pairs, "k string, n bigint"), batch_id, path)

    add(0, ("a", 1), ("b", 2), (None, 3))
    add(1, ("a", 5))
    add(2, ("b", 7), ("c", 1))
    whole, early = rows(), rows(before=1)
    reader = tables.current(spark, path, ["k"])
    # A compaction that was broken off has no marker and isn't read.
    spark.createDataFrame([("z", 9)], "k string, n bigint").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/{tables.COMPACTED}/000000000001-broken"
    )
    assert rows() == whole
    tables.compact(spark, path, ["k"], before=2)
    tables.compact(spark, path, ["k"], before=2)
    assert tables.compacted_through(spark, path) == 1
    assert rows() == whole == {r.k: r.n for r in reader.collect()}
    assert rows(before=1) == early
    add(2, ("b", 7), ("c", 1))
    add(3, ("a", 6))
    tables.compact(spark, path, ["k"], before=4)
    assert rows() == {"a": 6, "b": 7, "c": 1, None: 3}
    # Finished batches are no longer read.
    plan = tables.current(spark, path, ["k"])._jdf.queryExecution().toString()
    assert "_batch" in plan and "> 3" in plan


def test_jobs_compact_while_they_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 1)
    src, target, ckpt = (str(tmp_path / n) for n in ("src", "t", "c"))
    for i in range(3):
        _arrive(spark, src, [(i, "c/f", 0, LINE.format(c=i, m=1, ua="Firefox/1"), None)])
        jobs.browser_counts_stream(spark, src, target, ckpt)
        assert [(r.browser, r.n) for r in tables.current(spark, target, ["browser"]).collect()] == [("Firefox", i + 1)]
    assert tables.compacted_through(spark, target) is not None


def _partitions_of(spark, tmp_path, job, *folders, rows=None):
    """The shuffle partitions with which a stream starts in a session meant for large batch queries."""
    src, ckpt = str(tmp_path / "src"), tmp_path / "ckpt"
    if rows is None:
        _arrive(spark, src, [(1, "c/f", 0, LINE.format(c=1, m=1, ua="UA"), None)])
    else:
        rows.write.parquet(src)
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "400")
    try:
        job(spark, src, str(tmp_path / "target"), str(ckpt), *(str(tmp_path / f) for f in folders))
        assert spark.conf.get(setting) == "400"
    finally:
        spark.conf.set(setting, usual)
    first = next(p for p in ckpt.rglob("offsets/0"))
    return int(re.search(rf'"{setting}":"(\d+)"', first.read_text())[1])


def test_client_sessions_keep_state_in_few_partitions(spark, tmp_path):
    most = jobs.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    assert _partitions_of(spark, tmp_path, jobs.client_sessions_stream) == min(400, most)


def test_log_ingest_writes_few_files(spark, tmp_path):
    most = jobs.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    assert _partitions_of(spark, tmp_path, jobs.log_ingest_stream, "quarantine") == min(400, most)


def test_closed_minutes_keep_state_in_few_partitions(spark, tmp_path):
    most = jobs.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    assert _partitions_of(spark, tmp_path, jobs.requests_per_minute_closed) == min(400, most)


def test_word_counts_keep_state_in_few_partitions(spark, tmp_path):
    most = jobs.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    files = spark.createDataFrame([(1, "a.txt", None, "one two")], jobs.TEXT_FILES_SCHEMA)
    assert _partitions_of(spark, tmp_path, jobs.word_counts_stream, rows=files) == min(400, most)


def test_requests_per_minute_write_few_files(spark, tmp_path):
    most = jobs.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    assert _partitions_of(spark, tmp_path, jobs.requests_per_minute_stream) == min(400, most)


def _run_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_lines_are_parsed_once(spark):
    rows = spark.createDataFrame([(1, "c/f", 0, LINE.format(c=1, m=1, ua="UA"), None), (2, "c/f", 0, "junk", None)], LOG_SCHEMA)
    parsed = request_rows(rows, "line", ("client", "event_time"))
    assert [(r.line_id, r.client) for r in parsed.collect()] == [(1, "10.0.0.1")]
    assert _run_plan(parsed.groupBy("client").count()).count("RLIKE(") == 1


def test_fields_of_rating_lines_are_split_once(spark):
    rows = spark.createDataFrame([("1,7,3.0,5",), ("junk",), (None,)], "line string")
    good = with_field(rows, "line").filter(F.col("reason").isNull())
    assert [r.field for r in good.collect()] == ["7"]
    assert "regexp_replace" not in "".join(x for x in _run_plan(good.groupBy("field").count()).splitlines() if "Filter" in x)


def test_batches_hold_the_text_of_malformed_lines_only(spark):
    rows = spark.createDataFrame([(1, "c/f", 0, LINE.format(c=1, m=1, ua="UA"), None), (2, "c/f", 0, "junk", None)], LOG_SCHEMA)
    kept = jobs._without_parsed_lines(with_request_fields(rows, "line"))
    assert {r.line_id: r.line for r in kept.collect()} == {1: None, 2: "junk"}
