"""Batch jobs and key-value outputs: exact bytes and order, existing targets,
re-runs, stale buckets, the guard against writing into the input, and the
on_error modes."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from linestats.plans import jobs
from linestats.sources.files import file_manifest, read_lines, read_pairs, write_pairs, write_routed


def _text(folder: str) -> bytes:
    parts = sorted(p for p in glob.glob(os.path.join(folder, "part-*")))
    return b"".join(open(p, "rb").read() for p in parts)


def _files_table(spark, path, contents):
    rows = [(i, f"corpus/t/d{i}.txt", None, c) for i, c in enumerate(contents)]
    spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp_ntz, content string").write.parquet(path)


def test_word_count_job_bytes_and_existing_target(spark, tmp_path):
    src, out = str(tmp_path / "files.parquet"), str(tmp_path / "out")
    _files_table(spark, src, ["b a\r\n2 10\n", "Z a é  \n\n", None, ""])
    jobs.word_count_job(spark, src, out)
    assert _text(out) == "\t1\n10\t1\n2\t1\nZ\t1\na\t2\nb\t1\né\t1\n".encode()
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        jobs.word_count_job(spark, src, out)
    assert sorted(os.listdir(out)) == before


def test_word_count_job_refuses_output_inside_input(spark, tmp_path):
    src = str(tmp_path / "files.parquet")
    _files_table(spark, src, ["a b"])
    for target in (src, src + "/out", str(tmp_path / "files.parquet/")):
        with pytest.raises(ValueError):
            jobs.word_count_job(spark, src, target, replace=True)
    assert spark.read.parquet(src).count() == 1


def test_rerun_replaces_earlier_output_of_any_job(spark, tmp_path):
    src, out = str(tmp_path / "files.parquet"), str(tmp_path / "out")
    _files_table(spark, src, ["x y x"])
    os.makedirs(out)
    with open(os.path.join(out, "part-99999-old.txt"), "w") as f:
        f.write("stale\t1\n")
    jobs.word_count_job(spark, src, out, replace=True)
    jobs.word_count_job(spark, src, out, replace=True)
    assert _text(out) == b"x\t2\ny\t1\n"
    assert not os.path.exists(os.path.join(out, "part-99999-old.txt"))


def test_word_count_job_on_text_files(spark, tmp_path):
    d = tmp_path / "txt"
    d.mkdir()
    (d / "a.txt").write_bytes(b"a\r\nb\rc\n\nd a")
    (d / "_skip.txt").write_bytes(b"zzz")
    out = str(tmp_path / "out")
    jobs.word_count_job(spark, str(d), out, fmt="text")
    assert _text(out) == b"\t1\na\t2\nb\t1\nc\t1\nd\t1\n"
    manifest = file_manifest(spark, str(d)).collect()
    assert [(r.file_name, r.file_size, r.n_lines) for r in manifest] == [("a.txt", 11, 5)]


def test_read_lines_repairs_invalid_utf8(spark, tmp_path):
    d = tmp_path / "bad"
    d.mkdir()
    # made-up bytes: a valid word, then one with a stray byte 0xff
    (d / "x.txt").write_bytes(b"ok caf\xff\n")
    assert [r.line for r in read_lines(spark, str(d)).collect()] == ["ok caf�"]


def _sales(spark, path, lines):
    rows = [(i, f"telephone/store-00{i % 2}/f.txt", line, None) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id bigint, source_file string, line string, uploaded_at timestamp_ntz").write.parquet(path)


def test_brand_totals_job_routes_and_sorts(spark, tmp_path):
    src, out = str(tmp_path / "sales.parquet"), str(tmp_path / "out")
    _sales(spark, src, ["xiaomi 100", "xiaomi 20", "huawei 3", "nokia 4", "Xiaomi 6", "bad", None])
    os.makedirs(os.path.join(out, "bucket=2"))
    with open(os.path.join(out, "bucket=2", "part-0.txt"), "w") as f:
        f.write("iphone\t1\n")
    jobs.brand_totals_job(spark, src, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("bucket=")) == ["bucket=0", "bucket=1", "bucket=3"]
    assert _text(os.path.join(out, "bucket=0")) == b"Xiaomi\t6\nnokia\t4\n"
    assert _text(os.path.join(out, "bucket=1")) == b"xiaomi\t120\n"
    assert _text(os.path.join(out, "bucket=3")) == b"huawei\t3\n"
    quarantine = spark.read.parquet(out + ".quarantine")
    assert sorted((r.line_id, r.reason) for r in quarantine.collect()) == [(5, "missing_amount"), (6, "null")]


def test_fail_mode_stops_on_first_malformed_line(spark, tmp_path):
    src, out = str(tmp_path / "sales.parquet"), str(tmp_path / "out")
    _sales(spark, src, ["xiaomi 1", "nokia 1.5"])
    with pytest.raises(Exception, match="malformed line"):
        jobs.brand_totals_job(spark, src, out, on_error="fail")
    _sales(spark, str(tmp_path / "ok.parquet"), ["xiaomi 1", "nokia 2"])
    jobs.brand_totals_job(spark, str(tmp_path / "ok.parquet"), out, on_error="fail")
    assert _text(os.path.join(out, "bucket=0")) == b"nokia\t2\n"


def test_fail_mode_fires_even_when_no_parsed_column_is_read(spark):
    from linestats.operators.records import parse_sales

    df = spark.createDataFrame([("x 1",), ("y",)], "line string")
    with pytest.raises(Exception, match="malformed line"):
        parse_sales(df, "line", on_error="fail").count()
    assert parse_sales(df, "line", on_error="drop").count() == 1


def test_movie_and_browser_jobs(spark, tmp_path):
    movies = str(tmp_path / "m.parquet")
    rows = [(i, "ratings/p0/r.csv", line) for i, line in enumerate(["u,m,r,t", "1,31,2", "2,031,1", "3,31,", "4,,", None])]
    spark.createDataFrame(rows, "line_id bigint, source_file string, line string").write.parquet(movies)
    jobs.movie_field_count_job(spark, movies, str(tmp_path / "mo"))
    assert _text(str(tmp_path / "mo")) == b"031\t1\n31\t2\nm\t1\n"
    logs = str(tmp_path / "l.parquet")
    # made-up log lines: two with agents, one truncated
    lines = ['a "r" 1 "h" "f" "Firefox/3"', 'a "r" 1 "h" "f" "x"', 'a "r" 1 "h"']
    rows = [(i, "ngx/x", 0, line, None) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id bigint, source_file string, byte_offset bigint, line string, ingested_at timestamp_ntz").write.parquet(logs)
    jobs.browser_count_job(spark, logs, str(tmp_path / "bo"))
    assert _text(str(tmp_path / "bo")) == b"Firefox\t1\nUnknown\t1\n"
    back = read_pairs(spark, str(tmp_path / "bo"), "browser", "n")
    assert sorted((r.browser, r.n) for r in back.collect()) == [("Firefox", 1), ("Unknown", 1)]


def test_pairs_with_tabs_and_carriage_returns_read_back(spark, tmp_path):
    df = spark.createDataFrame([("a\tb", 1), ("c\r", 2), ("", 3)], "k string, v bigint")
    write_pairs(df, str(tmp_path / "p"), "k", "v", inputs=[])
    back = read_pairs(spark, str(tmp_path / "p"), "k", "v")
    assert sorted((r.k, r.v) for r in back.collect()) == [("", 3), ("a\tb", 1), ("c\r", 2)]


def test_routed_output_spreads_a_large_bucket(spark, tmp_path):
    df = spark.range(0, 5000).select(F.format_string("k%05d", "id").alias("brand"), F.lit(0).alias("bucket"), F.col("id").alias("total"))
    write_routed(df.repartition(8), str(tmp_path / "r"), "brand", "total", inputs=[])
    assert _text(str(tmp_path / "r" / "bucket=0")) == "".join(f"k{i:05d}\t{i}\n" for i in range(5000)).encode()


def test_incremental_load_after_a_load_without_good_lines(spark, tmp_path):
    schema = "line_id bigint, source_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"
    good = '10.0.0.1 - - [01/Nov/2026:00:00:00 +0800] "GET /p HTTP/1.1" 200 5 "h" "-" "UA"'
    bad, later, target = (str(tmp_path / n) for n in ("a.parquet", "b.parquet", "t"))
    spark.createDataFrame([(1, "c/f", 0, "junk", None)], schema).write.parquet(bad)
    spark.createDataFrame([(2, "c/f", 0, good, None)], schema).write.parquet(later)
    assert [jobs.incremental_log_load(spark, p, target) for p in (bad, later, later)] == [0, 1, 0]


def test_incremental_load_adds_only_new_lines(spark, tmp_path):
    good = ('10.0.0.{i} - - [01/Nov/2026:00:0{i}:00 +0800] "GET /p HTTP/1.1" 200 5 "h" "-" "UA"')
    first = [(i, "c/f", 0, good.format(i=i), None) for i in range(3)] + [(9, "c/f", 0, "junk", None)]
    schema = "line_id bigint, source_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"
    src1, src2, target = str(tmp_path / "a.parquet"), str(tmp_path / "b.parquet"), str(tmp_path / "t")
    spark.createDataFrame(first + [first[0]], schema).write.parquet(src1)
    assert jobs.incremental_log_load(spark, src1, target) == 3
    spark.createDataFrame(first + [(i, "c/f", 0, good.format(i=i), None) for i in range(3, 6)], schema).write.parquet(src2)
    assert jobs.incremental_log_load(spark, src2, target) == 3
    assert jobs.incremental_log_load(spark, src2, target) == 0
    assert sorted(r.line_id for r in jobs.load_target(spark, target).collect()) == [0, 1, 2, 3, 4, 5]


def test_snapshot_keeps_newest_version(spark, tmp_path):
    import datetime as dt

    rows = [
        (1, "p/a", dt.datetime(2026, 1, 1), "old"),
        (2, "p/a", dt.datetime(2026, 1, 2), None),
        (3, "p/b", None, "x"),
        (4, "p/b", None, "y"),
        (5, "p/c", None, "z"),
        (6, "p/c", dt.datetime(2020, 1, 1), "w"),
    ]
    src, target = str(tmp_path / "f.parquet"), str(tmp_path / "s")
    spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp_ntz, content string").write.parquet(src)
    jobs.snapshot_job(spark, src, target)
    jobs.snapshot_job(spark, src, target)
    snap = {r.path: (r.file_id, r.n_versions) for r in spark.read.parquet(target + "/snapshot").collect()}
    assert snap == {"p/a": (2, 2), "p/b": (4, 2), "p/c": (6, 2)}


def test_fail_and_drop_modes_of_the_other_jobs(spark, tmp_path):
    movies = str(tmp_path / "m.parquet")
    rows = [(i, "ratings/p0/r.csv", line) for i, line in enumerate(["1,31,2", "1,,"])]
    spark.createDataFrame(rows, "line_id bigint, source_file string, line string").write.parquet(movies)
    with pytest.raises(Exception, match="malformed line"):
        jobs.movie_field_count_job(spark, movies, str(tmp_path / "mo"), on_error="fail")
    jobs.movie_field_count_job(spark, movies, str(tmp_path / "mo"), on_error="drop")
    assert _text(str(tmp_path / "mo")) == b"31\t1\n"
    assert not os.path.exists(str(tmp_path / "mo") + ".quarantine")
    logs = str(tmp_path / "l.parquet")
    # made-up log lines: one with an agent, one truncated before it
    rows = [(0, "ngx/x", 0, 'a "r" 1 "h" "f" "Edg/9"', None), (1, "ngx/x", 0, 'a "r" 1', None)]
    spark.createDataFrame(rows, "line_id bigint, source_file string, byte_offset bigint, line string, ingested_at timestamp_ntz").write.parquet(logs)
    with pytest.raises(Exception, match="malformed line"):
        jobs.browser_count_job(spark, logs, str(tmp_path / "bo"), on_error="fail")


def test_agent_of_a_six_quote_layout(spark):
    from linestats.operators.weblog import browser_counts, extract_user_agent

    # made-up combined-format lines: request, referer and agent are the only quoted parts
    lines = ['1.2.3.4 - - [x] "GET / HTTP/1.1" 200 5 "-" "Mozilla Firefox/9"', '1.2.3.4 - - [x] "GET / HTTP/1.1" 200 5 "-" "curl/8"']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r.user_agent for r in extract_user_agent(df, "line", quote=5).collect()] == ["Mozilla Firefox/9", "curl/8"]
    counts = {r.browser: r.n for r in browser_counts(df, "line", quote=5).collect()}
    assert counts == {"Firefox": 1, "Unknown": 1}
    with pytest.raises(Exception, match="malformed line"):
        extract_user_agent(df, "line", quote=7).count()


def test_command_line_runs_jobs_on_text_input(spark, tmp_path):
    d = tmp_path / "sales"
    d.mkdir()
    (d / "store-1.txt").write_bytes(b"xiaomi 1\nnokia 2\n\nhuawei x\nxiaomi +3\n")
    out = str(tmp_path / "out")
    jobs.main(["brand-totals", "--input", str(d), "--output", out, "--format", "text"])
    assert _text(os.path.join(out, "bucket=1")) == b"xiaomi\t4\n"
    assert _text(os.path.join(out, "bucket=0")) == b"nokia\t2\n"
    reasons = sorted(r.reason for r in spark.read.parquet(out + ".quarantine").collect())
    assert reasons == ["bad_amount", "missing_amount"]
    words = str(tmp_path / "words")
    jobs.main(["word-count", "--input", str(d), "--output", words, "--format", "text"])
    assert _text(words).startswith(b"\t1\n")


def test_table_jobs_quarantine_what_they_leave_out(spark, odd, tmp_path):
    for job, table in ((jobs.sales_table_job, "phone_sales"), (jobs.movie_key_table_job, "movie_ratings"), (jobs.agent_table_job, "access_log")):
        src, out = f"{odd}/{table}.parquet", str(tmp_path / table)
        job(spark, src, out)
        bad = spark.read.parquet(out + ".quarantine")
        assert bad.columns == ["line_id", "source_file", "line", "reason"] and bad.count() > 0
        both = spark.read.parquet(out).select("line_id").union(bad.select("line_id"))
        everything = spark.read.parquet(src).select("line_id")
        assert both.exceptAll(everything).isEmpty() and everything.exceptAll(both).isEmpty()


def test_distinct_log_job_over_its_own_output(spark, odd, tmp_path):
    once, twice = str(tmp_path / "a"), str(tmp_path / "b")
    jobs.distinct_log_job(spark, f"{odd}/access_log.parquet", once)
    jobs.distinct_log_job(spark, once, twice)
    a, b = spark.read.parquet(once), spark.read.parquet(twice)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_browser_job_on_a_folder_of_both_layouts(spark, tmp_path):
    d = tmp_path / "logs"
    d.mkdir()
    # made-up log lines: with a host, without one, blank, and cut off
    (d / "a.log").write_text('a "r" 1 "h" "f" "Firefox/3"\na "r" 1 "f" "Firefox/9"\n \na "r" 1\n')
    out = str(tmp_path / "out")
    jobs.main(["browser-count", "--input", str(d), "--output", out, "--format", "text", "--combined", "--skip-blank"])
    assert _text(out) == b"Firefox\t2\n"
    assert [r.line for r in spark.read.parquet(out + ".quarantine").collect()] == ['a "r" 1']


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_beyond_64_bits_is_an_error(spark, ansi):
    from linestats.operators.aggregate import sum_by_key

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([("a", 2**63 - 1), ("a", 1), ("b", None), ("c", 5)], "k string, v bigint")
        assert {r.k: r.total for r in sum_by_key(rows.filter("k != 'a'"), "k", "v").collect()} == {"b": None, "c": 5}
        with pytest.raises(Exception, match="64-bit"):
            sum_by_key(rows, "k", "v").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_field_by_index(spark):
    from linestats.operators.records import extract_field

    rows = spark.createDataFrame([("7,,3,,",), ("",), (",,",), (None,)], "line string")
    found = [[r.field for r in extract_field(rows, index=i, on_error="drop").collect()] for i in range(4)]
    assert found == [["7", ""], [""], ["3"], []]
