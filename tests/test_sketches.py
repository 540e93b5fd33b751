"""Sketch-based estimates checked against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from linestats.operators.sketches import count_min_estimates, quantiles_by
from linestats.operators.weblog import with_request_fields
from linestats.plans import access_log, ratings, text_files


def test_heavy_hitters_bounds(spark, sf001):
    exact = {r.word: r.n for r in text_files.word_counts(spark, sf001).collect()}
    total = sum(exact.values())
    est = {r.word: r.n_est for r in text_files.frequent_words_estimate(spark, sf001).collect()}
    for w, n in exact.items():
        if n > 0.001 * total:
            assert w in est, w
        if n < 0.0005 * total:
            assert w not in est, w
    for w, v in est.items():
        assert abs(v - exact[w]) <= 0.01 * exact[w]


def test_vocabulary_estimate(spark, sf001):
    exact = text_files.word_counts(spark, sf001).agg(F.count(F.lit(1)), F.sum("n")).first()
    r = text_files.vocabulary_estimate(spark, sf001).first()
    assert r.n_tokens == exact[1]
    assert abs(r.n_words_est - exact[0]) <= 0.02 * exact[0]


def test_count_min_bounds(spark, sf001):
    exact = {r.field: r.n for r in ratings.movie_key_counts(spark, sf001).collect()}
    total = sum(exact.values())
    est = {r.field: r.n_est for r in ratings.movie_key_estimates(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert n <= est[k] <= n + 0.001 * total


def test_count_min_small_sketch_never_undercounts(spark):
    df = spark.range(0, 2000).select((F.col("id") % 37).cast("string").alias("k"))
    est = {r.k: r.n_est for r in count_min_estimates(df, "k", width=8, depth=2).collect()}
    exact = {str(i): len(range(i, 2000, 37)) for i in range(37)}
    assert all(est[k] >= exact[k] for k in exact)


def test_distinct_clients_estimate(spark, sf001):
    exact = {r.browser: (r.n_clients, r.n) for r in access_log.clients_per_browser(spark, sf001).collect()}
    for r in access_log.clients_per_browser_estimate(spark, sf001).collect():
        n_clients, n = exact[r.browser]
        assert r.n == n
        assert abs(r.n_clients_est - n_clients) <= 0.05 * n_clients


def _nearest_rank(values, pct):
    values = sorted(values)
    return values[math.ceil(len(values) * pct / 100) - 1]


def test_quantiles_within_relative_error(spark, sf001):
    got = {r.host: r for r in access_log.response_time_quantiles(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/access_log.parquet").select("line")
    parsed = with_request_fields(raw, "line").filter(F.col("reason").isNull())
    vals = {}
    for r in parsed.select("host", F.substring_index("line", " ", -1).alias("t")).collect():
        if r.t and r.t.replace(".", "", 1).isdigit() and r.t[0].isdigit() and r.t[-1].isdigit():
            vals.setdefault(r.host, []).append(float(r.t))
    assert got.keys() == vals.keys()
    for h, v in vals.items():
        for name, pct in (("p50", 50), ("p95", 95), ("p99", 99)):
            want = _nearest_rank(v, pct)
            assert abs(getattr(got[h], name) - want) <= 0.02 * want, (h, name)


def test_quantiles_small(spark):
    data = [("h", float(v)) for v in [0, 0.001, 0.002, 1, 2, 3, 4, 5, 100, 1000]]
    df = spark.createDataFrame(data, "g string, v double")
    r = quantiles_by(df, "g", "v", {"p10": 10, "p50": 50, "p100": 100}).first()
    assert r.n == 10 and r.p10 == 0.0
    assert abs(r.p50 - 2) <= 0.02 and abs(r.p100 - 1000) <= 10
