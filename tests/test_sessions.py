"""Visits against a plain per-client loop over the same requests."""

from __future__ import annotations

import datetime as dt

from linestats.operators.sessions import sessionize
from linestats.plans import access_log


def _visits(rows, gap=1800):
    out = []
    by_client = {}
    for c, t, p in rows:
        by_client.setdefault(c, []).append((t, p))
    for c, reqs in by_client.items():
        reqs.sort()
        cur = None
        for t, p in reqs:
            if cur is None or (t - cur["end"]).total_seconds() > gap:
                if cur:
                    out.append(cur)
                cur = {"client": c, "start": t, "end": t, "n": 0, "pages": set()}
            cur["end"] = t
            cur["n"] += 1
            cur["pages"].add(p)
        out.append(cur)
    return sorted((v["client"], v["start"], v["end"], v["n"], len(v["pages"])) for v in out)


def T(h, m, s=0, day=1):
    return dt.datetime(2026, 11, day, h, m, s)


# Made-up requests: exact 30-minute gaps join, 30:01 splits, equal times join,
# and a visit that runs across midnight.
ROWS = [
    ("a", T(0, 0), "/1"), ("a", T(0, 30), "/2"), ("a", T(1, 0, 1), "/1"), ("a", T(1, 0, 1), "/1"),
    ("b", T(23, 50), "/x"), ("b", T(0, 10, day=2), "/y"), ("b", T(0, 35, day=2), "/x"),
    ("b", T(23, 59, 59, day=2), "/z"), ("b", T(0, 29, 59, day=3), "/z"),
    ("c", T(12, 0), "/q"),
]


def test_sessions_small(spark):
    df = spark.createDataFrame(ROWS, "client string, event_time timestamp, path string")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == _visits(ROWS)


def test_sessions_on_tables(spark, odd):
    reqs = access_log.requests(spark, odd).dropDuplicates(["line_id"]).select("client", "event_time", "path").collect()
    got = sorted(tuple(r) for r in access_log.client_sessions(spark, odd).collect())
    assert got == _visits([tuple(r) for r in reqs])


def test_sessions_with_one_client_holding_a_third(spark):
    import random

    rng = random.Random(5)
    start = dt.datetime(2026, 11, 1, 20, 0, 0)
    rows = []
    t = start
    for i in range(3000):
        # made-up traffic: one busy client, steps up to 40 minutes across three days
        t = t + dt.timedelta(seconds=rng.choice([0, 1, 30, 600, 1799, 1800, 1801, 2400]))
        rows.append(("hot", t, f"/p{i % 17}"))
    for i in range(6000):
        rows.append((f"c{i % 300}", start + dt.timedelta(seconds=rng.randint(0, 3 * 86400)), f"/q{i % 5}"))
    df = spark.createDataFrame(rows, "client string, event_time timestamp, path string")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == _visits(rows)


def test_requests_without_client_or_time(spark):
    rows = [
        ("a", T(0, 0), None), ("a", T(0, 10), "/1"), ("a", T(0, 10), "/1"), ("a", None, "/2"), ("a", None, "/3"),
        (None, T(0, 0), "/1"), (None, T(0, 20), "/2"), (None, T(2, 0), "/1"), (None, None, "/1"),
    ]
    df = spark.createDataFrame(rows, "client string, event_time timestamp, path string")
    got = {tuple(r) for r in sessionize(df).collect()}
    assert got == {
        ("a", T(0, 0), T(0, 10), 3, 1), ("a", None, None, 2, 0),
        (None, T(0, 0), T(0, 20), 2, 0), (None, T(2, 0), T(2, 0), 1, 0), (None, None, None, 1, 0),
    }
    assert sessionize(df.limit(0)).collect() == []


def test_requests_are_shuffled_once_to_find_their_visit(spark):
    """One shuffle for the visits and one to count their pages; the others hold no pages."""
    df = spark.createDataFrame(ROWS, "client string, event_time timestamp, path string")
    plan = sessionize(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") <= 6
