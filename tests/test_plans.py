"""Physical plans: partial aggregation before every shuffle of the counting
queries, no Python evaluation anywhere, and scans that read only the columns
a query needs."""

from __future__ import annotations

import pytest

from linestats.plans import access_log, ratings, sales, text_files

COUNTING = [
    (text_files.word_counts, {"content"}),
    (sales.brand_totals, {"line"}),
    (ratings.movie_key_counts, {"line"}),
    (access_log.browser_counts, {"line"}),
    (access_log.hourly_requests, {"line"}),
    (access_log.bytes_by_host, {"line"}),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query,columns", COUNTING, ids=[q.__name__ for q, _ in COUNTING])
def test_counting_plans(spark, sf001, query, columns):
    df = query(spark, sf001)
    plan = _plan(df)
    assert "partial_" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    read = [line for line in plan.split("\n") if "FileScan parquet" in line]
    rdd_scans = [line for line in plan.split("\n") if "Scan ExistingRDD" in line]
    assert read or rdd_scans, plan
    for line in read:
        schema = line[line.find("ReadSchema: struct<") + len("ReadSchema: struct<"):]
        fields = {f.split(":")[0] for f in schema.rstrip(">]").split(",") if ":" in f}
        assert fields <= columns, line
    for line in rdd_scans:
        fields = {f.split("#")[0] for f in line[line.find("[") + 1 : line.find("]")].split(",")}
        assert fields <= columns, line


def test_no_python_in_any_table_query(spark, sf001):
    for mod in (text_files, sales, ratings, access_log):
        for name in dir(mod):
            fn = getattr(mod, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
                continue
            if name in ("referral_pagerank", "referral_components", "client_clusters", "agent_browser_guesses",
                        "word_counts_with_position", "latest_versions", "client_sessions"):
                continue
            try:
                df = fn(spark, sf001)
            except TypeError:
                continue
            plan = _plan(df)
            assert "EvalPython" not in plan and "PythonUDF" not in plan, name
