"""The request log for outsiders: codes stand for clients under a key, and nothing
else tells who they are."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from linestats.operators.weblog import shareable_requests
from linestats.plans import access_log, job_runs, jobs

# A key made up for the tests.
KEY = b"made-up test key"


def test_codes_and_columns(spark, odd):
    shared = {r.line_id: r for r in job_runs.shared_log_written(spark, odd, KEY).collect()}
    requests = {r.line_id: r for r in access_log.requests(spark, odd).collect()}
    assert shared.keys() == requests.keys()
    for line_id, r in requests.items():
        s = shared[line_id]
        assert s.client_code == hmac.new(KEY, r.client.encode(), hashlib.sha256).hexdigest()
        assert (s.event_time, s.method, s.status, s.bytes) == (r.event_time, r.method, r.status, r.bytes)
        assert s.page == r.host + r.path.split("?")[0]


def test_another_or_no_key_gives_other_codes(spark, odd):
    runs = [{r.client_code for r in job_runs.shared_log_written(spark, odd, key).collect()} for key in (KEY, b"k" * 100, None, None)]
    assert len({len(codes) for codes in runs}) == 1 and len(set().union(*runs)) == 4 * len(runs[0])


def test_key_is_not_in_the_plan(spark, odd):
    plan = shareable_requests(spark.read.parquet(f"{odd}/access_log.parquet"), KEY)._jdf.queryExecution().toString()
    inner = bytes(b ^ 0x36 for b in KEY)
    assert not any(form in plan.lower() for form in (KEY.decode(), KEY.hex(), inner.hex()))


def test_empty_key_is_refused(spark, odd, tmp_path):
    with pytest.raises(ValueError):
        jobs.shared_log_job(spark, f"{odd}/access_log.parquet", str(tmp_path / "out"), b"")
