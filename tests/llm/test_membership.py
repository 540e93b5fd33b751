"""The filter of ids must let every member pass, at any size of the bitmap."""

from __future__ import annotations

import pytest

from linestats.llm.membership import possible_members, without_members


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_members_pass_and_the_rest_is_exact(spark, bits):
    rows = spark.createDataFrame([(i, str(i)) for i in [*range(-300, 300), 5, 1 << 60]] + [(None, "none")], "id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(-300, 300, 7), 1 << 60, 1 << 61]], "id long")
    wanted = {r.id for r in ids.collect()}
    passed = [r.id for r in possible_members(rows, "id", ids, bits).collect()]
    members = [r.id for r in rows.collect() if r.id in wanted]
    assert not set(members) - set(passed)
    assert bits == 64 or len(passed) <= len(members) + 3
    others = sorted(r.text for r in without_members(rows, "id", ids, bits).collect())
    assert others == sorted(r.text for r in rows.collect() if r.id not in wanted)


def test_no_ids(spark):
    rows = spark.range(5)
    none = spark.range(0)
    assert possible_members(rows, "id", none).count() == 0
    assert without_members(rows, "id", none).count() == 5
