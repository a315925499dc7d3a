"""The skew-safe join returns exactly the plain join."""

from __future__ import annotations

import pytest

from tests.compare import diff, rows_of
from txlens.operators.joins import hot_keys, skew_safe_join


@pytest.fixture(scope="module")
def frames(spark):
    # One key holds most fact rows; a NULL key and a key without a dimension row.
    fact = spark.createDataFrame([(i, 7 if i % 3 else (i % 11), f"r{i}") for i in range(300)]
                                 + [(1000, None, "null-key"), (1001, 99, "orphan")],
                                 "id long, user_id long, v string")
    dim = spark.createDataFrame([(k, f"tier{k % 3}") for k in range(11)], "user_id long, tier string")
    return fact, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(frames, how):
    fact, dim = frames
    want = fact.join(dim, "user_id", how)
    got = skew_safe_join(fact, dim, "user_id", how, max_hot=2)
    assert sorted(got.columns) == sorted(want.columns)
    cols = want.columns
    assert not diff(rows_of(got.select(*cols).collect()), rows_of(want.collect()))


def test_hot_keys_bounded(frames):
    fact, _ = frames
    hot = [r.user_id for r in hot_keys(fact, "user_id", 2).collect()]
    assert len(hot) == 2 and hot[0] == 7


def test_hot_part_is_broadcast(frames):
    fact, dim = frames
    plan = skew_safe_join(fact, dim, "user_id", "inner")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
