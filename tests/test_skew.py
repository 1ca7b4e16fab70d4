"""Hot-key joins give the same rows as plain joins."""

from __future__ import annotations

import pytest

from marquee.operators.skew import hot_keys, split_join


@pytest.fixture(scope="module")
def tables(spark):
    # key 1 holds a third of the big side; key None never matches
    big_rows = [(1, i) for i in range(300)] + [(k % 50 + 2, k) for k in range(590)] + [(None, 7)] * 10
    small_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (999, "z")]
    big = spark.createDataFrame(big_rows, "key BIGINT, v BIGINT")
    small = spark.createDataFrame(small_rows, "key BIGINT, w STRING")
    return big, small


def test_hot_key_detection_is_bounded(tables):
    big, _ = tables
    assert [r.key for r in hot_keys(big, ["key"], fraction=0.1).collect()] == [1]
    assert hot_keys(big, ["key"], fraction=0.5).count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(tables, how):
    big, small = tables
    got = sorted(split_join(big, small, "key", how, fraction=0.1).collect(), key=repr)
    want = sorted(big.join(small, "key", how).collect(), key=repr)
    assert got == want
