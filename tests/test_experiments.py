"""The comparison of two list kinds, against a plain version on made-up users."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random
import statistics

import pytest

from marquee.operators.experiments import ab_test

LISTS, LOOKUPS = "user_id long, movie_id long", "route string, user_id long, requested_at timestamp"
RATINGS = "user_id long, movie_id long, rating double, rated_at timestamp"


def test_figures_equal_a_plain_computation(spark):
    draw = random.Random(9)
    at = [dt.datetime(2024, 11, 30) + dt.timedelta(hours=12 * h) for h in range(20)]
    start = dt.datetime(2024, 12, 2)
    lists = {arm: [(u, draw.randint(1, 12)) for u in range(1, 60) for _ in range(4)] for arm in ("default", "hybrid")}
    lookups = [(draw.choice(["recommend", "recommend", "movie"]), draw.choice([None, *range(1, 75)]), draw.choice(at)) for _ in range(150)]
    ratings = [(draw.randint(1, 70), draw.choice([None, *range(1, 12)]), draw.choice([None, 2.0, 3.5, 5.0, math.nan]), draw.choice(at)) for _ in range(1500)]
    per_arm = {"default": [], "hybrid": []}
    for u in range(1, 75):
        arm = "hybrid" if int(hashlib.md5(f"ab:{u}".encode()).hexdigest()[:8], 16) % 2 else "default"
        asked = [t for route, who, t in lookups if who == u and route == "recommend" and t >= start]
        own = {m for who, m in lists[arm] if who == u}
        if not asked or not own:
            continue
        given = [(m, r) for who, m, r, t in ratings if who == u and t > min(asked) and m and r and not math.isnan(r)]
        rated = {m for m, _ in given}
        per_arm[arm].append((len(rated), len({m for m, r in given if r >= 3.5}), len(rated & own)))
    frames = {arm: spark.createDataFrame(rows, LISTS) for arm, rows in lists.items()}
    got = {r.metric: r for r in ab_test(frames, spark.createDataFrame(lookups, LOOKUPS), spark.createDataFrame(ratings, RATINGS), start).collect()}
    assert len(got) == 3
    for k, metric in enumerate(("rated", "liked", "listed")):
        a, b = ([user[k] for user in per_arm[arm]] for arm in ("default", "hybrid"))
        diff = statistics.mean(b) - statistics.mean(a)
        z = diff / math.sqrt(statistics.variance(a) / len(a) + statistics.variance(b) / len(b))
        row = got[metric]
        assert (row.n_default, row.n_hybrid) == (len(a), len(b))
        assert (row.mean_default, row.mean_hybrid, row.diff, row.z) == pytest.approx(
            (statistics.mean(a), statistics.mean(b), diff, z)
        )


def test_undefined_values_are_null(spark):
    none = spark.createDataFrame([], LISTS)
    rows = ab_test({"default": none, "hybrid": none}, spark.createDataFrame([], LOOKUPS), spark.createDataFrame([], RATINGS)).collect()
    assert {tuple(r) for r in rows} == {(m, 0, 0, None, None, None, None) for m in ("rated", "liked", "listed")}
