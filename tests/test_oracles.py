"""Each job over the whole tables equals its SQL definition run in DuckDB."""

from __future__ import annotations

import pytest

from helpers import rows_of, sf_dir
from marquee.operators import cleaning, stats
from marquee.plans import queries as q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movie_csv_matches_python_csv_module(spark, duck_for, folder):
    import csv

    d = sf_dir(folder)
    want = []
    for line_id, line in duck_for(d).execute("SELECT line_id, line FROM movie_csv").fetchall():
        fields = next(csv.reader([line]))
        if not fields or fields[0] == "movieId":
            continue
        raw_id = fields[0].strip()
        if not raw_id.lstrip("+-").isdigit() or raw_id[:1] in "+-" and len(raw_id) == 1:
            continue
        title = fields[1] if len(fields) > 1 else None
        genres = fields[2] if len(fields) > 2 else None
        want.append((line_id, int(raw_id), title, genres))
    got = rows_of(q.read_movie_csv(spark, d).collect())
    assert got == rows_of(want)


def test_approx_stats_within_bounds(spark, duck_for):
    d = sf_dir("sf0.01")
    est = q.approx_dataset_stats(spark, d).collect()[0]
    exact = duck_for(d).execute(stats.DATASET_STATS_SQL).fetchone()
    assert est.n_ratings == exact[2]
    assert abs(est.n_users_est - exact[0]) <= 0.05 * exact[0]
    assert abs(est.n_movies_est - exact[1]) <= 0.05 * exact[1]


def test_approx_quantiles_within_rank_error(spark, duck_for):
    import math

    d = sf_dir("odd")
    values = {}
    for m, r in duck_for(d).execute(f"SELECT movie_id, rating FROM ({cleaning.CLEAN_RATINGS_SQL})").fetchall():
        values.setdefault(m, []).append(r)
    rows = q.approx_rating_quantiles(spark, d).collect()
    assert {r.movie_id for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.movie_id])
        n = len(vs)
        assert r.n == n
        for qv, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = max(1, math.ceil(qv * n))
            lo = sum(v < got for v in vs) + 1
            hi = sum(v <= got for v in vs)
            assert got in vs
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)
