"""Bulk answers to lookups: the lookup-service cases as table operations."""

from __future__ import annotations

import pytest

from marquee.operators import serving

# Invented movies and served lists; of user 32's movies only 43 is in the catalog.
CATALOG = [
    (41, "The Glass Orchard (1979)", "Drama|Fantasy"),
    (42, "Second Tide (1992)", "Adventure"),
    (43, "Low Sun (2008)", "Western|Drama"),
    (44, "Tin Parade (2017)", "Comedy"),
]
LISTS = {31: [43, 41, 44], 32: [70, 43, 71, 72]}
LOOKUP_SCHEMA = "request_id BIGINT, route STRING, user_id BIGINT, movie_id BIGINT, limit_n INT"


@pytest.fixture(scope="module")
def fixture(spark):
    movies = spark.createDataFrame(CATALOG, "movie_id BIGINT, title STRING, genres STRING")
    rows = [(u, m, float(6 - i), i, "als") for u, ms in LISTS.items() for i, m in enumerate(ms, 1)]
    served = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, score DOUBLE, rec_rank INT, source STRING")
    return movies, served


def _answers(spark, fixture, requests, missing="unknown"):
    movies, served = fixture
    lookups = spark.createDataFrame(requests, LOOKUP_SCHEMA)
    out = serving.serve_recommendations(lookups, served, movies, missing).collect()
    by_req = {}
    for r in out:
        by_req.setdefault(r.request_id, []).append(r)
    return {k: sorted(v, key=lambda r: r.rec_rank) for k, v in by_req.items()}


def test_health_counts_users_with_recs_and_movies(spark, fixture):
    movies, served = fixture
    h = serving.service_health(served, movies).collect()[0]
    assert (h.n_users, h.n_movies) == (2, 4)


def test_limits_and_unknown_user(spark, fixture):
    # request id -> limit asked for and rows expected from a list of three
    cases = {1: (None, 3), 2: (2, 2), 3: (0, 1), 4: (1000, 3), 5: (-7, 1)}
    reqs = [(i, "recommend", 31, None, limit) for i, (limit, _) in cases.items()]
    reqs += [(6, "recommend", 404, None, None), (7, "health", None, None, None), (8, "recommend", None, None, 5)]
    ans = _answers(spark, fixture, reqs)
    assert {i: len(rows) for i, rows in ans.items()} == {i: n for i, (_, n) in cases.items()}
    assert [(r.movie_id, r.title, r.genres) for r in ans[2]] == [
        (43, "Low Sun (2008)", "Western|Drama"),
        (41, "The Glass Orchard (1979)", "Drama|Fantasy"),
    ]


def test_missing_catalog_modes(spark, fixture):
    reqs = [(1, "recommend", 32, None, None)]
    unknown = _answers(spark, fixture, reqs)[1]
    assert [r.title for r in unknown] == ["Unknown", "Low Sun (2008)", "Unknown", "Unknown"]
    assert unknown[0].genres == ""
    dropped = _answers(spark, fixture, reqs, missing="drop")[1]
    assert [(r.movie_id, r.rec_rank) for r in dropped] == [(43, 1)]


def test_traffic_counts_requests_that_can_be_answered(spark, fixture):
    movies, served = fixture
    rows = [
        ("recommend", 31, None), ("recommend", 31, None), ("recommend", 404, None), ("recommend", None, 41),
        ("movie", None, 42), ("movie", 31, 99), ("health", None, None), ("other", 31, 41),
    ]
    lookups = spark.createDataFrame(rows, "route STRING, user_id BIGINT, movie_id BIGINT").selectExpr(
        "*", "timestamp'2024-12-05 23:59:59' AS requested_at"
    )
    got = {r.route: (str(r.day), r.n_requests, r.n_answered, r.answered_pct) for r in serving.lookup_traffic(lookups, served, movies).collect()}
    assert got == {
        "recommend": ("2024-12-05", 4, 2, 50.0),
        "movie": ("2024-12-05", 2, 1, 50.0),
        "health": ("2024-12-05", 1, 1, 100.0),
        "other": ("2024-12-05", 1, 0, 0.0),
    }


def test_upper_clamp_with_long_list(spark):
    movies = spark.createDataFrame([(1, "A (2000)", "X")], "movie_id BIGINT, title STRING, genres STRING")
    served = spark.createDataFrame(
        [(1, m, float(100 - m), m, "als") for m in range(1, 61)],
        "user_id BIGINT, movie_id BIGINT, score DOUBLE, rec_rank INT, source STRING",
    )
    lookups = spark.createDataFrame([(1, "recommend", 1, None, 100)], LOOKUP_SCHEMA)
    assert serving.serve_recommendations(lookups, served, movies).count() == 50


def test_movie_details(spark, fixture):
    movies, _ = fixture
    asked = [44, 99, 44, None]
    lookups = spark.createDataFrame([(i, "movie", None, m, None) for i, m in enumerate(asked)], LOOKUP_SCHEMA)
    got = sorted(map(tuple, serving.serve_movie_details(lookups, movies).collect()))
    assert got == [(0, 44, "Tin Parade (2017)", "Comedy"), (2, 44, "Tin Parade (2017)", "Comedy")]


def test_lists_order(spark, fixture):
    _, served = fixture
    got = {r.user_id: r.movie_ids for r in serving.recs_as_lists(served).collect()}
    assert got == LISTS


def test_enrich_first_match_and_fallback(spark):
    movies = spark.createDataFrame(
        [(1, "Heat (1995)", "Action"), (2, "Cold (1990)", None), (3, None, "Drama"), (4, "Warm (1991)", "Drama")],
        "movie_id BIGINT, title STRING, genres STRING",
    )
    meta = spark.createDataFrame(
        [
            ("Heat", 2, 20, "/b.jpg", "second", "1995", 7.0),
            ("Heat", 1, 10, "/a.jpg", "first", None, None),
            ("Warm", 1, 30, "", None, "1991-01-01", 5.5),
        ],
        "search_key STRING, match_order INT, tmdb_id BIGINT, poster_path STRING, overview STRING, "
        "release_date STRING, vote_average DOUBLE",
    )
    got = {r.movie_id: r for r in serving.enrich_movies(movies, meta, "https://img.example/w500").collect()}
    assert set(got) == {1, 2, 4}
    assert (got[1].tmdb_id, got[1].overview, got[1].release_date, got[1].vote_average) == (10, "first", "", 0.0)
    assert got[1].poster_url == "https://img.example/w500/a.jpg"
    assert got[2].tmdb_id is None and got[2].poster_url.startswith("https://image.pollinations.ai/prompt/Cold%2C%20drama")
    assert got[4].tmdb_id == 30 and "/prompt/Warm%2C%20drama" in got[4].poster_url
