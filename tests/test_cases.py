"""Hand-made cases: pruned scoring, odd catalog lines, time zones, sampling, tuning, enriched answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import cleaning, factors, reasons, serving, splitting, stats
from marquee.plans.batch import tuned_train_and_recommend
from marquee.sources import lines


def test_blocks_of_short_movies_are_not_scored():
    users = np.array([[1.0, 0.0], [0.0, 2.0], [3.0, 3.0]])
    top = factors.RunningTopK(np.array([7, 8, 9]), users, 2)
    assert top.add(np.array([1, 2]), np.array([[4.0, 3.0], [3.0, 4.0]])) == 3
    # User 7's second best is 3, user 8's is 6 and user 9's is 21: lengths 3, 3 and 5 are needed.
    assert top.add(np.array([3]), np.array([[2.0, 2.0]])) == 0
    assert top.add(np.array([4]), np.array([[3.0, 0.0]])) == 2
    assert top.add(np.array([0]), np.array([[3.0, 0.0]])) == 2
    rows = top.rows().to_pylist()
    assert [(r["movie_id"], r["score"]) for r in rows if r["user_id"] == 7] == [(1, 4.0), (0, 3.0)]


def test_each_user_block_gets_a_task_of_its_own(spark):
    uf = spark.range(800).select("id", F.array(F.col("id").cast("float"), F.lit(1.0)).alias("features"))
    top = factors.top_k_scores(uf, uf.where("id < 50"), 3, user_block_rows=100)
    n_blocks = max(8, min(800, spark.sparkContext.defaultParallelism))
    assert top.groupBy(F.spark_partition_id()).count().count() == n_blocks


def test_catalog_line_with_a_too_long_id_is_dropped(spark):
    rows = [(1, "5,A,Drama"), (2, "12345678901234567890,B,Drama"), (3, "-9223372036854775808,C,x"), (4, "6,D,")]
    got = lines.read_movie_csv(spark.createDataFrame(rows, "line_id long, line string")).collect()
    assert [(r.line_id, r.movie_id) for r in got] == [(1, 5), (3, -(2**63)), (4, 6)]


@pytest.fixture(params=["UTC", "Pacific/Auckland", "America/Los_Angeles"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_days_and_months_are_utc_in_any_session(spark, zone):
    ratings = spark.sql(
        """SELECT 1L AS user_id, 2L AS movie_id, 3D AS rating, timestamp'2024-01-31 23:30:00+00:00' AS rated_at,
                  timestamp'2024-02-01 00:30:00+00:00' AS logged_at
           UNION ALL SELECT 1L, 3L, 3D, timestamp'2024-02-01 00:30:00+00:00', timestamp'2024-02-01 00:30:10+00:00'"""
    )
    got = {(r.month, r.n_ratings, r.delay_max_s) for r in stats.rating_time_profile(ratings).collect()}
    assert got == {(dt.date(2024, 1, 1), 1, 3600), (dt.date(2024, 2, 1), 1, 10)}
    lookups = ratings.select(F.lit("health").alias("route"), "user_id", "movie_id", F.col("rated_at").alias("requested_at"))
    served = spark.createDataFrame([], "user_id long, movie_id long")
    days = serving.lookup_traffic(lookups, served, served.select("movie_id")).collect()
    assert {(r.day, r.n_answered) for r in days} == {(dt.date(2024, 1, 31), 1), (dt.date(2024, 2, 1), 1)}


def test_evaluation_users_are_sampled_only_beyond_the_gate(spark):
    test = spark.range(2000).select(F.col("id").alias("user_id"))
    few = splitting.sample_eval_users(test, frac=0.3, gate=1999)
    kept = {r.user_id for r in few.collect()}
    assert 450 < len(kept) < 750
    assert kept == {r.user_id for r in splitting.sample_eval_users(test.repartition(7), 0.3, 1999).collect()}
    assert splitting.sample_eval_users(test, frac=0.3, gate=2000).count() == 2000


def test_enriched_answers(spark):
    lookups = spark.createDataFrame(
        [(1, "recommend", 5, 1), (2, "recommend", 5, None), (3, "recommend", 9, 3), (4, "movie", None, None)],
        "request_id long, route string, user_id long, limit_n int",
    )
    served = spark.createDataFrame([(5, 10, 0.9, 1), (5, 11, 0.8, 2), (5, 12, 0.7, 3)], "user_id long, movie_id long, score double, rec_rank int")
    movies = spark.createDataFrame([(10, "Ten (2001)", "Drama"), (12, None, None)], "movie_id long, title string, genres string")
    metadata = spark.createDataFrame(
        [("Ten", 2, 71, "/b.jpg", "later", "2001", 5.0), ("Ten", 1, 70, "/a.jpg", "first", None, None)],
        "search_key string, match_order int, tmdb_id long, poster_path string, overview string, release_date string, vote_average double",
    )
    enriched = serving.enrich_movies(movies, metadata, image_base="http://img")
    got = {tuple(r) for r in serving.enrich_recommendations(lookups, served, movies, enriched).collect()}
    ten = (10, "Ten (2001)", 70, "first", "", 0.0, "http://img/a.jpg")
    assert got == {
        (1, 1, *ten),
        (2, 1, *ten),
        (2, 2, 11, "Unknown", None, "", "", 0.0, None),
        (2, 3, 12, None, None, "", "", 0.0, None),
    }


def test_reasons_name_the_most_similar_liked_movie(spark):
    genres = {1: "A|B", 2: "B|A|B", 3: "A", 4: "C", 5: "", 6: None, 7: "A|B|C", 8: "Z"}
    movies = spark.createDataFrame([*genres.items()], "movie_id long, genres string")
    rated = [(1, 2, 4.0), (1, 3, 3.5), (1, 1, 2.0), (1, 1, 4.0), (1, 4, 3.0), (1, 6, 5.0), (2, 4, 4.0), (2, 4, 1.0), (2, 99, 5.0)]
    clean = spark.createDataFrame(rated, "user_id long, movie_id long, rating double")
    recs = spark.createDataFrame(
        [(1, 7, 1), (1, 8, 2), (1, 5, 3), (1, 98, 4), (2, 7, 1), (3, 7, 1)], "user_id long, movie_id long, rec_rank int"
    )
    got = {tuple(r) for r in reasons.explain_recommendations(recs, clean, movies).select("user_id", "movie_id", "because_id", "similarity", F.array_join("shared_genres", "")).collect()}
    assert got == {
        (1, 7, 1, 2 / 3, "AB"),
        (1, 8, None, 0.0, ""),
        (1, 5, None, 0.0, ""),
        (1, 98, None, 0.0, ""),
        (2, 7, 4, 1 / 3, "C"),
        (3, 7, None, 0.0, ""),
    }


def test_liked_movies_are_one_row_per_user_and_genre_sets_one_entry(spark):
    movies = spark.createDataFrame([(1, "A|B"), (2, "A|B"), (3, "A"), (4, "C"), (5, "")], "movie_id long, genres string")
    rated = [(1, 1, 4.0), (1, 2, 4.0), (1, 3, 5.0), (1, 4, 3.0), (1, 5, 5.0), (2, 2, 4.5), (2, 2, 1.0), (3, 4, 1.0)]
    clean = spark.createDataFrame(rated, "user_id long, movie_id long, rating double")
    rows = reasons.liked_sets(clean, movies).collect()
    got = {r.user_id: sorted((sorted(x.tokens), x.rating, -x.minus_id) for x in r.liked) for r in rows}
    assert len(rows) == 2
    assert got == {1: [(["A"], 5.0, 3), (["A", "B"], 4.0, 1)], 2: [(["A", "B"], 4.5, 2)]}


def test_latest_ratings_are_kept_in_batches_until_compacted(spark, tmp_path):
    schema = "user_id long, movie_id long, rating double, rated_at timestamp, logged_at timestamp"
    day = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    root = str(tmp_path / "latest")

    def merge(number: int, *rows: tuple) -> None:
        log = [(u, m, r, day[0], day[d]) for u, m, r, d in rows]
        cleaning.merge_batch(spark.createDataFrame(log, schema), root, number)

    def latest() -> dict:
        return {(r.user_id, r.movie_id): r.rating for r in cleaning.read_latest(spark, root).collect()}

    merge(0, (1, 1, 3.0, 0), (1, 1, 4.0, 1), (2, 1, 1.0, 0))
    merge(1, (1, 1, 5.0, 2), (3, 1, 2.0, 2))
    merge(1, (1, 1, 5.0, 2), (3, 1, 2.0, 2))
    assert latest() == {(1, 1): 5.0, (2, 1): 1.0, (3, 1): 2.0}
    compacted = spark.read.parquet(cleaning.compact_latest(spark, root))
    assert compacted.count() == 3
    merge(2, (2, 1, 4.5, 4), (1, 1, 0.5, 1))
    assert latest() == {(1, 1): 5.0, (2, 1): 4.5, (3, 1): 2.0}
    cleaning.compact_latest(spark, root)
    cleaning.compact_latest(spark, root)
    assert latest() == {(1, 1): 5.0, (2, 1): 4.5, (3, 1): 2.0}
