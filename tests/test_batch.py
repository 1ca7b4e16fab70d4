"""The batch job: its laws on real tables, and failure reporting."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import sf_dir
from marquee.operators.cleaning import clean_ratings
from marquee.operators.content import recommend_content
from marquee.plans import batch, queries


def test_missing_input_fails_with_status_one(spark, tmp_path):
    status = batch.main(
        [
            "--ratings-table", str(tmp_path / "missing.parquet"),
            "--movies-table", str(tmp_path / "missing_movies.parquet"),
            "--out-dir", str(tmp_path / "out"),
        ]
    )
    assert status == 1
    assert spark.range(1).count() == 1


def test_rejects_alpha_outside_unit_interval(spark, tmp_path):
    ratings = spark.createDataFrame([(1, 1, 4.0)], "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    movies = spark.createDataFrame([(1, "A (2000)", "X")], "movie_id BIGINT, title STRING, genres STRING")
    try:
        batch.train_and_recommend(ratings, movies, str(tmp_path / "o"), hybrid=True, alpha=1.5)
    except ValueError:
        return
    raise AssertionError("alpha 1.5 was accepted")


def _check_list_laws(spark, recs, data_dir, top_n=10):
    clean = clean_ratings(spark.read.parquet(f"{data_dir}/ratings.parquet"))
    assert recs.join(clean, ["user_id", "movie_id"], "left_semi").count() == 0
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("movie_id"))
    checked = recs.withColumn("expected", F.row_number().over(w)).agg(
        F.count_if(F.col("expected") != F.col("rec_rank")).alias("bad_rank"),
        F.max("rec_rank").alias("max_rank"),
    ).collect()[0]
    assert checked.bad_rank == 0 and checked.max_rank <= top_n
    assert recs.groupBy("user_id", "movie_id").count().where("count > 1").count() == 0
    content = recommend_content(clean, spark.read.parquet(f"{data_dir}/movies.parquet"))
    got = recs.where("source = 'content'").select("user_id", "movie_id", "score", "rec_rank")
    want = content.select("user_id", "movie_id", "score", "rec_rank")
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("hybrid", [False, True])
def test_batch_job_laws(spark, hybrid):
    d = sf_dir("odd")
    job = queries.train_and_recommend_hybrid if hybrid else queries.train_and_recommend
    recs = job(spark, d).cache()
    _check_list_laws(spark, recs, d)
    sources = {r.source for r in recs.select("source").distinct().collect()}
    assert sources == ({"hybrid", "content"} if hybrid else {"als", "content"})
    if hybrid:
        bounds = recs.where("source = 'hybrid'").agg(F.min("score"), F.max("score")).collect()[0]
        assert 0.0 <= bounds[0] and bounds[1] <= 1.0


def test_run_named_job(spark, tmp_path):
    from marquee.plans import run

    names = run.job_names()
    assert "recommend_content" in names and "dataset_stats" in names
    out = str(tmp_path / "stats")
    assert run.main(["dataset_stats", "--data-dir", sf_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert run.main(["no_such_job", "--data-dir", sf_dir("sf0.01"), "--out", out]) == 1


def test_metrics_are_written_and_the_command_succeeds(spark, tmp_path):
    import math

    d = sf_dir("odd")
    out = str(tmp_path / "run")
    status = batch.main(
        ["--ratings-table", f"{d}/ratings.parquet", "--movies-table", f"{d}/movies.parquet", "--out-dir", out,
         "--rank", "4", "--max-iter", "2"]
    )
    assert status == 0
    metrics = spark.read.parquet(f"{out}/metrics").collect()[0].asDict()
    assert {"rmse", "drop_pct", "precision", "recall", "ndcg", "coverage_pct", "diversity"} <= set(metrics)
    assert all(math.isfinite(v) for v in metrics.values())
