"""The batch job: load, split, train, evaluate, recommend, measure and publish.

Run it from the command line::

    python -m marquee.plans.batch --ratings-table data/ratings.parquet \\
        --movies-table data/movies.parquet --out-dir /shared/marquee-run [--hybrid] [--tune]

or call :func:`train_and_recommend` from a Spark session. The clean ratings
and the final recommendations are each computed once: ratings are persisted,
and the recommendations are checkpointed to the session's checkpoint folder,
which cuts their lineage and survives the loss of executors. Any error ends
the command with exit status 1.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.als import (
    DEFAULT_MAX_ITER,
    DEFAULT_RANK,
    DEFAULT_REG,
    factor_tables,
    fit_als,
    save_model,
    tune_als,
)
from marquee.operators.cleaning import clean_movies, clean_ratings
from marquee.operators.content import recommend_content
from marquee.operators.factors import predict_pairs, top_k_for_users, top_k_scores
from marquee.operators.hybrid import (
    DEFAULT_ALPHA,
    attach_content_score,
    blend_scores,
    check_alpha,
    recommend_hybrid,
)
from marquee.operators.metrics import list_quality, prediction_drop_rate, ranking_metrics, rmse
from marquee.operators.ranking import exclude_seen, merge_cold_recs, recommend_from_candidates
from marquee.operators.splitting import relevant_pairs, split_ratings, test_part, train_part
from marquee.operators.stats import COLD_THRESHOLD, segment_users, side_by_side
from marquee.session import work_root
from marquee.sources.outputs import write_catalog, write_recs


# Session settings for large runs: adaptive execution coalesces small
# partitions, broadcasts sides that turn out small and splits skewed join
# partitions; input splits and shuffle partitions aim at about 256 MB.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


@dataclass
class BatchResult:
    recs: DataFrame
    metrics: DataFrame
    model: ALSModel
    recs_path: str
    catalog_path: str
    model_path: str


def model_quality(
    model: ALSModel, test: DataFrame, k: int = 10, top: DataFrame | None = None
) -> DataFrame:
    """RMSE, drop percent and precision/recall/NDCG at ``k`` on held-out rows.

    Ranking lists are the model's top ``k`` over all movies, seen ones
    included, for every test user the model knows. ``top`` may pass an
    already computed top-k' table with k' >= k (its first ``k`` positions
    are the top ``k``), which saves a second scoring pass.
    """
    uf, itf = factor_tables(model)
    predictions = predict_pairs(test, uf, itf, model.rank)
    test_users = test.select("user_id").distinct()
    if top is None:
        lists = top_k_for_users(test_users, uf, itf, k)
    else:
        lists = top.where(F.col("pos") <= k).join(test_users, "user_id", "left_semi")
    ranking = ranking_metrics(lists, relevant_pairs(test), k)
    return side_by_side(
        rmse(predictions).select("rmse"),
        prediction_drop_rate(test, uf, itf).select("drop_pct"),
        ranking.select("precision", "recall", "ndcg"),
    )


def als_recommendations(
    model: ALSModel,
    clean: DataFrame,
    top_n: int = 10,
    over_fetch: int = 3,
    top: DataFrame | None = None,
) -> DataFrame:
    """Each modelled user's best unseen movies among their top ``over_fetch * top_n``."""
    if top is None:
        uf, itf = factor_tables(model)
        top = top_k_scores(uf, itf, over_fetch * top_n)
    candidates = top.where(F.col("pos") <= over_fetch * top_n)
    return recommend_from_candidates(candidates, clean, top_n, "als")


def hybrid_recommendations(
    model: ALSModel,
    clean: DataFrame,
    movies: DataFrame,
    content: DataFrame,
    top_n: int = 10,
    over_fetch: int = 5,
    alpha: float = DEFAULT_ALPHA,
    cold_threshold: int = COLD_THRESHOLD,
    top: DataFrame | None = None,
) -> DataFrame:
    """Blended lists for warm users in the model, content lists for cold users."""
    check_alpha(alpha)
    warm = segment_users(clean, cold_threshold).where(~F.col("is_cold")).select("user_id")
    if top is None:
        uf, itf = factor_tables(model)
        top = top_k_for_users(warm, uf, itf, over_fetch * top_n)
    else:
        top = top.where(F.col("pos") <= over_fetch * top_n).join(warm, "user_id", "left_semi")
    candidates = exclude_seen(top.select("user_id", "movie_id", F.col("score").alias("als_score")), clean)
    blended = blend_scores(attach_content_score(candidates, clean, movies), alpha)
    return recommend_hybrid(blended, content, top_n)


def train_and_recommend(
    ratings: DataFrame,
    movies: DataFrame,
    out_dir: str,
    rank: int = DEFAULT_RANK,
    max_iter: int = DEFAULT_MAX_ITER,
    reg_param: float = DEFAULT_REG,
    top_n: int = 10,
    k: int = 10,
    hybrid: bool = False,
    alpha: float = DEFAULT_ALPHA,
    model: ALSModel | None = None,
    cold_threshold: int = COLD_THRESHOLD,
) -> BatchResult:
    """Run the whole batch job and return the published recommendations.

    The model is fitted on the training split (or given). Default mode: each
    modelled user gets ``top_n`` unseen movies from their 3 x ``top_n`` best,
    and every cold user with a content list gets that list instead. Hybrid
    mode: warm users get blended lists from their 5 x ``top_n`` best, cold
    users content lists. Writes the recs (CSV), the catalog (pipe CSV), the
    model and the metrics (Parquet) under ``out_dir``.
    """
    if hybrid:
        check_alpha(alpha)
    spark = ratings.sparkSession
    work_root(spark)
    clean = clean_ratings(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split = split_ratings(clean)
        train, test = train_part(split), test_part(split)
        if model is None:
            model = fit_als(train, rank=rank, max_iter=max_iter, reg_param=reg_param)

        # One scoring pass serves both the candidates and the evaluation lists;
        # it is checkpointed so that neither recomputes it.
        over_fetch = 5 if hybrid else 3
        uf, itf = factor_tables(model)
        top = top_k_scores(uf, itf, max(over_fetch * top_n, k)).checkpoint()

        content = recommend_content(clean, movies, top_n, cold_threshold)
        if hybrid:
            recs = hybrid_recommendations(
                model, clean, movies, content, top_n, over_fetch, alpha, cold_threshold, top
            )
        else:
            recs = merge_cold_recs(als_recommendations(model, clean, top_n, over_fetch, top), content)
        recs = recs.checkpoint()

        quality = model_quality(model, test, k, top)
        metrics_path = f"{out_dir}/metrics"
        side_by_side(quality, list_quality(recs, movies)).write.mode("overwrite").parquet(metrics_path)
        metrics = spark.read.parquet(metrics_path)

        recs_path = write_recs(recs, f"{out_dir}/user_recs")
        catalog_path = write_catalog(clean_movies(movies), f"{out_dir}/movies")
        model_path = save_model(model, f"{out_dir}/als_model")
        return BatchResult(recs, metrics, model, recs_path, catalog_path, model_path)
    finally:
        clean.unpersist()


def tuned_train_and_recommend(
    ratings: DataFrame, movies: DataFrame, out_dir: str, hybrid: bool = False, **grid
) -> tuple[BatchResult, DataFrame]:
    """Pick settings by cross-validated grid search, then run the batch job with them."""
    train = train_part(split_ratings(clean_ratings(ratings)))
    report, best = tune_als(train, **grid)
    return train_and_recommend(ratings, movies, out_dir, hybrid=hybrid, model=best), report


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(description="Train, evaluate and publish movie recommendations.")
    p.add_argument("--ratings-table", required=True, help="Parquet rating log")
    p.add_argument("--movies-table", required=True, help="Parquet catalog")
    p.add_argument("--out-dir", required=True)
    p.add_argument("--rank", type=int, default=DEFAULT_RANK)
    p.add_argument("--max-iter", type=int, default=DEFAULT_MAX_ITER)
    p.add_argument("--reg-param", type=float, default=DEFAULT_REG)
    p.add_argument("--top-n", type=int, default=10)
    p.add_argument("--hybrid", action="store_true")
    p.add_argument("--alpha", type=float, default=DEFAULT_ALPHA)
    p.add_argument("--tune", action="store_true")
    p.add_argument("--release", action="store_true", help="make the run live under --out-dir if its checks pass")
    args = p.parse_args(argv)
    if args.release and args.tune:
        p.error("--release runs with given settings; use --tune first to find them")
    existing = SparkSession.getActiveSession()
    if existing is None:
        builder = SparkSession.builder.appName("marquee-batch")
        for key, value in SCALE_SETTINGS.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    else:
        spark = existing
    try:
        ratings = spark.read.parquet(args.ratings_table)
        movies = spark.read.parquet(args.movies_table)
        options = {
            "rank": args.rank,
            "max_iter": args.max_iter,
            "reg_param": args.reg_param,
            "top_n": args.top_n,
            "hybrid": args.hybrid,
            "alpha": args.alpha,
        }
        if args.release:
            from marquee.plans.release import release_model

            checks = release_model(ratings, movies, args.out_dir, **options)
            checks.show(truncate=False)
            return 0 if checks.agg(F.every("passed")).first()[0] else 1
        if args.tune:
            result, report = tuned_train_and_recommend(
                ratings, movies, args.out_dir, hybrid=args.hybrid
            )
            report.show(truncate=False)
        else:
            result = train_and_recommend(ratings, movies, args.out_dir, **options)
        result.metrics.show(truncate=False)
        return 0
    except Exception as exc:
        print(f"batch job failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if existing is None:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
