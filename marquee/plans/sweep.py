"""Choosing the blend weight of hybrid lists on held-out ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.hybrid import blend_scores, recommend_hybrid
from marquee.operators.metrics import list_pairs, per_user_ranking
from marquee.session import work_root

ALPHAS = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def compare_settings(lists: DataFrame, relevant: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Ranking quality, coverage and diversity of each setting's lists, all settings in one pass.

    ``lists(setting, user_id, movie_id, rec_rank)`` are compared with the distinct
    held-out pairs ``relevant(user_id, movie_id)``. Precision, recall and NDCG at
    ``k`` average over the ``n_users`` with a list and a relevant movie, and are 0
    without any.
    """
    settings = lists.select("setting").distinct().checkpoint()
    # Together, setting and user are one owner of a list.
    owner = F.struct("setting", "user_id").alias("user_id")
    owned = lists.select(owner, "movie_id", F.col("rec_rank").alias("pos"))
    wanted = relevant.join(F.broadcast(settings)).select(owner, "movie_id")
    setting = F.col("user_id.setting").alias("setting")
    ranking = per_user_ranking(owned, wanted, k).groupBy(setting).agg(
        F.avg(F.col("hits") / F.lit(float(k))).alias("precision"),
        F.avg(F.col("hits") / F.col("n_rel")).alias("recall"),
        F.avg(F.col("dcg") / F.col("idcg")).alias("ndcg"),
        F.count("*").alias("n_users"),
    )
    n_catalog = F.broadcast(movies.agg(F.greatest(F.count("*"), F.lit(1)).alias("n_catalog")))
    coverage = (
        lists.groupBy("setting")
        .agg(F.count_distinct("movie_id").alias("n"))
        .join(n_catalog)
        .select("setting", (F.col("n").cast("double") / F.col("n_catalog") * 100).alias("coverage_pct"))
    )
    diversity = list_pairs(owned, movies).groupBy(setting).agg(F.avg("distance").alias("diversity"))
    return (
        coverage.join(ranking, "setting", "left")
        .join(diversity, "setting", "left")
        .select("setting", "precision", "recall", "ndcg", "n_users", "coverage_pct", "diversity")
        .fillna(0)
    )


def sweep_alpha(
    scored: DataFrame,
    content_recs: DataFrame,
    default_recs: DataFrame,
    relevant: DataFrame,
    movies: DataFrame,
    alphas: tuple[float, ...] = ALPHAS,
    top_n: int = 10,
) -> DataFrame:
    """``compare_settings`` of hybrid lists at several blend weights, and of the default lists.

    ``scored`` holds warm users' candidates with a model and a content score. All
    inputs must come from training ratings alone. Blended scores are rounded to
    6 places before ranking. Candidates are computed once; ``content_recs`` is read once
    per setting, so pass a table. A setting without any list has no row.
    """
    work_root(scored.sparkSession)
    scored = scored.checkpoint()
    lists = {"default": default_recs}
    for alpha in alphas:
        blended = blend_scores(scored, alpha).withColumn("score", F.round("score", 6))
        lists[f"hybrid_{alpha:g}"] = recommend_hybrid(blended, content_recs, top_n)
    columns = ["user_id", "movie_id", "rec_rank"]
    every = reduce(
        DataFrame.unionByName, (recs.select(F.lit(name).alias("setting"), *columns) for name, recs in lists.items())
    )
    return compare_settings(every.checkpoint(), relevant, movies, top_n)
