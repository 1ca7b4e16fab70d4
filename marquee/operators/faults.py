"""Counting the faults of a rating log before a model is trained on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWEST, HIGHEST = 0.5, 5.0

RATING_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM ratings),
c AS (
  SELECT COUNT(*) AS n,
         count_if(movie_id IS NULL) AS null_movie,
         count_if(rating IS NULL) AS null_rating,
         count_if(isnan(rating)) AS nan_rating,
         count_if(NOT isnan(rating) AND (rating < 0.5 OR rating > 5)) AS out_of_range,
         count_if(movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
         count_if(user_id NOT IN (SELECT user_id FROM viewers)) AS unknown_viewer,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM r)) AS repeated
  FROM r
)
SELECT issue, n_rows, CASE WHEN n = 0 THEN 0 ELSE 100.0::DOUBLE * n_rows / n END AS pct
FROM c UNPIVOT (n_rows FOR issue IN (
  null_movie, null_rating, nan_rating, out_of_range, unknown_movie, unknown_viewer, repeated))
"""


def _rows_of_unknown(ratings: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is set but not in ``known``, counted per key before the join."""
    per_key = ratings.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    return per_key.join(known.select(key), key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))


def rating_quality_report(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """``(issue, n_rows, pct)``: rows hit by each of seven faults, and their share of all rows.

    A row may count under several faults. ``out_of_range`` ratings are numbers
    outside 0.5 to 5; ``repeated`` rows are those beyond the first with the same user,
    movie, rating and time, nulls and NaN each equal to themselves.
    """
    rating = F.col("rating")
    faults = {
        "null_movie": F.col("movie_id").isNull(),
        "null_rating": rating.isNull(),
        "nan_rating": F.isnan(rating),
        "out_of_range": ~F.isnan(rating) & ((rating < LOWEST) | (rating > HIGHEST)),
    }
    simple = ratings.agg(F.count("*").alias("all"), *(F.count_if(hit).alias(name) for name, hit in faults.items()))
    copies = ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg((F.count("*") - 1).alias("n"))
    issues = [F.struct(F.lit(name).alias("issue"), F.col(name).alias("n_rows")) for name in faults]
    counts = simple.select(F.inline(F.array(*issues)))
    for name, found in {
        "unknown_movie": _rows_of_unknown(ratings, movies, "movie_id"),
        "unknown_viewer": _rows_of_unknown(ratings, viewers, "user_id"),
        "repeated": copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows")),
    }.items():
        counts = counts.unionByName(found.select(F.lit(name).alias("issue"), "n_rows"))
    total = F.broadcast(simple.select("all"))
    pct = F.when(F.col("all") > 0, F.col("n_rows") * F.lit(100.0) / F.col("all")).otherwise(0.0)
    return counts.join(total).select("issue", "n_rows", pct.alias("pct"))
