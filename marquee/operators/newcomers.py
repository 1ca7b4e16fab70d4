"""Lists for registered viewers who have not rated anything yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.cleaning import CLEAN_RATINGS_SQL
from marquee.operators.skew import split_join
from marquee.operators.stats import popular_movies

RECOMMEND_NEW_VIEWERS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT user_id, movie_id FROM ({CLEAN_RATINGS_SQL})
),
known AS (SELECT * FROM pairs WHERE movie_id IN (SELECT movie_id FROM movies)),
people AS (
  SELECT user_id, coalesce(age, -1) AS age,
         CASE WHEN upper(gender) IN ('M', 'F') THEN upper(gender) ELSE '' END AS gender
  FROM viewers
),
targets AS (SELECT * FROM people WHERE user_id NOT IN (SELECT user_id FROM pairs)),
in_segment AS (
  SELECT age, gender, movie_id, COUNT(*) AS n_users, 0 AS step
  FROM known JOIN people USING (user_id) GROUP BY ALL
),
overall AS (SELECT movie_id, COUNT(*) AS n_users, 1 AS step FROM known GROUP BY ALL),
segments AS (SELECT DISTINCT age, gender FROM targets),
best AS (
  SELECT *, row_number() OVER (PARTITION BY age, gender ORDER BY n_users DESC, movie_id) AS rank
  FROM in_segment QUALIFY rank <= 10
),
candidates AS (
  SELECT age, gender, movie_id, n_users, step FROM best
  UNION ALL
  SELECT age, gender, movie_id, n_users, step FROM segments s CROSS JOIN overall o
  WHERE NOT EXISTS (SELECT 1 FROM best b WHERE (b.age, b.gender, b.movie_id) = (s.age, s.gender, o.movie_id))
),
lists AS (
  SELECT *, row_number() OVER (PARTITION BY age, gender ORDER BY step, n_users DESC, movie_id) AS rank
  FROM candidates QUALIFY rank <= 10
)
SELECT user_id, movie_id, n_users, CAST(rank AS INTEGER) AS rec_rank,
       CASE step WHEN 0 THEN 'segment' ELSE 'popular' END AS source
FROM targets JOIN lists USING (age, gender)
"""


def _segment() -> Column:
    """A viewer's age and gender; unknown ones form segments of their own."""
    gender = F.upper("gender")
    return F.struct(F.coalesce("age", F.lit(-1)).alias("age"), F.when(gender.isin("M", "F"), gender).otherwise("").alias("gender"))


def recommend_new_viewers(clean: DataFrame, viewers: DataFrame, movies: DataFrame, top_n: int = 10) -> DataFrame:
    """``(user_id, movie_id, n_users, rec_rank, source)`` for every viewer without a clean rating.

    They get the catalog movies that most viewers of their age and gender have
    rated (source ``segment``), ties to the lower id. Short lists are filled up with
    the movies that most users overall have rated (source ``popular``).

    Lists are made once per segment. Nearly all viewers may share a few
    segments, so frequent segments' lists are broadcast to the viewers.
    """
    if top_n < 1:
        raise ValueError(f"top_n must be at least 1, got {top_n}")
    pairs = clean.select("user_id", "movie_id").distinct()
    people = viewers.where("user_id is not null").select("user_id", _segment().alias("segment"))
    counts = (
        pairs.join(movies.select("movie_id"), "movie_id", "left_semi")
        .join(people, "user_id")
        .groupBy("segment", "movie_id")
        .agg(F.count("*").alias("n_users"))
    )
    order = Window.partitionBy("segment").orderBy("step", F.desc("n_users"), "movie_id")
    best = counts.withColumn("step", F.lit(0)).withColumn("rec_rank", F.row_number().over(order)).where(F.col("rec_rank") <= top_n)

    # A list holds up to top_n of the most popular movies already, so twice as many are enough to fill it.
    popular = popular_movies(clean, movies, 2 * top_n).select("movie_id", "n_users", F.lit(1).alias("step"))
    fill = people.select("segment").distinct().join(F.broadcast(popular)).join(best, ["segment", "movie_id"], "left_anti")
    lists = (
        best.drop("rec_rank")
        .unionByName(fill)
        .withColumn("rec_rank", F.row_number().over(order))
        .where(F.col("rec_rank") <= top_n)
    )
    targets = people.join(clean.select("user_id").distinct(), "user_id", "left_anti")
    return split_join(targets, lists, "segment").select(
        "user_id",
        "movie_id",
        "n_users",
        F.col("rec_rank").cast("int").alias("rec_rank"),
        F.when(F.col("step") == 0, "segment").otherwise("popular").alias("source"),
    )
