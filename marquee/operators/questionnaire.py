"""Movies to ask new users about, so that nearly everyone knows one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from marquee.session import work_root

PICKS_SCHEMA = StructType(
    [
        StructField("pick", IntegerType()),
        StructField("movie_id", LongType()),
        StructField("new_users", LongType()),
        StructField("reached_pct", DoubleType()),
    ]
)


def questionnaire_movies(clean: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """``(pick, movie_id, new_users, reached_pct)``: up to ``n`` catalog movies, picked one after another.

    Each pick is the movie that most users know who know none of the earlier
    picks, ties to the lower id; a user knows a movie they have rated. Picking
    ends early when everyone is reached. ``reached_pct`` is the share of users who
    know any catalog movie that the picks so far reach.

    A pick takes one pass over the pairs of the users not reached yet, which
    quickly become few. Only the picks themselves come to the driver.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    spark = clean.sparkSession
    work_root(spark)
    known = clean.select("user_id", "movie_id").distinct().join(movies.select("movie_id"), "movie_id", "left_semi")
    left = known.checkpoint()
    everyone = left.select("user_id").distinct().count()
    picks, reached = [], 0
    while len(picks) < n:
        best = left.groupBy("movie_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "movie_id").first()
        if best is None:
            break
        reached += best.n
        picks.append((len(picks) + 1, best.movie_id, best.n, 100.0 * reached / everyone))
        users = left.where(F.col("movie_id") == best.movie_id).select("user_id")
        left = left.join(users, "user_id", "left_anti").checkpoint()
    return spark.createDataFrame(picks, PICKS_SCHEMA)
