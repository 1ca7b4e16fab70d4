"""Naming the liked movie that each recommended movie most resembles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.genres import jaccard
from marquee.operators.content import movie_token_sets
from marquee.operators.splitting import RELEVANT_FROM


def liked_sets(clean: DataFrame, movies: DataFrame, liked_from: float = RELEVANT_FROM) -> DataFrame:
    """``(user_id, liked)``: per user, the best liked movie of each genre set as ``(tokens, rating, minus_id)``."""
    sets = movie_token_sets(movies).where(F.size("tokens") > 0)
    return (
        clean.groupBy("user_id", "movie_id")
        .agg(F.max("rating").alias("rating"))
        .where(F.col("rating") >= liked_from)
        .join(sets, "movie_id")
        .groupBy("user_id", "tokens")
        .agg(F.max(F.struct("rating", (-F.col("movie_id")).alias("minus_id"))).alias("best"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("tokens", "best.rating", "best.minus_id")).alias("liked"))
    )


def explain_recommendations(
    recs: DataFrame, clean: DataFrame, movies: DataFrame, liked_from: float = RELEVANT_FROM
) -> DataFrame:
    """``(user_id, rec_rank, movie_id, because_id, similarity, shared_genres)`` for every row of ``recs``.

    ``because_id`` is the catalog movie, among those whose best rating by the user is
    ``liked_from`` or more, with the most similar genre set; ties go to the
    better rated one, then to the lower id. Without a shared genre it is null, the
    similarity 0 and ``shared_genres`` empty.

    Movies with equal genre sets are equally similar, so a user's liked movies
    are first reduced to the best one of each set. All of them travel as one list
    per user, no longer than there are genre sets, so pairs of a recommendation
    and a liked movie are never rows that have to be sorted.
    """
    sets = movie_token_sets(movies)
    liked = liked_sets(clean.join(recs.select("user_id").distinct(), "user_id", "left_semi"), movies, liked_from)
    placed = recs.select("user_id", "rec_rank", "movie_id").join(sets, "movie_id", "left")

    def reason(x: Column) -> Column:
        return F.struct(
            jaccard(F.col("tokens"), x["tokens"]).alias("similarity"),
            x["rating"].alias("rating"),
            x["minus_id"].alias("minus_id"),
            F.array_sort(F.array_intersect("tokens", x["tokens"])).alias("shared"),
        )

    related = F.filter("liked", lambda x: F.arrays_overlap("tokens", x["tokens"]))
    found = (
        placed.join(liked, "user_id", "left")
        .select("user_id", "rec_rank", "movie_id", F.array_max(F.transform(related, reason)).alias("r"))
        .groupBy("user_id", "rec_rank", "movie_id")
        .agg(F.max("r").alias("r"))
    )
    return found.select(
        "user_id",
        "rec_rank",
        "movie_id",
        (-F.col("r.minus_id")).alias("because_id"),
        F.coalesce("r.similarity", F.lit(0.0)).alias("similarity"),
        F.coalesce("r.shared", F.array().cast("array<string>")).alias("shared_genres"),
    )
