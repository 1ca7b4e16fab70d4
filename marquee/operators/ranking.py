"""Per-user ranking, seen-item exclusion and list merging.

Every ranking orders by score descending and breaks ties by ``movie_id``
ascending, so results are deterministic. A ``row_number() <= n`` filter next
to its window lets Spark insert a partial per-group limit before the
shuffle, so even a user holding a large share of all rows only ships ``n``
rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(
    partition_by: str | list[str], score: str, tie: str = "movie_id"
) -> F.Column:
    """``row_number`` per group, best score first, ties by ``tie`` ascending."""
    keys = [partition_by] if isinstance(partition_by, str) else partition_by
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(tie))
    )


def top_n_per_user(
    df: DataFrame,
    n: int,
    score: str = "score",
    rank_col: str = "rec_rank",
    user: str = "user_id",
    item: str = "movie_id",
) -> DataFrame:
    """Keep each user's best ``n`` rows by ``score`` and number them 1..n."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    r = rank_desc(user, score, item)
    return df.withColumn(rank_col, r).where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def seen_pairs(clean: DataFrame) -> DataFrame:
    """Distinct rated (user, movie) pairs.

    De-duplicating first aggregates partially before the shuffle, and the
    result is already partitioned by the pair, so an anti join against it
    needs no second exchange on this side.
    """
    return clean.select("user_id", "movie_id").distinct()


def exclude_seen(candidates: DataFrame, clean: DataFrame) -> DataFrame:
    """Drop candidate (user, movie) pairs that appear among the ratings."""
    return candidates.join(seen_pairs(clean), ["user_id", "movie_id"], "left_anti")


def flatten_candidates(nested: DataFrame, list_col: str = "recommendations") -> DataFrame:
    """One row per element of a per-user array of ``(movie_id, score)`` structs.

    ``pos`` is the 1-based position in the array; empty arrays give no rows.
    """
    return nested.select(
        "user_id", F.posexplode(list_col).alias("pos0", "cand")
    ).select(
        "user_id",
        F.col("cand.movie_id").cast("bigint").alias("movie_id"),
        F.col("cand.score").cast("double").alias("score"),
        (F.col("pos0") + 1).cast("int").alias("pos"),
    )


def recommend_from_candidates(
    candidates: DataFrame, clean: DataFrame, top_n: int = 10, source: str = "als"
) -> DataFrame:
    """Remove seen pairs from scored candidates and keep ``top_n`` per user."""
    unseen = exclude_seen(candidates.select("user_id", "movie_id", "score"), clean)
    return top_n_per_user(unseen, top_n).withColumn("source", F.lit(source))


def merge_cold_recs(model_recs: DataFrame, content_recs: DataFrame) -> DataFrame:
    """Users with any content-based rows keep only those; others keep model rows."""
    cols = ["user_id", "movie_id", "score", "rec_rank", "source"]
    content_users = content_recs.select("user_id").distinct()
    kept = model_recs.join(content_users, "user_id", "left_anti")
    return kept.select(*cols).unionByName(content_recs.select(*cols))
