"""Train/test split, evaluation-user sampling and relevant items.

The split is a stable hash of the pair rather than ``randomSplit``: the same
row lands on the same side whatever the partitioning, and all repeats of a
pair stay together, so no test pair leaks into training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.hashing import md5_bucket
from marquee.operators.cleaning import CLEAN_RATINGS_SQL, clean_ratings

SPLIT_SEED = 42
TEST_FROM_BUCKET = 80
RELEVANT_FROM = 3.5

_SPLIT_BUCKET_SQL = (
    "CAST(concat('0x', substr(md5(concat_ws(':', '42', CAST(user_id AS VARCHAR), "
    "CAST(movie_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100"
)

SPLIT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ({_SPLIT_BUCKET_SQL}) >= 80 AS is_test
FROM ({CLEAN_RATINGS_SQL})
"""

TEST_RATINGS_SQL = f"SELECT user_id, movie_id, rating FROM ({SPLIT_RATINGS_SQL}) WHERE is_test"

TRAIN_RATINGS_SQL = f"SELECT user_id, movie_id, rating FROM ({SPLIT_RATINGS_SQL}) WHERE NOT is_test"

SAMPLE_EVAL_USERS_SQL = f"SELECT DISTINCT user_id FROM ({TEST_RATINGS_SQL})"

RELEVANT_ITEMS_SQL = f"""
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM ({TEST_RATINGS_SQL}) WHERE rating >= 3.5 GROUP BY user_id
"""


def split_bucket(seed: int = SPLIT_SEED) -> F.Column:
    """Bucket 0..99 of a rating pair for the split."""
    return md5_bucket(seed, "user_id", "movie_id")


def split_ratings(
    clean: DataFrame,
    seed: int = SPLIT_SEED,
    test_from: int = TEST_FROM_BUCKET,
    method: str = "hash",
) -> DataFrame:
    """Clean ratings with ``is_test``.

    ``method='hash'`` (default): a row is test when its pair's bucket is
    ``test_from`` or more, the same on any partitioning, with all repeats of
    a pair on one side. ``method='random'``: Spark's seeded per-row random
    draw, as ``randomSplit`` does; it depends on how rows are partitioned.
    """
    if not 0 <= test_from <= 100:
        raise ValueError(f"test_from must lie in [0, 100], got {test_from}")
    if method == "random":
        flag = F.rand(seed) >= test_from / 100.0
    elif method == "hash":
        flag = split_bucket(seed) >= test_from
    else:
        raise ValueError("method must be 'hash' or 'random'")
    return clean.select("user_id", "movie_id", "rating", flag.alias("is_test"))


def train_part(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_test")).select("user_id", "movie_id", "rating")


def test_part(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_test")).select("user_id", "movie_id", "rating")


def train_test(ratings: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the clean ratings of a raw rating log."""
    split = split_ratings(clean_ratings(ratings), seed)
    return train_part(split), test_part(split)


def sample_eval_users(
    test: DataFrame, frac: float = 1.0, gate: int = 10_000, seed: int = SPLIT_SEED
) -> DataFrame:
    """Distinct test users, sampled by a stable user hash only when there are many.

    With ``frac < 1`` and more than ``gate`` candidates, a user is kept when
    the md5 bucket of ``'<seed>:<user_id>'`` is below ``frac * 100``. The size
    check is a one-row aggregate joined back, so the plan stays lazy.
    """
    if not 0.0 < frac <= 1.0:
        raise ValueError(f"frac must lie in (0, 1], got {frac}")
    users = test.select("user_id").distinct()
    if frac >= 1.0:
        return users
    n = users.agg(F.count("*").alias("_n_candidates"))
    keep = (F.col("_n_candidates") <= F.lit(gate)) | (
        md5_bucket(seed, "user_id") < F.lit(frac * 100)
    )
    return users.join(F.broadcast(n), how="inner").where(keep).select("user_id")


def relevant_pairs(test: DataFrame, threshold: float = RELEVANT_FROM) -> DataFrame:
    """Distinct (user, movie) test pairs rated ``threshold`` or higher.

    This row form is what the ranking metrics consume: it never gathers one
    user's movies into a single value, however many a heavy account rated.
    """
    return test.where(F.col("rating") >= threshold).select("user_id", "movie_id").distinct()


def relevant_items(test: DataFrame, threshold: float = RELEVANT_FROM) -> DataFrame:
    """Per user, the distinct relevant test movies as one ascending array."""
    return (
        relevant_pairs(test, threshold)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
    )
