"""Comparing two kinds of recommendation lists by what users rated afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.hashing import md5_bucket
from marquee.operators.cleaning import clean_rating_rows
from marquee.operators.splitting import RELEVANT_FROM

ARMS = ("default", "hybrid")
METRICS = ("rated", "liked", "listed")
DEFAULT_START = dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)


def arm_of(user_id: Column | str = "user_id") -> Column:
    """The arm a user belongs to, by a hash of the id, so it never changes."""
    return F.when(md5_bucket("ab", user_id, modulo=2) == 0, ARMS[0]).otherwise(ARMS[1])


def ab_test(
    lists: dict[str, DataFrame], lookups: DataFrame, ratings: DataFrame, start: dt.datetime = DEFAULT_START
) -> DataFrame:
    """``(metric, n_default, n_hybrid, mean_default, mean_hybrid, diff, z)``, one row per metric.

    ``lists`` holds the recommendations of each arm, made from ratings logged
    before ``start``. Tested are users who have a list in their own arm and asked
    for recommendations at ``start`` or later. Their clean ratings given after they
    first did are the response: ``rated`` counts its distinct movies, ``liked`` those
    rated 3.5 or higher at least once and ``listed`` those on the user's list.
    ``z`` is the difference of the means over its standard error; values that are not
    defined, as with too few users, are null.
    """
    shown = [recs.where(arm_of() == arm).select("user_id", "movie_id") for arm, recs in lists.items()]
    shown = shown[0].unionByName(shown[1]).distinct().withColumn("on_list", F.lit(True))
    asked = (
        lookups.where((F.col("route") == "recommend") & (F.col("requested_at") >= F.lit(start)))
        .groupBy("user_id")
        .agg(F.min("requested_at").alias("asked_at"))
        .join(shown.select("user_id"), "user_id", "left_semi")
    )
    responses = (
        clean_rating_rows(ratings)
        .join(asked, "user_id")
        .where("rated_at > asked_at")
        .groupBy("user_id", "movie_id")
        .agg(F.max("rating").alias("rating"))
        .join(shown, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rated"),
            F.count_if(F.col("rating") >= RELEVANT_FROM).alias("liked"),
            F.count("on_list").alias("listed"),
        )
    )
    users = asked.join(responses, "user_id", "left").fillna(0, METRICS).withColumn("arm", arm_of())

    def in_arm(arm: str, metric: str) -> Column:
        return F.when(F.col("arm") == arm, F.col(metric))

    figures = [
        f(in_arm(arm, m)).alias(f"{m}_{name}_{arm}")
        for m in METRICS
        for arm in ARMS
        for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))
    ]

    def row(metric: str) -> Column:
        def get(name: str, arm: str) -> Column:
            return F.col(f"{metric}_{name}_{arm}")

        diff = get("mean", ARMS[1]) - get("mean", ARMS[0])
        error = F.sqrt(sum(F.try_divide(get("var", arm), get("n", arm)) for arm in ARMS))
        return F.struct(
            F.lit(metric).alias("metric"),
            *(get(name, arm).alias(f"{name}_{arm}") for name in ("n", "mean") for arm in ARMS),
            diff.alias("diff"),
            F.try_divide(diff, error).alias("z"),
        )

    return users.agg(*figures).select(F.inline(F.array(*map(row, METRICS))))
