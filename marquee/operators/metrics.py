"""Model and list quality: rating error, ranking quality, coverage, diversity.

Every metric is a lazy DataFrame with one row, computed by joins and partial
aggregations; nothing is collected to evaluate it. Denominators are guarded
so that empty inputs give 0 or null rather than a division error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.genres import jaccard
from marquee.operators.content import movie_token_sets
from marquee.operators.stats import side_by_side

RELEVANT_FROM = 3.5


def rmse(predictions: DataFrame) -> DataFrame:
    """``sqrt(mean((rating - prediction)^2))`` and ``n``; rmse is null when n = 0."""
    err = (F.col("rating") - F.col("prediction")).cast("double")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count("*").alias("n")
    )


def prediction_drop_rate(test: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Test rows, rows that can be predicted, rows dropped and the dropped percent."""
    u = user_factors.select(F.col("id").alias("user_id"), F.lit(True).alias("_hu"))
    i = item_factors.select(F.col("id").alias("movie_id"), F.lit(True).alias("_hi"))
    flagged = test.join(u, "user_id", "left").join(i, "movie_id", "left")
    return (
        flagged.agg(
            F.count("*").alias("test_rows"),
            F.count_if(F.col("_hu").isNotNull() & F.col("_hi").isNotNull()).alias("predicted"),
        )
        .withColumn("dropped", F.col("test_rows") - F.col("predicted"))
        .withColumn(
            "drop_pct",
            F.col("dropped").cast("double") / F.greatest(F.col("test_rows"), F.lit(1)) * 100,
        )
    )


def _gain(pos: F.Column) -> F.Column:
    """Discounted gain of a hit at 1-based position ``pos``."""
    return F.lit(1.0) / F.log2(pos.cast("double") + 1)


def per_user_ranking(lists: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Per evaluated user: ``hits``, ``n_rel``, ``dcg`` and ``idcg`` of a top-k list.

    ``lists`` holds ``(user_id, movie_id, pos)`` with 1-based positions;
    ``relevant`` holds distinct relevant ``(user_id, movie_id)`` pairs. Only
    users with a list and at least one relevant movie are kept; users with no
    hit count zero. Per-user sizes are counts, and only the at most ``k`` hit
    positions of a user are gathered, so no value grows with a user's
    activity. Hit gains are summed in position order, so results do not
    depend on partitioning.
    """
    rel_size = relevant.groupBy("user_id").agg(F.count("*").alias("n_rel"))
    top = lists.where(F.col("pos") <= k)
    hit_pos = (
        top.join(relevant, ["user_id", "movie_id"], "left_semi")
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("pos")).alias("hit_pos"))
    )
    users = rel_size.join(top.select("user_id").distinct(), "user_id", "left_semi")
    ideal = F.aggregate(
        F.sequence(F.lit(1), F.least(F.col("n_rel"), F.lit(k)).cast("int")),
        F.lit(0.0),
        lambda acc, p: acc + _gain(p),
    )
    return (
        users.join(hit_pos, "user_id", "left")
        .select(
            "user_id",
            "n_rel",
            F.coalesce(F.size("hit_pos"), F.lit(0)).alias("hits"),
            F.aggregate(
                F.coalesce("hit_pos", F.array().cast("array<int>")),
                F.lit(0.0),
                lambda acc, p: acc + _gain(p),
            ).alias("dcg"),
            ideal.alias("idcg"),
        )
    )


def ranking_metrics(lists: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """Mean precision@k (hits / k), recall@k (hits / |rel|) and binary-gain NDCG@k."""
    per_user = per_user_ranking(lists, relevant, k)
    return per_user.agg(
        F.avg(F.col("hits") / F.lit(float(k))).alias("precision"),
        F.avg(F.col("hits") / F.col("n_rel")).alias("recall"),
        F.avg(F.col("dcg") / F.col("idcg")).alias("ndcg"),
        F.count("*").alias("n_users"),
    )


def pooled_hit_metrics(
    lists: DataFrame, test: DataFrame, k: int = 10, threshold: float = RELEVANT_FROM
) -> DataFrame:
    """Precision and recall pooled over all users' hits.

    ``hits`` counts distinct list pairs found among relevant test rows;
    precision divides by ``test users * k`` and recall by the relevant test
    rows (repeats counted), capped at 1.
    """
    relevant = test.where(F.col("rating") >= threshold)
    hits = (
        lists.where(F.col("pos") <= k)
        .select("user_id", "movie_id")
        .distinct()
        .join(relevant.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_semi")
        .agg(F.count("*").alias("hits"))
    )
    users = test.agg(F.count_distinct("user_id").alias("_test_users"))
    rel_rows = relevant.agg(F.count("*").alias("_rel_rows"))
    return side_by_side(hits, users, rel_rows).select(
        (F.col("hits") / F.greatest(F.col("_test_users") * k, F.lit(1))).alias("precision"),
        F.least(F.col("hits") / F.greatest(F.col("_rel_rows"), F.lit(1)), F.lit(1.0)).alias("recall"),
        "hits",
    )


def catalog_coverage(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct recommended movies (unchecked against the catalog) as a share of it."""
    n_rec = recs.agg(F.count_distinct("movie_id").alias("n_recommended"))
    n_cat = movies.agg(F.count("*").alias("n_catalog"))
    return side_by_side(n_rec, n_cat).withColumn(
        "coverage_pct",
        F.col("n_recommended").cast("double") / F.greatest(F.col("n_catalog"), F.lit(1)) * 100,
    )


def list_pairs(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Each pair ``movie_a < movie_b`` within a user's list, with ``1 - Jaccard``.

    Movies missing from the catalog are dropped first. The pairs of a list
    are generated inside one row from the user's collected list, whose
    length is the list length (``top_n``), so no self join reshuffles the
    recommendations.
    """
    with_tokens = recs.select("user_id", "movie_id").join(movie_token_sets(movies), "movie_id")
    lists = with_tokens.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("movie_id", "tokens"))).alias("items")
    )
    pairs = F.flatten(
        F.transform(
            "items",
            lambda a: F.transform(
                F.filter("items", lambda b: b["movie_id"] > a["movie_id"]),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )
    return lists.select("user_id", F.explode(pairs).alias("p")).select(
        "user_id",
        F.col("p.a.movie_id").alias("movie_a"),
        F.col("p.b.movie_id").alias("movie_b"),
        (F.lit(1.0) - jaccard(F.col("p.a.tokens"), F.col("p.b.tokens"))).alias("distance"),
    )


def intra_list_diversity(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean pair distance over all users' lists pooled (0.0 without pairs), and pairs."""
    return list_pairs(recs, movies).agg(
        F.coalesce(F.avg("distance"), F.lit(0.0)).alias("diversity"),
        F.count("*").alias("n_pairs"),
    )


def list_quality(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog coverage and intra-list diversity in one row."""
    return side_by_side(
        catalog_coverage(recs, movies).select("coverage_pct"),
        intra_list_diversity(recs, movies).select("diversity"),
    )
