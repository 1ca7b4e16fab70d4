"""Profiling the rating log: sizes, activity, popularity and cold-start share.

All statistics are single aggregations that Spark computes partially on each
map task before one small shuffle, so hot users or hot movies cost no more
than any other key. One-row results are combined by joining one-row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.genres import genre_tokens, primary_genre
from marquee.functions.times import utc_date
from marquee.operators.cleaning import CLEAN_RATINGS_SQL, clean_rating_rows

COLD_THRESHOLD = 5

DATASET_STATS_SQL = f"""
SELECT COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT movie_id) AS n_movies,
       COUNT(*) AS n_ratings,
       1 - CAST(COUNT(*) AS DOUBLE) / (CAST(COUNT(DISTINCT user_id) AS DOUBLE) * COUNT(DISTINCT movie_id)) AS sparsity
FROM ({CLEAN_RATINGS_SQL})
"""

SEGMENT_USERS_SQL = f"""
SELECT user_id, COUNT(*) AS n_ratings, COUNT(*) < 5 AS is_cold
FROM ({CLEAN_RATINGS_SQL}) GROUP BY user_id
"""

COLD_START_STATS_SQL = f"""
SELECT CAST(SUM(CASE WHEN is_cold THEN 1 ELSE 0 END) AS BIGINT) AS cold_users,
       COUNT(*) AS total_users,
       CAST(SUM(CASE WHEN is_cold THEN 1 ELSE 0 END) AS DOUBLE) / greatest(COUNT(*), 1) * 100 AS cold_pct
FROM ({SEGMENT_USERS_SQL})
"""

RATING_SUMMARY_SQL = f"""
SELECT COUNT(rating) AS n, AVG(rating) AS mean, STDDEV_SAMP(rating) AS stddev,
       MIN(rating) AS min, MAX(rating) AS max
FROM ({CLEAN_RATINGS_SQL})
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT COUNT(c) AS n, AVG(c) AS mean, STDDEV_SAMP(c) AS stddev, MIN(c) AS min, MAX(c) AS max
FROM (SELECT user_id, COUNT(*) AS c FROM ({CLEAN_RATINGS_SQL}) GROUP BY user_id)
"""

MOVIE_POPULARITY_SUMMARY_SQL = f"""
SELECT COUNT(c) AS n, AVG(c) AS mean, STDDEV_SAMP(c) AS stddev, MIN(c) AS min, MAX(c) AS max
FROM (SELECT movie_id, COUNT(*) AS c FROM ({CLEAN_RATINGS_SQL}) GROUP BY movie_id)
"""

ACTIVITY_BUCKETS_SQL = f"""
WITH u AS (SELECT user_id, COUNT(*) AS c FROM ({CLEAN_RATINGS_SQL}) GROUP BY user_id),
b AS (
  SELECT CASE WHEN c < 5 THEN 'cold (<5)' WHEN c < 20 THEN 'warm (5-19)'
              WHEN c < 50 THEN 'hot (20-49)' ELSE 'very hot (50+)' END AS bucket
  FROM u
)
SELECT bucket, COUNT(*) AS n_users,
       round(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS pct
FROM b GROUP BY bucket ORDER BY bucket
"""

POPULAR_MOVIES_SQL = f"""
WITH c AS (
  SELECT r.movie_id, COUNT(DISTINCT r.user_id) AS n_users
  FROM ({CLEAN_RATINGS_SQL}) r WHERE r.movie_id IN (SELECT movie_id FROM movies)
  GROUP BY r.movie_id
)
SELECT movie_id, n_users, CAST(row_number() OVER (ORDER BY n_users DESC, movie_id) AS INTEGER) AS pop_rank
FROM c ORDER BY n_users DESC, movie_id LIMIT 10
"""


POPULAR_BY_GENRE_SQL = f"""
WITH c AS (
  SELECT string_split(m.genres, '|')[1] AS genre, m.movie_id, COUNT(DISTINCT r.user_id) AS n_users
  FROM ({CLEAN_RATINGS_SQL}) r JOIN movies m ON m.movie_id = r.movie_id
  WHERE m.genres <> '' GROUP BY 1, 2
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY n_users DESC, movie_id) AS INTEGER) AS pop_rank,
       movie_id, n_users
FROM c QUALIFY pop_rank <= 10
"""

VIEWER_SEGMENTS_SQL = f"""
WITH u AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS total FROM ({CLEAN_RATINGS_SQL}) GROUP BY user_id),
j AS (
  SELECT v.user_id IS NOT NULL AS registered, age, CASE WHEN upper(gender) IN ('M', 'F') THEN upper(gender) END AS gender,
         occupation, n, total
  FROM viewers v FULL JOIN u ON u.user_id = v.user_id
)
SELECT age, gender, occupation, count_if(registered) AS n_viewers, COUNT(n) AS n_raters,
       CAST(coalesce(SUM(n), 0) AS BIGINT) AS n_ratings, SUM(total) / SUM(n) AS mean_rating,
       COUNT(*) FILTER (n < 5) AS cold_users, 100.0::DOUBLE * COUNT(*) FILTER (n < 5) / greatest(COUNT(n), 1) AS cold_pct
FROM j GROUP BY registered, age, gender, occupation
"""

RATING_TIME_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month,
         CAST(floor((epoch_us(logged_at) - epoch_us(rated_at)) / 1000000) AS BIGINT) AS delay
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)
SELECT month, COUNT(*) AS n_ratings, quantile_disc(delay, 0.5) AS delay_p50_s,
       quantile_disc(delay, 0.95) AS delay_p95_s, quantile_disc(delay, 0.99) AS delay_p99_s, MAX(delay) AS delay_max_s
FROM d GROUP BY month
"""


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row frames next to each other as a single row."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, how="inner")
    return out


def dataset_stats(clean: DataFrame) -> DataFrame:
    """Distinct users, distinct rated movies, rows, and ``1 - rows / (users * movies)``."""
    return clean.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count("*").alias("n_ratings"),
    ).withColumn(
        "sparsity",
        F.lit(1.0)
        - F.try_divide(
            F.col("n_ratings").cast("double"),
            F.col("n_users").cast("double") * F.col("n_movies").cast("double"),
        ),
    )


def approx_dataset_stats(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``dataset_stats`` with HyperLogLog++ distinct counts (relative error ``rsd``).

    One pass with mergeable sketches and no distinct shuffle: the cheap form
    for a log too large to de-duplicate. The row count stays exact.
    """
    return clean.agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users_est"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies_est"),
        F.count("*").alias("n_ratings"),
    ).withColumn(
        "sparsity_est",
        F.lit(1.0)
        - F.try_divide(
            F.col("n_ratings").cast("double"),
            F.col("n_users_est").cast("double") * F.col("n_movies_est").cast("double"),
        ),
    )


def approx_rating_quantiles(clean: DataFrame, accuracy: int = 200) -> DataFrame:
    """Per movie: exact count and approximate rating quartiles.

    ``percentile_approx`` keeps a mergeable sketch per movie, so a very popular
    movie is summarised without gathering its ratings in one task. With the
    default accuracy the rank error is at most ``n / 200``.
    """
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        clean.groupBy("movie_id")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "movie_id",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def segment_users(clean: DataFrame, threshold: int = COLD_THRESHOLD) -> DataFrame:
    """Per user: clean rows (repeats counted) and ``is_cold`` below ``threshold``."""
    return (
        clean.groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"))
        .withColumn("is_cold", F.col("n_ratings") < threshold)
    )


def cold_start_stats(segments: DataFrame) -> DataFrame:
    """Cold users, all users and the cold share in percent, from ``segment_users``."""
    return segments.agg(
        F.count_if("is_cold").alias("cold_users"), F.count("*").alias("total_users")
    ).withColumn(
        "cold_pct",
        F.col("cold_users").cast("double") / F.greatest(F.col("total_users"), F.lit(1)) * 100,
    )


def _summary(df: DataFrame, c: str, int_bounds: bool) -> DataFrame:
    cast = "bigint" if int_bounds else "double"
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).cast(cast).alias("min"),
        F.max(c).cast(cast).alias("max"),
    )


def rating_summary(clean: DataFrame) -> DataFrame:
    """Count, mean, sample deviation (null below two rows), min and max rating."""
    return _summary(clean, "rating", int_bounds=False)


def user_activity_summary(clean: DataFrame) -> DataFrame:
    """The same five statistics over per-user row counts."""
    per_user = clean.groupBy("user_id").agg(F.count("*").alias("c"))
    return _summary(per_user, "c", int_bounds=True)


def movie_popularity_summary(clean: DataFrame) -> DataFrame:
    """The same five statistics over per-movie row counts (catalog not consulted)."""
    per_movie = clean.groupBy("movie_id").agg(F.count("*").alias("c"))
    return _summary(per_movie, "c", int_bounds=True)


def activity_bucket(n: F.Column) -> F.Column:
    return (
        F.when(n < 5, "cold (<5)")
        .when(n < 20, "warm (5-19)")
        .when(n < 50, "hot (20-49)")
        .otherwise("very hot (50+)")
    )


def activity_buckets(segments: DataFrame) -> DataFrame:
    """Users per activity bucket and each bucket's share, ordered by label.

    The share needs the total over at most four grouped rows, so the
    unpartitioned window runs on four rows, never on the users.
    """
    counts = segments.groupBy(activity_bucket(F.col("n_ratings")).alias("bucket")).agg(
        F.count("*").alias("n_users")
    )
    total = F.sum("n_users").over(Window.partitionBy())
    return counts.select(
        "bucket", "n_users", F.round(F.col("n_users") * 100.0 / total, 2).alias("pct")
    ).orderBy("bucket")


def popular_movies(clean: DataFrame, movies: DataFrame, top_n: int = 10) -> DataFrame:
    """Top ``top_n`` catalog movies by distinct raters, ties by id, with ``pop_rank``.

    ``orderBy().limit()`` becomes a per-partition top-n and a merge of those
    small lists; only ``top_n`` rows meet in the final window.
    """
    pairs = clean.select("user_id", "movie_id").distinct()
    counts = (
        pairs.join(movies.select("movie_id"), "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_users"))
    )
    top = counts.orderBy(F.desc("n_users"), F.asc("movie_id")).limit(top_n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_users"), F.asc("movie_id")))
    return top.select("movie_id", "n_users", rank.cast("int").alias("pop_rank"))


def popular_by_genre(clean: DataFrame, movies: DataFrame, top_n: int = 10) -> DataFrame:
    """Each primary genre's ``top_n`` catalog movies by distinct raters, ties by id.

    A fallback for unknown users who name a taste. The primary genre is the
    first token as written; movies without genres are left out.
    """
    raters = clean.select("user_id", "movie_id").distinct().groupBy("movie_id").agg(F.count("*").alias("n_users"))
    genres = movies.where(F.col("genres") != "").select("movie_id", primary_genre(genre_tokens("genres")).alias("genre"))
    rank = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("n_users"), F.asc("movie_id")))
    return (
        raters.join(genres, "movie_id")
        .withColumn("pop_rank", rank)
        .where(F.col("pop_rank") <= top_n)
        .select("genre", "pop_rank", "movie_id", "n_users")
    )


def viewer_segments(clean: DataFrame, viewers: DataFrame, threshold: int = COLD_THRESHOLD) -> DataFrame:
    """Viewers, ratings and the cold share per age bucket, gender and occupation.

    Ratings are added up per user before the join, so a heavy account is one
    row there. Null ages and genders other than M or F (either case) form
    groups of their own; raters who are not registered form one more row with
    no viewers.
    """
    per_user = clean.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    gender = F.upper("gender")
    people = viewers.select(
        "user_id", "age", F.when(gender.isin("M", "F"), gender).alias("gender"), "occupation", F.lit(True).alias("registered")
    )
    cold = F.count_if(F.col("n") < threshold)
    return (
        people.join(per_user, "user_id", "full")
        .groupBy("registered", "age", "gender", "occupation")
        .agg(
            F.count("registered").alias("n_viewers"),
            F.count("n").alias("n_raters"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_rating"),
            cold.alias("cold_users"),
            (cold * F.lit(100.0) / F.greatest(F.count("n"), F.lit(1))).alias("cold_pct"),
        )
        .drop("registered")
    )


def rating_time_profile(ratings: DataFrame) -> DataFrame:
    """Clean ratings per UTC month of ``rated_at``, with exact quantiles of their arrival delay.

    Delays are whole seconds, rounded down. Rows are first counted per month
    and delay, so the running count that finds the quantiles works on distinct
    delays, not on ratings.
    """
    micros = F.unix_micros("logged_at") - F.unix_micros("rated_at")
    delay = ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("bigint")
    counts = (
        clean_rating_rows(ratings)
        .groupBy(F.trunc(utc_date("rated_at"), "month").alias("month"), delay.alias("delay"))
        .agg(F.count("*").alias("n"))
    )
    month = Window.partitionBy("month")
    share = F.sum("n").over(month.orderBy("delay")) * 100 / F.sum("n").over(month)

    def at_least(percent: int) -> F.Column:
        return F.min(F.when(F.col("share") >= percent, F.col("delay"))).alias(f"delay_p{percent}_s")

    return (
        counts.withColumn("share", share)
        .groupBy("month")
        .agg(F.sum("n").alias("n_ratings"), at_least(50), at_least(95), at_least(99), F.max("delay").alias("delay_max_s"))
    )
