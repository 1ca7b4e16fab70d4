"""Cleaning the rating log and the catalog.

A *clean* rating row has a user, a movie and a numeric rating. Nothing else is
validated: out-of-range values stay, and repeated rows stay, because every
repeat counts towards a user's activity.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.genres import genre_tokens, primary_genre
from marquee.functions.titles import display_title, release_year, search_key

CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
"""

CLEAN_MOVIES_SQL = """
SELECT movie_id, title,
       CASE WHEN genres IS NULL OR genres = '' THEN []::VARCHAR[]
            ELSE string_split(genres, '|') END AS genres
FROM movies WHERE movie_id IS NOT NULL
"""

PARSE_GENRES_SQL = f"""
WITH m AS ({CLEAN_MOVIES_SQL})
SELECT movie_id, genres AS tokens, genres[1] AS primary_genre, CAST(len(genres) AS INTEGER) AS n_tokens
FROM m
"""

PARSE_TITLES_SQL = r"""
WITH t AS (
  SELECT movie_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS tt FROM movies
)
SELECT movie_id,
       regexp_replace(split_part(tt, '(', 1), '^\s+|\s+$', '', 'g') AS search_key,
       CASE WHEN regexp_matches(tt, '^(.*?)\s*\((\d{4})\)$')
            THEN regexp_extract(tt, '^(.*?)\s*\((\d{4})\)$', 1) ELSE tt END AS display_title,
       CASE WHEN regexp_matches(tt, '^(.*?)\s*\((\d{4})\)$')
            THEN CAST(regexp_extract(tt, '^(.*?)\s*\((\d{4})\)$', 2) AS INTEGER) END AS year
FROM t
"""

LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, CAST(rated_at AS TIMESTAMP) AS rated_at,
       CAST(logged_at AS TIMESTAMP) AS logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY logged_at DESC, rated_at DESC, rating DESC) AS rn
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
) WHERE rn = 1
"""


def is_clean_rating() -> F.Column:
    """Predicate of a clean rating row: ids and rating present, rating not NaN."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan("rating")
    )


def clean_rating_rows(ratings: DataFrame) -> DataFrame:
    """Clean rows of the rating log with every column kept (times included)."""
    return ratings.where(is_clean_rating())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating)`` of the clean rows; repeats and odd values stay."""
    return clean_rating_rows(ratings).select("user_id", "movie_id", "rating")


def clean_movies(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, genres array<string>)``, one row per catalog id.

    Genres are split on ``|`` with every token kept as written; a null or
    empty string gives an empty array. Rows without an id are dropped.
    """
    return movies.where(F.col("movie_id").isNotNull()).select(
        "movie_id", "title", genre_tokens("genres").alias("genres")
    )


def parse_genres(movies: DataFrame) -> DataFrame:
    """Per movie: its token array, the first token as primary genre, and the count."""
    tokens = genre_tokens("genres")
    return movies.where(F.col("movie_id").isNotNull()).select(
        "movie_id",
        tokens.alias("tokens"),
        primary_genre(tokens).alias("primary_genre"),
        F.size(tokens).alias("n_tokens"),
    )


def parse_titles(movies: DataFrame) -> DataFrame:
    """Per movie: search key, display title (no trailing year) and release year."""
    return movies.select(
        "movie_id",
        search_key("title").alias("search_key"),
        display_title("title").alias("display_title"),
        release_year("title").alias("year"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating of each (user, movie) pair.

    The current row is the one logged last; ties go to the later ``rated_at``,
    then to the higher rating. Exact repeats collapse. This is a max over a
    struct, so Spark aggregates partially before the shuffle and a pair rated
    thousands of times costs one row per map task.
    """
    latest = F.max(F.struct("logged_at", "rated_at", "rating")).alias("latest")
    return (
        clean_rating_rows(ratings)
        .groupBy("user_id", "movie_id")
        .agg(latest)
        .select(
            "user_id",
            "movie_id",
            F.col("latest.rating").alias("rating"),
            F.col("latest.rated_at").alias("rated_at"),
            F.col("latest.logged_at").alias("logged_at"),
        )
    )


def upsert_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of rating rows into a latest-ratings table.

    The result is the latest rating per pair over both inputs, so merging the
    same batch twice, or merging a log in any number of batches, gives the
    same table as one pass over the whole log.
    """
    cols = ["user_id", "movie_id", "rating", "rated_at", "logged_at"]
    return latest_ratings(current.select(*cols).unionByName(batch.select(*cols)))


def merge_batch(batch: DataFrame, table_root: str, number: int) -> None:
    """Merge a batch of rating rows into the latest-ratings table at ``table_root``.

    Only the batch's own latest ratings are written, into a folder of its number,
    so a merge costs as much as the batch, however large the table is. Merging a
    batch again replaces that folder and changes nothing. ``read_latest`` folds the
    folders, and ``compact_latest`` does so for good.
    """
    _write_by_pair(latest_ratings(batch), f"{table_root}/batches/batch={number}")


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest rating per pair over all batches merged at ``table_root``."""
    done = _compacted_to(spark, table_root)
    batches = spark.read.parquet(f"{table_root}/batches")
    if done is None:
        return latest_ratings(batches)
    return upsert_latest(spark.read.parquet(f"{table_root}/compacted/upto={done}"), batches.where(F.col("batch") > done))


def compact_latest(spark: SparkSession, table_root: str) -> str:
    """Fold all batches merged so far into one table, from which later reads start; return its path.

    Batches that it covers are not read again, so finish merging them before.
    """
    done = _compacted_to(spark, table_root)
    last = spark.read.parquet(f"{table_root}/batches").agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    path = f"{table_root}/compacted/upto={last}"
    return path if last == done else _write_by_pair(read_latest(spark, table_root), path)


def _compacted_to(spark: SparkSession, table_root: str) -> int | None:
    """The last batch that a compacted table covers, None without one."""
    try:
        return spark.read.parquet(f"{table_root}/compacted").agg(F.max("upto")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_in_batches(spark: SparkSession, log: DataFrame, table_root: str, boundaries: list) -> str:
    """Build the latest-ratings table by merging the log in ``logged_at`` batches.

    Batch ``i`` holds the rows logged before ``boundaries[i]`` (and at or after
    the previous boundary); the last batch holds the rest and the first one
    also the rows without an arrival time. Returns the path of the compacted table.
    """
    edges = [None, *boundaries, None]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("logged_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("logged_at") < F.lit(hi))
        if lo is None:
            cond = cond | F.col("logged_at").isNull()
        merge_batch(log.where(cond), table_root, i)
    return compact_latest(spark, table_root)


def _write_by_pair(latest: DataFrame, path: str) -> str:
    """Write latest ratings, laid out by pair."""
    latest.sortWithinPartitions("user_id", "movie_id").write.mode("overwrite").parquet(path)
    return path
