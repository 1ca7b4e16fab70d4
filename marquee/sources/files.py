"""Loading a rating dataset from text files, in either of two layouts.

* ``ratings.csv`` / ``movies.csv``: headered CSV, UTF-8, RFC 4180 quoting.
* ``ratings.dat`` / ``movies.dat``: ``::``-delimited lines without a header;
  the catalog is ISO-8859-1.

The layout is chosen per file by extension, CSV first. A missing file is an
error. Rating ids must fit 32 bits (the factor model's id type); an id that
does not fails the job when the data is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ids import checked_int, decimal_number, whole_number
from marquee.operators.cleaning import clean_movies
from marquee.operators.stats import dataset_stats
from marquee.sources.lines import (
    CSV_OPTIONS,
    clean_rating_lines,
    read_movie_lines,
    split_fields,
    trim_field,
)

LATIN_1 = "ISO-8859-1"


@dataclass
class Dataset:
    """Clean ratings, the parsed catalog, and a one-row size report."""

    ratings: DataFrame
    movies: DataFrame
    stats: DataFrame


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        return len(spark.read.format("text").load(path).inputFiles()) > 0
    except AnalysisException:
        return False


def pick_file(spark: SparkSession, data_dir: str, stem: str) -> str:
    """``<stem>.csv`` if present, else ``<stem>.dat``; neither is an error."""
    base = data_dir.rstrip("/")
    for ext in ("csv", "dat"):
        path = f"{base}/{stem}.{ext}"
        if _exists(spark, path):
            return path
    raise FileNotFoundError(f"neither {base}/{stem}.csv nor {base}/{stem}.dat exists")


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, line, raw)``: each line of a text file with its original bytes.

    The text reader keeps a line's bytes as they are, so casting the line to
    binary recovers them and any single-byte encoding can be decoded later.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
        F.col("value").cast("binary").alias("raw"),
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: list[str],
    delimiter: str = "::",
    encoding: str = LATIN_1,
) -> DataFrame:
    """Read a delimited text file whose fields are named by position.

    Each line's bytes are decoded with ``encoding`` and split on the literal
    ``delimiter``; lines with fewer fields than ``columns`` are dropped and
    extra fields are ignored. All values stay strings.
    """
    fields = split_fields(F.decode(F.col("raw"), encoding), delimiter)
    return (
        text_lines(spark, path)
        .select(fields.alias("_f"))
        .where(F.size("_f") >= len(columns))
        .select(*[F.col("_f")[i].alias(c) for i, c in enumerate(columns)])
    )


def read_csv(spark: SparkSession, path: str, columns: list[str], encoding: str = "UTF-8") -> DataFrame:
    """Read headered, RFC 4180 quoted CSV and keep the named columns (as strings)."""
    return _csv(spark, path, encoding).select(*columns)


def checked_ratings(ratings: DataFrame) -> DataFrame:
    """Fail on ids that do not fit 32 bits; keep them as bigint otherwise."""
    return ratings.select(
        checked_int("user_id", "user_id").cast("bigint").alias("user_id"),
        checked_int("movie_id", "movie_id").cast("bigint").alias("movie_id"),
        "rating",
    )


def load_lines(rating_lines: DataFrame, movie_lines: DataFrame, encoding: str = LATIN_1) -> Dataset:
    """Build the dataset from ``::`` rating lines and ``::`` catalog byte lines."""
    ratings = checked_ratings(clean_rating_lines(rating_lines))
    movies = clean_movies(read_movie_lines(movie_lines, "raw", encoding))
    return Dataset(ratings, movies, dataset_stats(ratings))


def _csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    return spark.read.options(header=True, encoding=encoding, **CSV_OPTIONS).csv(path)


def load_dataset(spark: SparkSession, data_dir: str, encoding: str = LATIN_1) -> Dataset:
    """Load ratings and catalog from ``data_dir`` in whichever layout is present."""
    ratings_path = pick_file(spark, data_dir, "ratings")
    movies_path = pick_file(spark, data_dir, "movies")

    if ratings_path.endswith(".csv"):
        raw = _csv(spark, ratings_path)
        ratings = raw.select(
            whole_number(trim_field(F.col("userId"))).alias("user_id"),
            whole_number(trim_field(F.col("movieId"))).alias("movie_id"),
            decimal_number(trim_field(F.col("rating"))).alias("rating"),
        ).where(
            F.col("user_id").isNotNull()
            & F.col("movie_id").isNotNull()
            & F.col("rating").isNotNull()
            & ~F.isnan("rating")
        )
    else:
        ratings = clean_rating_lines(text_lines(spark, ratings_path))
    ratings = checked_ratings(ratings)

    if movies_path.endswith(".csv"):
        raw = _csv(spark, movies_path)
        movies = raw.select(
            whole_number(trim_field(F.col("movieId"))).alias("movie_id"), "title", "genres"
        ).where(F.col("movie_id").isNotNull())
    else:
        movies = read_movie_lines(text_lines(spark, movies_path), "raw", encoding).select(
            "movie_id", "title", "genres"
        )
    return Dataset(ratings, clean_movies(movies), dataset_stats(ratings))


def write_dataset(dataset: Dataset, out_dir: str) -> Dataset:
    """Write ratings, catalog and size report as Parquet tables under ``out_dir``; return them as read back."""
    written = []
    for name in ("ratings", "movies", "stats"):
        getattr(dataset, name).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        written.append(dataset.ratings.sparkSession.read.parquet(f"{out_dir}/{name}"))
    return Dataset(*written)
