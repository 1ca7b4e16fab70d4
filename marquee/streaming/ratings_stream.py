"""Structured Streaming jobs over the rating event log.

Rating events arrive as Parquet files in a folder. Each job reads them with
the file stream source and processes every micro-batch with
``foreachBatch``. A batch's output goes to a folder named after its batch
id, written in overwrite mode, so when a failed batch is replayed after a
restart from the checkpoint it replaces its own earlier partial output:
nothing is lost and nothing is counted twice.

The hourly and per-user jobs write per-batch *partial* aggregates (counts,
sums, maxima) and need no state store: a late row simply adds a partial row
for its own window, which is how window updates are emitted as late data
arrives. The clean ingest writes each batch's earliest delivery per event in
the same way. Readers fold the batch outputs into the final answer with one
aggregation. :func:`compact` folds all batches so far into one partial result,
from which a reader goes on with later batches only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import is_clean_rating
from marquee.operators.stats import COLD_THRESHOLD
from marquee.session import fresh_dir
from marquee.sources.tables import RATINGS_SCHEMA

BATCH_COL = "batch_id"

_CLEAN_ROWS_SQL = """
SELECT * FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
"""

STREAM_CLEAN_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, CAST(rated_at AS TIMESTAMP) AS rated_at,
       CAST(MIN(logged_at) AS TIMESTAMP) AS logged_at
FROM ({_CLEAN_ROWS_SQL}) GROUP BY user_id, movie_id, rating, rated_at
"""

STREAM_HOURLY_MOVIE_RATINGS_SQL = f"""
SELECT movie_id, CAST(date_trunc('hour', rated_at) AS TIMESTAMP) AS window_start,
       COUNT(*) AS n, AVG(rating) AS mean_rating
FROM ({_CLEAN_ROWS_SQL}) GROUP BY movie_id, date_trunc('hour', rated_at)
"""

STREAM_USER_ACTIVITY_SQL = f"""
SELECT user_id, COUNT(*) AS n_ratings, COUNT(*) < 5 AS is_cold,
       CAST(MAX(rated_at) AS TIMESTAMP) AS last_rated_at
FROM ({_CLEAN_ROWS_SQL}) GROUP BY user_id
"""
DEDUP_KEY = ["user_id", "movie_id", "rating", "rated_at"]


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output folders."""

    checkpoint: str
    table: str
    rejects: str | None = None


def rating_events(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """The rating events as a stream of Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``<data_dir>/ratings.parquet`` as a stream, be it one file or a folder of part files.

    The stream source takes a plain path for a folder; a pattern that matches
    only the table's own name makes it accept a single file too.
    """
    return spark.readStream.schema(RATINGS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/ratings.parque[t]")


def batch_dir(root: str, batch_id: int) -> str:
    """The folder of one batch's output."""
    return f"{root}/{BATCH_COL}={batch_id}"


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Start a stream whose batches ``handler`` writes; by default, process what is there and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Clean ingest ------------------------------------------------------------------


def fold_events(rows: DataFrame) -> DataFrame:
    """One row per event with its earliest ``logged_at``."""
    return rows.groupBy(*DEDUP_KEY).agg(F.min("logged_at").alias("logged_at"))


def clean_events_batch(paths: StreamPaths):
    """``foreachBatch`` handler that writes a micro-batch's clean events to its batch-id folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = fold_events(batch.where(is_clean_rating()))
        events.write.mode("overwrite").parquet(batch_dir(paths.table, batch_id))

    return handle


def stream_clean_ratings(spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Ingest clean, de-duplicated rating events; keep rejected rows apart.

    A row is rejected when an id or the rating is missing or the rating is
    NaN; rejects go to a Parquet file sink (exactly once through its own
    checkpoint). Copies of an event (same user, movie, rating and rating
    time) are folded within their batch, and ``read_clean_table`` folds those
    of different batches, so the stream keeps no state however long it runs.
    """
    if paths.rejects:
        writer = (
            source.where(~F.coalesce(is_clean_rating(), F.lit(False)))
            .writeStream.format("parquet")
            .option("path", paths.rejects)
            .option("checkpointLocation", paths.checkpoint + "/rejects")
        )
        rejects = (writer.trigger(availableNow=True) if available_now else writer).start()
        if available_now:
            rejects.awaitTermination()
    return run_batches(source, clean_events_batch(paths), paths.checkpoint + "/clean", available_now)


def read_clean_table(spark: SparkSession, table: str, compacted: str | None = None) -> DataFrame:
    """One row per event with its earliest ``logged_at`` over all batches."""
    return fold_events(partials(spark, table, compacted))


# Hourly movie ratings --------------------------------------------------------------


def hourly_partials_batch(paths: StreamPaths):
    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            batch.where(is_clean_rating())
            .groupBy("movie_id", F.window("rated_at", "1 hour").start.alias("window_start"))
            .agg(F.count("*").alias("n"), F.sum("rating").alias("rating_sum"))
            .write.mode("overwrite")
            .parquet(batch_dir(paths.table, batch_id))
        )

    return handle


def stream_hourly_movie_ratings(
    spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True
):
    """Per movie and hour of ``rated_at``: partial counts and rating sums per batch.

    Late rows land in their own hour window whenever they arrive; there is no
    watermark, so no row is ever dropped for lateness.
    """
    return run_batches(source, hourly_partials_batch(paths), paths.checkpoint, available_now)


def fold_hourly(rows: DataFrame) -> DataFrame:
    """Counts and rating sums added up per movie and hour."""
    return rows.groupBy("movie_id", "window_start").agg(
        F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum")
    )


def read_hourly_movie_ratings(spark: SparkSession, table: str, compacted: str | None = None) -> DataFrame:
    """Fold the partials: ``(movie_id, window_start, n, mean_rating)``."""
    return fold_hourly(partials(spark, table, compacted)).select(
        "movie_id", "window_start", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating")
    )


# User activity ---------------------------------------------------------------------


def activity_partials_batch(paths: StreamPaths):
    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            batch.where(is_clean_rating())
            .groupBy("user_id")
            .agg(F.count("*").alias("n"), F.max("rated_at").alias("last_rated_at"))
            .write.mode("overwrite")
            .parquet(batch_dir(paths.table, batch_id))
        )

    return handle


def stream_user_activity(spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Per user and batch: partial rating counts and latest rating time."""
    return run_batches(source, activity_partials_batch(paths), paths.checkpoint, available_now)


def fold_activity(rows: DataFrame) -> DataFrame:
    """Counts added up and the latest rating time per user."""
    return rows.groupBy("user_id").agg(F.sum("n").alias("n"), F.max("last_rated_at").alias("last_rated_at"))


def read_user_activity(
    spark: SparkSession, table: str, compacted: str | None = None, cold_threshold: int = COLD_THRESHOLD
) -> DataFrame:
    """Fold the partials: ``(user_id, n_ratings, is_cold, last_rated_at)``."""
    return fold_activity(partials(spark, table, compacted)).select(
        "user_id", F.col("n").alias("n_ratings"), (F.col("n") < cold_threshold).alias("is_cold"), "last_rated_at"
    )


# Compaction --------------------------------------------------------------------------


def partials(spark: SparkSession, table: str, compacted: str | None = None) -> DataFrame:
    """Partial rows of all batches; those that ``compacted`` covers are read from there."""
    rows = spark.read.parquet(table)
    if compacted is None:
        return rows
    folded = spark.read.parquet(compacted)
    last = folded.agg(F.max(BATCH_COL)).first()[0]
    return rows if last is None else folded.unionByName(rows.where(F.col(BATCH_COL) > last))


def compact(
    spark: SparkSession,
    table: str,
    fold: Callable[[DataFrame], DataFrame],
    out: str,
    compacted: str | None = None,
) -> str:
    """Fold all batches of a partials table into one partial result at ``out``.

    ``fold`` is the table's own (``fold_events``, ``fold_hourly`` or
    ``fold_activity``). The result stays partial and is filed under the last
    batch it covers, so readers given ``out`` add later batches to it, and the
    next compaction can start from it through ``compacted``.
    """
    rows = partials(spark, table, compacted)
    last = rows.agg(F.max(BATCH_COL)).first()[0]
    if last is not None:
        fold(rows.where(F.col(BATCH_COL) <= last)).write.mode("overwrite").parquet(batch_dir(out, last))
    return out


# Jobs over a data folder -------------------------------------------------------------


def _paths(spark: SparkSession, name: str, rejects: bool = False) -> StreamPaths:
    root = fresh_dir(spark, name)
    return StreamPaths(f"{root}/checkpoint", f"{root}/table", f"{root}/rejects" if rejects else None)


def stream_clean_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rating log as a stream; return the clean table."""
    paths = _paths(spark, "stream_clean_ratings", rejects=True)
    stream_clean_ratings(spark, rating_log(spark, data_dir), paths)
    return read_clean_table(spark, paths.table)


def stream_hourly_movie_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating log into hourly per-movie counts and means."""
    paths = _paths(spark, "stream_hourly_movie_ratings")
    stream_hourly_movie_ratings(spark, rating_log(spark, data_dir), paths)
    return read_hourly_movie_ratings(spark, paths.table)


def stream_user_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating log into running per-user activity."""
    paths = _paths(spark, "stream_user_activity")
    stream_user_activity(spark, rating_log(spark, data_dir), paths)
    return read_user_activity(spark, paths.table)
