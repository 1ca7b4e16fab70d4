"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, logged_at TIMESTAMP"
)
LOOKUPS_SCHEMA = (
    "request_id BIGINT, route STRING, user_id BIGINT, movie_id BIGINT, limit_n INT, requested_at TIMESTAMP"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    by: str = "user_id",
    buckets: int = 256,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Store ``df`` as a catalog table bucketed and sorted by ``by``, and return it.

    Reading the table back, per-``by`` aggregations, windows and joins with
    another table bucketed the same way need no shuffle: rows of one key
    already sit in one bucket file per writer task. Worth it for the rating
    log, which every per-user job reads. Replaces ``table`` if it exists.
    """
    (
        df.write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, by)
        .sortBy(*(sort_by or [by]))
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
