"""Following recommendation requests: what each user rated in the week after asking.

Requests and ratings arrive as two streams that are read as one. Each
micro-batch is stored under its batch id, then the outcomes of exactly those
requests that the batch can have changed are worked out again from all stored
events and written under the same id. A replayed batch replaces its own
folders, so a restart from the checkpoint loses and repeats nothing. Ratings
are kept for good: one that arrives years late still counts.

With more ratings a request's number of movies can only grow and its first
rating can only move forward, so readers fold the outcomes of all batches with
a maximum and a minimum, in any order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.cleaning import is_clean_rating
from marquee.session import fresh_dir
from marquee.sources.tables import LOOKUPS_SCHEMA
from marquee.streaming.ratings_stream import BATCH_COL, batch_dir, partials, rating_log, run_batches

WEEK = timedelta(days=7)
EVENTS_SCHEMA = f"request_id BIGINT, user_id BIGINT, movie_id BIGINT, at BIGINT, {BATCH_COL} BIGINT"

STREAM_REQUEST_OUTCOMES_SQL = """
SELECT q.request_id, q.user_id, COUNT(DISTINCT r.movie_id) AS n_movies,
       CAST(MIN(r.rated_at) AS TIMESTAMP) AS first_rated_at
FROM lookups q LEFT JOIN ratings r
  ON r.user_id = q.user_id AND r.movie_id IS NOT NULL AND r.rating IS NOT NULL AND NOT isnan(r.rating)
 AND r.rated_at > q.requested_at AND r.rated_at <= q.requested_at + INTERVAL 7 DAY
WHERE q.route = 'recommend'
GROUP BY q.request_id, q.user_id
"""


def lookup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``<data_dir>/lookups.parquet`` as a stream, be it one file or a folder of part files."""
    return spark.readStream.schema(LOOKUPS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/lookups.parque[t]")


def request_events(lookups: DataFrame, ratings: DataFrame) -> DataFrame:
    """Recommendation requests and clean ratings as ``(request_id, user_id, movie_id, at)``.

    ``at`` is in microseconds. Ratings have no ``request_id``.
    """
    asked = lookups.where((F.col("route") == "recommend") & F.col("request_id").isNotNull()).select(
        "request_id", "user_id", F.lit(None).cast("bigint").alias("movie_id"), F.unix_micros("requested_at").alias("at")
    )
    rated = ratings.where(is_clean_rating() & F.col("rated_at").isNotNull()).select(
        F.lit(None).cast("bigint").alias("request_id"), "user_id", "movie_id", F.unix_micros("rated_at").alias("at")
    )
    return asked.unionByName(rated)


def _slot(at: Column, width: int) -> Column:
    return ((at - F.pmod(at, F.lit(width))) / width).cast("bigint")


def _with_slots(events: DataFrame, width: int) -> DataFrame:
    """Each request in the time slot it falls in, each rating in the one or two slots whose requests it can answer."""
    at = F.col("at")
    slots = F.when(F.col("request_id").isNotNull(), F.array(_slot(at, width))).otherwise(
        F.sequence(_slot(at - width, width), _slot(at - 1, width))
    )
    return events.withColumn("slot", F.explode(slots))


def count_outcomes(requests: DataFrame, ratings: DataFrame, within: timedelta = WEEK) -> DataFrame:
    """``(request_id, user_id, n_movies, first_rated_at)`` for every request.

    Both inputs have the columns of :func:`request_events`. ``n_movies`` counts
    the distinct movies that the user rated after the request and at most
    ``within`` later. No request is paired with its ratings: a rating answers
    the requests since the user's previous rating of that movie, so each one
    opens and closes a stretch of time, and the number of stretches open at a
    request is a running sum over the user's events. Work therefore grows with
    the events, also for an account that asks and rates all the time, whose
    events are further divided into slots as long as ``within``.

    Requests without a user, a time or such a rating get 0 and null. Repeated
    ratings change nothing; a repeated request is returned as often as given.
    """
    width = within // timedelta(microseconds=1)
    known = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    asked = _with_slots(requests.where(known), width)
    groups = asked.select("user_id", "slot").distinct()
    rated = _with_slots(ratings, width).join(groups, ["user_id", "slot"], "left_semi")
    # One shuffle serves both windows.
    rows = asked.unionByName(rated).repartition("user_id", "slot")

    earlier = F.lag("at").over(Window.partitionBy("user_id", "slot", "movie_id").orderBy("at"))
    rows = rows.withColumn("opens", F.greatest(F.col("at") - width, earlier, F.col("slot") * width)).withColumn(
        "closes", F.least("at", (F.col("slot") + 1) * width)
    )
    is_request = F.col("request_id").isNotNull()
    none = F.lit(None).cast("bigint")

    def step(at: str, change: int, rated_at: Column) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), rated_at.alias("rated_at"))

    steps = F.when(is_request, F.array(step("at", 0, none))).otherwise(
        F.array(step("closes", 1, F.col("at")), step("opens", -1, none))
    )
    rows = rows.where(is_request | (F.col("opens") < F.col("closes"))).select(
        "request_id", "user_id", "slot", F.inline(steps)
    )
    # From late to early; at equal times the request comes first, since a rating must be later than it.
    backwards = (
        Window.partitionBy("user_id", "slot")
        .orderBy(F.desc("at"), F.desc_nulls_last("request_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = (
        rows.withColumn("n_movies", F.sum("change").over(backwards))
        .withColumn("next", F.min("rated_at").over(backwards))
        .where(is_request)
        .select(
            "request_id",
            "user_id",
            "n_movies",
            F.when(F.col("n_movies") > 0, F.timestamp_micros("next")).alias("first_rated_at"),
        )
    )
    unknown = requests.where(~known).select(
        "request_id", "user_id", F.lit(0).cast("bigint").alias("n_movies"), F.lit(None).cast("timestamp").alias("first_rated_at")
    )
    return counted.unionByName(unknown)


def outcomes_batch(spark: SparkSession, root: str, within: timedelta = WEEK):
    """``foreachBatch`` handler that stores a batch's events and the outcomes it changes under ``root``."""
    width = within // timedelta(microseconds=1)

    def stored(kind: str) -> DataFrame:
        return spark.read.schema(EVENTS_SCHEMA).parquet(f"{root}/{kind}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        is_request = F.col("request_id").isNotNull()
        for kind, rows in (("requests", batch.where(is_request)), ("ratings", batch.where(~is_request))):
            rows.write.mode("overwrite").parquet(batch_dir(f"{root}/{kind}", batch_id))
        requests, ratings = stored("requests"), stored("ratings")
        new = F.col(BATCH_COL) == batch_id
        # Earlier requests can change only where a new rating answers requests of their user and slot.
        answered = _with_slots(ratings.where(new), width).select("user_id", "slot").distinct()
        reopened = _with_slots(requests.where(F.col(BATCH_COL) < batch_id), width).join(
            answered, ["user_id", "slot"], "left_semi"
        )
        due = requests.where(new).unionByName(reopened.drop("slot").select(requests.columns))
        # The time that these requests span keeps old files of ratings unread.
        first, last = due.agg(F.min("at"), F.max("at")).first()
        if first is not None:
            ratings = ratings.where(F.col("at").between(first, last + width))
        count_outcomes(due.drop(BATCH_COL), ratings.drop(BATCH_COL), within).write.mode("overwrite").parquet(
            batch_dir(f"{root}/outcomes", batch_id)
        )

    return handle


def stream_request_outcomes(
    spark: SparkSession,
    lookups: DataFrame,
    ratings: DataFrame,
    root: str,
    within: timedelta = WEEK,
    available_now: bool = True,
):
    """Follow requests and ratings; keep checkpoint, events and outcomes under ``root``.

    ``lookups`` and ``ratings`` are streams, and either may be ahead of the
    other. ``within`` must stay the same for as long as ``root`` is used.
    """
    handler = outcomes_batch(spark, root, within)
    return run_batches(request_events(lookups, ratings), handler, f"{root}/checkpoint", available_now)


def fold_outcomes(rows: DataFrame) -> DataFrame:
    """The latest outcome of each request."""
    return rows.groupBy("request_id").agg(
        F.max("user_id").alias("user_id"),
        F.max("n_movies").alias("n_movies"),
        F.min("first_rated_at").alias("first_rated_at"),
    )


def read_request_outcomes(spark: SparkSession, root: str, compacted: str | None = None) -> DataFrame:
    """``(request_id, user_id, n_movies, first_rated_at)`` as of the last batch."""
    return fold_outcomes(partials(spark, f"{root}/outcomes", compacted))


def stream_request_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lookup and rating logs; return what came of every recommendation request."""
    root = fresh_dir(spark, "stream_request_outcomes")
    stream_request_outcomes(spark, lookup_log(spark, data_dir), rating_log(spark, data_dir), root)
    return read_request_outcomes(spark, root)
