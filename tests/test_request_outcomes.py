"""Following requests: plain comparison on random events, stream order, restarts and repeated deliveries."""

from __future__ import annotations

import datetime as dt
import random

from helpers import rows_of
from marquee.sources.tables import LOOKUPS_SCHEMA, RATINGS_SCHEMA
from marquee.streaming import request_outcomes as ro

T0 = dt.datetime(2024, 5, 1)
DAY = dt.timedelta(days=1)


def made_up_logs(seed: int):
    """Requests and ratings made up for the test, on a coarse time grid so that times coincide."""
    draw = random.Random(seed)

    def when() -> dt.datetime:
        return T0 + draw.randrange(60) * DAY / 2

    users = [None, 1, 1, 1, 1, 2, 3]
    lookups = [
        (i, draw.choice(["recommend", "recommend", "movie"]), draw.choice(users), None, None, when()) for i in range(150)
    ]
    scores = [4.0, 2.5, 1.0, 5.0, None, float("nan")]
    ratings = [
        (draw.choice(users), draw.choice([None, 1, 2, 3, 4, 5]), draw.choice(scores), when(), T0) for _ in range(120)
    ]
    return lookups + lookups[:10], ratings + ratings[:20]


def plain_outcomes(lookups, ratings):
    out = set()
    for request, route, user, _, _, asked in lookups:
        if route == "recommend":
            hits = [
                (at, movie)
                for rater, movie, score, at, _ in ratings
                if rater == user and None not in (user, movie, score) and score == score and asked < at <= asked + 7 * DAY
            ]
            out.add((request, user, len({m for _, m in hits}), min(hits)[0] if hits else None))
    return rows_of(out)


def write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))


def follow(spark, tmp_path):
    streams = [
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name))
        for name, schema in (("lookups", LOOKUPS_SCHEMA), ("ratings", RATINGS_SCHEMA))
    ]
    ro.stream_request_outcomes(spark, *streams, str(tmp_path / "work"))
    return rows_of(ro.read_request_outcomes(spark, str(tmp_path / "work")).collect())


def test_outcomes_equal_a_plain_count_whichever_stream_is_ahead(spark, tmp_path):
    lookups, ratings = made_up_logs(1)
    write(spark, lookups[:90], LOOKUPS_SCHEMA, tmp_path / "lookups")
    write(spark, ratings[:40], RATINGS_SCHEMA, tmp_path / "ratings")
    assert follow(spark, tmp_path) == plain_outcomes(lookups[:90], ratings[:40])
    # Ratings run ahead, then requests catch up; the query restarts from its checkpoint each time.
    write(spark, ratings[40:], RATINGS_SCHEMA, tmp_path / "ratings")
    assert follow(spark, tmp_path) == plain_outcomes(lookups[:90], ratings)
    write(spark, lookups[90:], LOOKUPS_SCHEMA, tmp_path / "lookups")
    assert follow(spark, tmp_path) == plain_outcomes(lookups, ratings)
    assert follow(spark, tmp_path) == plain_outcomes(lookups, ratings)


def test_a_replayed_batch_replaces_its_own_output(spark, tmp_path):
    lookups, ratings = made_up_logs(2)
    handle = ro.outcomes_batch(spark, str(tmp_path))
    parts = [(lookups[:50], ratings[:70]), (lookups[50:], []), ([], ratings[70:])]
    for i, (asked, rated) in enumerate(parts):
        batch = ro.request_events(
            spark.createDataFrame(asked, LOOKUPS_SCHEMA), spark.createDataFrame(rated, RATINGS_SCHEMA)
        )
        handle(batch, i)
        handle(batch, i)
    got = rows_of(ro.read_request_outcomes(spark, str(tmp_path)).collect())
    assert got == plain_outcomes(lookups, ratings)
