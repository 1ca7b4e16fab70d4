"""Streaming jobs: results over a multi-file stream, and restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from helpers import rows_of
from marquee.operators.cleaning import clean_rating_rows
from marquee.streaming import ratings_stream as rs

SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, logged_at TIMESTAMP"
T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rows(seed: int):
    """Rating events made up for the test."""
    out = []
    for k in range(30):
        u, m = (k * 7 + seed) % 6 + 1, (k * 5 + seed) % 9 + 1
        rated = T0 + dt.timedelta(minutes=17 * k + seed)
        logged = rated + dt.timedelta(minutes=3)
        out.append((u, m, float(k % 5) + 0.5, rated, logged))
    # a repeated delivery, a late row months after its rating, and dirty rows
    out.append(out[0][:4] + (out[0][4] + dt.timedelta(milliseconds=1),))
    out.append((1, 2, 4.0, T0 - dt.timedelta(days=90), T0 + dt.timedelta(hours=seed)))
    out.append((2, None, 3.0, T0, T0))
    out.append((3, 4, float("nan"), T0, T0))
    out.append((None, 4, 3.0, T0, T0))
    return out


_ARROW_SCHEMA = pa.schema(
    [
        ("user_id", pa.int64()),
        ("movie_id", pa.int64()),
        ("rating", pa.float64()),
        ("rated_at", pa.timestamp("us", tz="UTC")),
        ("logged_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _write_part(folder, name, rows):
    folder.mkdir(parents=True, exist_ok=True)
    cols = list(zip(*rows))
    utc = [[v.replace(tzinfo=dt.timezone.utc) if v is not None else None for v in c] for c in cols[3:]]
    table = pa.Table.from_arrays(
        [pa.array(cols[0]), pa.array(cols[1]), pa.array(cols[2])] + [pa.array(c) for c in utc],
        schema=_ARROW_SCHEMA,
    )
    pq.write_table(table, str(folder / f"{name}.parquet"))


def _source(spark, tmp_path, parts):
    src = tmp_path / "events"
    for i, rows in enumerate(parts):
        _write_part(src, f"part{i}", rows)
    return src


def _copy_parts(spark, src, dest, names):
    for n in names:
        dest.mkdir(parents=True, exist_ok=True)
        pq.write_table(pq.read_table(str(src / f"{n}.parquet")), str(dest / f"{n}.parquet"))


def _stream(spark, folder):
    return rs.rating_events(spark, str(folder), "*.parquet", files_per_batch=1)


def _paths(tmp_path, name):
    return rs.StreamPaths(str(tmp_path / name / "ck"), str(tmp_path / name / "table"), str(tmp_path / name / "rej"))


def _all(spark, parts):
    return clean_rating_rows(spark.createDataFrame([r for p in parts for r in p], SCHEMA))


def test_user_activity_restart(spark, tmp_path):
    parts = [_rows(1), _rows(2), _rows(3)]
    src = _source(spark, tmp_path, parts)
    live = tmp_path / "live"
    paths = _paths(tmp_path, "activity")
    _copy_parts(spark, src, live, ["part0", "part1"])
    rs.stream_user_activity(spark, _stream(spark, live), paths)
    _copy_parts(spark, src, live, ["part2"])
    rs.stream_user_activity(spark, _stream(spark, live), paths)
    rs.stream_user_activity(spark, _stream(spark, live), paths)
    got = rows_of(rs.read_user_activity(spark, paths.table).collect())
    want = rows_of(
        _all(spark, parts)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"), F.max("rated_at").alias("last_rated_at"))
        .select("user_id", "n_ratings", (F.col("n_ratings") < 5).alias("is_cold"), "last_rated_at")
        .collect()
    )
    assert got == want


def test_hourly_counts_include_late_rows(spark, tmp_path):
    parts = [_rows(4), _rows(5)]
    src = _source(spark, tmp_path, parts)
    paths = _paths(tmp_path, "hourly")
    rs.stream_hourly_movie_ratings(spark, _stream(spark, src), paths)
    got = rows_of(rs.read_hourly_movie_ratings(spark, paths.table).collect())
    want = rows_of(
        _all(spark, parts)
        .groupBy("movie_id", F.date_trunc("hour", "rated_at").alias("window_start"))
        .agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
        .collect()
    )
    assert got == want
    assert any(r[1] < T0.isoformat() for r in got)


def test_clean_ingest_drops_repeats_and_keeps_rejects(spark, tmp_path):
    first = _rows(6)
    # a later batch repeats deliveries, one of them logged earlier than the first copy
    early = first[3][:4] + (first[3][4] - dt.timedelta(seconds=5),)
    second = first[:10] + [early]
    src = _source(spark, tmp_path, [first])
    live = tmp_path / "live"
    _copy_parts(spark, src, live, ["part0"])
    paths = _paths(tmp_path, "clean")
    rs.stream_clean_ratings(spark, _stream(spark, live), paths)
    _write_part(live, "part1", second)
    rs.stream_clean_ratings(spark, _stream(spark, live), paths)
    rs.stream_clean_ratings(spark, _stream(spark, live), paths)
    got = rows_of(rs.read_clean_table(spark, paths.table).collect())
    want = rows_of(
        _all(spark, [first, second])
        .groupBy("user_id", "movie_id", "rating", "rated_at")
        .agg(F.min("logged_at").alias("logged_at"))
        .collect()
    )
    assert got == want
    assert spark.read.parquet(paths.rejects).count() == 3


def test_replayed_batches_change_nothing(spark, tmp_path):
    rows0 = _rows(7)
    batch0, batch1 = _batch(spark, rows0), _batch(spark, _rows(8) + rows0[:5])
    for name, make, read in [
        ("clean", rs.clean_events_batch, rs.read_clean_table),
        ("hourly", rs.hourly_partials_batch, rs.read_hourly_movie_ratings),
        ("activity", rs.activity_partials_batch, rs.read_user_activity),
    ]:
        paths = _paths(tmp_path, "replay-" + name)
        handle = make(paths)
        handle(batch0, 0)
        handle(batch1, 1)
        once = rows_of(read(spark, paths.table).collect())
        handle(batch1, 1)  # the same batch delivered again after a restart
        handle(batch0, 0)
        assert rows_of(read(spark, paths.table).collect()) == once


@pytest.mark.parametrize(
    "batch, read, fold",
    [
        (rs.activity_partials_batch, rs.read_user_activity, rs.fold_activity),
        (rs.hourly_partials_batch, rs.read_hourly_movie_ratings, rs.fold_hourly),
        (rs.clean_events_batch, rs.read_clean_table, rs.fold_events),
    ],
)
def test_reading_goes_on_after_compaction(spark, tmp_path, batch, read, fold):
    paths = _paths(tmp_path, "compact")
    handle = batch(paths)
    handle(_batch(spark, _rows(9)), 0)
    handle(_batch(spark, _rows(10)), 1)
    first = rs.compact(spark, paths.table, fold, str(tmp_path / "first"))
    assert rows_of(read(spark, paths.table, first).collect()) == rows_of(read(spark, paths.table).collect())
    handle(_batch(spark, _rows(9)), 2)
    second = rs.compact(spark, paths.table, fold, str(tmp_path / "second"), first)
    handle(_batch(spark, _rows(11)), 3)
    for compacted in (first, second):
        assert rows_of(read(spark, paths.table, compacted).collect()) == rows_of(read(spark, paths.table).collect())


def test_log_streams_from_a_file_and_from_a_folder(spark, tmp_path):
    rows = _batch(spark, _rows(3) + _rows(4))
    rows.repartition(3).write.parquet(str(tmp_path / "folder" / "ratings.parquet"))
    _write_part(tmp_path / "file", "ratings", _rows(3) + _rows(4))
    for job in (rs.stream_clean_ratings_job, rs.stream_hourly_movie_ratings_job, rs.stream_user_activity_job):
        got = [rows_of(job(spark, str(tmp_path / form)).collect()) for form in ("folder", "file")]
        assert got[0] == got[1] and got[0]
