"""Raw layouts, file loading, CSV round trips and published tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.cleaning import clean_movies, latest_ratings, upsert_latest
from marquee.sources import files, lines


def test_rating_lines_fields_and_rejects(spark):
    # raw lines made up for the test, several deliberately malformed
    raw = [
        (1, "1::10::4::978300760"),
        (2, "UserID::MovieID::Rating::Timestamp"),  # a header pasted as data
        (3, "5::11::x::1"),
        (4, "6::12::NaN::1"),
        (5, ""),
        (6, " 7 :: 13 :: 2.5 ::1\r"),
        (7, "8::12.5::3::1"),
        (8, "9::::3::1"),
        (9, "10::14::3::1::web::v2"),
        (10, "11::15"),
        (11, "12::16::"),
    ]
    df = spark.createDataFrame(raw, "line_id BIGINT, line STRING")
    fields = {r.line_id: tuple(r)[1:] for r in lines.read_rating_lines(df).collect()}
    assert 5 not in fields and 10 not in fields
    assert fields[6] == (" 7 ", " 13 ", " 2.5 ")
    assert fields[9] == ("10", "14", "3")
    assert fields[11] == ("12", "16", "")
    clean = sorted(map(tuple, lines.clean_rating_lines(df).collect()))
    assert clean == [(1, 10, 4.0), (7, 13, 2.5), (10, 14, 3.0)]
    reasons = {r.line_id: r.reason for r in lines.rating_line_rejects(df).collect()}
    assert reasons == {
        2: "bad_user",
        3: "bad_rating",
        4: "bad_rating",
        5: "too_few_fields",
        7: "bad_movie",
        8: "bad_movie",
        10: "too_few_fields",
        11: "bad_rating",
    }


def test_movie_lines_latin1(spark):
    # catalog lines made up for the test, some deliberately malformed
    raw = [
        (1, "1::Café (2001)::A".encode("latin-1")),
        (2, b"3::short"),
        (3, b"4::a::b::c"),
        (4, b"6::t::"),
        (5, b"7.5::x::y"),
        (6, b"movieId::title::genres"),
    ]
    df = spark.createDataFrame(raw, "line_id BIGINT, raw BINARY")
    got = sorted(map(tuple, lines.read_movie_lines(df).collect()))
    assert got == [(1, 1, "Café (2001)", "A"), (3, 4, "a", "b"), (4, 6, "t", "")]


def test_movie_csv_quoting(spark):
    # CSV lines made up for the test, one with a malformed id
    raw = [
        (1, "movieId,title,genres"),
        (2, '2,"Say ""Hi"", Bob (2000)",X'),
        (3, "3,No Genres (1999)"),
        (4, "4,Empty (1998),"),
        (5, "x5,Bad,Y"),
    ]
    df = spark.createDataFrame(raw, "line_id BIGINT, line STRING")
    got = sorted(map(tuple, lines.read_movie_csv(df).collect()))
    assert got == [
        (2, 2, 'Say "Hi", Bob (2000)', "X"),
        (3, 3, "No Genres (1999)", None),
        (4, 4, "Empty (1998)", ""),
    ]


def _write(path, text: bytes):
    path.write_bytes(text)


def test_load_dataset_dat_layout(spark, tmp_path):
    _write(tmp_path / "ratings.dat", b"1::10::4::1\n1::10::4::1\n2::11::x::1\n3::12::3.5::1\n")
    _write(tmp_path / "movies.dat", "10::Café (2001)::A|B\n11::short\n".encode("latin-1"))
    ds = files.load_dataset(spark, str(tmp_path))
    assert sorted(map(tuple, ds.ratings.collect())) == [(1, 10, 4.0), (1, 10, 4.0), (3, 12, 3.5)]
    assert [tuple(r) for r in ds.movies.collect()] == [(10, "Café (2001)", ["A", "B"])]
    s = ds.stats.collect()[0]
    assert (s.n_users, s.n_movies, s.n_ratings) == (2, 2, 3)


def test_load_dataset_prefers_csv_and_fails_on_missing(spark, tmp_path):
    _write(tmp_path / "ratings.csv", b"userId,movieId,rating,timestamp\n1,10,4,1\n2,11,NaN,1\n")
    _write(tmp_path / "ratings.dat", b"9::9::9::9\n")
    _write(tmp_path / "movies.csv", 'movieId,title,genres\n10,"Say ""Hi"", Bob (2000)",X\n'.encode())
    ds = files.load_dataset(spark, str(tmp_path))
    assert [tuple(r) for r in ds.ratings.collect()] == [(1, 10, 4.0)]
    assert [tuple(r) for r in ds.movies.collect()] == [(10, 'Say "Hi", Bob (2000)', ["X"])]
    with pytest.raises(FileNotFoundError):
        files.load_dataset(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize("wide", [b"4294967296", b"12345678901234567890"])
def test_load_dataset_rejects_wide_ids(spark, tmp_path, wide):
    _write(tmp_path / "ratings.dat", wide + b"::10::4::1\n")
    _write(tmp_path / "movies.dat", b"10::A (2000)::A\n")
    with pytest.raises(Exception, match="does not fit 32 bits"):
        files.load_dataset(spark, str(tmp_path)).ratings.collect()


def test_long_numbers_are_not_listed_as_rejects(spark):
    rows = [(1, "12345678901234567890::10::4::1"), (2, "x::10::4::1")]
    rejects = lines.rating_line_rejects(spark.createDataFrame(rows, "line_id BIGINT, line STRING")).collect()
    assert [(r.line_id, r.reason) for r in rejects] == [(2, "bad_user")]


def test_written_dataset_reads_back(spark, tmp_path):
    _write(tmp_path / "ratings.dat", b"1::10::4::1\n2::10::5::1\n")
    _write(tmp_path / "movies.dat", b"10::A (2000)::X|Y\n")
    back = files.write_dataset(files.load_dataset(spark, str(tmp_path)), str(tmp_path / "out"))
    assert back.ratings.count() == 2
    assert [tuple(r) for r in back.movies.collect()] == [(10, "A (2000)", ["X", "Y"])]
    assert tuple(back.stats.collect()[0])[:3] == (2, 1, 2)


def test_long_quoted_csv_field(spark):
    title = 'a ""long"", title ' * 1200
    rows = [(1, f'7,"{title}",Drama'), (2, f'8,"{title}"')]
    got = lines.read_movie_csv(spark.createDataFrame(rows, "line_id BIGINT, line STRING")).orderBy("line_id").collect()
    assert [(r.title, r.genres) for r in got] == [(title.replace('""', '"'), "Drama"), (title.replace('""', '"'), None)]


def test_latest_ratings_upsert_is_idempotent(spark):
    schema = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, logged_at TIMESTAMP"
    rows = [
        (1, 10, 3.0, "2020-01-01 00:00:00", "2020-01-01 00:00:01"),
        (1, 10, 3.0, "2020-01-01 00:00:00", "2020-01-01 00:00:01"),
        (1, 10, 4.0, "2020-02-01 00:00:00", "2020-02-01 00:00:00"),
        (1, 10, 5.0, "2020-01-15 00:00:00", "2020-02-01 00:00:00"),
        (2, 11, float("nan"), "2020-01-01 00:00:00", "2020-03-01 00:00:00"),
        (2, 11, 1.0, "2020-01-01 00:00:00", "2020-01-02 00:00:00"),
    ]
    df = spark.sql(
        "SELECT col1 AS user_id, col2 AS movie_id, col3 AS rating, CAST(col4 AS TIMESTAMP) AS rated_at, "
        "CAST(col5 AS TIMESTAMP) AS logged_at FROM VALUES " + ",".join(
            f"({u}, {m}, {'double(\"NaN\")' if r != r else r}, '{a}', '{b}')" for u, m, r, a, b in rows
        )
    ).select(*[c.split()[0] for c in schema.split(", ")])
    whole = sorted(map(tuple, latest_ratings(df).collect()))
    assert [(u, m, r) for u, m, r, *_ in whole] == [(1, 10, 4.0), (2, 11, 1.0)]
    first, second = df.limit(3), df.subtract(df.limit(3))
    merged = upsert_latest(latest_ratings(first), second)
    twice = upsert_latest(merged, second)
    assert sorted(map(tuple, merged.collect())) == whole
    assert sorted(map(tuple, twice.collect())) == whole


def test_read_delimited_and_read_csv(spark, tmp_path):
    _write(tmp_path / "users.dat", "1::F::Zoë\n2::M\n3::M::Al::x\n".encode("latin-1"))
    got = [tuple(r) for r in files.read_delimited(spark, str(tmp_path / "users.dat"), ["id", "g", "name"]).collect()]
    assert sorted(got) == [("1", "F", "Zoë"), ("3", "M", "Al")]
    _write(tmp_path / "m.csv", 'movieId,title,genres\n2,"Say ""Hi"", Bob (2000)",X\n'.encode())
    got = files.read_csv(spark, str(tmp_path / "m.csv"), ["movieId", "title"]).collect()
    assert [tuple(r) for r in got] == [("2", 'Say "Hi", Bob (2000)')]


def test_ingest_writes_clean_and_quarantine(spark, tmp_path):
    df = spark.createDataFrame([(1, "1::2::3::4"), (2, "x::2::3::4"), (3, "5::6")], "line_id BIGINT, line STRING")
    r, qpath = lines.ingest_rating_lines(df, str(tmp_path / "ingest"))
    assert [tuple(x) for x in spark.read.parquet(r).collect()] == [(1, 2, 3.0)]
    assert sorted((x.line_id, x.reason) for x in spark.read.parquet(qpath).collect()) == [
        (2, "bad_user"),
        (3, "too_few_fields"),
    ]


def test_merging_in_batches_equals_one_pass(spark, tmp_path):
    import datetime as dt

    from marquee.operators.cleaning import merge_in_batches

    base = dt.datetime(2020, 1, 1)
    rows = [
        (u, m, float((u + m + k) % 5), base + dt.timedelta(days=k), base + dt.timedelta(days=k, hours=u))
        for k in range(12)
        for u in range(1, 4)
        for m in range(1, 3)
    ]
    rows.append((9, 9, 3.0, base, None))
    log = spark.createDataFrame(
        rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, logged_at TIMESTAMP"
    )
    one = sorted(map(tuple, latest_ratings(log).collect()))
    edges = [base + dt.timedelta(days=3), base + dt.timedelta(days=8)]
    path = merge_in_batches(spark, log, str(tmp_path / "latest"), edges)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == one
    again = upsert_latest(spark.read.parquet(path), log.where(F.col("logged_at") >= F.lit(edges[1])))
    assert sorted(map(tuple, again.collect())) == one


def test_bucketed_ratings_need_no_shuffle_per_user(spark, tmp_path):
    from marquee.operators.stats import segment_users
    from marquee.sources.tables import write_bucketed

    rows = [(u, m, 3.0) for u in range(1, 30) for m in range(1, 8)]
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    table = write_bucketed(df, "ratings_by_user", str(tmp_path / "ratings_by_user"), buckets=4)
    seg = segment_users(table)
    seg.createOrReplaceTempView("seg_plan")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM seg_plan").collect()[0][0]
    assert "Exchange" not in plan
    assert sorted(r.n_ratings for r in seg.collect()) == [7] * 29
