"""Column functions: genres, Jaccard, titles, hashing, ids, poster addresses."""

from __future__ import annotations

import hashlib
import urllib.parse

import pytest
from pyspark.sql import functions as F

from marquee.functions.genres import genre_set, genre_tokens, jaccard, primary_genre
from marquee.functions.hashing import md5_bucket
from marquee.functions.posters import GENRE_STYLES, fallback_poster_url, percent_encode
from marquee.functions.titles import display_title, release_year, search_key


def one(spark, expr, schema="x STRING", rows=(("",),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_genre_tokens_keep_case_blanks_and_repeats(spark):
    rows = [("Action|Drama",), ("",), (None,), ("drama| Drama|Drama",), ("(no genres listed)",)]
    got = one(spark, genre_tokens("x"), rows=rows)
    assert got == [["Action", "Drama"], [], [], ["drama", " Drama", "Drama"], ["(no genres listed)"]]
    assert one(spark, genre_set("x"), rows=[("A|B|A",)]) == [["A", "B"]]
    assert one(spark, primary_genre(genre_tokens("x")), rows=[("A|B",), (None,)]) == ["A", None]


def test_jaccard_worked_examples(spark):
    profile = F.array(*[F.lit(g) for g in ["Action", "Sci-Fi", "Thriller", "Adventure"]])
    rows = [("Action|Sci-Fi|War",), ("Action|Adventure|Sci-Fi|Fantasy",)]
    got = one(spark, jaccard(genre_set("x"), profile), rows=rows)
    assert got == pytest.approx([0.4, 0.6])


def test_jaccard_empty_or_null_is_zero_and_symmetric(spark):
    df = spark.createDataFrame(
        [(["a"], None), (None, ["a"]), ([], []), (["a", "b"], ["b", "c"]), (["x"], ["x"])],
        "a ARRAY<STRING>, b ARRAY<STRING>",
    )
    rows = df.select(jaccard("a", "b"), jaccard("b", "a")).collect()
    assert [r[0] for r in rows] == [0.0, 0.0, 0.0, pytest.approx(1 / 3), 1.0]
    assert all(r[0] == r[1] for r in rows)


def test_titles(spark):
    rows = [
        ("Seven (Se7en) (1995)",),
        ("  Heat (1995) ",),
        ("Years (1990-1992)",),
        ("No Year",),
        ("Pestobel, The (1946)",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "x STRING")
    got = df.select(search_key("x"), display_title("x"), release_year("x")).collect()
    assert [tuple(r) for r in got] == [
        ("Seven", "Seven (Se7en)", 1995),
        ("Heat", "Heat", 1995),
        ("Years", "Years (1990-1992)", None),
        ("No Year", "No Year", None),
        ("Pestobel, The", "Pestobel, The", 1946),
        (None, None, None),
    ]


def test_md5_bucket_matches_python(spark):
    df = spark.createDataFrame([(7, 9), (1, 1193), (12345, 2)], "u BIGINT, m BIGINT")
    got = [r[0] for r in df.select(md5_bucket(42, "u", "m")).collect()]
    want = [int(hashlib.md5(f"42:{u}:{m}".encode()).hexdigest()[:8], 16) % 100 for u, m in [(7, 9), (1, 1193), (12345, 2)]]
    assert got == want


def test_percent_encoding_matches_path_quoting(spark):
    text = "a b/c*~,é+"
    assert one(spark, percent_encode("x"), rows=[(text,)]) == ["a%20b/c%2A~%2C%C3%A9%2B"]
    samples = ["Amélie, The (2001)", "100% Love & War?", "C'est la vie: #1 [x]", "tab\there"]
    got = one(spark, percent_encode("x"), rows=[(s,) for s in samples])
    assert got == [urllib.parse.quote(s) for s in samples]


def test_fallback_poster_url(spark):
    rows = [("Heat (1995)", "Action|Crime"), ("Blank (2000)", None), ("Odd (2001)", "IMAX|Drama")]
    df = spark.createDataFrame(rows, "t STRING, g STRING")
    got = [r[0] for r in df.select(fallback_poster_url("t", "g", "https://img.example")).collect()]

    def expect(title, style):
        key = title.split("(")[0].strip()
        prompt = f"{key}, {style}, movie poster art, detailed, professional"
        seed = int(hashlib.md5(title.encode()).hexdigest()[:8], 16) % 1000000
        return (
            f"https://img.example/prompt/{urllib.parse.quote(prompt)}"
            f"?width=500&height=750&seed={seed}&nologo=true"
        )

    assert got == [
        expect("Heat (1995)", GENRE_STYLES["Action"]),
        expect("Blank (2000)", GENRE_STYLES["Drama"]),
        expect("Odd (2001)", "cinematic movie poster"),
    ]


def test_work_root_uses_checkpoint_setting(spark):
    from marquee.session import fresh_dir, work_root

    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root + "/job/")
    assert spark.sparkContext.getCheckpointDir() is not None
