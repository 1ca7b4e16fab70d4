"""Parsing raw text layouts: ``::``-delimited lines and quoted CSV lines.

All parsing is done with native column expressions on a column of lines, so
it runs inside the scan's tasks. A line column can come from
``spark.read.text`` over files or from a table of raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ids import decimal_number, is_whole_number, whole_number

DELIMITER = "::"

READ_RATING_LINES_SQL = """
SELECT line_id, f[1] AS user_id, f[2] AS movie_id, f[3] AS rating
FROM (SELECT line_id, string_split(line, '::') AS f FROM rating_lines)
WHERE len(f) >= 3
"""

_TRIM_SQL = r"regexp_replace({x}, '^[\x00-\x20\x7F]+|[\x00-\x20\x7F]+$', '', 'g')"
_WHOLE_SQL = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
_DECIMAL_SQL = (
    r"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({x} AS DOUBLE) END"
)

PARSED_RATING_LINES_SQL = f"""
WITH p AS (SELECT line_id, line, string_split(line, '::') AS f FROM rating_lines),
t AS (
  SELECT line_id, line, len(f) AS n,
         {_WHOLE_SQL.format(x=_TRIM_SQL.format(x="f[1]"))} AS user_id,
         {_WHOLE_SQL.format(x=_TRIM_SQL.format(x="f[2]"))} AS movie_id,
         {_DECIMAL_SQL.format(x=_TRIM_SQL.format(x="f[3]"))} AS rating
  FROM p
)
SELECT line_id, line, user_id, movie_id, rating,
       CASE WHEN n < 3 THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN movie_id IS NULL THEN 'bad_movie'
            WHEN rating IS NULL OR isnan(rating) THEN 'bad_rating' END AS reason
FROM t
"""

RATING_LINE_REJECTS_SQL = f"SELECT line_id, line, reason FROM ({PARSED_RATING_LINES_SQL}) WHERE reason IS NOT NULL"

LOAD_DATASET_SQL = f"SELECT user_id, movie_id, rating FROM ({PARSED_RATING_LINES_SQL}) WHERE reason IS NULL"

READ_MOVIE_LINES_SQL = f"""
WITH d AS (
  SELECT line_id,
         array_to_string(list_transform(range(0, octet_length(raw)),
           lambda i: chr(CAST('0x' || substr(hex(raw), 2 * i + 1, 2) AS INTEGER))), '') AS txt
  FROM movie_lines
),
f AS (SELECT line_id, string_split(txt, '::') AS f FROM d),
t AS (
  SELECT line_id, {_WHOLE_SQL.format(x=_TRIM_SQL.format(x="f[1]"))} AS movie_id, f[2] AS title, f[3] AS genres
  FROM f WHERE len(f) >= 3
)
SELECT * FROM t WHERE movie_id IS NOT NULL
"""
# Characters trimmed from both ends of a field: blanks and control characters.
_EDGE = r"^[\x00-\x20\x7F]+|[\x00-\x20\x7F]+$"


def trim_field(c: Column) -> Column:
    """Trim blanks and control characters (such as a trailing CR) from a field."""
    return F.regexp_replace(c, _EDGE, "")


def split_fields(line: Column | str, delimiter: str = DELIMITER) -> Column:
    """Split a line on a literal multi-character delimiter, empty fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, _regex_literal(delimiter), -1)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)


def read_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line_id, user_id, movie_id, rating)`` as raw strings, lines of 3+ fields only.

    Fields after the third (the timestamp and anything else) are ignored;
    nothing is trimmed, cast or validated.
    """
    f = split_fields(line_col)
    return (
        lines.select("line_id", f.alias("_f"))
        .where(F.size("_f") >= 3)
        .select(
            "line_id",
            F.col("_f")[0].alias("user_id"),
            F.col("_f")[1].alias("movie_id"),
            F.col("_f")[2].alias("rating"),
        )
    )


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with typed fields and a reject reason (null when the line is kept).

    Reasons, first that applies: ``too_few_fields``, ``bad_user`` (not a whole
    number), ``bad_movie``, ``bad_rating`` (empty, not a number, or NaN).
    """
    f = split_fields(line_col)
    parsed = lines.select("line_id", F.col(line_col).alias("line"), f.alias("_f")).select(
        "line_id",
        "line",
        F.size("_f").alias("_n"),
        trim_field(F.get(F.col("_f"), 0)).alias("_user"),
        trim_field(F.get(F.col("_f"), 1)).alias("_movie"),
        decimal_number(trim_field(F.get(F.col("_f"), 2))).alias("rating"),
    )
    reason = (
        F.when(F.col("_n") < 3, "too_few_fields")
        .when(~is_whole_number("_user"), "bad_user")
        .when(~is_whole_number("_movie"), "bad_movie")
        .when(F.col("rating").isNull() | F.isnan("rating"), "bad_rating")
    )
    return parsed.select(
        "line_id",
        "line",
        whole_number("_user").alias("user_id"),
        whole_number("_movie").alias("movie_id"),
        "rating",
        reason.alias("reason"),
    )


def clean_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed ``(user_id, movie_id, rating)`` of the lines that parse; repeats stay."""
    return (
        parse_rating_lines(lines, line_col)
        .where(F.col("reason").isNull())
        .select("user_id", "movie_id", "rating")
    )


def rating_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line_id, line, reason)`` for every line that loading drops."""
    return (
        parse_rating_lines(lines, line_col)
        .where(F.col("reason").isNotNull())
        .select("line_id", "line", "reason")
    )


def ingest_rating_lines(lines: DataFrame, out_dir: str, line_col: str = "line") -> tuple[str, str]:
    """Write clean typed ratings and a quarantine table of rejected lines.

    ``<out_dir>/ratings`` holds ``(user_id, movie_id, rating)`` and
    ``<out_dir>/quarantine`` holds ``(line_id, line, reason)``. Each output
    parses the lines on its own: parsing costs less than keeping the whole
    log, raw text included, between the two.
    """
    parsed = parse_rating_lines(lines, line_col)
    ratings_path, quarantine_path = f"{out_dir}/ratings", f"{out_dir}/quarantine"
    parsed.where(F.col("reason").isNull()).select("user_id", "movie_id", "rating").write.mode(
        "overwrite"
    ).parquet(ratings_path)
    parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return ratings_path, quarantine_path


def read_movie_lines(lines: DataFrame, raw_col: str = "raw", encoding: str = "ISO-8859-1") -> DataFrame:
    """Decode ``movie::title::genres`` byte lines and split them.

    Lines with fewer than three fields, or whose id is not a whole number,
    are dropped; title and genres are kept unchanged, extra fields ignored.
    """
    text = F.decode(F.col(raw_col), encoding)
    f = split_fields(text)
    return (
        lines.select("line_id", f.alias("_f"))
        .where(F.size("_f") >= 3)
        .select(
            "line_id",
            whole_number(trim_field(F.col("_f")[0])).alias("movie_id"),
            F.col("_f")[1].alias("title"),
            F.col("_f")[2].alias("genres"),
        )
        .where(F.col("movie_id").isNotNull())
    )


# Options for RFC 4180 CSV: a doubled quote inside quotes is one quote, an
# unquoted empty field is an empty string, and nothing is read as null.
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": ""}


def csv_field_count(line: Column | str) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted.

    A doubled quote closes and reopens its field, which leaves the count as it is.
    """
    c = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(c, r'"[^"]*"', "q")
    return F.size(F.split(unquoted, ",", -1))


def read_movie_csv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``movieId,title,genres`` CSV lines (RFC 4180 quoting).

    Header lines (first field ``movieId``) and lines whose id is not a whole
    number of up to 64 bits are dropped. A missing field gives null, an empty one ``''``.
    """
    parsed = F.from_csv(F.col(line_col), "id STRING, title STRING, genres STRING", CSV_OPTIONS)
    n = csv_field_count(line_col)
    movie_id = trim_field(F.col("_r.id"))

    def present(field: str, position: int) -> Column:
        return F.when(F.col("_n") >= position, F.coalesce(F.col(f"_r.{field}"), F.lit("")))

    return (
        lines.select("line_id", parsed.alias("_r"), n.alias("_n"))
        .where(F.col("_r.id").isNull() | (F.col("_r.id") != "movieId"))
        .select(
            "line_id",
            F.when(is_whole_number(movie_id), movie_id.try_cast("bigint")).alias("movie_id"),
            present("title", 2).alias("title"),
            present("genres", 3).alias("genres"),
        )
        .where(F.col("movie_id").isNotNull())
    )
