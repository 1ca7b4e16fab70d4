"""Answering lookups in bulk: recommendations, movie details, health, enrichment.

A lookup log is a table of requests; each is answered by joins against the
served recommendations and the catalog, so millions of requests are one
distributed job instead of millions of point queries. A shared account or a
popular movie asked for far more often than others is joined by
``split_join``: its few answer rows are broadcast to the requests where they
lie, instead of pulling all of its requests into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.posters import DEFAULT_POSTER_BASE, fallback_poster_url, poster_url_sql
from marquee.functions.times import utc_date
from marquee.functions.titles import search_key
from marquee.operators.ranking import rank_desc
from marquee.operators.skew import split_join
from marquee.operators.stats import side_by_side
from marquee.session import work_root

DEFAULT_LIMIT = 10
MAX_LIMIT = 50
DEFAULT_IMAGE_BASE = "https://image.tmdb.org/t/p/w500"

SERVE_MOVIE_DETAILS_SQL = """
SELECT l.request_id, l.movie_id, m.title, m.genres
FROM lookups l JOIN movies m ON m.movie_id = l.movie_id
WHERE l.route = 'movie'
"""

FALLBACK_POSTERS_SQL = f"""
SELECT movie_id, {poster_url_sql("title", "genres")} AS poster_url
FROM movies WHERE title IS NOT NULL
"""

ENRICH_MOVIES_SQL = rf"""
WITH fm AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY search_key ORDER BY match_order, tmdb_id) AS rn
    FROM movie_metadata
  ) WHERE rn = 1
),
k AS (
  SELECT movie_id, title, genres,
         regexp_replace(split_part(title, '(', 1), '^\s+|\s+$', '', 'g') AS search_key
  FROM movies WHERE title IS NOT NULL
)
SELECT k.movie_id, fm.tmdb_id,
       coalesce(fm.overview, '') AS overview,
       coalesce(fm.release_date, '') AS release_date,
       coalesce(fm.vote_average, 0.0) AS vote_average,
       CASE WHEN fm.tmdb_id IS NOT NULL AND fm.poster_path IS NOT NULL AND fm.poster_path <> ''
            THEN '{DEFAULT_IMAGE_BASE}' || fm.poster_path
            ELSE {poster_url_sql("k.title", "k.genres")} END AS poster_url
FROM k LEFT JOIN fm ON fm.search_key = k.search_key
"""


def clamped_limit(limit: F.Column, default: int = DEFAULT_LIMIT, most: int = MAX_LIMIT) -> F.Column:
    """``greatest(1, least(coalesce(limit, default), most))``."""
    return F.greatest(F.lit(1), F.least(F.coalesce(limit, F.lit(default)), F.lit(most)))


def serve_recommendations(
    lookups: DataFrame,
    served: DataFrame,
    movies: DataFrame,
    missing: str = "unknown",
    hot_split: bool = True,
) -> DataFrame:
    """Answer every ``recommend`` request with the user's best served recs.

    Each request gets the rows with ``rec_rank <= limit`` and the catalog title
    and genres. With ``missing='unknown'`` a movie absent from the catalog
    shows title ``Unknown`` and genres ``''``; with ``missing='drop'`` such
    rows are removed and the remaining ones re-ranked before the limit.
    Unknown users give no rows; repeated requests each get their rows.

    With ``hot_split`` the requests of very frequent users are answered by
    broadcasting those users' rows (``split_join``). That reads ``served``
    twice, so pass a published or checkpointed table, not a long plan.
    """
    if missing not in ("unknown", "drop"):
        raise ValueError("missing must be 'unknown' or 'drop'")
    answers = _answers(lookups, _described(served, movies, missing), hot_split)
    return answers.select("request_id", "user_id", "rec_rank", "movie_id", "score", "title", "genres")


def _described(served: DataFrame, movies: DataFrame, missing: str) -> DataFrame:
    """Served recs with their catalog title and genres."""
    catalog = movies.select("movie_id", "title", "genres", F.lit(True).alias("_in_catalog"))
    recs = served.select("user_id", "movie_id", "score", "rec_rank").join(
        catalog, "movie_id", "left"
    )
    if missing == "drop":
        return (
            recs.where(F.col("_in_catalog").isNotNull())
            .withColumn("rec_rank", rank_desc("user_id", "score").cast("int"))
        )
    return recs.select(
        "user_id",
        "movie_id",
        "score",
        "rec_rank",
        F.when(F.col("_in_catalog").isNull(), F.lit("Unknown")).otherwise(F.col("title")).alias("title"),
        F.when(F.col("_in_catalog").isNull(), F.lit("")).otherwise(F.col("genres")).alias("genres"),
    )


def _answers(lookups: DataFrame, recs: DataFrame, hot_split: bool) -> DataFrame:
    """Every ``recommend`` request with its user's ``recs`` up to the request's limit."""
    requests = lookups.where(F.col("route") == "recommend").select(
        "request_id", "user_id", clamped_limit(F.col("limit_n")).alias("_limit")
    )
    # No request asks for more than MAX_LIMIT rows, which also bounds the
    # rows per user that a hot user's broadcast carries.
    recs = recs.where(F.col("rec_rank") <= MAX_LIMIT)
    return (
        (split_join(requests, recs, "user_id") if hot_split else requests.join(recs, "user_id"))
        .where(F.col("rec_rank") <= F.col("_limit"))
        .withColumn("rec_rank", F.col("rec_rank").cast("int"))
    )


def serve_movie_details(lookups: DataFrame, movies: DataFrame) -> DataFrame:
    """Answer every ``movie`` request for a known id with its catalog row."""
    requests = lookups.where((F.col("route") == "movie") & F.col("movie_id").isNotNull()).select(
        "request_id", "movie_id"
    )
    catalog = movies.select("movie_id", "title", "genres")
    return split_join(requests, catalog, "movie_id").select("request_id", "movie_id", "title", "genres")


def service_health(served: DataFrame, movies: DataFrame) -> DataFrame:
    """Users with served recs, and catalog size."""
    return side_by_side(
        served.agg(F.count_distinct("user_id").alias("n_users")),
        movies.agg(F.count("*").alias("n_movies")),
    )


def recs_as_lists(served: DataFrame) -> DataFrame:
    """One ordered movie id list per user: score descending, then id ascending."""
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("k"), F.col("movie_id"))))
    return served.groupBy("user_id").agg(
        F.transform(ordered, lambda x: x["movie_id"]).alias("movie_ids")
    )


def fallback_posters(
    movies: DataFrame, base: str = DEFAULT_POSTER_BASE, styles: dict[str, str] | None = None
) -> DataFrame:
    """A generated-poster address for every movie that has a title."""
    return movies.where(F.col("title").isNotNull()).select(
        "movie_id", fallback_poster_url("title", "genres", base, styles).alias("poster_url")
    )


def first_matches(metadata: DataFrame) -> DataFrame:
    """The first metadata match per search key: lowest ``match_order``, then ``tmdb_id``.

    A min over a struct aggregates partially, so a key with many matches
    costs one row per map task.
    """
    best = F.min(
        F.struct("match_order", "tmdb_id", "poster_path", "overview", "release_date", "vote_average")
    ).alias("m")
    return metadata.groupBy("search_key").agg(best).select(
        "search_key",
        F.col("m.tmdb_id").alias("tmdb_id"),
        F.col("m.poster_path").alias("poster_path"),
        F.col("m.overview").alias("overview"),
        F.col("m.release_date").alias("release_date"),
        F.col("m.vote_average").alias("vote_average"),
    )


def enrich_movies(
    movies: DataFrame,
    metadata: DataFrame,
    image_base: str = DEFAULT_IMAGE_BASE,
    poster_base: str = DEFAULT_POSTER_BASE,
) -> DataFrame:
    """Outside metadata and a poster address for every movie with a title.

    The search key (title before its first ``(``, trimmed) must equal a
    metadata key exactly. Missing texts become ``''`` and a missing vote
    0.0; the poster is ``image_base + poster_path`` when there is a path,
    else the generated-poster address.
    """
    keyed = movies.where(F.col("title").isNotNull()).select(
        "movie_id", "title", "genres", search_key("title").alias("search_key")
    )
    joined = keyed.join(first_matches(metadata), "search_key", "left")
    has_path = F.col("tmdb_id").isNotNull() & F.col("poster_path").isNotNull() & (F.col("poster_path") != "")
    return joined.select(
        "movie_id",
        "tmdb_id",
        F.coalesce("overview", F.lit("")).alias("overview"),
        F.coalesce("release_date", F.lit("")).alias("release_date"),
        F.coalesce("vote_average", F.lit(0.0)).alias("vote_average"),
        F.when(has_path, F.concat(F.lit(image_base), F.col("poster_path")))
        .otherwise(fallback_poster_url("title", "genres", poster_base))
        .alias("poster_url"),
    )


def enrich_recommendations(
    lookups: DataFrame, served: DataFrame, movies: DataFrame, enriched: DataFrame
) -> DataFrame:
    """``serve_recommendations`` with the enrichment of each movie.

    Movies without an enrichment row get a null ``tmdb_id``, empty texts, a
    0.0 vote and a null poster address. The served lists are enriched once and
    checkpointed before requests fan out, so popular movies are joined once per
    list and not once per request.
    """
    work_root(served.sparkSession)
    recs = _described(served, movies, "unknown").join(enriched.drop("title", "genres"), "movie_id", "left").checkpoint()
    return _answers(lookups, recs, hot_split=True).select(
        "request_id",
        "rec_rank",
        "movie_id",
        "title",
        "tmdb_id",
        F.coalesce("overview", F.lit("")).alias("overview"),
        F.coalesce("release_date", F.lit("")).alias("release_date"),
        F.coalesce("vote_average", F.lit(0.0)).alias("vote_average"),
        "poster_url",
    )


def lookup_traffic(lookups: DataFrame, served: DataFrame, movies: DataFrame) -> DataFrame:
    """Requests per UTC day and route, and how many of them the service can answer.

    A ``recommend`` request is answered when its user has served recs, a
    ``movie`` request when the catalog has its id, ``health`` always and any
    other route never. Requests are counted per id first, so an account asked
    for very often is one row a day in the joins.
    """
    counts = lookups.groupBy(utc_date("requested_at").alias("day"), "route", "user_id", "movie_id").agg(
        F.count("*").alias("n")
    )
    users = served.select("user_id", F.lit(True).alias("has_recs")).distinct()
    catalog = movies.select("movie_id", F.lit(True).alias("in_catalog")).distinct()
    answered = (
        F.when(F.col("route") == "recommend", F.col("has_recs"))
        .when(F.col("route") == "movie", F.col("in_catalog"))
        .when(F.col("route") == "health", True)
    )
    return (
        counts.join(users, "user_id", "left")
        .join(catalog, "movie_id", "left")
        .groupBy("day", "route")
        .agg(F.sum("n").alias("n_requests"), F.sum(F.when(answered, F.col("n")).otherwise(0)).alias("n_answered"))
        .withColumn("answered_pct", F.col("n_answered") * F.lit(100.0) / F.col("n_requests"))
    )
