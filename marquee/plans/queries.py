"""Named jobs over a data folder of Parquet tables.

Each function takes a session and a folder holding ``ratings.parquet``,
``movies.parquet`` and the other tables, runs one job over the whole tables,
and returns its result as a DataFrame. Jobs that write files put them in a
new folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, content, faults, newcomers, questionnaire, splitting, stats
from marquee.operators.metrics import intra_list_diversity, list_pairs
from marquee.operators.ranking import top_n_per_user
from marquee.operators.serving import enrich_movies, fallback_posters, serve_movie_details
from marquee.plans import batch
from marquee.session import fresh_dir
from marquee.sources import files, lines
from marquee.sources.tables import read_table
from marquee.streaming import ratings_stream

CONTENT_RECS_AS_WRITTEN_SQL = (
    f"SELECT user_id, movie_id, score FROM ({content.RECOMMEND_CONTENT_SQL})"
)

PUBLISHED_RECS_SQL = f"SELECT user_id, movie_id, score, rec_rank FROM ({content.RECOMMEND_CONTENT_SQL})"

CATALOG_AS_WRITTEN_SQL = (
    f"SELECT movie_id, title, array_to_string(genres, '|') AS genres FROM ({cleaning.CLEAN_MOVIES_SQL})"
)

TOP_N_RATINGS_SQL = f"""
SELECT user_id, CAST(rn AS INTEGER) AS rn, movie_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rn
  FROM ({cleaning.CLEAN_RATINGS_SQL})
) WHERE rn <= 5
"""

CONTENT_LIST_PAIRS_SQL = f"""
WITH recs AS ({content.RECOMMEND_CONTENT_SQL}),
ms AS ({content.MOVIE_TOKEN_SETS_SQL}),
items AS (SELECT r.user_id, r.movie_id, m.tokens FROM recs r JOIN ms m ON m.movie_id = r.movie_id)
SELECT a.user_id, a.movie_id AS movie_a, b.movie_id AS movie_b,
       1.0 - CASE WHEN len(a.tokens) = 0 OR len(b.tokens) = 0 THEN 0.0
                  ELSE len(list_intersect(a.tokens, b.tokens))::DOUBLE
                       / len(list_distinct(list_concat(a.tokens, b.tokens))) END AS distance
FROM items a JOIN items b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ratings(read_table(spark, data_dir, "ratings"))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.test_part(splitting.split_ratings(_clean(spark, data_dir)))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.train_part(splitting.split_ratings(_clean(spark, data_dir)))


# Profiling -----------------------------------------------------------------


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, rated movies, clean rows and sparsity of the rating log."""
    return stats.dataset_stats(_clean(spark, data_dir))


def approx_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct users and movies, exact rows."""
    return stats.approx_dataset_stats(_clean(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie rating quartiles from mergeable quantile sketches."""
    return stats.approx_rating_quantiles(_clean(spark, data_dir))


def cold_start_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold users, all users and the cold share."""
    return stats.cold_start_stats(stats.segment_users(_clean(spark, data_dir)))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of the rating column."""
    return stats.rating_summary(_clean(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of ratings per user."""
    return stats.user_activity_summary(_clean(spark, data_dir))


def movie_popularity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of ratings per rated movie."""
    return stats.movie_popularity_summary(_clean(spark, data_dir))


def activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per activity bucket with shares."""
    return stats.activity_buckets(stats.segment_users(_clean(spark, data_dir)))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user clean row count and cold flag."""
    return stats.segment_users(_clean(spark, data_dir))


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten catalog movies with most distinct raters."""
    return stats.popular_movies(_clean(spark, data_dir), _movies(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's genre profile."""
    return content.user_profiles(_clean(spark, data_dir), _movies(spark, data_dir))


# Cleaning and parsing --------------------------------------------------------


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with both ids and a numeric rating."""
    return _clean(spark, data_dir)


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with their genre token arrays."""
    return cleaning.clean_movies(_movies(spark, data_dir))


def parse_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens, primary genre and token count per movie."""
    return cleaning.parse_genres(_movies(spark, data_dir))


def parse_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search key, display title and release year per movie."""
    return cleaning.parse_titles(_movies(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per pair, built by upserting the log in two logging-time batches.

    The batch boundary is the approximate median ``logged_at``; the final
    table version is read back.
    """
    log = read_table(spark, data_dir, "ratings")
    median = log.agg(F.percentile_approx("logged_at", 0.5).alias("m")).collect()[0]["m"]
    path = cleaning.merge_in_batches(
        spark, log, fresh_dir(spark, "latest_ratings"), [median] if median is not None else []
    )
    return spark.read.parquet(path)


def genre_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of every movie's genres with a fixed genre set."""
    return content.genre_jaccard(_movies(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings flagged as test or training by a stable hash of the pair."""
    return splitting.split_ratings(_clean(spark, data_dir))


def sample_eval_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users whose lists are scored."""
    return splitting.sample_eval_users(_test(spark, data_dir))


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the test movies rated 3.5 or higher."""
    return splitting.relevant_items(_test(spark, data_dir))


def top_n_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five highest-rated movies."""
    return top_n_per_user(_clean(spark, data_dir), 5, score="rating", rank_col="rn").select(
        "user_id", "rn", "movie_id", "rating"
    )


def popular_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each primary genre's ten most-rated movies."""
    return stats.popular_by_genre(_clean(spark, data_dir), _movies(spark, data_dir))


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and cold-start share by viewer age, gender and occupation."""
    return stats.viewer_segments(_clean(spark, data_dir), read_table(spark, data_dir, "viewers"))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-log rows hit by each kind of data fault."""
    tables = (read_table(spark, data_dir, name) for name in ("ratings", "movies", "viewers"))
    return faults.rating_quality_report(*tables)


def recommend_new_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists for viewers without ratings, by what their age and gender group rates most."""
    viewers = read_table(spark, data_dir, "viewers")
    return newcomers.recommend_new_viewers(_clean(spark, data_dir), viewers, _movies(spark, data_dir))


def questionnaire_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty movies of which nearly every user knows at least one."""
    return questionnaire.questionnaire_movies(_clean(spark, data_dir), _movies(spark, data_dir))


def rating_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per month and how long they took to arrive."""
    return stats.rating_time_profile(read_table(spark, data_dir, "ratings"))


# Raw layouts -----------------------------------------------------------------


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw '::' rating lines split into their first three fields."""
    return lines.read_rating_lines(read_table(spark, data_dir, "rating_lines"))


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rating lines, written to a quarantine table beside the clean ratings."""
    _, quarantine = lines.ingest_rating_lines(
        read_table(spark, data_dir, "rating_lines"), fresh_dir(spark, "rating_lines")
    )
    return spark.read.parquet(quarantine)


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latin-1 '::' catalog lines decoded and split."""
    return lines.read_movie_lines(read_table(spark, data_dir, "movie_lines"))


def read_movie_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted CSV catalog lines parsed."""
    return lines.read_movie_csv(read_table(spark, data_dir, "movie_csv"))


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean typed ratings from the ``::`` lines, written with the parsed catalog and a size report."""
    loaded = files.load_lines(
        read_table(spark, data_dir, "rating_lines"), read_table(spark, data_dir, "movie_lines")
    )
    return files.write_dataset(loaded, fresh_dir(spark, "dataset")).ratings


# Content recommendations -------------------------------------------------------


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten unseen movies by genre similarity for every cold user."""
    return content.recommend_content(_clean(spark, data_dir), _movies(spark, data_dir))


def score_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog movie scored against every cold user's profile."""
    return content.score_catalog(_clean(spark, data_dir), _movies(spark, data_dir))


def content_list_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs within each cold user's content list, with genre distance."""
    movies = _movies(spark, data_dir)
    return list_pairs(content.recommend_content(_clean(spark, data_dir), movies), movies)


def content_list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intra-list diversity of the content lists."""
    movies = _movies(spark, data_dir)
    return intra_list_diversity(content.recommend_content(_clean(spark, data_dir), movies), movies)


# Outputs ---------------------------------------------------------------------


# Model -----------------------------------------------------------------------


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job: fit, evaluate, recommend and publish; returns the recs."""
    result = batch.train_and_recommend(
        read_table(spark, data_dir, "ratings"), _movies(spark, data_dir), fresh_dir(spark, "batch")
    )
    return result.recs


def train_and_recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job with blended lists for warm users; returns the recs."""
    result = batch.train_and_recommend(
        read_table(spark, data_dir, "ratings"),
        _movies(spark, data_dir),
        fresh_dir(spark, "batch_hybrid"),
        hybrid=True,
    )
    return result.recs


def tuned_train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job with settings chosen by grid search; returns the recs."""
    result, _ = batch.tuned_train_and_recommend(
        read_table(spark, data_dir, "ratings"), _movies(spark, data_dir), fresh_dir(spark, "batch_tuned")
    )
    return result.recs


# Serving ---------------------------------------------------------------------


def fallback_poster_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated-poster address for every titled movie."""
    return fallback_posters(_movies(spark, data_dir))


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside metadata and a poster address for every titled movie."""
    return enrich_movies(_movies(spark, data_dir), read_table(spark, data_dir, "movie_metadata"))


def movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows answering every movie request of the lookup log."""
    return serve_movie_details(read_table(spark, data_dir, "lookups"), _movies(spark, data_dir))


# Streaming -------------------------------------------------------------------


def stream_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log ingested as a stream: clean, repeated deliveries dropped."""
    return ratings_stream.stream_clean_ratings_job(spark, data_dir)


def stream_hourly_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-movie counts and means from the rating stream."""
    return ratings_stream.stream_hourly_movie_ratings_job(spark, data_dir)


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user activity from the rating stream."""
    return ratings_stream.stream_user_activity_job(spark, data_dir)
