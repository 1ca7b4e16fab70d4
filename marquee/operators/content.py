"""Genre-based (content) scoring and recommendations for cold-start users.

A user's *profile* is the set of genre tokens of every movie they rated. A
movie scores the Jaccard similarity of its token set with the profile.

``recommend_content`` never scores every (cold user, movie) pair. Scores
depend only on the pair of token *sets*, and the number of distinct sets is
bounded by the genre vocabulary rather than by the data, so it works on
distinct profiles and distinct movie token sets and expands to users at the
end. How that stays exact is explained on the function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.genres import genre_set, jaccard
from marquee.operators.cleaning import CLEAN_RATINGS_SQL
from marquee.operators.ranking import rank_desc, seen_pairs, top_n_per_user
from marquee.operators.skew import HOT_FRACTION
from marquee.operators.stats import COLD_THRESHOLD, segment_users
from marquee.session import default_parallelism

#: Distinct profiles, and distinct token sets, that are compared in one matrix product.
PROFILES_PER_BLOCK = 256
SETS_PER_BLOCK = 1024
#: Movies of one token set that are scored together.
MOVIES_PER_ROW = 65_536

DEFAULT_PROFILE = ["Action", "Sci-Fi", "Thriller", "Adventure"]

MOVIE_TOKEN_SETS_SQL = """
SELECT movie_id,
       CASE WHEN genres IS NULL OR genres = '' THEN []::VARCHAR[]
            ELSE list_distinct(string_split(genres, '|')) END AS tokens
FROM movies WHERE movie_id IS NOT NULL
"""

USER_PROFILES_SQL = f"""
WITH ms AS ({MOVIE_TOKEN_SETS_SQL}),
pairs AS (SELECT DISTINCT user_id, movie_id FROM ({CLEAN_RATINGS_SQL})),
toks AS (SELECT movie_id, unnest(tokens) AS tok FROM ms)
SELECT p.user_id, list_sort(list(DISTINCT t.tok)) AS genres
FROM pairs p JOIN toks t ON p.movie_id = t.movie_id
GROUP BY p.user_id
"""

GENRE_JACCARD_SQL = f"""
WITH ms AS ({MOVIE_TOKEN_SETS_SQL}),
p AS (SELECT ['Action', 'Sci-Fi', 'Thriller', 'Adventure'] AS prof)
SELECT movie_id,
       CASE WHEN len(tokens) = 0 THEN 0.0
            ELSE len(list_intersect(tokens, prof))::DOUBLE / len(list_distinct(list_concat(tokens, prof)))
       END AS jaccard
FROM ms, p
"""

_COLD_PROFILES_SQL = f"""
clean AS ({CLEAN_RATINGS_SQL}),
cold AS (SELECT user_id FROM clean GROUP BY user_id HAVING COUNT(*) < 5),
ms AS ({MOVIE_TOKEN_SETS_SQL}),
prof AS (
  SELECT r.user_id, list_sort(list(DISTINCT t.tok)) AS profile
  FROM (SELECT DISTINCT user_id, movie_id FROM clean WHERE user_id IN (SELECT user_id FROM cold)) r
  JOIN (SELECT movie_id, unnest(tokens) AS tok FROM ms) t ON r.movie_id = t.movie_id
  GROUP BY r.user_id
)"""

SCORE_CATALOG_SQL = f"""
WITH {_COLD_PROFILES_SQL}
SELECT p.user_id, m.movie_id,
       CASE WHEN len(m.tokens) = 0 THEN 0.0
            ELSE len(list_intersect(p.profile, m.tokens))::DOUBLE
                 / len(list_distinct(list_concat(p.profile, m.tokens))) END AS score
FROM prof p CROSS JOIN ms m
"""

RECOMMEND_CONTENT_SQL = f"""
WITH {_COLD_PROFILES_SQL},
scored AS (
  SELECT p.user_id, m.movie_id,
         CASE WHEN len(m.tokens) = 0 THEN 0.0
              ELSE len(list_intersect(p.profile, m.tokens))::DOUBLE
                   / len(list_distinct(list_concat(p.profile, m.tokens))) END AS score
  FROM prof p CROSS JOIN ms m
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = p.user_id AND c.movie_id = m.movie_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rn FROM scored
)
SELECT user_id, movie_id, score, CAST(rn AS INTEGER) AS rec_rank, 'content' AS source
FROM ranked WHERE rn <= 10
"""


def movie_token_sets(movies: DataFrame) -> DataFrame:
    """``(movie_id, tokens)``: each catalog movie's distinct genre tokens, sorted.

    Sorting makes equal sets equal arrays, so sets can serve as join keys.
    """
    return movies.where(F.col("movie_id").isNotNull()).select(
        "movie_id", F.array_sort(genre_set("genres")).alias("tokens")
    )


def profiles_of(pairs: DataFrame, movies: DataFrame, out_col: str = "genres") -> DataFrame:
    """Sorted union of genre tokens over each user's rated movies.

    ``collect_set`` aggregates partially per map task, so the state per user
    is bounded by the genre vocabulary even for the heaviest account. Users
    whose union is empty get no row.
    """
    tokens = movie_token_sets(movies).select(
        "movie_id", F.explode("tokens").alias("token")
    )
    return (
        pairs.select("user_id", "movie_id")
        .join(tokens, "movie_id")
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("token")).alias(out_col))
    )


def user_profiles(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """``(user_id, genres)``: every user's taste profile, sorted by code point."""
    return profiles_of(clean, movies, "genres")


def genre_jaccard(movies: DataFrame, profile: list[str] | None = None) -> DataFrame:
    """Jaccard similarity of every movie's genre set with a given genre set."""
    prof = DEFAULT_PROFILE if profile is None else profile
    target = F.array_distinct(F.array(*[F.lit(g) for g in prof]).cast("array<string>"))
    return movie_token_sets(movies).select("movie_id", jaccard("tokens", target).alias("jaccard"))


def cold_ratings(clean: DataFrame, cold_threshold: int = COLD_THRESHOLD) -> DataFrame:
    """The clean rows of cold users.

    Accounts holding more than a thousandth of the log, fewer than a thousand
    of them, are dropped by a broadcast join before the rest is shuffled by user.
    """
    segments = segment_users(clean, cold_threshold)
    total = segments.agg(F.sum("n_ratings").alias("total"))
    heavy = (
        segments.where(~F.col("is_cold"))
        .join(F.broadcast(total))
        .where(F.col("n_ratings") > F.col("total") * HOT_FRACTION)
        .select("user_id")
    )
    cold = segments.where("is_cold").select("user_id")
    return clean.join(F.broadcast(heavy), "user_id", "left_anti").join(cold, "user_id", "left_semi")


def cold_user_profiles(
    clean: DataFrame, movies: DataFrame, cold_threshold: int = COLD_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Rated pairs of cold users, and their non-empty profiles ``(user_id, profile)``."""
    pairs = seen_pairs(cold_ratings(clean, cold_threshold))
    return pairs, profiles_of(pairs, movies, "profile")


def score_catalog(
    clean: DataFrame, movies: DataFrame, cold_threshold: int = COLD_THRESHOLD
) -> DataFrame:
    """Every catalog movie scored against every cold user's profile.

    The output holds, by definition, every pair of a cold user with a profile
    and a catalog movie. Use ``recommend_content`` when only each user's best
    movies are needed: it avoids building all pairs.

    Movies of one token set share their score, so a user is scored once against
    each set, in one row with the set's movies. The pairs are made last, by the
    task that returns them: none is shuffled, sorted or joined.
    """
    _, profiles = cold_user_profiles(clean, movies, cold_threshold)
    # Row numbers count up within a partition, so an array holds MOVIES_PER_ROW ids at most.
    part = F.floor(F.monotonically_increasing_id() / MOVIES_PER_ROW)
    sets = (
        movie_token_sets(movies).withColumn("part", part).groupBy("tokens", "part").agg(F.collect_list("movie_id").alias("ids"))
    )
    return (
        profiles.repartition(default_parallelism(clean.sparkSession), "user_id")
        .crossJoin(sets)
        .select("user_id", "ids", jaccard("profile", "tokens").alias("score"))
        .select("user_id", F.explode("ids").alias("movie_id"), "score")
    )


def _token_matrix(sets: pa.ListArray, codes: np.ndarray, width: int) -> np.ndarray:
    """One row per token set, 1 where it holds the token of that code."""
    matrix = np.zeros((len(sets), width))
    matrix[np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy())), codes] = 1.0
    return matrix


def _most_similar(m: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for profiles, sets in zip(batch.column("profiles"), batch.column("sets")):
                profiles, tokens, ids = profiles.values, sets.values.field("tokens"), sets.values.field("ids")
                first = ids.flatten().to_numpy()[np.cumsum(ids.value_lengths()) - ids.value_lengths()]
                by_id = pa.array(np.argsort(first))
                tokens, ids = tokens.take(by_id), ids.take(by_id)
                profiles = profiles.take(pa.array(np.arange(len(profiles))))
                coded = pa.concat_arrays([profiles.flatten(), tokens.flatten()]).dictionary_encode()
                codes, width, cut = coded.indices.to_numpy(), len(coded.dictionary), len(profiles.flatten())
                p = _token_matrix(profiles, codes[:cut], width)
                t = _token_matrix(tokens, codes[cut:], width)
                shared = p @ t.T
                score = shared / (p.sum(axis=1)[:, None] + t.sum(axis=1) - shared)

                # A set beyond the first m has m others before it, each with a better movie than any of its own.
                best = np.argsort(-score, axis=1, kind="stable")[:, :m]
                size = ids.value_lengths().to_numpy()
                members = np.full((len(ids), m), -1, dtype=np.int64)
                members[np.arange(m) < size[:, None]] = ids.flatten().to_numpy()
                movie = members[best].reshape(len(p), -1)
                value = np.where(movie < 0, -1.0, np.repeat(np.take_along_axis(score, best, axis=1), m, axis=1))
                order = np.lexsort((movie, -value), axis=1)[:, :m]
                movie, value = np.take_along_axis(movie, order, axis=1), np.take_along_axis(value, order, axis=1)
                row, place = np.nonzero(value >= 0)
                yield pa.RecordBatch.from_arrays(
                    [profiles.take(pa.array(row)), pa.array(movie[row, place]), pa.array(value[row, place])],
                    ["profile", "movie_id", "score"],
                )

    return run


def _blocks(rows: DataFrame, size: int, member: Column, name: str) -> DataFrame:
    """Rows dealt into arrays of at most ``size`` members."""
    # Row numbers count up within a partition.
    number = F.floor(F.monotonically_increasing_id() / size)
    return rows.withColumn("block", number).groupBy("block").agg(F.collect_list(member).alias(name)).select(name)


def _best_of_catalog(profiles: DataFrame, sets: DataFrame, m: int) -> DataFrame:
    """``(profile, movie_id, score)``: the ``m`` movies of the catalog most similar to each profile."""
    set_rank = F.row_number().over(Window.partitionBy("tokens").orderBy("movie_id"))
    members = (
        sets.withColumn("_r", set_rank)
        .where(F.col("_r") <= m)
        .groupBy("tokens")
        .agg(F.array_sort(F.collect_list(F.col("movie_id").cast("bigint"))).alias("ids"))
    )
    return (
        _blocks(profiles, PROFILES_PER_BLOCK, F.col("profile"), "profiles")
        .repartition(default_parallelism(profiles.sparkSession))
        .crossJoin(_blocks(members, SETS_PER_BLOCK, F.struct("tokens", "ids"), "sets"))
        .mapInArrow(_most_similar(m), "profile array<string>, movie_id bigint, score double")
        .withColumn("_r", rank_desc("profile", "score", "movie_id"))
        .where(F.col("_r") <= m)
        .select("profile", "movie_id", "score")
    )


def recommend_content(
    clean: DataFrame,
    movies: DataFrame,
    top_n: int = 10,
    cold_threshold: int = COLD_THRESHOLD,
) -> DataFrame:
    """Each cold user's ``top_n`` unseen movies most similar to their profile.

    Rows: ``(user_id, movie_id, score, rec_rank, source='content')``; ranks by
    score descending, then ``movie_id``; zero scores fill short lists.

    Exactness of the pruning. Let ``M = top_n + cold_threshold - 1``. A cold
    user has rated at most ``cold_threshold - 1`` distinct movies, so their
    top ``top_n`` unseen movies lie within the top ``M`` of the whole catalog
    for their profile. Movies of one token set tie, and ties go to lower ids,
    so of each set only the ``M`` lowest ids can be among them.

    So the work is bounded by distinct profiles times distinct token sets.
    A block of profiles meets a block of sets in one row and keeps ``M`` movies
    a profile; the scores of all sets are never rows that a task has to sort.
    """
    if top_n < 1 or cold_threshold < 1:
        raise ValueError("top_n and cold_threshold must be at least 1")
    m = top_n + cold_threshold - 1
    seen, profiles = cold_user_profiles(clean, movies, cold_threshold)
    per_profile = _best_of_catalog(profiles.select("profile").distinct(), movie_token_sets(movies), m)
    candidates = profiles.join(per_profile, "profile").select("user_id", "movie_id", "score")
    unseen = candidates.join(seen, ["user_id", "movie_id"], "left_anti")
    return top_n_per_user(unseen, top_n).select(
        "user_id", "movie_id", "score", "rec_rank", F.lit("content").alias("source")
    )
