"""Scoring with a factor model held as two tables.

A factor table has one row per id: ``(id bigint, features array<float|double>)``.
A score is the dot product of a user's and a movie's features. Working on
plain tables, rather than on a model object, lets the same operators score a
freshly trained model, a reloaded one or any externally supplied factors.

Top-k for every user is a blocked matrix product. Users and movies are cut
into blocks of bounded size. One task holds a block of users and streams all
movie blocks past it, keeping each user's ``k`` best movies so far. Movies come
in order of the length of their factors. A score is at most the product of both
lengths, so a user is left out of every block whose longest movie cannot reach
their ``k``-th score. The score matrix is never materialised as rows, and exactly
``k`` rows per user leave the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from marquee.session import default_parallelism

USER_BLOCK_ROWS = 16384
ITEM_BLOCK_ROWS = 1024
#: Users scored in one matrix product.
USERS_PER_PRODUCT = 2048
#: Rounding may lift a computed score above the product of the lengths by less than this share.
ROUNDING = 1e-6


def dot(a: F.Column | str, b: F.Column | str, size: int | None = None) -> F.Column:
    """Dot product of two numeric arrays, accumulated in double, left to right.

    With the array ``size`` known (a model's rank), the sum is written out
    element by element, which stays inside generated code; otherwise it is a
    higher-order ``aggregate``. Both add in the same order.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    if size:
        total = a[0].cast("double") * b[0].cast("double")
        for i in range(1, size):
            total = total + a[i].cast("double") * b[i].cast("double")
        return total
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def predict_pairs(
    pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int | None = None
) -> DataFrame:
    """Add ``prediction`` to (user_id, movie_id, ...) rows whose user and movie both
    have factors; other rows are dropped. Predictions are not clipped.

    A heavy account's rows meet its single factor row in a shuffle join whose
    oversized partition adaptive execution splits (skew join); the factor
    side of that partition is small, one row per id. Passing the factors'
    ``rank`` keeps the dot product in generated code.
    """
    u = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    i = item_factors.select(F.col("id").alias("movie_id"), F.col("features").alias("_if"))
    return (
        pairs.join(u, "user_id")
        .join(i, "movie_id")
        .withColumn("prediction", dot("_uf", "_if", rank))
        .drop("_uf", "_if")
    )


def _factors(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and features (one row each) of a block of ``(id, features)`` structs."""
    ids = block.values.field("id").to_numpy(zero_copy_only=False)
    features = block.values.field("features")
    values = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return ids, values.reshape(len(ids), -1)


class RunningTopK:
    """The ``k`` best movies so far of each user in a block, ties to the lower id."""

    def __init__(self, users: np.ndarray, features: np.ndarray, k: int, decimals: int | None = None) -> None:
        self.users, self.features, self.k, self.decimals = users, features, k, decimals
        self.rounded_up = 0.0 if decimals is None else 10.0**-decimals
        self.lengths = np.linalg.norm(features, axis=1)
        self.scores = np.full((len(users), k), -np.inf)
        self.movies = np.zeros((len(users), k), dtype=np.int64)
        self.seen_rows = self.seen_movies = np.zeros(0, dtype=np.int64)

    def pass_over(self, users: np.ndarray, movies: np.ndarray) -> None:
        """Leave out the given pairs from now on; users of other blocks are ignored."""
        by_id = np.argsort(self.users)
        rows = by_id[np.searchsorted(self.users, users, sorter=by_id) % len(self.users)]
        known = self.users[rows] == users
        self.seen_rows = np.concatenate((self.seen_rows, rows[known]))
        self.seen_movies = np.concatenate((self.seen_movies, movies[known]))

    def add(self, movies: np.ndarray, features: np.ndarray) -> int:
        """Score a block of movies for every user it may still matter to; return their number."""
        longest = np.linalg.norm(features, axis=1).max() * (1 + ROUNDING)
        open_users = np.flatnonzero(self.lengths * longest + self.rounded_up >= self.scores[:, -1])
        by_id = np.argsort(movies)
        seen_cols = by_id[np.searchsorted(movies, self.seen_movies, sorter=by_id) % len(movies)]
        here = movies[seen_cols] == self.seen_movies
        seen_rows, seen_cols = self.seen_rows[here], seen_cols[here]
        for at in range(0, len(open_users), USERS_PER_PRODUCT):
            rows = open_users[at : at + USERS_PER_PRODUCT]
            scores = self.features[rows] @ features.T
            if self.decimals is not None:
                scores = np.round(scores, self.decimals)
            place = np.searchsorted(rows, seen_rows) % len(rows)
            seen = rows[place] == seen_rows
            scores[place[seen], seen_cols[seen]] = -np.inf
            self._merge(rows, movies, scores)
        return len(open_users)

    def _merge(self, rows: np.ndarray, movies: np.ndarray, scores: np.ndarray) -> None:
        least = self.scores[rows, -1]
        if scores.shape[1] >= self.k and np.isneginf(least).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, col = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        changed, row_of_new = np.unique(row, return_inverse=True)
        kept = rows[changed]
        row = np.concatenate((np.repeat(np.arange(len(kept)), self.k), row_of_new))
        ids = np.concatenate((self.movies[kept].ravel(), movies[col]))
        values = np.concatenate((self.scores[kept].ravel(), scores[changed[row_of_new], col]))
        order = np.lexsort((ids, -values, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < self.k
        target = kept[row[best]], place[best]
        self.scores[target], self.movies[target] = values[order][best], ids[order][best]

    def rows(self) -> pa.RecordBatch:
        user, place = np.nonzero(self.scores > -np.inf)
        columns = [self.users[user], self.movies[user, place], self.scores[user, place], (place + 1).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["user_id", "movie_id", "score", "pos"])


def _stream_blocks(k: int, decimals: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, current = None, None
        for batch in batches:
            for ub, kind, block, pairs in zip(*(batch.column(c) for c in ("ub", "kind", "block", "seen"))):
                if ub != current:
                    if top is not None:
                        yield top.rows()
                    top, current = None, ub
                if kind.as_py() == _USERS:
                    top = RunningTopK(*_factors(block), k, decimals)
                elif top is not None and kind.as_py() == _SEEN:
                    top.pass_over(*(pairs.values.field(c).to_numpy() for c in ("user_id", "movie_id")))
                elif top is not None:
                    top.add(*_factors(block))
        if top is not None:
            yield top.rows()

    return run


# Rows of one user block arrive in this order: the users, their seen pairs, then the movies, longest factors first.
_USERS, _SEEN, _MOVIES = 0, 1, 2


def _block_of(id_col: str, n_blocks: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col).cast("bigint")), F.lit(n_blocks)).cast("int")


def _blocks(factors: DataFrame, block: F.Column, number: str) -> DataFrame:
    """One row per block, with its factors as 32-bit floats where the model has them so."""
    kind = "float" if factors.schema["features"].dataType.elementType == FloatType() else "double"
    member = F.struct(F.col("id").cast("bigint").alias("id"), F.col("features").cast(f"array<{kind}>").alias("features"))
    return factors.withColumn(number, block).groupBy(number).agg(F.collect_list(member).alias("block"))


def _longest_first(factors: DataFrame, n_blocks: int) -> DataFrame:
    """Factors in range partitions by falling length, ties by id."""
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    return factors.repartitionByRange(n_blocks, F.desc(length), F.asc("id"))


def block_counts(
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_block_rows: int = USER_BLOCK_ROWS,
    item_block_rows: int = ITEM_BLOCK_ROWS,
) -> tuple[int, int]:
    """Numbers of user and movie blocks that keep blocks near their target size and every core busy."""
    cores = default_parallelism(user_factors.sparkSession)
    n_u = user_factors.count()
    n_i = item_factors.count()
    return max(1, min(n_u, cores), math.ceil(n_u / user_block_rows)), max(1, math.ceil(n_i / item_block_rows))


def top_k_scores(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int,
    rank_col: str = "pos",
    user_block_rows: int = USER_BLOCK_ROWS,
    item_block_rows: int = ITEM_BLOCK_ROWS,
    seen: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Each user's ``k`` best movies: ``(user_id, movie_id, score, <rank_col>)``.

    Ranks order by score descending, then ``movie_id`` ascending. With
    ``seen(user_id, movie_id)``, those pairs are passed over while scoring, so
    a user gets ``k`` unseen movies however many they have rated. With
    ``decimals``, scores are rounded to so many places before they are compared. Blocks are
    sized from the two table counts, taken when this is called, and dealt to
    one task each, so no task grows with the data. Users travel once and each
    movie block once per user block.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    n_ub, n_ib = block_counts(user_factors, item_factors, user_block_rows, item_block_rows)
    no_number = F.lit(None).cast("int").alias("ib")
    no_pairs = F.lit(None).cast("array<struct<user_id: bigint, movie_id: bigint>>").alias("seen")
    users = _blocks(user_factors, _block_of("id", n_ub), "ub")
    movies = _blocks(_longest_first(item_factors, n_ib), F.spark_partition_id(), "ib")
    every_user_block = F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))).alias("ub")
    rows = users.select("ub", F.lit(_USERS).alias("kind"), no_number, "block", no_pairs).unionByName(
        movies.select(every_user_block, F.lit(_MOVIES).alias("kind"), "ib", "block", no_pairs)
    )
    if seen is not None:
        pair = F.struct(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"))
        pairs = (
            seen.select("user_id", "movie_id")
            .distinct()
            .groupBy(_block_of("user_id", n_ub).alias("ub"), _block_of("movie_id", n_ib).alias("part"))
            .agg(F.collect_list(pair).cast("array<struct<user_id: bigint, movie_id: bigint>>").alias("seen"))
        )
        no_block = F.lit(None).cast(rows.schema["block"].dataType).alias("block")
        rows = rows.unionByName(pairs.select("ub", F.lit(_SEEN).alias("kind"), no_number, no_block, "seen"))
    return (
        rows.repartitionById(n_ub, "ub")
        .sortWithinPartitions("ub", "kind", "ib")
        .mapInArrow(_stream_blocks(k, decimals), "user_id bigint, movie_id bigint, score double, pos int")
        .withColumnRenamed("pos", rank_col)
    )


def top_k_for_users(
    users: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int,
    rank_col: str = "pos",
) -> DataFrame:
    """``top_k_scores`` for a given set of users only; users without factors get no row."""
    subset = user_factors.join(
        users.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi"
    )
    return top_k_scores(subset, item_factors, k, rank_col)


def similar_items(item_factors: DataFrame, k: int = 10, decimals: int = 9) -> DataFrame:
    """Each movie's ``k`` nearest other movies: ``(movie_id, sim_rank, similar_id, similarity)``.

    Similarity is the cosine of the angle between two movies' factors, rounded
    to ``decimals`` places, and 0 where either has only zeros. Ties go to the lower id.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    unit = item_factors.select(
        "id", F.transform("features", lambda x: F.when(length > 0, x / length).otherwise(F.lit(0.0))).alias("features")
    )
    itself = unit.select(F.col("id").alias("user_id"), F.col("id").alias("movie_id"))
    return top_k_scores(unit, unit, k, "sim_rank", seen=itself, decimals=decimals).select(
        F.col("user_id").alias("movie_id"), "sim_rank", F.col("movie_id").alias("similar_id"), F.col("score").alias("similarity")
    )


def nest_candidates(top: DataFrame, list_col: str = "recommendations") -> DataFrame:
    """Per user, an array of ``(movie_id, score)`` structs, best first.

    The shape returned by a model's recommend-for-all-users call; the list per
    user is bounded by the ``k`` it was cut to.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col("movie_id"), F.col("score"))))
    return top.groupBy("user_id").agg(
        F.transform(ordered, lambda x: F.struct(x["movie_id"].alias("movie_id"), x["score"].alias("score"))).alias(
            list_col
        )
    )
