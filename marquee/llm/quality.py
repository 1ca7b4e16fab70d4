"""Text quality scores from a kernel ridge classifier over document statistics.

Every document is described by a few statistics of its whole text. Random
Fourier features turn them into a vector whose dot products approximate a
Gaussian kernel, so a linear ridge fit on those vectors is a kernel method
whose cost grows with the rows, not with their square. Each partition sums
its own normal equations; the sums are added up by row of the matrix and only
one small system is solved. Isotonic regression then turns the raw scores into
calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import work_root

N_FEATURES = 200
WIDTH = 3.0
RIDGE = 1.0
SEED = 42
CALIBRATION_STEPS = 500


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, each between 0 and about 3; an empty text has all 0."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    length = F.greatest(F.length(text), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    return {
        "log_length": F.log10(length) / 2,
        "upper": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "stops": F.sqrt(share(r"[.,;:?]")),
        "symbols": F.sqrt(share(r"[^\p{L}\p{N}\s.,;:?]")),
        "breaks": F.sqrt(share(r"\n")),
        "word_length": F.log10(length / n_words),
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
    }


def describe(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, stats)`` per document; a null text counts as empty."""
    values = text_statistics(F.coalesce(F.col(text), F.lit(""))).values()
    return docs.select(F.col(key).alias("key"), F.array(*[v.cast("double") for v in values]).alias("stats"))


class FourierFeatures:
    """``sqrt(2/D) cos(Wx + b)`` of standardised statistics, plus a constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = SEED) -> None:
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 0, spread, 1.0)
        self.directions = draw.normal(scale=1 / WIDTH, size=(len(mean), N_FEATURES))
        self.phases = draw.uniform(0, 2 * np.pi, N_FEATURES)

    def __call__(self, stats: pa.ListArray) -> np.ndarray:
        x = stats.flatten().to_numpy().reshape(len(stats), -1)
        waves = np.cos((x - self.mean) / self.spread @ self.directions + self.phases) * np.sqrt(2 / N_FEATURES)
        return np.column_stack([waves, np.ones(len(x))])


def fit_ridge(labelled: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Ridge weights from ``(stats, label)`` rows, by partition-summed normal equations."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            z = features(batch.column("stats"))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["i", "sums"])

    def add_up(rows: pa.Table) -> pa.Table:
        sums = np.array(rows["sums"].to_pylist()).sum(axis=0)
        return pa.table({"i": rows["i"][:1], "sums": [sums]})

    schema = "i bigint, sums array<double>"
    rows = labelled.mapInArrow(partial, schema).groupBy("i").applyInArrow(add_up, schema).orderBy("i").collect()
    if not rows:
        return np.zeros(N_FEATURES + 1)
    system = np.array([row["sums"] for row in rows])
    return np.linalg.solve(system[:, :-1] + RIDGE * np.eye(N_FEATURES + 1), system[:, -1])


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, score, predicted)`` for every document, learned from ``labels(key, label)``.

    ``score`` is the estimated probability of label 1 and ``predicted`` is 1
    from ``threshold`` up. Null texts count as empty and are scored like any
    other. Labels other than 0 and 1, null labels and labels without a
    document are ignored; without any label every score is 0.5. Repeated keys
    in ``docs`` stay separate rows; other columns are neither read nor
    returned. The statistics, a few numbers per document, are checkpointed so
    that texts are read once.
    """
    work_root(docs.sparkSession)
    described = describe(docs, key, text).checkpoint()
    known = labels.where(F.col("label").isin(0, 1)).select(
        F.col(key).alias("key"), F.col("label").cast("double").alias("label")
    )
    labelled = described.join(known, "key").select("stats", "label")
    size = len(text_statistics(F.lit("")))
    moments = labelled.agg(
        F.count("*"),
        F.array(*[F.avg(F.col("stats")[i]) for i in range(size)]),
        F.array(*[F.stddev_pop(F.col("stats")[i]) for i in range(size)]),
    ).first()
    if not moments[0]:
        return described.select(F.col("key").alias(key), F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    features = FourierFeatures(np.array(moments[1]), np.array(moments[2]))
    weights = fit_ridge(labelled, features)

    def raw(carried: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = np.clip(features(batch.column("stats")) @ weights, -1, 2)
                yield pa.RecordBatch.from_arrays([batch.column(carried), pa.array(scores)], [carried, "raw"])

        return run

    # Calibrated on steps of the raw score, so the fit sees a bounded number of rows.
    key_type = described.schema["key"].dataType.simpleString()
    steps = (
        labelled.mapInArrow(raw("label"), "label double, raw double")
        .groupBy((F.round(F.col("raw") * CALIBRATION_STEPS) / CALIBRATION_STEPS).alias("raw"))
        .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    )
    calibrate = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="score")
    scored = calibrate.fit(steps).transform(described.mapInArrow(raw("key"), f"key {key_type}, raw double"))
    return scored.select(
        F.col("key").alias(key), "score", F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted")
    )
