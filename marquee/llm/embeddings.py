"""Near-duplicate embeddings by exact cosine, screened with int8 tile products.

Distinct vectors are cut into tiles and every pair of tiles is compared in
one task. Unit vectors are rounded to 8-bit steps; the rounding error of each
vector is known exactly, which bounds how far a product of rounded vectors
can be from the true cosine. Only pairs whose bound reaches the threshold are
recomputed in double precision, so no link is lost and none is made up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import merge_labels, tile_pairs
from marquee.llm.components import connected_components
from marquee.session import work_root

TILE_ROWS = 2048
ROWS_AT_ONCE = 256
STEPS = 127


class QuantisedTile:
    """Unit vectors as 8-bit steps with a scale and an exact error length for each."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.vectors = vectors
        unit = vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / STEPS
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.error = np.linalg.norm(unit - rounded, axis=1) + 1e-12
        self.length = np.linalg.norm(rounded, axis=1)
        # Products of 8-bit codes are whole numbers that 32-bit floats add exactly.
        self.factors = self.codes.astype(np.float32 if vectors.shape[1] * STEPS**2 < 2**24 else np.float64)


def linked_pairs(a: QuantisedTile, b: QuantisedTile, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, j)`` with cosine at or above ``threshold``, some rows of ``a`` at a time."""
    for at in range(0, len(a.codes), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        estimate = (a.factors[rows] @ b.factors.T).astype(np.float64) * a.scale[rows, None] * b.scale
        # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'| with |v| = 1
        slack = a.error[rows, None] + a.length[rows, None] * b.error
        i, j = np.nonzero(estimate + slack >= threshold)
        exact = np.einsum("ij,ij->i", a.vectors[i + at], b.vectors[j]) / (a.norms[i + at] * b.norms[j])
        near = exact >= threshold
        yield i[near] + at, j[near]


def _tile(rows: pa.Table, side: int) -> tuple[np.ndarray, np.ndarray, QuantisedTile]:
    own = rows.filter(pc.equal(rows["tile"], side)).combine_chunks()
    vectors = own["vector"].combine_chunks().flatten().to_numpy().reshape(own.num_rows, -1)
    return own["node"].to_numpy(), own["copies"].to_numpy(), QuantisedTile(vectors)


def _compare(threshold: float):
    def run(rows: pa.Table) -> pa.Table:
        """Per vector: how many vectors of the other tile it links to, and one member of its class."""
        lo, hi = rows["lo"][0].as_py(), rows["hi"][0].as_py()
        nodes, copies, a = _tile(rows, lo)
        b, offset = a, 0
        if hi != lo:
            other, more, b = _tile(rows, hi)
            offset = len(nodes)
            nodes, copies = np.concatenate([nodes, other]), np.concatenate([copies, more])
        links = np.zeros(len(nodes), dtype=np.int64)
        label = np.arange(len(nodes))
        for i, j in linked_pairs(a, b, threshold):
            j = j + offset
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if offset:
                np.add.at(links, j, copies[i])
            label = merge_labels(label, i, j)
        some = links > 0
        return pa.table({"node": nodes[some], "links": links[some], "other": nodes[label[some]]})

    return run


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Two rows link when the cosine of their vectors, in double precision, is
    at least ``threshold`` (above 0). ``n_links`` counts the other rows a row
    links to, copies included; ``component_id`` is the smallest key reachable
    over links and ``kept`` marks that row. Vectors that are null, empty, all
    zero or hold a null or non-finite component link with nothing, as do
    vectors of different length. Keys must be distinct 64-bit integers. Other
    columns are neither read nor returned.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], got {threshold}")
    work_root(vectors.sparkSession)
    values = F.col(vector).cast("array<double>")
    usable = (
        (F.size(values) > 0)
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)
    )
    ids = vectors.select(F.col(key).cast("bigint").alias("key"), F.when(usable, values).alias("vector"))
    # Equal vectors are one node, named by the smallest key among them.
    nodes = (
        ids.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("key").alias("node"), F.count("*").alias("copies"))
        .checkpoint()
    )
    sizes = {r["d"]: r["n"] for r in nodes.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n")).collect()}
    tiles = F.lit(1).cast("bigint")
    for length, n in sizes.items():
        tiles = F.when(F.size("vector") == length, F.lit(math.ceil(n / TILE_ROWS)).cast("bigint")).otherwise(tiles)
    tasks = (
        nodes.withColumn("tile", F.pmod(F.xxhash64("node"), tiles))
        .select("*", F.size("vector").alias("length"), F.explode(tile_pairs(F.col("tile"), tiles)).alias("pair"))
        .select("node", "copies", "vector", "tile", "length", "pair.lo", "pair.hi")
    )
    found = (
        tasks.groupBy("length", "lo", "hi")
        .applyInArrow(_compare(threshold), "node bigint, links bigint, other bigint")
        .checkpoint()
    )
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        nodes.join(linked, "node", "left")
        .join(classes, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component = F.coalesce("component", "key")
    return ids.join(known, "vector", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("key")).alias("kept"),
    )
