"""Bounded blocks of work: Arrow batches cut by bytes, tile pairs, unions inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARROW_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BYTES = "8m"


def map_texts(rows: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` with batches bounded by bytes as well as by rows.

    Thousands of long texts in one batch would fill a worker and the buffers
    that feed it. The bound is a setting of the session; one that the session
    already has is left as it is.
    """
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BYTES_CONF, None) is None:
        conf.set(ARROW_BYTES_CONF, ARROW_BYTES)
    return rows.mapInArrow(run, schema)


def slices_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, size: str = "n_bytes"
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the byte counts in column ``size`` add up to about ``max_bytes``.

    A single row larger than that forms a slice of its own.
    """
    for batch in batches:
        total = np.cumsum(batch.column(size).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(total // max_bytes)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], group: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows of a sorted stream that never split a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[group].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last >= rows:
            starts = np.flatnonzero(np.diff(keys[:last])) + 1
            at = 0
            while at < last:
                later = starts[starts >= at + rows]
                end = int(later[0]) if len(later) else last
                yield table.slice(at, end - at)
                at = end
            table = table.slice(last)
        held = table.to_batches()
    if held:
        yield pa.Table.from_batches(held)


def list_bounds(column: pa.ListArray) -> np.ndarray:
    """Offsets of each row's elements within ``column.flatten()``."""
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0]


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; empty ranges give 0."""
    running = np.concatenate(([0], np.cumsum(values)))
    return running[bounds[1:]] - running[bounds[:-1]]


def tile_pairs(tile: Column, tiles: Column) -> Column:
    """All pairs ``(lo, hi)`` of a group's tiles that contain ``tile``.

    A group cut into tiles is compared by sending each row to every pair of
    tiles holding its own, so two rows of the group always meet in some task
    and no task holds more than two tiles.
    """
    return F.transform(
        F.sequence(F.lit(0).cast("bigint"), tiles - 1),
        lambda other: F.struct(F.least(tile, other).alias("lo"), F.greatest(tile, other).alias("hi")),
    )


def merge_labels(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Union the classes of positions ``u[i]`` and ``v[i]``.

    ``label`` gives each position the smallest position of its class; the
    result does so for the merged classes.
    """
    while len(u):
        lu, lv = label[u], label[v]
        apart = lu != lv
        u, v, lu, lv = u[apart], v[apart], lu[apart], lv[apart]
        np.minimum.at(label, np.maximum(lu, lv), np.minimum(lu, lv))
        while not np.array_equal(nearer := label[label], label):
            label = nearer
    return label
