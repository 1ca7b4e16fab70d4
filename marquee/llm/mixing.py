"""Mixing sources to target weights by proportionally fair scheduling.

Each source is cut into blocks of about equal bytes. In an ideal mix all sources
flow at once, each at the rate of its weight, until it runs out and the others
speed up. Block ``k`` of a source may not be placed before the ideal mix reaches
it and is due when the ideal mix has passed it; taking the earliest deadline
first keeps every source within one block of its exact share at every point.
Only the order of blocks is computed on the driver, one slot a block; documents
find their places independently of each other.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
#: Default weights are sizes to this power, which lifts small sources.
EXPONENT = 0.5
#: Up to so many blocks, their slots are sent to every executor.
BROADCAST_BLOCKS = 1 << 20


def ideal_times(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """When the ideal mix has passed 0, 1, 2, ... blocks in all.

    Time runs so that a source flows at ``weights`` blocks per unit.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    flowing = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0.0)[: len(order)]
    passed = np.cumsum(blocks[order]) + flowing * ends[order]
    return np.interp(np.arange(blocks.sum()), np.append(0.0, passed), np.append(0.0, ends[order]))


def fair_order(blocks: list[int], weights: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """``(source, block)`` of every slot, for sources of ``blocks`` blocks each."""
    counts = np.array(blocks, dtype=np.int64)
    times = ideal_times(counts, np.array(weights, dtype=float))
    source, block = np.empty(len(times), dtype=np.int32), np.empty(len(times), dtype=np.int64)
    waiting = [(0.0, i, 0) for i in range(len(blocks))]
    ready: list[tuple[float, int, int]] = []
    for slot, now in enumerate((times * (1 + 1e-12)).tolist()):
        while waiting and (waiting[0][0] <= now or not ready):
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, ((k + 1) / weights[i], i, k))
        _, i, k = heapq.heappop(ready)
        source[slot], block[slot] = i, k
        if k + 1 < blocks[i]:
            heapq.heappush(waiting, ((k + 1) / weights[i], i, k + 1))
    return source, block


def place_rows(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``(row, source, block, slot, shuffled)`` with every input column inside ``row``.

    Slots are those of ``mix_sources``; ``shuffled`` orders the rows of a slot.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    name = F.col(source).cast("string").alias("source")
    sizes = docs.groupBy(name).agg(F.sum(size).alias("bytes")).orderBy(F.desc("bytes"), F.asc("source")).collect()
    if weights is None:
        targets = [r["bytes"] ** EXPONENT for r in sizes]
    else:
        least = min(weights.values())
        targets = [weights.get(r["source"], least) for r in sizes]
    blocks = [-(-r["bytes"] // block_bytes) for r in sizes]
    numbers = spark.createDataFrame(
        [(r["source"], i, blocks[i]) for i, r in enumerate(sizes)], "source string, number int, blocks long"
    )
    number, block = fair_order(blocks, targets)
    slots = spark.createDataFrame(
        pa.table({"number": number, "block": block, "slot": np.arange(len(block), dtype=np.int64)})
    )
    shuffled = F.xxhash64(F.lit(42), key)
    rows = docs.select(F.struct("*").alias("row"), name, shuffled.alias("shuffled"))
    numbered = rows.join(F.broadcast(numbers), rows["source"].eqNullSafe(numbers["source"])).select(
        "row", rows["source"], "shuffled", "number", F.pmod("shuffled", "blocks").alias("block")
    )
    return numbered.join(F.broadcast(slots) if len(block) <= BROADCAST_BLOCKS else slots, ["number", "block"]).select(
        "row", "source", "block", "slot", "shuffled"
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``(key, source, block, slot)``: each document's place in the mix.

    Reading documents by ascending ``slot`` meets the target ``weights``
    (positive, by source name) at every point until a source runs out, and
    keeps every row. Sources without a weight, null included, get the smallest one given;
    without ``weights`` a source's weight is the square root of its bytes.
    Documents are dealt to their source's blocks by the hash of ``key``, so
    blocks are equal in bytes on average. Repeated keys share a block.
    """
    placed = place_rows(docs, weights, block_bytes, key, source, text)
    return placed.select(F.col("row")[key].alias(key), F.col("source").alias(source), "block", "slot")


def in_mixed_order(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """All rows and columns of ``docs``, laid out in the order of ``mix_sources``."""
    placed = place_rows(docs, weights, block_bytes, key, source, text)
    return placed.repartitionByRange("slot", "shuffled").sortWithinPartitions("slot", "shuffled").select("row.*")
