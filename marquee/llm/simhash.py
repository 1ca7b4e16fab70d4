"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

A text's fingerprint has a bit set where more than half of its word-shingle
hashes do. Two fingerprints within ``r`` bits of each other agree on at least
two of ``r + 2`` bit ranges, so equal texts collapse first and the distinct
fingerprints meet in buckets keyed by two ranges. Inside a bucket
fingerprints are stored vertically, one row of machine words per bit
position, and 64 distances advance with each word operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.blocks import map_texts, merge_labels, tile_pairs, whole_groups
from marquee.llm.components import connected_components
from marquee.session import work_root

HASH_SEED = 42
TILE_ROWS = 4096
BLOCK_ROWS = 2048
QUERIES_AT_ONCE = 256


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words are cut at ASCII white space. A
    text with fewer words than a shingle is one shingle; without any word the
    fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` for every row, the fingerprint as a signed 64-bit integer."""
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(bits.view(np.int64))], ["key", "fingerprint"])

    return map_texts(rows, run, "key bigint, fingerprint bigint")


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)``, ``i < j``, of all fingerprints at most ``radius`` bits apart."""
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), dtype=np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    flips = (bits.astype(np.uint64) * np.uint64(2**64 - 1)).T
    n_counters = radius.bit_length()
    found = []
    for a in range(0, n, QUERIES_AT_ONCE):
        queries = flips[:, a : a + QUERIES_AT_ONCE, None]
        # Vertical counters start where the difference after the last allowed one overflows them.
        start = 2**n_counters - 1 - radius
        shape = (queries.shape[1], planes.shape[1] - a // 64)
        counters = [np.full(shape, 2**64 - 1 if start >> i & 1 else 0, dtype=np.uint64) for i in range(n_counters)]
        beyond = np.zeros(shape, dtype=np.uint64)
        for bit in range(64):
            carry = planes[bit, None, a // 64 :] ^ queries[bit]
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            beyond |= carry
            if bit % 8 == 7 and bit >= 15 and (beyond == 2**64 - 1).all():
                break
        rows, words = np.nonzero(~beyond)
        near = np.unpackbits((~beyond[rows, words]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, lane = np.nonzero(near)
        i, j = rows[which] + a, (words[which] + a // 64) * 64 + lane
        keep = (i < j) & (j < n)
        found.append((i[keep], j[keep]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose fingerprints lie within ``radius`` bits.

    ``prints(node, fingerprint)`` holds distinct fingerprints. A task links
    the members of each class it finds to one of them rather than listing all
    pairs, which leaves connectivity as it is. Buckets beyond ``TILE_ROWS``
    are compared tile by tile.
    """
    n_ranges = radius + 2
    edges = [64 * i // n_ranges for i in range(n_ranges + 1)]

    def bits(i: int) -> F.Column:
        return F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND(F.lit(2 ** (edges[i + 1] - edges[i]) - 1))

    buckets = F.array(*[F.xxhash64(F.lit(i), F.lit(j), bits(i), bits(j)) for i, j in combinations(range(n_ranges), 2)])
    keyed = prints.select("node", "fingerprint", F.explode(buckets).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE_ROWS)
    tile = F.pmod(F.xxhash64("fingerprint"), tiles)
    tasks = (
        keyed.join(sizes, "bucket")
        .select("node", "fingerprint", "bucket", F.explode(tile_pairs(tile, tiles)).alias("pair"))
        .select("node", "fingerprint", F.xxhash64("bucket", "pair.lo", "pair.hi").alias("task"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", BLOCK_ROWS):
            nodes = table["node"].to_numpy()
            i, j = near_pairs(table["fingerprint"].to_numpy().view(np.uint64), radius)
            label = merge_labels(np.arange(len(nodes)), i, j)
            moved = np.flatnonzero(label != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], ["a", "b"])

    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema).where("a != b")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are
    linked, and ``component_id`` is the smallest key reachable over links. The
    fingerprint is 16 lower-case hex digits. Null and empty texts have
    fingerprint 0 and link like any other. Keys are 64-bit integers; a row
    with a null key gets a fingerprint and a component only if its fingerprint
    occurs with a key. Other columns are neither read nor returned.
    """
    work_root(docs.sparkSession)
    marked = fingerprints(docs, shingle, key, text).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("key").alias("node")).where("node is not null")
    connected = connected_components(fingerprint_links(nodes, radius))
    classes = nodes.join(connected, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(classes, "fingerprint", "left").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
