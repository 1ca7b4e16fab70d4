"""Byte-level BPE encoding and decoding by recursive SQL inside each task.

Spark cuts texts with the tokenizer's split pattern. Each task then keeps an
in-memory DuckDB holding the vocabulary's merge table. The distinct words of a
batch become rows of position and token; every step of a recursive query
joins neighbouring tokens with the merge table and contracts each word's
leftmost pair of lowest rank, until no word has a pair left. Decoding joins
ids with the vocabulary and concatenates the bytes in order of position.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from marquee.llm.blocks import list_bounds, map_texts, slices_by_bytes

TEXT_BYTES_PER_BATCH = 2 << 20
PIECE_BYTES_PER_QUERY = 1 << 18
#: Pieces of more bytes than this are contracted at many places in one step.
LONG_PIECE = 256
#: Memory of a worker's database, and what it may take for each byte of a longer piece.
DATABASE_BYTES = 300_000_000
DATABASE_BYTES_PER_PIECE_BYTE = 600
#: Encoded words that a worker remembers between batches.
KNOWN_WORDS = 150_000
ID_BYTES_PER_BATCH = 1 << 20

# The split pattern of the byte-level vocabulary. White space is written out
# because Java's \s covers ASCII only.
_SPACE = r"\t-\r\x{85}\p{Z}"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

CONTRACT_PAIRS = """
-- A spot is a piece's number and a position in it, in the upper and lower half of one integer.
WITH RECURSIVE state(spot, token, step) AS (
  SELECT spot, token, 0 FROM piece_bytes
  UNION ALL
  SELECT CASE WHEN s.spot > b.spot THEN s.spot - 1 ELSE s.spot END,
         CASE WHEN s.spot = b.spot THEN b.merged ELSE s.token END,
         s.step + 1
  FROM state s JOIN (
    -- Lowest rank first, then leftmost.
    SELECT l.spot >> 32 AS piece, min(m.merged) AS merged,
           min_by(l.spot, m.merged << 32 | (l.spot & 4294967295)) AS spot
    FROM state l
    JOIN state r ON r.spot = l.spot + 1
    JOIN merges m ON m.pair = (l.token << 20 | r.token)
    GROUP BY l.spot >> 32
  ) b ON b.piece = s.spot >> 32
  WHERE s.spot <> b.spot + 1
)
SELECT s.spot, s.token
FROM state s JOIN (SELECT spot >> 32 AS piece, max(step) AS last FROM state GROUP BY 1) f
  ON f.piece = s.spot >> 32 AND f.last = s.step
"""

# For long pieces: a step contracts the lowest pair wherever it occurs, and only the newest state is kept.
CONTRACT_ALL_PAIRS = """
-- A spot is a piece's number and a byte position in it, in the upper and lower half of one integer.
-- Tokens keep the spot of their first byte. A token that became part of the one before it is null.
-- A step sees the rows that the last one changed, so the step's number keeps all tokens of a piece in view.
WITH RECURSIVE state(spot, token, size, step) USING KEY (spot) AS (
  SELECT spot, token, 1::BIGINT, 0 FROM piece_bytes
  UNION
  (WITH live AS (
    SELECT * FROM state WHERE token IS NOT NULL
  ), pairs AS (
    SELECT l.spot, r.spot AS second, r.spot + r.size AS stop, l.spot >> 32 AS piece, m.merged
    FROM live l
    JOIN live r ON r.spot = l.spot + l.size
    JOIN merges m ON m.pair = (l.token << 20 | r.token)
  ), lowest AS (
    SELECT p.* FROM pairs p JOIN (SELECT piece, min(merged) AS merged FROM pairs GROUP BY piece) USING (piece, merged)
  ), numbered AS (
    SELECT *, row_number() OVER w AS n, lag(second) OVER w IS NOT DISTINCT FROM spot AS shares
    FROM lowest WINDOW w AS (ORDER BY spot)
  ), apart AS (
    -- From left to right, each pair that shares no token with the one taken before it.
    SELECT * FROM numbered
    QUALIFY (n - max(CASE WHEN NOT shares THEN n END) OVER (ORDER BY spot)) % 2 = 0
  ), placed AS (
    SELECT *, lag(stop) OVER w IS NOT DISTINCT FROM spot AS follows, lead(piece) OVER w = piece AS has_next
    FROM apart WINDOW w AS (ORDER BY spot)
  ), halts AS (
    -- A merged token that forms a pair of still lower rank goes first: the rest of its piece waits.
    SELECT piece, min(spot) AS last FROM (
      SELECT p.piece, p.spot, p.merged, (CASE WHEN p.follows THEN p.merged ELSE s.token END) << 20 | p.merged AS pair
      FROM placed p JOIN live s ON s.spot + s.size = p.spot WHERE p.has_next
      UNION ALL
      SELECT p.piece, p.spot, p.merged, p.merged << 20 | s.token
      FROM placed p JOIN live s ON s.spot = p.stop WHERE p.has_next
    ) f JOIN merges m ON m.pair = f.pair AND m.merged < f.merged
    GROUP BY piece
  ), taken AS (
    SELECT p.* FROM placed p LEFT JOIN halts h USING (piece) WHERE h.last IS NULL OR p.spot <= h.last
  ), changes AS (
    SELECT spot, merged AS token, stop - spot AS size FROM taken
    UNION ALL
    SELECT second, NULL, 0 FROM taken
  )
  SELECT s.spot, CASE WHEN c.spot IS NULL THEN s.token ELSE c.token END, coalesce(c.size, s.size), s.step + 1
  FROM live s
  SEMI JOIN taken t ON t.piece = s.spot >> 32
  LEFT JOIN changes c ON c.spot = s.spot)
)
SELECT spot, token FROM state WHERE token IS NOT NULL
"""

JOIN_BYTES = """
SELECT string_agg(chars, '' ORDER BY pos) AS chars
FROM ids JOIN vocabulary USING (token)
GROUP BY run ORDER BY run
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """The merge table and token bytes of a rank file in an in-memory database."""

    def __init__(self, path: str) -> None:
        ranks = read_ranks(path)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        if max(ranks.values()) >= 1 << 20:
            raise ValueError("ranks must be below 2^20")
        merges = [
            (ranks[token[:i]] << 20 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.neighbours = np.zeros((256, 256), dtype=bool)
        for token in ranks:
            letters = np.frombuffer(token, np.uint8)
            self.neighbours[letters[:-1], letters[1:]] = True
        pair, merged = (pa.array(c, pa.int64()) for c in zip(*merges))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": f"{DATABASE_BYTES}B", "temp_directory": ""})
        self.limit = DATABASE_BYTES
        self._store("merges", pair=pair, merged=merged)
        # Bytes travel as Latin-1 characters, which string_agg can concatenate.
        self._store("vocabulary", token=pa.array(ranks.values(), pa.int64()), chars=[t.decode("latin-1") for t in ranks])
        self.known: dict[bytes, bytes] = {}
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def _store(self, name: str, **columns: object) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _run(self, query: str, name: str, rows: pa.Table) -> dict[str, np.ndarray]:
        self.db.register(name, rows)
        result = self.db.execute(query).fetchnumpy()
        self.db.unregister(name)
        return result

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        fresh = [w for w in words if w not in self.known]
        self.known.update(zip(fresh, self._contract(fresh)))
        return [self.known[w] for w in words]

    def _contract(self, words: list[bytes]) -> list[bytes]:
        """Encode words in pieces: between two bytes that no token holds side by side, nothing ever merges."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        cut = ~self.neighbours[data[:-1], data[1:]]
        cut[ends[:-1] - 1] = True
        starts = np.concatenate(([0], np.flatnonzero(cut) + 1))
        size = np.diff(starts, append=len(data))
        long = size > LONG_PIECE
        found = [
            self._contract_pieces(query, data, starts[chosen], size[chosen])
            for query, chosen in ((CONTRACT_PAIRS, ~long), (CONTRACT_ALL_PAIRS, long))
            if chosen.any()
        ]
        place, token = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(place)
        ids = token[order].astype("<u4").tobytes()
        bounds = (4 * np.searchsorted(place[order], ends)).tolist()
        return [ids[i:j] for i, j in zip([0, *bounds], bounds)]

    def _contract_pieces(
        self, query: str, data: np.ndarray, starts: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``data`` and tokens of the pieces that begin at ``starts``; places only tell the order."""
        first = np.flatnonzero(np.diff(np.cumsum(size) // PIECE_BYTES_PER_QUERY, prepend=-1))
        places, tokens = [], []
        for a, b in zip(first, [*first[1:], len(starts)]):
            n = size[a:b]
            limit = max(DATABASE_BYTES, DATABASE_BYTES_PER_PIECE_BYTE * int(n.max()))
            if limit != self.limit:
                self.db.execute(f"SET memory_limit = '{limit}B'")
                self.limit = limit
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            letters = data[np.repeat(starts[a:b], n) + within]
            rows = pa.table({"spot": np.repeat(np.arange(b - a) << 32, n) + within, "token": self.byte_ids[letters]})
            found = self._run(query, "piece_bytes", rows)
            places.append(starts[a + (found["spot"] >> 32)] + (found["spot"] & 0xFFFFFFFF))
            tokens.append(np.asarray(found["token"]))
        return np.concatenate(places), np.concatenate(tokens)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a sequence of ids stands for. Each distinct pair of ids is decoded once."""
        even = np.append(ids, ids[:1]) if len(ids) % 2 else ids
        pairs, which = np.unique(np.ascontiguousarray(even, "<u4").view("<u8"), return_inverse=True)
        rows = pa.table(
            {
                "run": np.repeat(np.arange(len(pairs)), 2),
                "pos": np.tile([0, 1], len(pairs)),
                "token": pairs.view("<u4").astype(np.int64),
            }
        )
        chars = self._run(JOIN_BYTES, "ids", rows)["chars"].tolist()
        parts = [c.encode("latin-1") for c in chars]
        return b"".join(map(parts.__getitem__, which.tolist()))[: self.sizes[ids].sum()]


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _binary(data: bytes, bounds: np.ndarray) -> pa.BinaryArray:
    """One binary value per range of ``data``."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)])


def _encode_batches(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """``(key, ids)`` from ``(key, n_bytes, words)``."""
    for batch in slices_by_bytes(batches, TEXT_BYTES_PER_BATCH):
        words = batch.column("words")
        seen = words.flatten().dictionary_encode()
        known = _vocabulary(ranks_path).encode_words(seen.dictionary.cast(pa.binary()).to_pylist())
        index = seen.indices.to_numpy()
        size = np.array([len(w) for w in known], dtype=np.int64)[index]
        ends = np.concatenate(([0], np.cumsum(size)))[list_bounds(words)]
        ids = b"".join(map(known.__getitem__, index.tolist()))
        yield pa.RecordBatch.from_arrays([batch.column("key"), _binary(ids, ends)], ["key", "ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """``(key, ids, decoded)`` from ``(key, ids)``."""
    vocabulary = _vocabulary(ranks_path)
    sized = (b.append_column("n_bytes", pc.binary_length(b.column("ids"))) for b in batches)
    for batch in slices_by_bytes(sized, ID_BYTES_PER_BATCH):
        sequences = batch.column("ids").to_pylist()
        ids = np.frombuffer(b"".join(sequences), "<u4")
        # Where each row's bytes end follows from the lengths of its tokens.
        ends = np.concatenate(([0], np.cumsum(vocabulary.sizes[ids])))
        bounds = ends[np.concatenate(([0], np.cumsum([len(s) // 4 for s in sequences], dtype=np.int64)))]
        decoded = _binary(vocabulary.decode(ids), bounds)
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("ids"), decoded], ["key", "ids", "decoded"])


def _words(docs: DataFrame, pattern: str, key: str, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
    return docs.select(F.col(key).alias("key"), F.octet_length(whole).alias("n_bytes"), words.alias("words"))


def encode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, ids)``: each text's token ids as little-endian unsigned 32-bit integers.

    Ids equal those of a BPE encoder over the same ranks and split pattern,
    without special tokens. A null or empty text has no ids (an empty
    value). ``ranks_path`` must be readable by every worker. Rows stay one to
    one; other columns of ``docs`` are neither read nor returned.

    A word of any length is encoded whole. Where no token could span it, it is
    worked on in pieces; one without such a place, such as a million equal
    letters, takes memory in proportion to its length.
    """
    rows = _words(docs, pattern, key, text)
    schema = StructType([rows.schema["key"], StructField("ids", BinaryType())])
    return map_texts(rows, lambda b: _encode_batches(b, ranks_path), schema).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(key, ids, decoded)``: the bytes that each row's ids stand for; null ids count as none."""
    rows = encoded.select(F.col(key).alias("key"), F.coalesce(F.col(ids), F.lit(b"")).alias("ids"))
    schema = StructType([*rows.schema.fields, StructField("decoded", BinaryType())])
    decoded = map_texts(rows, lambda b: _decode_batches(b, ranks_path), schema)
    return decoded.withColumnRenamed("key", key).withColumnRenamed("ids", ids)


def encode_and_decode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``decode(encode(docs))`` in one pass, so a task needs one worker and one vocabulary."""
    rows = _words(docs, pattern, key, text)
    schema = StructType([rows.schema["key"], StructField("ids", BinaryType()), StructField("decoded", BinaryType())])
    return map_texts(
        rows, lambda b: _decode_batches(_encode_batches(b, ranks_path), ranks_path), schema
    ).withColumnRenamed("key", key)
