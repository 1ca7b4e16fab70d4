"""Language identification by cross-parsing entropy.

Per language, a bounded reference text is drawn from labelled documents and
indexed in a suffix automaton. A document is then parsed into the longest
phrases that occur in the reference. Text in the reference's language needs
few, long phrases; the language with the fewest phrases per byte, normalised by
the log of its reference length, wins.

Documents are parsed whole, in blocks of 512 bytes that advance side by side:
one step looks up the next byte of every block in a transition table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marquee.llm.blocks import map_texts, slices_by_bytes, sums_between

UNDETERMINED = "und"
SAMPLE_DOCS = 128
SAMPLE_CHARS = 128
BLOCK = 512
TEXT_BYTES_PER_BATCH = 2 << 20

# Byte classes: every ASCII character that is not a letter is one separator.
_SEPARATOR = ord(" ")
_FOLD = np.array(
    [b if b >= 128 or chr(b).isalpha() else _SEPARATOR for b in bytes(range(256)).lower()], dtype=np.uint8
)


def reference_texts(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    docs: int = SAMPLE_DOCS,
    chars: int = SAMPLE_CHARS,
) -> dict[str, str]:
    """A bounded reference text per language: ``docs`` passages of ``chars`` characters.

    Documents are drawn by the hash of their text, and the passage's place in
    the document comes from the same hash, so the sample is the same on every
    run and repeated documents are drawn once. Null labels, null and empty
    texts are skipped.
    """
    h = F.xxhash64(text)
    start = F.pmod(h, F.greatest(F.length(text) - chars, F.lit(1))).cast("int") + 1
    passages = (
        labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
        .select(F.col(lang).alias("lang"), h.alias("h"), F.substring(F.col(text), start, F.lit(chars)).alias("passage"))
    )
    order = F.dense_rank().over(Window.partitionBy("lang").orderBy("h"))
    drawn = passages.withColumn("r", order).where(F.col("r") <= docs).groupBy("lang", "r").agg(F.min("passage").alias("p"))
    joined: dict[str, list[str]] = {}
    for row in drawn.orderBy("lang", "r").collect():
        joined.setdefault(row["lang"], []).append(row["p"])
    return {name: " ".join(parts) for name, parts in joined.items()}


def suffix_automaton(symbols: bytes | list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = moves[p][c]
        if length[q] == length[p] + 1:
            link[new] = q
            continue
        clone = len(moves)
        moves.append(dict(moves[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        link[q] = link[new] = clone
        while p >= 0 and moves[p].get(c) == q:
            moves[p][c] = clone
            p = link[p]
    return moves


class PhraseCounter:
    """Counts the phrases a text needs against each of several reference texts.

    ``table[state, symbol]`` holds twice the next state, plus one where the
    symbol does not continue the current phrase and a new one starts.
    """

    def __init__(self, references: dict[str, str]) -> None:
        self.languages = sorted(references)
        coded = {k: _FOLD[np.frombuffer(references[k].lower().encode(), np.uint8)] for k in self.languages}
        known = np.unique(np.concatenate(list(coded.values())))
        # The last two symbols stand for bytes in no reference and for padding.
        self.n_symbols, self.padding = len(known) + 2, len(known) + 1
        symbol = np.full(256, len(known), dtype=np.uint8)
        symbol[known] = np.arange(len(known))
        self.symbol = symbol[_FOLD]
        self.log_length = np.array([np.log2(max(2, len(coded[k]))) for k in self.languages])
        tables, self.starts, base = [], [], 0
        for k in self.languages:
            moves = suffix_automaton(symbol[coded[k]].tolist())
            restart = np.full(self.n_symbols, base)
            for c, to in moves[0].items():
                restart[c] = base + to
            table = np.tile(restart * 2 + 1, (len(moves), 1))
            for state, out in enumerate(moves):
                for c, to in out.items():
                    table[state, c] = (base + to) * 2
            table[:, self.padding] = (np.arange(len(moves)) + base) * 2
            tables.append(table)
            self.starts.append(base)
            base += len(moves)
        self.table = np.concatenate(tables).astype(np.int32).ravel()

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases of each text ``data[bounds[i]:bounds[i + 1]]`` (rows) per language (columns)."""
        size = np.diff(bounds)
        blocks = -(-size // BLOCK)
        first = np.concatenate(([0], np.cumsum(blocks)))
        padded = np.full(first[-1] * BLOCK, self.padding, dtype=np.uint8)
        padded[np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - bounds[:-1], size)] = self.symbol[data]
        steps = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
        state = np.repeat(np.array(self.starts, dtype=np.int32)[:, None], first[-1], axis=1)
        phrases = np.ones_like(state)
        for step in steps:
            moved = self.table.take(state * self.n_symbols + step)
            phrases += moved & 1
            state = moved >> 1
        return np.stack([sums_between(p, first) for p in phrases], axis=1)


@lru_cache(maxsize=4)
def _counter(references: tuple[tuple[str, str], ...]) -> PhraseCounter:
    return PhraseCounter(dict(references))


def _predict(docs: DataFrame, references: dict[str, str], text: str, carried: Column) -> DataFrame:
    """``(carried, lang_pred, score)`` for every row of ``docs``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    usable = F.when(whole.rlike(r"\p{L}"), F.lower(whole)).otherwise("")
    rows = docs.select(carried.alias("carried"), usable.alias("usable")).withColumn("n_bytes", F.octet_length("usable"))
    schema = StructType(
        [rows.schema["carried"], StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    )
    frozen = tuple(sorted(references.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, TEXT_BYTES_PER_BATCH):
            size = batch.column("n_bytes").to_numpy()
            bounds = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
            names = np.full(len(size), UNDETERMINED, dtype=object)
            score = np.zeros(len(size))
            if frozen and bounds[-1]:
                counter = _counter(frozen)
                data = np.frombuffer("".join(batch.column("usable").to_pylist()).encode(), np.uint8)
                rate = counter.count(data, bounds) * counter.log_length
                ranked = np.sort(rate, axis=1)
                found = size > 0
                names[found] = np.array(counter.languages, dtype=object)[rate.argmin(axis=1)][found]
                score[found] = 1.0 if rate.shape[1] == 1 else 1 - ranked[found, 0] / ranked[found, 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array(names, pa.string()), pa.array(score)],
                ["carried", "lang_pred", "score"],
            )

    return map_texts(rows, run, schema)


def identify_language(
    docs: DataFrame, references: dict[str, str], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, lang_pred, score)`` for every row of ``docs``.

    ``lang_pred`` is a key of ``references``, or ``und`` with score 0 when the
    text is null, empty or has no letter, or when there is no reference.
    ``score`` in [0, 1] is how far the winner's phrase rate lies below the
    runner-up's (1 when there is no other language); equal rates go to the
    first name in alphabetical order. Rows stay one to one; other columns are
    neither read nor returned.
    """
    return _predict(docs, references, text, F.col(key)).withColumnRenamed("carried", key)


def with_known_language(docs: DataFrame, references: dict[str, str], text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose language can be told (not ``und``).

    Without references no language can be told from another, and only texts without a letter are left out.
    """
    if not references:
        return docs.where(F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}"))
    known = _predict(docs, references, text, F.struct("*")).where(F.col("lang_pred") != UNDETERMINED)
    return known.select("carried.*")
