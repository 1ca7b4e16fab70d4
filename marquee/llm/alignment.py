"""Alignment of two tokenizers' tokens over the same text.

A corpus tokenized for one model can be compared with, or carried over to,
another model's vocabulary when it is known which tokens cover the same bytes.
Both tokenizations cut a text's bytes into ranges. Every token points to the
farthest-right token that overlaps it; doubling these pointers leads each
token to the last one of its group, where tokens of both sides end together.

A text is cut before single blanks that follow other characters. No token of
either side reaches across such a place, so each distinct piece of a batch is
encoded and aligned once and the pieces' results are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.blocks import list_bounds, map_texts, slices_by_bytes, sums_between
from marquee.llm.token_counts import cuts_at_spaces
from marquee.session import fresh_dir

TEXT_BYTES_PER_SLICE = 4 << 20
CHARS_PER_CALL = 1 << 12
CUT = r"(?<=[^\t-\r\x{85}\p{Z}])(?= )"
BLANK = "▁"  # how sentencepiece writes a blank

#: Token pairs with more than this share of all links, fewer than 262,144 of them, are joined by broadcast.
HOT_SHARE = 2**-18


class Vocabulary:
    """Encodes texts that start with a blank, and knows the bytes of every token."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            self._open_pieces(path)
        else:
            self._open_byte_level(path)
        self.lengths = np.array([len(b) for b in self.bytes], dtype=np.int64)
        #: All ids in decimal with a sign after them.
        self.written = {sign: pa.array([f"{i}{sign}" for i in range(len(self.bytes))]) for sign in ",|;"}

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes[i] for i in ids])

    def _open_byte_level(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self.encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        # Byte-level vocabularies write visible Latin-1 bytes as themselves, the others from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        names = tokenizer.get_vocab()
        self.bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.bytes[i] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
        self.can_cut = cuts_at_spaces(path)

    def _open_pieces(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = [
            bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace(BLANK, " ").encode()
            for i, name in enumerate(names)
        ]
        alone = model.piece_to_id(BLANK)

        def encode(texts: list[str]) -> list[list[int]]:
            # The model puts a blank before any text but an empty one.
            return [ids or [alone] for ids in model.encode([t[1:] for t in texts], num_threads=1)]

        self.encode = encode
        self.can_cut = alone != model.unk_id() and not any(BLANK in name.lstrip(BLANK) for name in names)


@lru_cache(maxsize=4)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each token of two sides that cut the same bytes at ``ends_a`` and ``ends_b``.

    Pointer jumping: tokens that overlap, directly or through others, end up
    at the same last token. Numbers start at 0 and rise with the text.
    """
    n = len(ends_a)
    starts_a, starts_b = (np.append(0, ends)[:-1] for ends in (ends_a, ends_b))
    last_b = np.searchsorted(starts_b, ends_a) - 1
    last_a = np.searchsorted(starts_a, ends_b) - 1
    # Where both sides end together, the token of the second side is the last one.
    to = np.concatenate((n + last_b, np.where(ends_a[last_a] > ends_b, last_a, n + np.arange(len(ends_b)))))
    while not np.array_equal(farther := to[to], to):
        to = farther
    group = np.unique(to, return_inverse=True)[1]
    return group[:n], group[n:]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of all tokens of the two sides whose byte ranges overlap, by ``i``, then ``j``."""
    starts_a, starts_b = (np.append(0, ends)[:-1] for ends in (ends_a, ends_b))
    first = np.searchsorted(ends_b, starts_a, side="right")
    n = np.searchsorted(starts_b, ends_a) - first
    return np.repeat(np.arange(len(ends_a)), n), ranges(first, n)


def ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``first[k], first[k] + 1, ...``, ``n[k]`` numbers for each k, one after another."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _encode(texts: list[str], a: Vocabulary, b: Vocabulary) -> Iterator[tuple[list[int], list[int]] | None]:
    """Token ids of each text on both sides, None where the tokens of either don't give the text back."""
    for text, ids_a, ids_b in zip(texts, a.encode(texts), b.encode(texts)):
        yield (ids_a, ids_b) if a.decode(ids_a) == b.decode(ids_b) == text.encode() else None


def encode_pieces(pieces: list[str], a: Vocabulary, b: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ids_a, ids_b, whole)``: all pieces' token ids, and which pieces are given back by them.

    Pieces start with a blank, so those that end in another character may be
    encoded in one go with the next. Pieces that are not whole get no tokens.
    """
    size = np.cumsum([len(p) for p in pieces], dtype=np.int64) // CHARS_PER_CALL
    closed = np.array([p[-1].isspace() for p in pieces[:-1]], bool)
    cuts = [0, *(np.flatnonzero(closed | (np.diff(size) > 0)) + 1).tolist(), len(pieces)]
    whole = np.ones(len(pieces), bool)
    ids: list[tuple[list[int], list[int]]] = [([], [])]
    for x, y, found in zip(cuts, cuts[1:], _encode(["".join(pieces[x:y]) for x, y in zip(cuts, cuts[1:])], a, b)):
        if found:
            ids.append(found)
            continue
        for k, single in enumerate(_encode(pieces[x:y], a, b), x):
            whole[k] = single is not None
            ids.append(single or ([], []))
    flat = [np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*ids)]
    return flat[0], flat[1], whole


class Pieces:
    """The aligned tokens of a list of texts that each start with a blank."""

    def __init__(self, texts: list[str], a: Vocabulary, b: Vocabulary):
        ids_a, ids_b, self.whole = encode_pieces(texts, a, b)
        ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
        ends = np.cumsum(np.where(self.whole, np.array([len(t.encode()) for t in texts], np.int64), 0))
        bounds_a, bounds_b = (np.append(0, np.searchsorted(side, ends, side="right")) for side in (ends_a, ends_b))
        self.n_a, self.n_b = np.diff(bounds_a), np.diff(bounds_b)
        group_a, group_b = groups_of(ends_a, ends_b)
        self.n_groups = sums_between(last_of_run(group_b), bounds_b)
        i, j = overlaps(ends_a, ends_b)
        self.pairs = ids_a[i] << 32 | ids_b[j]
        self.n_links = np.diff(np.searchsorted(i, bounds_a))
        # Per group, the first side's ids, a bar, the second side's ids and a semicolon.
        signs = pa.concat_arrays([_closed(a, ids_a, group_a, "|"), _closed(b, ids_b, group_b, ";")])
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        self.written = joined(signs.take(pa.array(order)), bounds_a + bounds_b)


def last_of_run(values: np.ndarray) -> np.ndarray:
    """Whether each value is the last of a run of equal ones."""
    return np.append(values[1:] != values[:-1], True)[: len(values)]


def _closed(v: Vocabulary, ids: np.ndarray, group: np.ndarray, end: str) -> pa.StringArray:
    """Ids in decimal, each with a comma after it or, at the end of its group, ``end``."""
    return pc.if_else(last_of_run(group), v.written[end].take(pa.array(ids)), v.written[","].take(pa.array(ids)))


def joined(texts: pa.StringArray, bounds: np.ndarray) -> pa.StringArray:
    """``texts[bounds[k]:bounds[k + 1]]`` put together, for each k."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), texts), "")


def align_tokens(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_a, n_b, n_groups, groups, links)`` for every row of ``docs``.

    ``tokenizer_a`` and ``tokenizer_b`` name byte-level ``.json`` or sentencepiece
    ``.model`` files that every worker can read. Each text is encoded with a
    blank before it and without special tokens; their strings inside a text are
    plain text. ``n_a`` and ``n_b`` count tokens. ``groups`` lists, in order, the
    smallest groups of tokens covering the same bytes, as
    ``a1,a2|b1;a3|b2,b3`` in decimal ids. ``links`` holds each pair of ids whose
    tokens overlap, as ``(pair, n)``: the first id times 2^32 plus the second,
    and how often they do.

    A text that is null, empty, or not given back by the bytes of either side's
    tokens has no tokens: zeros, an empty ``groups`` and no ``links``. Rows stay
    one to one, null and repeated keys included; other columns are not returned.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = F.concat(F.lit(" "), whole)
    can_cut = Vocabulary(tokenizer_a).can_cut and Vocabulary(tokenizer_b).can_cut
    pieces = F.split(spaced, CUT, -1) if can_cut else F.array(spaced)
    rows = docs.select(
        F.col(key).alias("key"),
        F.octet_length(whole).cast("bigint").alias("n_bytes"),
        F.when(whole == "", F.array().cast("array<string>")).otherwise(pieces).alias("pieces"),
    )
    counts = "n_a bigint, n_b bigint, n_groups bigint, `groups` string"
    schema = StructType(
        [rows.schema["key"], *StructType.fromDDL(f"{counts}, links array<struct<pair: bigint, n: int>>").fields]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabulary(tokenizer_a), _vocabulary(tokenizer_b)
        for batch in slices_by_bytes(batches, TEXT_BYTES_PER_SLICE):
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *_document_columns(batch.column("pieces"), a, b)], schema.names
            )

    return map_texts(rows, run, schema).withColumnRenamed("key", key)


def _document_columns(texts: pa.ListArray, a: Vocabulary, b: Vocabulary) -> list[pa.Array]:
    """Counts, groups and links of texts given as lists of pieces."""
    flat = texts.flatten().dictionary_encode()
    bounds = list_bounds(texts)
    pieces = Pieces(flat.dictionary.to_pylist(), a, b)
    at, text_of = flat.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(bounds))
    # One piece that is not given back leaves its whole text without tokens.
    used = (sums_between(~pieces.whole[at], bounds) == 0)[text_of]
    at, text_of = at[used], text_of[used]
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    counts = [pa.array(sums_between(n[at], bounds)) for n in (pieces.n_a, pieces.n_b, pieces.n_groups)]
    groups = pc.utf8_slice_codeunits(joined(pieces.written.take(pa.array(at)), bounds), 0, -1)

    known, pair = np.unique(pieces.pairs, return_inverse=True)
    n = pieces.n_links[at]
    pair = pair[ranges((np.cumsum(pieces.n_links) - pieces.n_links)[at], n)]
    links, times = np.unique(np.repeat(text_of, n) * (len(known) + 1) + pair, return_counts=True)
    text_of, pair = np.divmod(links, len(known) + 1)
    structs = pa.StructArray.from_arrays([pa.array(known[pair]), pa.array(times, pa.int32())], ["pair", "n"])
    offsets = pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)), pa.int32())
    return [*counts, groups, pa.ListArray.from_arrays(offsets, structs)]


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` of a table by ``(n_links, n_best, count_sum)``.

    A pair's count is the number of rows of ``aligned`` that link it. Per row,
    ``n_links`` counts links, ``n_best`` those whose pair has the highest count of
    all pairs with the same first id, ties included, and ``count_sum`` adds up
    the counts over links. Rows without links get zeros; no row is lost.

    ``aligned`` is computed once and written to the shared work folder. Counts of
    the most frequent pairs are broadcast, a number bounded by ``HOT_SHARE``;
    links of all others are joined by pair, so no pair gathers its links in one task.
    """
    spark = aligned.sparkSession
    path = fresh_dir(spark, "token_links")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    links = stored.select("_row", F.inline("links"))

    counts = links.groupBy("pair").agg(F.count("*").alias("count")).withColumn("first", F.shiftright("pair", 32))
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    rated = fresh_dir(spark, "token_pairs")
    counts.join(highest, "first").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")).write.parquet(rated)
    counts = spark.read.parquet(rated)
    total = F.broadcast(counts.agg(F.sum("count").alias("total")))
    hot = F.broadcast(counts.join(total).where(F.col("count") > F.col("total") * HOT_SHARE).drop("total"))

    common = links.join(hot, "pair")
    others = links.join(hot, "pair", "left_anti").join(counts, "pair")
    sums = [
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    ]
    per_row = common.unionByName(others).groupBy("_row").agg(*sums)
    return stored.drop("links").join(per_row, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
