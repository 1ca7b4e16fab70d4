"""Counting the tokens of whole texts with a published tokenizer.

A byte-level BPE tokenizer never joins text across the start of a run of
white space, so a text may be cut there and its count is the sum over the
pieces. Cutting every text keeps very long ones from forming huge encoder
inputs, and lets each distinct piece of a batch be encoded once. Only lengths
leave the Python workers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.blocks import list_bounds, slices_by_bytes, sums_between

TEXT_BYTES_PER_BATCH = 16 << 20
PIECE_BYTES_PER_CALL = 1 << 20

# A piece is a run of white space with the text up to the next such run.
_SPACE = r"\t-\r\x{85}\p{Z}"
PIECES = rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"


def cuts_at_spaces(tokenizer_path: str) -> bool:
    """Whether texts may be cut before white space without changing their tokens."""
    if not tokenizer_path.endswith(".json"):
        return False
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    pre = config.get("pre_tokenizer") or {}
    return (
        pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
        and config.get("normalizer") is None
        and not any(
            t["lstrip"] or t["rstrip"] or any(map(str.isspace, t["content"])) for t in config["added_tokens"]
        )
    )


@lru_cache(maxsize=2)
def _lengths(tokenizer_path: str) -> Callable[[list[str]], list[int]]:
    """A function giving the token count of each of a list of texts."""
    if tokenizer_path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _piece_counts(pieces: pa.StringArray, tokenizer_path: str) -> np.ndarray:
    """Token count of each piece, encoded in calls of about equal bytes."""
    count = _lengths(tokenizer_path)
    texts = pieces.to_pylist()
    ends = np.cumsum([len(t) for t in texts]) // PIECE_BYTES_PER_CALL
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
    return np.array([n for a, b in zip(cuts, cuts[1:]) for n in count(texts[a:b])], dtype=np.int64)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer_path`` names a ``.json`` (tokenizers) or ``.model``
    (sentencepiece) file that every worker can read. No begin, end or other
    special tokens are added; special strings inside a text count as the
    library counts them. A null text counts as empty: 0 bytes, 0 tokens.
    Rows are kept one to one, repeated and null keys included; other columns
    of ``docs`` are neither read nor returned.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    if cuts_at_spaces(tokenizer_path):
        pieces = F.regexp_extract_all(whole, F.lit(PIECES), F.lit(0))
    else:
        pieces = F.array(whole)
    rows = docs.select(
        F.col(key).alias("key"), F.octet_length(whole).cast("bigint").alias("n_bytes"), pieces.alias("pieces")
    )
    schema = StructType([*rows.schema.fields[:2], StructField("n_tokens", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, TEXT_BYTES_PER_BATCH):
            pieces = batch.column("pieces")
            seen = pieces.flatten().dictionary_encode()
            counts = _piece_counts(seen.dictionary, tokenizer_path)[seen.indices.to_numpy()]
            totals = pa.array(sums_between(counts, list_bounds(pieces)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n_bytes"), totals], ["key", "n_bytes", "n_tokens"]
            )

    return rows.mapInArrow(run, schema).select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
