"""Corpus jobs over a data folder of Parquet tables.

Each function takes a session and a folder holding ``documents.parquet`` and
its companions, runs one operator over the whole table and returns a DataFrame.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe
from marquee.llm.alignment import align_tokens, rate_links
from marquee.llm.chat import format_chats
from marquee.llm.embeddings import link_embeddings
from marquee.llm.exact_index import exact_duplicates
from marquee.llm.language_id import identify_language, reference_texts
from marquee.llm.licenses import NOTICES, scan_licenses
from marquee.llm.mixing import mix_sources
from marquee.llm.quality import score_quality
from marquee.llm.simhash import near_duplicates
from marquee.llm.token_counts import count_tokens
from marquee.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"

#: Notices that are also reported apart from all others.
MAIN_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold for held-out evaluation: CRC-32 of its id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four folds in five."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER_FILE))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group of documents within 3 bits of it."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    decoded = bpe.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file(RANKS_FILE))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's slot in a mix that weights sources by the square root of their size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the labels of two folds in three."""
    docs = read_table(spark, data_dir, "documents")
    return identify_language(docs, reference_texts(docs.where(fold(3) != 1))).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one kept for its exact text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and its group."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One formatted training text per logged conversation that no longer one continues."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how usual each overlap is."""
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokens(docs, tokenizer_file(TOKENIZER_FILE), tokenizer_file(PIECES_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states; places and labels of the main notices also apart."""
    main = F.filter("notices", lambda n: n["phrase"].isin(MAIN_NOTICES))
    places = F.transform(main, lambda n: n["word"])
    names = F.create_map(*(F.lit(x) for phrase in MAIN_NOTICES for x in (phrase, NOTICES[phrase])))
    labels = F.array_sort(F.array_distinct(F.transform(main, lambda n: names[n["phrase"]])))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(main).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "expressions",
    )
