"""Prepares a document corpus for training: filter, de-duplicate, mix, tokenize.

``STAGES`` lists the steps in order. Each takes the documents that its
predecessor kept and returns those it keeps, with all their columns; the last
returns token ids. ``run`` writes every step's result to the shared work
folder and reads it back, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe
from marquee.llm.exact_index import exact_duplicates
from marquee.llm.language_id import reference_texts, with_known_language
from marquee.llm.mixing import in_mixed_order, place_rows
from marquee.llm.queries import RANKS_FILE, tokenizer_file
from marquee.llm.simhash import near_duplicates
from marquee.session import fresh_dir
from marquee.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null, empty or without a letter."""
    return with_known_language(docs, reference_texts(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each exact text, the one with the largest id."""
    copies = exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in an order that keeps sources at their target weights throughout."""
    return in_mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its slot in the mix and the digest of the text they decode to.

    Files do not keep the order of rows; reading by ascending ``slot`` gives the mixed order.
    """
    placed = place_rows(docs).select(F.struct("row.doc_id", "slot").alias("place"), "row.text")
    return bpe.encode_and_decode(placed, tokenizer_file(RANKS_FILE), key="place").select(
        "place.doc_id",
        "place.slot",
        "ids",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", keep_distinct_texts),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; return the token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
