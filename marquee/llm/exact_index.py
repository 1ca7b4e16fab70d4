"""Exact de-duplication against a persistent index of text digests.

The index is a catalog table with one row per distinct text: its SHA-256
digest, the document kept for it and the number of copies seen with it. It is
bucketed and sorted by digest, so finding which texts of a new batch are
already known is a sort-merge anti join that neither shuffles nor sorts the
index, however large it has grown. Texts themselves are never stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 64
#: A text with more than this share of a batch's rows is joined by broadcast.
HOT_SHARE = 1e-3


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def add_documents(
    docs: DataFrame, index: str, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS
) -> DataFrame:
    """Append the texts of ``docs`` that ``index`` does not hold yet; return the index.

    Of equal texts within ``docs`` the row with the largest key is kept; a
    text that an earlier call has indexed keeps the document it had. The table
    is created when missing. Adding the same documents again changes nothing,
    so an interrupted load can be repeated.
    """
    spark = docs.sparkSession
    batch = docs.groupBy(text_digest(text).alias("digest")).agg(
        F.max(key).alias("keep_id"), F.count("*").alias("group_size")
    )
    if spark.catalog.tableExists(index):
        batch = batch.join(spark.table(index).hint("merge"), "digest", "left_anti")
    # One task per bucket keeps the files of an append to one a bucket.
    (
        batch.repartition(buckets, "digest")
        .write.mode("append")
        .bucketBy(buckets, "digest")
        .sortBy("digest")
        .saveAsTable(index)
    )
    return spark.table(index)


def look_up(docs: DataFrame, index: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    A text with very many copies would bring all its rows to one task, so the
    few texts whose copies make up more than a thousandth of the indexed rows
    (fewer than a thousand texts) are joined by broadcast, the rest by digest.
    """
    digests = docs.select(F.col(key).alias("key"), text_digest(text).alias("digest"))
    total = index.agg(F.sum("group_size").alias("total"))
    hot = F.broadcast(
        index.join(F.broadcast(total)).where(F.col("group_size") > F.col("total") * HOT_SHARE).drop("total")
    )
    common = digests.join(hot, "digest")
    others = digests.join(hot, "digest", "left_anti").join(index, "digest")
    return common.unionByName(others).select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        (F.col("keep_id") == F.col("key")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``look_up`` of ``docs`` in a new index built from them alone."""
    return look_up(docs, add_documents(docs, f"text_digests_{uuid.uuid4().hex}", key, text), key, text)
