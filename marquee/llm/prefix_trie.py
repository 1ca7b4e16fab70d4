"""A trie of conversation beginnings, with totals over every subtree.

Conversations that begin with the same turns can be stored, trained on or
served once up to where they part. The trie has one node for each distinct
beginning, the empty one included.

It is built as a Van Emde Boas layout is: every conversation is cut at half
depth and each distinct part above the cut gets a name. The trie above the cut
and the tries hanging from the named nodes are then cut at half their depth in
the same step, and so on until every trie is one node high. Totals are grafted
in the opposite order: what lies below a cut is added to the nodes above it, first
for tries two nodes high, then four. A greatest depth of d takes log2(d) steps
each way, and all of them work on the turns of one conversation at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.blocks import map_texts
from marquee.operators.skew import split_join
from marquee.session import work_root

VALUES_PER_CHUNK = 4096


def _name(*parts: Column | str) -> Column:
    """128 bits made of two independent 64-bit hashes."""
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, size, turn_name)``: an empty root at depth 0, then each turn in order.

    ``size`` is the number of characters of the turn's text.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("level"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    known = said if conversations is None else said.select("conv_id").union(conversations.select("conv_id"))
    roots = known.where("conv_id is not null").select("conv_id", F.lit(0).alias("level")).distinct()
    order = Window.partitionBy("conv_id").orderBy("level", "turn", "role", "text")
    return (
        said.unionByName(roots, allowMissingColumns=True)
        .withColumn("depth", F.row_number().over(order) - 1)
        .select(
            "conv_id", "depth", F.coalesce(F.length("text"), F.lit(0)).alias("size"), _name("depth", "role", "text").alias("turn_name")
        )
    )


def name_nodes(paths: DataFrame, greatest_depth: int) -> DataFrame:
    """Replace ``turn_name`` by ``node``, a name shared by all conversations that begin alike up to a depth."""
    named = paths.withColumn("node", _name(F.lit(0)))
    for half in _halves(greatest_depth):
        # In a trie of twice the half's height, turns 1 to half lead from its root to the cut.
        trie = Window.partitionBy("conv_id", F.floor(F.col("depth") / (2 * half)))
        above = (F.col("depth") % (2 * half)).between(1, half)
        path = [F.bit_xor(F.when(above, F.col("turn_name")[side])).over(trie) for side in ("a", "b")]
        below = F.col("depth").bitwiseAND(half) != 0
        named = named.withColumn("node", F.when(below, _name("node", *path)).otherwise(F.col("node")))
    return named.drop("turn_name")


def graft_totals(paths: DataFrame, values: list[str], greatest_depth: int) -> DataFrame:
    """Add to each of ``values`` what the deeper turns of the same conversation hold."""
    totals = {v: F.col(v) for v in values}
    for half in reversed(_halves(greatest_depth)):
        trie = Window.partitionBy("conv_id", F.floor(F.col("depth") / (2 * half)))
        below = F.col("depth").bitwiseAND(half) != 0
        for v in values:
            totals[v] += F.when(below, 0).otherwise(F.coalesce(F.sum(F.when(below, F.col(v))).over(trie), F.lit(0)))
    return paths.withColumns(totals)


def _halves(greatest_depth: int) -> list[int]:
    """Powers of two up to ``greatest_depth``, greatest first."""
    return [1 << k for k in reversed(range(greatest_depth.bit_length()))]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns(conv_id, turn, role, text)``: its nodes, and where each conversation ends.

    Turns are ordered by ``turn``, nulls first, then by role and text; a null
    role or text counts as empty, and repeated rows are repeated turns. Rows
    without a ``conv_id`` belong to no conversation. ``conversations(conv_id)``
    may name conversations without a turn, which end at the root. Other columns
    are not read. Without any conversation there are no nodes.

    Nodes: ``(node, conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens)``. ``n_convs`` conversations begin with the node's turns,
    ``conv_id`` is the smallest of them and ``parent_conv_id`` that of the node one
    turn shorter (null at the root). ``n_leaves`` counts the childless nodes of the
    node's subtree, itself included. ``saved_tokens`` adds up over the subtree
    how many characters of its nodes' last turns need not be stored again.

    Ends: ``(node, conv_id)``, one row per conversation.

    No node gathers its conversations in one task: they are counted where
    they lie, and joins on frequent nodes are split. The turns of a single
    conversation are ordered in one task.
    """
    work_root(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    length = F.max("depth").over(Window.partitionBy("conv_id"))
    named = name_nodes(paths.repartition("conv_id"), deepest).withColumn("ends", F.col("depth") == length).checkpoint()

    # A node's own figures stand in the row of its smallest conversation alone.
    nodes = named.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.every("ends").cast("bigint").alias("n_leaves"),
        ((F.count("*") - 1) * F.max("size")).alias("saved_tokens"),
    )
    figures = ["n_leaves", "saved_tokens"]
    own = named.select("conv_id", "depth", "node").join(nodes.drop("node"), ["conv_id", "depth"], "left")
    own = own.fillna(0, figures).withColumn("first", F.col("n_convs").isNotNull()).repartition("conv_id")
    path = Window.partitionBy("conv_id").orderBy("depth")
    linked = own.withColumns(
        {
            "child": F.coalesce(F.lead("first").over(path), F.lit(False)).cast("bigint"),
            "parent": F.lag(F.struct("node", "first")).over(path),
        }
    )
    totals = graft_totals(linked, figures, deepest).groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(F.col("first"), F.col("parent"))).alias("parent"),
        F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"),
        *(F.sum(v).alias(v) for v in figures),
    )
    totals = totals.withColumns({"same": F.col("parent.first"), "parent": F.col("parent.node")}).checkpoint()

    # Where a conversation is its node's smallest, it is so for all longer beginnings too.
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *figures]
    inherited = totals.where("same or parent is null").withColumn("parent_conv_id", F.when(F.col("same"), F.col("conv_id")))
    parents = totals.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parting = split_join(totals.where("not same"), parents, "parent")
    return inherited.select(columns).unionByName(parting.select(columns)), named.where("ends").select("node", "conv_id")


def digest_lists(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, digest)``: SHA-256 of each group's distinct integers in ascending order, joined by commas.

    Lists are put together in chunks of neighbouring values and hashed as a
    stream, so a group may be larger than a task's memory. Null values are left out.
    """
    chunk = F.floor(F.col(value) / VALUES_PER_CHUNK)
    chunks = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), chunk.alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_set(value)), ",").alias("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column("group").to_pylist(), batch.column("text").to_pylist()):
                if digest and key == group:
                    digest.update(b"," + text.encode())
                    continue
                if digest:
                    done.append((group, digest.hexdigest()))
                group, digest = key, hashlib.sha256(text.encode())
            yield _digests(done, batch.schema.field("group").type)
        if digest:
            yield _digests([(group, digest.hexdigest())], batch.schema.field("group").type)

    ordered = chunks.repartition("group").sortWithinPartitions("group", "chunk").drop("chunk")
    schema = ordered.select("group", F.col("text").alias("digest")).schema
    return map_texts(ordered, run, schema).withColumnRenamed("group", group)


def _digests(rows: list[tuple], group: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([g for g, _ in rows], group), pa.array([d for _, d in rows], pa.string())], ["group", "digest"]
    )
