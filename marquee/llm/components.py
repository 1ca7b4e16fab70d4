"""Connected components of an edge table, by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to
the smallest node it knows. The edges converge to one star per component
whose centre is the smallest id, usually within a handful of rounds. A round
is two partially aggregated minima and two joins; no component, however
large, is gathered in one task, and each round is checkpointed to the shared
folder so that lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = both.where("b > a")
    return larger.join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(centre, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(centre.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable over links in either
    direction. Repeated links and links of a node to itself change nothing;
    nodes linked only to themselves, and null ids, are left out.
    """
    work_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        # Oriented from the larger to the smaller id throughout.
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
