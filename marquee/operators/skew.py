"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third
of a table becomes one task doing a third of the work. ``split_join`` finds
such hot keys and joins their rows without a shuffle: the other side's rows
for the hot keys are broadcast, and the big side's hot rows are joined where
they already are. All other keys take the ordinary shuffle join.

Hot keys are found by counting the big side's keys; every row of both
inputs is joined exactly once, in one of the two parts. A key is hot when it
holds more than ``fraction`` of the rows, so there are at most
``1 / fraction`` hot keys whatever the data. The broadcast side then
holds at most ``rows_per_key / fraction`` rows, where ``rows_per_key`` bounds
the other side's rows per key (one for a keyed table, ``n`` for a top-n
list); callers pass inputs for which that bound holds.

The big side is read three times (count, hot part, rest) and the small side
twice, so both should be table scans or checkpointed results; for joins deep
inside a long plan, adaptive execution's skew-join splitting is the cheaper
tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 1e-3


def hot_keys(big: DataFrame, keys: list[str], fraction: float = HOT_FRACTION) -> DataFrame:
    """Keys holding more than ``fraction`` of the rows of ``big``: at most ``1/fraction``.

    Counts are exact and aggregated partially on each map task, so the pass
    costs a scan of the key columns and a shuffle of per-task counts. Being
    exact, the hot set is the same every time the plan is evaluated, which
    keeps the two parts of ``split_join`` disjoint and complete.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    keyed = big.select(*keys).where(present)
    counts = keyed.groupBy(*keys).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (
        counts.join(F.broadcast(total), how="inner")
        .where(F.col("_n") > F.col("_total") * fraction)
        .select(*keys)
    )


def split_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    fraction: float = HOT_FRACTION,
) -> DataFrame:
    """``big.join(small, on, how)`` with hot keys of ``big`` joined by broadcast.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``: joins in
    which each row of ``big`` is matched independently, so the two parts can
    be computed apart and concatenated.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    hot = F.broadcast(hot_keys(big, keys, fraction))
    big_hot = big.join(hot, keys, "left_semi")
    big_rest = big.join(hot, keys, "left_anti")
    small_hot = small.join(hot, keys, "left_semi")
    hot_part = big_hot.join(F.broadcast(small_hot), keys, how)
    rest_part = big_rest.join(small, keys, how)
    return hot_part.unionByName(rest_part)
