"""Stable, partitioning-independent hash buckets.

``randomSplit`` and ``sample`` depend on how rows are partitioned, so the same
seed can put a row on different sides in different runs. A bucket computed
from the row's own key does not: every copy of a pair lands on the same side,
on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(seed: int | str, *parts: Column | str, modulo: int = 100) -> Column:
    """``int(md5('<seed>:<part1>:<part2>...')[:8], 16) % modulo`` as a bigint.

    Parts are rendered as their decimal text, so the bucket of ``(42, 7, 9)``
    is that of the string ``'42:7:9'``.
    """
    cols = [F.lit(str(seed))] + [
        (F.col(p) if isinstance(p, str) else p).cast("string") for p in parts
    ]
    digest = F.md5(F.concat_ws(":", *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulo)
