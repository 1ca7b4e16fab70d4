from __future__ import annotations

import datetime as dt
import math
import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["ratings", "rating_lines", "movies", "movie_lines", "movie_csv", "movie_metadata", "viewers", "lookups"]


def sf_dir(name: str) -> str:
    """A scale folder (``sf0.01``, ``odd``...) under the test data root."""
    return os.path.join(DATA_ROOT, name)


def norm(v):
    """Make a value comparable across Spark and DuckDB results."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
