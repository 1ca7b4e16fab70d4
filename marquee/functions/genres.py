"""Genre strings as token arrays, and set similarity between them.

Catalog genres arrive as one pipe-joined string such as ``Action|Sci-Fi``.
Tokens are kept exactly as written: case, inner blanks and empty tokens all
count, so ``drama`` and ``Drama`` are different genres.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GENRE_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_tokens(genres: Column | str) -> Column:
    """Split a pipe-joined genre string into tokens, order and repeats kept.

    A null or empty string gives an empty array rather than ``[""]``.
    """
    g = _col(genres)
    return F.when(g.isNull() | (g == ""), F.array().cast("array<string>")).otherwise(
        F.split(g, r"\|", -1)
    )


def genre_set(genres: Column | str) -> Column:
    """Tokens of a genre string with repeats collapsed (first occurrence order)."""
    return F.array_distinct(genre_tokens(genres))


def primary_genre(tokens: Column | str) -> Column:
    """First token of a token array, or null for an empty array."""
    return F.get(_col(tokens), 0)


def jaccard(a: Column | str, b: Column | str) -> Column:
    """Jaccard similarity of two token arrays treated as sets.

    ``|a ∩ b| / |a ∪ b|``; 0.0 when either side is null or empty. Stays a
    native expression, so it runs inside whole-stage code generation.
    """
    a, b = _col(a), _col(b)
    inter = F.size(F.array_intersect(a, b)).cast("double")
    union = F.size(F.array_union(a, b)).cast("double")
    return F.when(
        a.isNull() | b.isNull() | (F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0)
    ).otherwise(inter / union)
