"""Title parsing: search key, display title and release year.

Catalog titles usually look like ``Name (YYYY)``, optionally with an
alternate title in parentheses before the year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One trailing "(dddd)" group, and the blanks before it.
_TRAILING_YEAR = r"(?s)^(.*?)\s*\((\d{4})\)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(s: Column | str) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(s), r"^\s+|\s+$", "")


def search_key(title: Column | str) -> Column:
    """Text before the first ``(``, trimmed: the key used to look a title up."""
    return trim_blanks(F.substring_index(_col(title), "(", 1))


def display_title(title: Column | str) -> Column:
    """Trimmed title without one trailing ``(dddd)`` year group."""
    t = trim_blanks(title)
    return F.when(t.rlike(_TRAILING_YEAR), F.regexp_extract(t, _TRAILING_YEAR, 1)).otherwise(t)


def release_year(title: Column | str) -> Column:
    """The four digits of a trailing ``(dddd)`` group as an int, else null."""
    t = trim_blanks(title)
    return F.when(t.rlike(_TRAILING_YEAR), F.regexp_extract(t, _TRAILING_YEAR, 2).cast("int"))
