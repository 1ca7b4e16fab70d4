"""Licences that a text states, in notices or in machine-readable tags, and how far they restrict its use.

An Aho-Corasick automaton finds all notice phrases in one pass over a text's
words, and all identifier tags in one pass over its characters. The licence
expression after a tag, such as ``(GPL-2.0-only WITH Classpath-exception-2.0) OR MIT``,
is evaluated by a shunting-yard parser to the licences that a user has to follow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.blocks import map_texts

#: Notice phrases in plain words, with the licence each one states.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "creative commons attribution 4": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: Tags that a licence expression follows.
TAGS = ("spdx-license-identifier:", "license-expression:")

#: How far licences restrict use: 0 not at all, 1 no commercial use or no use without permission.
#: A licence belongs to the longest name here that its own name starts with.
RESTRICTION = {
    "0bsd": 0.0, "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0,
    "apache": 0.2, "bsd": 0.2, "cc-by": 0.2, "isc": 0.2, "mit": 0.2, "zlib": 0.2,
    "epl": 0.5, "lgpl": 0.5, "mpl": 0.5,
    "agpl": 0.8, "cc-by-sa": 0.8, "gpl": 0.8,
    "all-rights-reserved": 1.0, "cc-by-nc": 1.0, "cc-by-nd": 1.0,
}
UNKNOWN = "unknown"
#: An exception, as in ``GPL-2.0-only WITH Classpath-exception-2.0``, leaves at most this much.
WITH_EXCEPTION = 0.5

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
LOWER_CASE = bytes.maketrans(_UPPER, _LOWER)
_NO_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
#: Words are runs of letters, digits and non-ASCII characters.
WORDS_ONLY = bytes.maketrans(_UPPER + _NO_WORD, _LOWER + b" " * len(_NO_WORD))
_BLANKS = re.compile(rb" {2,}")


def restriction(license: str) -> float:
    """How far a licence restricts use; unknown ones count as not to be used."""
    known = [name for name in RESTRICTION if license == name or license.startswith(name + "-")]
    return RESTRICTION[max(known, key=len)] if known else 1.0


def license_name(identifier: str) -> str:
    """A short name for a lower-case licence identifier: without ``.0``, ``-only``, ``-or-later`` or ``+``.

    Creative Commons licences lose their version, and unknown licences get one common name.
    """
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier)
    name = re.sub(r"-[\d.]+$", "", name) if name.startswith("cc") else re.sub(r"\.0$", "", name)
    return name if any(name == k or name.startswith(k + "-") for k in RESTRICTION) else UNKNOWN


def read_expression(text: str, at: int = 0) -> list[str]:
    """Tokens of the longest well-formed licence expression in lower-case ``text`` from ``at``, within its line."""
    tokens: list[str] = []
    depth = whole = 0
    operand_next = True
    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        if (token == "(" or token not in (")", *PRECEDENCE)) != operand_next:
            break
        depth += (token == "(") - (token == ")")
        if depth < 0:
            break
        tokens.append(token)
        operand_next = token == "(" or token in PRECEDENCE
        if depth == 0 and not operand_next:
            whole = len(tokens)
    return tokens[:whole]


def evaluate(tokens: list[str]) -> tuple[frozenset[str], float]:
    """The licences to follow under a well-formed expression, and how far they restrict use.

    ``and`` asks for both sides, ``or`` lets the user choose the side that
    restricts less (the first of equals), and ``with`` softens a licence by an exception.
    """
    values: list[tuple[frozenset[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], min(left[1], WITH_EXCEPTION)))
        elif operator == "and":
            values.append((left[0] | right[0], max(left[1], right[1])))
        else:
            values.append(min(left, right, key=lambda side: side[1]))

    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                apply()
            waiting.append(token)
        else:
            name = license_name(token)
            values.append((frozenset([name]), restriction(name)))
    while waiting:
        apply()
    return values[0]


@lru_cache(maxsize=4)
def _automaton(patterns: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern in patterns:
        automaton.add_word(pattern, pattern)
    automaton.make_automaton()
    return automaton


def find_notices(text: bytes, phrases: tuple[str, ...]) -> tuple[int, list[tuple[int, str]]]:
    """The number of words, and ``(word, phrase)`` for each place where a phrase stands, in order."""
    words = _BLANKS.sub(b" ", b" " + text.translate(WORDS_ONLY) + b" ")
    # Latin-1 keeps one character a byte. Blanks around phrases keep them from starting or ending inside a word.
    found = [
        (end + 1 - len(p), p[1:-1])
        for end, p in _automaton(tuple(f" {p} " for p in phrases)).iter(words.decode("latin-1"))
    ]
    blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32) if found else np.zeros(0, int)
    places = np.searchsorted(blanks, [at for at, _ in found]).tolist()
    return words.count(b" ") - 1, sorted(zip(places, (p for _, p in found)))


def find_expressions(text: bytes) -> list[list[str]]:
    """The licence expression after each tag, in order; tags without one are left out."""
    lower = text.translate(LOWER_CASE).decode("latin-1")
    expressions = [read_expression(lower, end + 1) for end, _ in _automaton(TAGS).iter(lower)]
    return [e for e in expressions if e]


def scan_licenses(
    docs: DataFrame, notices: dict[str, str] = NOTICES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_words, notices, expressions, labels, score)`` for every row of ``docs``.

    ``notices`` maps phrases, in lower-case words with single blanks, to
    licences. In the result it lists ``(word, phrase)`` for every place where a
    phrase's words stand one after another, counting words from 0; places may
    overlap. ``expressions`` holds the licence expression after each tag in lower
    case. ``labels`` are the distinct licences that notices state or expressions
    ask to follow, sorted. ``score`` says how far the strictest of them restricts
    use, 0 where a text states none.

    A null text counts as empty. Rows stay one to one, null and repeated keys
    included; other columns are neither read nor returned.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    found = StructType.fromDDL(
        "n_words bigint, notices array<struct<word: bigint, phrase: string>>, expressions array<string>, "
        "labels array<string>, score double"
    )
    schema = StructType([rows.schema["key"], *found.fields])
    phrases = tuple(notices)

    def scan(text: bytes) -> dict:
        n_words, places = find_notices(text, phrases)
        expressions = find_expressions(text)
        stated = [(frozenset([name]), restriction(name)) for name in {notices[p] for _, p in places}]
        stated += map(evaluate, expressions)
        return {
            "n_words": n_words,
            "notices": [{"word": word, "phrase": phrase} for word, phrase in places],
            "expressions": [" ".join(e) for e in expressions],
            "labels": sorted(frozenset().union(*(names for names, _ in stated))),
            "score": max((strict for _, strict in stated), default=0.0),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            rows = pa.array([scan(t.as_py()) for t in texts], found_type)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *rows.flatten()], schema.names)

    found_type = pa.struct(
        [
            ("n_words", pa.int64()),
            ("notices", pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string())]))),
            ("expressions", pa.list_(pa.string())),
            ("labels", pa.list_(pa.string())),
            ("score", pa.float64()),
        ]
    )
    return map_texts(rows, run, schema).withColumnRenamed("key", key)
