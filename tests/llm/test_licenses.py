"""The licence scan held against a plain search over lists of words."""

from __future__ import annotations

import re

import pytest

from helpers import sf_dir
from marquee.llm import licenses, queries

# Made-up texts with notices that touch, repeat or nearly match.
TEXTS = [
    None, "", " .,; ", "under the MIT license", "Released under the MIT License. UNDER\n\nTHE... mit-license!",
    "under the mit licenses, under theé mit license", "cc by nc by nc cc by nc", "Licensed under CC BY-NC 4.0.",
    "xcc by nc", "Apache License, Version 2.0 and apache license version 20", "İ under the mit license ı",
    "no notice at all", "cc by nc " * 5000, "a" * 100000, "\x00under the mit license\x7f",
]


def plain_places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = []
    for phrase in licenses.NOTICES:
        parts = phrase.split()
        places += [(i, phrase) for i in range(len(words)) if words[i] == parts[0] and words[i : i + len(parts)] == parts]
    return len(words), sorted(places)


def test_notices_equal_a_plain_search(spark):
    rows = [(i, t, "key", 7, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "key", 7, "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, `key` string, n_words int, labels string").repartition(3)
    got = licenses.scan_licenses(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        n_words, places = plain_places(TEXTS[3 if r.doc_id is None else r.doc_id])
        assert (r.n_words, [tuple(n) for n in r.notices]) == (n_words, places)
        assert r.labels == sorted({licenses.NOTICES[p] for _, p in places})
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_whole_table_equals_a_plain_search(spark):
    folder = sf_dir("odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = queries.document_licenses(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        n_words, places = plain_places(texts[r.doc_id])
        main = [(at, p) for at, p in places if p in queries.MAIN_NOTICES]
        starts = [at for at, _ in main]
        assert (r.n_words, r.n_base) == (n_words, len(main))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({licenses.NOTICES[p] for _, p in main}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize(
    ("expression", "names", "strict"),
    [
        ("MIT", "mit", 0.2),
        ("Apache-2.0 OR GPL-3.0-or-later", "apache-2", 0.2),
        ("GPL-3.0-only OR MIT AND CC-BY-NC-4.0", "gpl-3", 0.8),
        ("(GPL-3.0-only OR MIT) AND CC-BY-NC-4.0", "cc-by-nc mit", 1.0),
        ("GPL-2.0+ WITH Classpath-exception-2.0 AND MIT", "gpl-2 mit", 0.5),
        ("MIT AND GPL-2.0-only WITH GCC-exception-2.0 OR ISC", "isc", 0.2),
        ("MIT AND", "mit", 0.2),
        ("(MIT", "", 0.0),
        (")", "", 0.0),
        ("House-Rules-1.0", "unknown", 1.0),
        ("MIT\nAND GPL-2.0-only", "mit", 0.2),
        ("MIT */ more words", "mit", 0.2),
        ("(" * 5000 + "MIT" + ")" * 5000, "mit", 0.2),
    ],
)
def test_expressions_are_evaluated(expression, names, strict):
    found = licenses.find_expressions(f"/* SPDX-License-Identifier: {expression}".encode())
    assert len(found) == bool(names)
    for tokens in found:
        labels, restriction = licenses.evaluate(tokens)
        assert (" ".join(sorted(labels)), restriction) == (names, strict)


def test_tags_add_labels_and_the_strictest_licence_sets_the_score(spark):
    text = "License-Expression: MIT OR AGPL-3.0-only\nsome text under CC BY-NC 4.0\nSPDX-License-Identifier: \n"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.expressions, row.labels, row.score) == (["mit or agpl-3.0-only"], ["cc-by-nc", "mit"], 1.0)
