"""Token alignment held against a plain version that walks over every byte of a text."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from helpers import sf_dir
from marquee.llm import alignment, queries

JSON = queries.tokenizer_file(queries.TOKENIZER_FILE)
PIECES = queries.tokenizer_file(queries.PIECES_FILE)

# Made-up texts that are hard to cut or to give back.
ODD_TEXTS = [
    None, "", " ", "   ", "\n", "a", "A b", "a  b   c ", " a", "a \n b\n", "it's we'll", "naïve café – “quoted” x y\u0085z",
    "数据 処理 한국어 🙂🙂 👩‍👩‍👧", "x" * 3000, "<|endoftext|> in <s> text </s> <0x0A>", "a ▁ b ▁c", "▁", "ends 　",
    "\x1c \x1f\x00 control", "word " * 4000, "the same text", "the same text", "﻿mark", "tab\tand  tab \t end",
]


def plain_alignment(texts: dict) -> dict:
    """Every result column by key, from whole texts and per-byte owners."""
    one, two = Tokenizer.from_file(JSON), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    found = {}
    for key, text in texts.items():
        whole = (" " + (text or "")).encode()
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = two.encode(text or "")
        raw_a = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in a]
        raw_b = [
            bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or b"".join(raw_a) != whole or b"".join(raw_b) != whole:
            found[key] = None
            continue
        owner_a = [k for k, r in enumerate(raw_a) for _ in r]
        owner_b = [k for k, r in enumerate(raw_b) for _ in r]
        links = Counter((a[i], b[j]) for i, j in set(zip(owner_a, owner_b)))
        groups, i, j = [], 0, 0
        for at in range(len(whole)):
            last = at + 1 == len(whole)
            if last or (owner_a[at] != owner_a[at + 1] and owner_b[at] != owner_b[at + 1]):
                x, y = owner_a[at] + 1, owner_b[at] + 1
                groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
                i, j = x, y
        found[key] = (len(a), len(b), groups, links)
    holders = Counter(pair for f in found.values() if f for pair in f[3])
    highest: dict = {}
    for (i, _), n in holders.items():
        highest[i] = max(n, highest.get(i, 0))
    return {
        key: (0, 0, 0, 0, 0, 0, "")
        if f is None
        else (
            f[0],
            f[1],
            len(f[2]),
            sum(f[3].values()),
            sum(n for (i, j), n in f[3].items() if holders[i, j] == highest[i]),
            sum(n * holders[pair] for pair, n in f[3].items()),
            ";".join(f[2]),
        )
        for key, f in found.items()
    }


def columns(row, groups: str) -> tuple:
    return (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row[groups])


@pytest.mark.parametrize("share", [alignment.HOT_SHARE, 0.02, 2.0])
def test_odd_texts_equal_the_plain_version(spark, monkeypatch, share):
    monkeypatch.setattr(alignment, "HOT_SHARE", share)
    rows = [(i, t, "pair", 1, "key") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `key` string, links int, pieces string").repartition(3)
    got = {r.doc_id: columns(r, "groups") for r in alignment.rate_links(alignment.align_tokens(docs, JSON, PIECES)).collect()}
    assert got == plain_alignment(dict(enumerate(ODD_TEXTS)))


def test_whole_table_equals_the_plain_version(spark):
    folder = sf_dir("odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = {
        key: (*row[:6], row[6] and hashlib.sha256(row[6].encode()).hexdigest())
        for key, row in plain_alignment(texts).items()
    }
    got = queries.document_alignment(spark, folder).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: columns(r, "groups_sha256") for r in got} == want


def test_rows_with_null_and_repeated_keys_stay_apart(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    got = alignment.rate_links(alignment.align_tokens(docs, JSON, PIECES)).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in got) == [(0, 1, 4), (0, 2, 5), (1, 1, 4), (1, 1, 4)]


def test_empty_table_and_texts_without_tokens(spark):
    for rows in ([], [(1, None), (2, "")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = alignment.rate_links(alignment.align_tokens(docs, JSON, PIECES)).collect()
        assert [columns(r, "groups") for r in got] == [(0, 0, 0, 0, 0, 0, "")] * len(rows)
