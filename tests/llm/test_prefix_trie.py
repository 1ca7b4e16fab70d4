"""The conversation trie held against one built from whole lists of turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from marquee.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, node string, size int"


def plain_trie(turns: list[tuple], turnless: list[int]) -> dict:
    """Each beginning's figures by ``(conv_id, depth)``."""
    convs = defaultdict(list, {c: [] for c in turnless})
    for c, turn, role, text, *_ in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, said in convs.items():
        path = tuple(t[2:] for t in sorted(said))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path) -> tuple[int, int]:
        below = [totals(p) for p in children[path]]
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        return sum(n for n, _ in below) or 1, saved + sum(s for _, s in below)

    return {
        (min(convs), len(path)): (
            min(members[path[:-1]]) if path else None,
            len(convs),
            len(children[path]),
            *totals(path),
            sorted(ends[path]),
        )
        for path, convs in members.items()
    }


def check(spark, turns: list[tuple], turnless: list[int] = ()) -> None:
    extra = spark.createDataFrame([(c,) for c in turnless], "conv_id long") if turnless else None
    nodes, ends = pt.prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(3), extra)
    ending = defaultdict(list)
    for r in ends.collect():
        ending[r.node].append(r.conv_id)
    rows = nodes.collect()
    got = {
        (r.conv_id, r.depth): (
            r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sorted(ending[r.node]),
        )
        for r in rows
    }
    assert len(rows) == len(got)
    assert got == plain_trie(turns, turnless)


def test_random_conversations_equal_the_plain_trie(spark):
    draw = random.Random(5)
    # Made-up turns from a tiny vocabulary, so that many conversations begin alike.
    turns = [
        (c, t, draw.choice(["user", "bot"]) if t > 3 else "user", draw.choice("ab") * draw.choice([1, 1, 1, 3]), "x", 1)
        for c in range(-3, 70)
        for t in range(draw.choice([1, 2, 3, 4, 7, 8, 9, 17]))
    ]
    check(spark, turns, [500, 501, 3])


def test_nulls_repeats_and_ties_have_one_order(spark):
    turns = [
        (1, None, None, None), (1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"),
        (2, None, "", ""), (2, 1, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b"),
        (3, 1, "us", "era"), (4, 1, "user", "a"), (None, 1, "user", "a"), (5, 1, "user", "🙂é" * 9000), (6, 1, "user", "🙂é" * 9000),
    ]
    check(spark, [(*t, None, None) for t in turns])


def test_one_beginning_shared_by_all(spark):
    turns = [(c, t, "user", f"turn {t}", "x", 1) for c in range(3000) for t in range(2 + (c == 7))]
    check(spark, turns)


def test_only_turnless_conversations_and_none_at_all(spark):
    check(spark, [], [4, 2])
    check(spark, [])


def test_digests_of_lists_longer_than_a_chunk(spark, monkeypatch):
    monkeypatch.setattr(pt, "VALUES_PER_CHUNK", 10)
    lists = {"a": list(range(-25, 1000)), "b": [5], None: [3, 40]}
    rows = [(k, v) for k, values in lists.items() for v in values] * 2 + [("c", None)]
    got = pt.digest_lists(spark.createDataFrame(rows, "k string, v long").repartition(4), "k", "v").collect()
    assert {r.k: r.digest for r in got} == {
        k: hashlib.sha256(",".join(map(str, values)).encode()).hexdigest() for k, values in lists.items()
    }
