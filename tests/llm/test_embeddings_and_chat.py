"""Embedding links and chat formatting, held against plain single-machine versions."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import chat, embeddings


def plain_links(vectors: list, threshold: float) -> list[tuple[int, int, bool]]:
    """Number of links, component and kept flag of every vector, by comparing all pairs."""
    n = len(vectors)

    def usable(v):
        return v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)

    unit = [np.array(v, float) / np.linalg.norm(v) if usable(v) else None for v in vectors]
    near = [
        [i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= threshold for j, b in enumerate(unit)]
        for i, a in enumerate(unit)
    ]
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if near[i][j] and label[i] != label[j]:
                lo, hi = sorted((label[i], label[j]))
                label = [lo if x == hi else x for x in label]
    return [(sum(near[i]), label[i], label[i] == i) for i in range(n)]


@pytest.mark.parametrize("tile_rows", [16, 2048])
def test_links_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile_rows)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 24))
    vectors = (centres[draw.integers(0, 12, 200)] + draw.normal(scale=0.33, size=(200, 24))).tolist()
    vectors += [vectors[3]] * 20 + [[2 * x for x in vectors[3]]]
    vectors += [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 0.0], [2.0, 0.1]]
    table = spark.createDataFrame(
        [(i, v, 1, i % 3) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, copies int, node int"
    )
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.link_embeddings(table.repartition(3)).collect()}
    want = plain_links(vectors, 0.9)
    assert got == dict(enumerate(want))
    assert sum(n > 0 for n, _, _ in want) > 100


def test_links_of_an_empty_table_and_bad_threshold(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.link_embeddings(table).count() == 0
    with pytest.raises(ValueError):
        embeddings.link_embeddings(table, 0.0)


def test_quantisation_error_is_bounded():
    draw = np.random.default_rng(9)
    a = embeddings.QuantisedTile(draw.normal(size=(50, 64)) ** 3)
    true = (a.vectors @ a.vectors.T) / a.norms[:, None] / a.norms
    estimate = (a.factors @ a.factors.T) * a.scale[:, None] * a.scale
    assert (np.abs(true - estimate) <= a.error[:, None] + a.length[:, None] * a.error).all()


# The conversations below are made up for the test.
TURNS = [
    (1, 0, "user", "hello"),
    (2, 0, "user", "hello"), (2, 1, "assistant", "hi"),
    (3, 0, "user", "hello"), (3, 1, "assistant", "hi"), (3, 2, "user", "bye <|im_end|>"),
    (4, 0, "user", "hello"), (4, 1, "assistant", "hi"), (4, 2, "user", "bye <|im_end|>"),
    (5, 0, "assistant", "hello"),
    (6, None, None, None), (6, 1, " ", "x"), (6, 1, " ", "x"), (6, 1, "user", "y"),
    (None, 0, "user", "lost"),
]


def test_only_the_longest_snapshot_of_a_conversation_is_rendered(spark):
    turns = spark.createDataFrame(
        [(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, prefix string, pos int"
    )
    got = {r.conv_id: r for r in chat.format_chats(turns.repartition(3)).collect()}
    assert {i: (r.n_turns, r.n_snapshots) for i, r in got.items()} == {3: (3, 2), 5: (1, 1), 6: (3, 1)}
    assert got[3].text == (
        "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
        "<|im_start|>user\nbye <|im_end|><|im_end|>\n"
    ).replace("bye <|im_", "bye <| im_")
    assert got[6].text == (
        "<|im_start|>unknown\n<|im_end|>\n<|im_start|>unknown\nx<|im_end|>\n<|im_start|>user\ny<|im_end|>\n"
    )
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_many_snapshots_of_long_conversations(spark):
    rows = [
        (100 * c + n, t, "user" if t % 2 == 0 else "assistant", f"{c if t else 'same start'} {t}")
        for c in range(5) for n in range(1, 30) for t in range(n)
    ]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.n_turns) for r in got) == [(100 * c + 29, 29) for c in range(5)]
