"""Factors fitted with one side fixed, and refreshed lists, against exhaustive solutions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from marquee.operators.factors import similar_items

FACTORS = "id long, features array<double>"


def exhaustive(rows: list[tuple[np.ndarray, float]], reg: float = 0.1) -> np.ndarray:
    """The best non-negative factors, from the best solution over every choice of non-zero ones."""
    v, r = np.array([f for f, _ in rows]), np.array([x for _, x in rows])
    rank, best = v.shape[1], (math.inf, np.zeros(v.shape[1]))
    for size in range(rank + 1):
        for used in map(list, itertools.combinations(range(rank), size)):
            x = np.zeros(rank)
            x[used] = np.linalg.solve(v[:, used].T @ v[:, used] + reg * len(r) * np.eye(size), v[:, used].T @ r)
            if (x >= 0).all():
                best = min(best, (((r - v @ x) ** 2).sum() + reg * len(r) * (x**2).sum(), x), key=lambda b: b[0])
    return best[1]


def made_up_ratings(seed: int) -> tuple[list[tuple], dict[int, np.ndarray]]:
    draw = random.Random(seed)
    movies = {m: np.array([draw.choice([0.0, 0.5, 1.0, 2.5]) for _ in range(3)]) for m in range(1, 40)}
    users = [1] * 300 + [draw.randint(2, 60) for _ in range(500)]
    return [(u, draw.randint(1, 45), draw.choice([-1.0, 0.5, 3.0, 4.5])) for u in users], movies


def fitted(rows: list[tuple], fixed: dict[int, np.ndarray], by: int) -> dict[int, np.ndarray]:
    groups = defaultdict(list)
    for row in rows:
        if row[1 - by] in fixed:
            groups[row[by]].append((fixed[row[1 - by]], row[2]))
    return {k: exhaustive(v) for k, v in groups.items()}


def assert_same(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for k, x in want.items():
        assert np.allclose(got[k], x, atol=1e-9), k


def table(df) -> dict[int, list[float]]:
    return {r.id: r.features for r in df.collect()}


def test_similar_items_equal_brute_force(spark):
    movies = {m: [float(m % 3), float(m * 7 % 5), float(m % 2)] for m in range(1, 60)} | {90: [0.0] * 3}
    want = set()
    for m, a in movies.items():
        near = []
        for o, b in movies.items():
            size = math.hypot(*a) * math.hypot(*b)
            near.append((-round(sum(x * y for x, y in zip(a, b)) / size if size else 0.0, 9), o))
        best = sorted(n for n in near if n[1] != m)[:4]
        want |= {(m, rank, o, -s + 0.0) for rank, (s, o) in enumerate(best, 1)}
    got = similar_items(spark.createDataFrame([*movies.items()], FACTORS), 4)
    assert set(map(tuple, got.collect())) == want
