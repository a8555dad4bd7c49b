"""Mined negatives against brute force on small made-up vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keelson.llm import hard_negatives as mining

VECTORS = "id long, label int, vector array<long>, block string, score string"


def _brute_force(rows: dict[int, tuple[int, list[int]]], anchors) -> set[tuple]:
    out = set()
    for a in anchors:
        label, vector = rows[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in rows.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == label][:5]:
            fits = [i for i in order if rows[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:10], start=1)}
    return out


@pytest.mark.parametrize("spread,step", [(40, 16), (3, 64), (0, 2048)])
def test_mined_negatives_equal_brute_force(spark, monkeypatch, spread, step):
    monkeypatch.setattr(mining, "STEP_ROWS", step)
    rng = random.Random(spread)
    centres = [[rng.randint(-60, 60) for _ in range(7)] for _ in range(5)]
    rows = {i: (rng.randint(0, 3), [c + rng.randint(-spread, spread) for c in rng.choice(centres)]) for i in range(900)}
    rows |= {1000: (8, [1, 2]), 1001: (1, []), 1002: (1, [0] * 7), 1003: (2, [5])}
    docs = spark.createDataFrame(
        [(i, label, v, "x", "y") for i, (label, v) in rows.items()]
        + [(4, 9, rows[4][1], "x", "y"), (None, 1, [1], None, None), (2000, None, [1], None, None), (2001, 1, None, None, None),
           (2002, 1, [None, 3], None, None)], VECTORS)
    got = mining.mine_hard_negatives(docs, F.col("id") % 50 == 0).collect()
    expected = _brute_force(rows, [i for i in rows if i % 50 == 0])
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_vectors(spark):
    assert mining.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("id") == 1).isEmpty()
