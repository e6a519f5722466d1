"""Hard negatives against scoring every pair, on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm.hard_negatives import ANCHOR_CODES, CODES, encode, hard_negatives, rotation, score_interval

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, score string, row string"


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor in (a for a in usable if a[0] % every == 0):
        scored = sorted((-max(-2**63 + 1, min(2**63 - 1, sum(a * b for a, b in zip(anchor[1], v)))), i, label) for r in usable
                        for i, v, label in [r] if r is not anchor and len(v) == len(anchor[1]))
        for positive, positive_id, _ in [s for s in scored if s[2] == anchor[2]][:5]:
            hard = [s for s in scored if s[2] != anchor[2] and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            out += [(anchor[0], positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(hard[:10], 1)]
    return sorted(out)


def made_up(kind: str, n: int = 400, length: int = 64) -> list[tuple]:
    rng = random.Random(kind)
    centres = [[rng.gauss(0, 0.12) for _ in range(length)] for _ in range(12)]
    spread = {"groups": 0.08, "loose": 0.3, "copies": 0.0}[kind]
    return [(i, [x + rng.gauss(0, 1) * spread for x in rng.choice(centres)], rng.randrange(4)) for i in range(n)]


@pytest.mark.parametrize("kind,length", [("groups", 64), ("loose", 64), ("copies", 64), ("loose", 100), ("loose", 3)])
def test_negatives_equal_scoring_all_pairs(spark, kind, length):
    rows = [(*r, "clash", "clash", "clash") for r in made_up(kind, length=length)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0)
    expected = brute_force(rows, 20)
    assert expected
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_rows(spark):
    good = made_up("loose", 60)
    odd = [(100, None, 1), (120, [], 1), (140, [None] * 64, 1), (160, [float("nan")] * 64, 1), (180, [float("inf")] * 64, 1),
           (200, [0.5] * 64, None), (220, [1.0, 2.0], 1), (221, [2.0, 2.0], 1), (222, [1.0, 1.0], 2), (None, [0.1] * 64, 1),
           (240, [0.0] * 64, 1), (260, [1e30] * 64, 1), (261, [1e30] * 64, 2), (40, good[3][1], 2), (41, good[3][1], 2)]
    rows = [(*r, None, None, None) for r in good + odd]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 20)
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []


def test_intervals_hold_every_score_and_are_narrow():
    rng = np.random.default_rng(2)
    a, b = np.floor(rng.normal(size=(50, 64)) * 256), np.floor(rng.normal(size=(2_000, 64)) * 256)
    turn = rotation(64, 1)
    low, high = score_interval(encode(a, turn, ANCHOR_CODES), encode(b, turn, CODES), 64)
    exact = a @ b.T
    assert ((low <= exact) & (exact <= high)).all()
    # Between random vectors, scores vary by an eighth of the product of the norms.
    assert (high - low).mean() / 2 < 0.125 * np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)).mean()
