"""Hard negatives against a plain computation of every score."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cellarlens.llm import negatives
from cellarlens.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score int, bucket string"


def plain(rows, is_anchor, scale=256, positives=5, k=10, low=30, high=90):
    """All negatives, from all scores of each anchor."""
    usable = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    whole = {i: [math.floor(x * scale) for x in v] for i, (_, v) in usable.items()}
    out = set()
    for a in filter(is_anchor, usable):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in usable
                        if i != a and len(whole[i]) == len(whole[a]))
        same = [(s, i) for s, i in ranked if usable[i][0] == usable[a][0]][:positives]
        for p, positive in same:
            window = [(s, i) for s, i in ranked if usable[i][0] != usable[a][0] and low * -p <= 100 * -s <= high * -p]
            out |= {(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(window[:k], 1)}
    return out


def made_up(seed, n, size=4, labels=4):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([0.0, 0.25, 0.5, rng.uniform(-1, 1)]) for _ in range(size)],
             rng.choice([0] * labels + list(range(labels))), 1, "x") for i in range(n)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_scores(spark, monkeypatch, seed):
    """Many ties, a label that holds over a third of all rows, and many small blocks."""
    monkeypatch.setattr(negatives, "ROWS", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    rows = made_up(seed, 400)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    expected = plain(rows, lambda i: i % 10 == 0)
    assert len(got) == len(expected) > 1000 and set(got) == expected


def test_odd_rows(spark):
    rows = made_up(3, 60) + [
        (60, None, 1, 1, "x"), (70, [1.0, None, 0.0, 0.0], 1, 1, "x"), (80, [float("nan")] * 4, 1, 1, "x"),
        (90, [float("inf"), 0.0, 0.0, 0.0], 1, 1, "x"), (None, [0.5] * 4, 1, 1, "x"), (100, [0.5] * 4, None, 1, "x"),
        (110, [], 1, 1, "x"), (120, [0.5] * 3, 1, 1, "x"), (121, [0.4] * 3, 1, 1, "x"), (122, [0.3] * 3, 2, 1, "x"),
        (10, [0.5] * 4, 3, 1, "x"), (130, [0.5] * 4, 0, 1, "x"), (130, [0.5] * 4, 0, 1, "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, lambda i: i % 10 == 0)


def test_very_large_components(spark):
    rows = [(i, [5e5 * (1.001 + i), 1.0], i % 2, 1, "x") for i in range(12)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == plain(rows, lambda i: i % 5 == 0)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
