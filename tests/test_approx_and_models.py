"""Jobs whose answers are estimates or fitted models, checked against
brute-force answers computed with pandas over the same tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cellarlens.plans import approx


@pytest.fixture(scope="module")
def ratings(sf001):
    return pd.read_parquet(f"{sf001}/wine_ratings.parquet")


def test_distinct_raters_within_bounds(spark, sf001, ratings):
    exact = ratings[ratings.rating.notna()].groupby("wine_id").user_id.nunique()
    est = approx.approx_distinct_raters(spark, sf001).toPandas().set_index("wine_id").raters
    assert set(est.index) == set(exact.index)
    for w, n in exact.items():
        assert abs(est[w] - n) <= (1 if n < 20 else 0.05 * n), (w, n, est[w])


def test_rating_quantiles_within_rank_error(spark, sf001, ratings):
    got = approx.approx_rating_quantiles(spark, sf001).toPandas().set_index("wine_id")
    for w, values in ratings[ratings.rating.notna()].groupby("wine_id").rating:
        v = np.sort(values.to_numpy())
        n = len(v)
        assert got.loc[w, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got.loc[w, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (w, q)


def test_heavy_hitters(spark, sf001, ratings):
    values = ratings[ratings.rating.notna()]
    total = len(values)
    exact = values.groupby("wine_id").size()
    got = approx.approx_heavy_hitter_wines(spark, sf001).toPandas().set_index("wine_id").est_rows
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got.index
        if n < 0.009 * total:
            assert w not in got.index
    for w, e in got.items():
        assert abs(e - exact[w]) <= 0.001 * total


def test_vote_threshold_estimate(spark, sf001, ratings):
    wines = set(pd.read_parquet(f"{sf001}/wines.parquet").wine_id)
    users = set(pd.read_parquet(f"{sf001}/wine_users.parquet").user_id)
    pairs = (ratings.dropna(subset=["rating"]).drop_duplicates()
             .groupby(["wine_id", "user_id"]).rating.mean().reset_index())
    pairs = pairs[pairs.wine_id.isin(wines) & pairs.user_id.isin(users)]
    per_wine = pairs.groupby("wine_id").rating.agg(["size", "mean"])
    v = np.sort(per_wine["size"].to_numpy())
    n = len(v)
    row = approx.approx_vote_threshold(spark, sf001).first()
    assert row.rated_wines == n
    assert row.c == pytest.approx(per_wine["mean"].mean())
    target = math.ceil(0.75 * n)
    ranks = [i + 1 for i, x in enumerate(v) if x == row.m]
    assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
    assert row.qualified_wines == int((v >= row.m).sum())
