"""Rating pairs on growing tables."""

from __future__ import annotations

from cellarlens.operators import pairs as P


def test_pairs_are_collapsed_by_more_tasks_as_ratings_grow(spark, monkeypatch):
    monkeypatch.setattr(P, "TASK_ROWS", 100)
    ratings = spark.range(2000).selectExpr("id % 50 as wine_id", "id as user_id", "double(3) as rating")
    assert P.rating_pairs(ratings).rdd.getNumPartitions() == 21
