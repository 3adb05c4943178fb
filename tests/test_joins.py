"""Joins that spread the rows of hot keys, and neighbours of repeated vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlens.operators import joins


@pytest.fixture
def ratings(spark):
    """One wine with 600 of 1,000 ratings, a few without a wine."""
    return spark.range(1000).select(
        F.when(F.col("id") < 600, 1).when(F.col("id") < 990, F.col("id") % 40).cast("long").alias("wine_id"),
        F.col("id").alias("user_id"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_plain_join(spark, ratings, monkeypatch, how):
    monkeypatch.setattr(joins, "PIECE_ROWS", 50)
    wines = spark.createDataFrame([(i, f"wine {i}") for i in range(0, 40, 3)] + [(1, "hot"), (None, "none")],
                                  "wine_id long, wine_name string")
    got = joins.spread_join(ratings, wines, "wine_id", how)
    expected = ratings.join(wines, "wine_id", how)
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_no_task_gets_a_whole_hot_key(spark, ratings, monkeypatch):
    monkeypatch.setattr(joins, "PIECE_ROWS", 50)
    wines = spark.range(40).select(F.col("id").alias("wine_id"), F.lit("w").alias("wine_name"))
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = (joins.spread_join(ratings, wines, "wine_id").where("wine_id = 1")
                 .groupBy(F.spark_partition_id()).count().collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in tasks) == 600 + 10  # 10 more have id % 40 = 1
    assert max(r["count"] for r in tasks) < 400
