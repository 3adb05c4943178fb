"""Approximate summaries cheap enough for the whole rating table: distinct
raters (HyperLogLog), rating quantiles and the vote threshold (Greenwald-
Khanna summaries), and heavy-hitter wines (a frequent-items sketch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.operators import stats as S
from cellarlens.plans.popularity import known_pairs
from cellarlens.sources.tables import Tables

# Log2 of the buckets of the distinct-count sketch (standard error about 0.8%).
# The sketch starts small, so wines with few raters take little memory.
DISTINCT_BUCKETS = 14
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Values that the frequent-items sketch follows at a time.
HEAVY_COUNTERS = 10000
# Report wines whose estimate reaches this share of all rows.
HEAVY_SHARE = 0.0095


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per wine with a non-null rating."""
    ratings = Tables(spark, data_dir).wine_ratings.where(F.col("rating").isNotNull())
    return ratings.groupBy("wine_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_BUCKETS)).cast("long").alias("raters"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wine: exact count and approximate median and 90th percentile."""
    ratings = Tables(spark, data_dir).wine_ratings.where(F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return (ratings.groupBy("wine_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("wine_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_vote_threshold(spark: SparkSession, data_dir: str, q: float = 0.75) -> DataFrame:
    """The ranking prior with ``m`` estimated by a quantile summary."""
    t = Tables(spark, data_dir)
    stats = S.rating_stats(known_pairs(t.wines, t.wine_ratings, t.wine_users))
    prior = stats.agg(F.avg("vote_average").alias("c"),
                      F.percentile_approx("vote_count", q, QUANTILE_ACCURACY).cast("double").alias("m"),
                      F.count(F.lit(1)).alias("rated_wines"))
    qualified = stats.where(F.col("vote_count") >= prior.select("m").scalar()).agg(F.count(F.lit(1)))
    return prior.select("c", "m", F.col("rated_wines").cast("long"),
                        qualified.scalar().cast("long").alias("qualified_wines"))


def heavy_hitters(values: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Values holding at least ``share`` of all rows, with estimated counts, from
    one frequent-items sketch in one pass."""
    most = int(1 / share) + 1  # no more values can hold that share
    sketch = values.agg(F.expr(f"approx_top_k(wine_id, {2 * most}, {HEAVY_COUNTERS})").alias("top"), F.count("*").alias("total"))
    return (sketch.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * F.lit(share))
            .select(F.col("item").alias("wine_id"), F.col("count").alias("est_rows")))


def approx_heavy_hitter_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wines holding a large share (about 1% or more) of all ratings."""
    ratings = Tables(spark, data_dir).wine_ratings.where(F.col("rating").isNotNull())
    return heavy_hitters(ratings)
