"""Rating pairs: one value per (wine, user), the long form of the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task collapses. Their number bounds the task's memory, so the
# number of tasks follows the ratings and not the session's settings.
TASK_ROWS = 250_000


def collapse_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (wine_id, user_id) with the mean of all its non-null ratings.

    Repeated rows all count: ``rows`` says how many were averaged. Grouping
    is partial per map task, so the shuffle carries at most one row per
    pair and task.
    """
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("wine_id", "user_id")
            .agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("rows")))


def rating_pairs(ratings: DataFrame, wines: DataFrame | None = None,
                 users: DataFrame | None = None) -> DataFrame:
    """The pairs the recommenders use: ``(wine_id, user_id, value)``.

    Non-null ratings are collapsed per (wine, user) to the mean of their
    distinct rows, so an exact repeat of a row counts once while two
    different values for one pair are averaged. When ``wines`` or ``users``
    are given, pairs whose wine or user is unknown are dropped (semi joins,
    which never multiply rows).
    """
    # One shuffle: rows are hash-partitioned by (wine_id, user_id), which
    # already satisfies both steps of the distinct average (per (wine, user,
    # rating), then per (wine, user)). Pairs spread evenly even when one wine
    # or one rater holds a large share of the rows.
    rated = ratings.where(F.col("rating").isNotNull())
    pairs = (rated.repartition(1 + rated.count() // TASK_ROWS, "wine_id", "user_id")
             .groupBy("wine_id", "user_id")
             .agg(F.expr("avg(DISTINCT rating)").alias("value")))
    if wines is not None:
        pairs = pairs.join(wines.select("wine_id"), "wine_id", "left_semi")
    if users is not None:
        pairs = pairs.join(users.select("user_id"), "user_id", "left_semi")
    return pairs.select("wine_id", "user_id", "value")
