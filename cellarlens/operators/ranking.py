"""Ordering helpers: deterministic ranking keys, global and per-group top-k.

Scores are ranked on their value rounded to six decimals so that sums whose
last bits depend on the order of a distributed aggregation still tie, and
ties are broken by a key so that every ranking is total and reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def rounded_desc(column: str) -> Column:
    """Descending on the rounded value, nulls last."""
    return F.desc_nulls_last(F.round(F.col(column), SCORE_DECIMALS))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The best ``k`` rows under ``order`` with a 1-based ``rank``.

    ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: every task
    keeps its own best ``k`` and only those reach the final merge, so the
    window that numbers them sees at most ``k`` rows. ``k=None`` ranks all
    rows, through a range-partitioned sort rather than one task.
    """
    if k is None:
        # Global numbering of every row: a sort by range partitions, then a
        # per-partition offset; no single-partition window.
        return _number_sorted(df, order, rank_col)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _number_sorted(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Number the rows of a globally sorted DataFrame 1..n without one big task.

    The range-partitioned sort is materialised once (a reliable checkpoint in
    the shared folder) together with ``monotonically_increasing_id``, whose
    upper bits are the partition index and lower bits the row's position in
    it. Per-partition counts - one row per partition - give each partition
    its offset, which is broadcast back.
    """
    from cellarlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    marked = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint(eager=True))
    offsets = (marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.sum("_n").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset")))
    return (marked.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
            .drop("_mid", "_part", "_pos", "_offset"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The best ``k`` rows of every group, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a group with millions of candidates sends at
    most ``k`` rows per map task to its reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))
