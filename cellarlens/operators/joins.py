"""Equi-joins of many rows with one partner row per key, where a few keys may
hold a large share of the rows (one wine with a tenth of all ratings).

Spark splits such a key at run time only when the skewed side comes straight
from a shuffle of its own. Here the split is part of the join: the rows of a
hot key are dealt over several pieces and its partner row is copied to each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A piece holds this share of all rows, so hot keys have at most
# 2 / PIECE_SHARE pieces in all and their list can be broadcast ...
PIECE_SHARE = 1.0 / 10000
# ... but never fewer rows than this, which one task handles with ease.
PIECE_ROWS = 10000
# Rows without a key match nothing; they are dealt over this many pieces.
NULL_PIECES = 1000


def key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Rows per key, as ``key, _rows``."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))


def spread_join(rows: DataFrame, partners: DataFrame, key: str, how: str = "inner",
                counts: DataFrame | None = None) -> DataFrame:
    """``rows.join(partners, key, how)`` with the rows of hot keys spread over tasks.

    ``how`` is inner, left, left_semi or left_anti. ``counts`` (``key, _rows``)
    may come from a cheaper source than ``rows``; it only decides how rows are
    spread, never which rows are returned.
    """
    counts = key_counts(rows, key) if counts is None else counts
    piece_rows = F.greatest(F.lit(float(PIECE_ROWS)), counts.agg(F.sum("_rows")).scalar() * F.lit(PIECE_SHARE))
    hot = F.broadcast(counts.select(key, F.ceil(F.col("_rows") / piece_rows).cast("int").alias("_pieces"))
                      .where(F.col("_pieces") > 1))
    pieces = F.coalesce(F.col("_pieces"), F.when(F.col(key).isNull(), NULL_PIECES), F.lit(1))
    dealt = (rows.join(hot, key, "left").withColumn("_piece", F.pmod(F.xxhash64(*rows.columns), pieces).cast("int"))
             .drop("_pieces"))
    copied = (partners.join(hot, key, "left")
              .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)))
              .drop("_pieces"))
    return dealt.join(copied, [key, "_piece"], how).drop("_piece")
