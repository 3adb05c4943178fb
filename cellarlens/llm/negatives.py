"""Mine hard negatives: vectors of another label that score just below a positive.

A row's score is its inner product with the anchor, in whole numbers after each
component has been scaled and rounded down. An anchor's positives are its best
rows of the same label. Each positive asks for the best rows of other labels in
a window of scores, from ``low`` to ``high`` hundredths of the positive's own.

The windows of one anchor overlap, so none is searched by itself. The upper
limits of its positives split the scores into disjoint slots; every task keeps
the best few rows per slot, and so does every merge of tasks. A window is then
read from its own slot downwards: slots that follow each other hold ever lower
scores, so their rows joined in order are already ranked.

Anchors meet the other rows in blocks of bounded size, spread evenly over
tasks. While positives are sought, only rows of one bucket of labels meet, and
a label that many rows share is split into many blocks.

Defined cases: rows with a null label, id or vector and rows with a null or
non-finite component take no part; vectors of different lengths have no score;
of rows that share an id the one with the smallest label, then vector, counts;
equal scores are ranked by id; scores beyond the range of a long count as its
limit; an anchor without positives and an empty table give no rows; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarlens.llm.runtime import ship_package, stored

POSITIVES = 5
NEGATIVES = 10
SCALE = 256
LOW, HIGH = 30, 90
ROWS = 16384
ANCHORS = 2048
LABEL_BUCKETS = 1024
SIDE_BY_SIDE = 256
FOUND = "anchor_id long, slot long, score long, vec_id long"
FOUND_NOTHING = pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "slot", "score", "vec_id")})
LONGS = np.iinfo(np.int64)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, by the fastest type that holds them."""
    reach = np.sqrt((anchors ** 2).sum(1).max(initial=0) * (rows ** 2).sum(1).max(initial=0))
    if reach < 1 << 23:
        return (anchors.astype(np.float32) @ rows.astype(np.float32).T).astype(np.int64)
    if reach < 1 << 52:
        return (anchors @ rows.T).astype(np.int64)
    whole = [np.array([[int(x) for x in v] for v in side], object).reshape(side.shape) for side in (anchors, rows)]
    return np.clip(whole[0] @ whole[1].T, LONGS.min, LONGS.max).astype(np.int64)


def best(values: np.ndarray, valid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` highest valid values of each row;
    of equal values the one further left."""
    k = min(k, values.shape[1])
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    if (high - low + 1) * values.shape[1] < LONGS.max:
        # One number orders by value, then place, so that a partition suffices.
        order = np.where(valid, (values - low + 1) * values.shape[1] - np.arange(values.shape[1]), 0)
        columns = np.argpartition(-order, k - 1, axis=1)[:, :k]
    else:
        columns = np.stack([np.lexsort((-v.astype(object), ~ok))[:k] for v, ok in zip(values, valid)])
    lines = np.repeat(np.arange(len(values)), k)
    columns = columns.ravel()
    kept = valid[lines, columns]
    return lines[kept], columns[kept]


def _vectors(rows: pa.Table, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The scaled vectors of a table by length, with their row numbers."""
    column = rows.column("embedding").combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        members = np.flatnonzero(sizes == size)
        yield members, flat[starts[members][:, None] + np.arange(size)]


def search(anchors: pa.Table, rows: pa.Table, scale: int, k: int) -> pa.Table:
    """The best ``k`` rows per anchor and slot; anchors without limits seek the
    best rows of their own label, in a single slot."""
    if not len(anchors) or not len(rows):
        return FOUND_NOTHING
    rows = rows.sort_by("vec_id")
    ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
    anchor_ids, anchor_labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
    negatives = "limits" in anchors.column_names
    if negatives:
        slots = anchors.column("limits").combine_chunks().flatten().to_numpy().reshape(len(anchor_ids), -1)
        lowest = anchors.column("lowest").to_numpy()
    found = [[], [], [], []]
    by_length = {v.shape[1]: (members, v) for members, v in _vectors(rows, scale)}
    for members, vectors in _vectors(anchors, scale):
        if vectors.shape[1] not in by_length:
            continue
        places, others = by_length[vectors.shape[1]]
        for start in range(0, len(members), SIDE_BY_SIDE):
            part = members[start:start + SIDE_BY_SIDE]
            score = scores(vectors[start:start + SIDE_BY_SIDE], others)
            same = anchor_labels[part][:, None] == labels[places]
            if negatives:
                upper = slots[part]
                lower = np.column_stack([upper[:, 1:], lowest[part] - 1])
                wanted = [(upper[:, j], ~same & (score <= upper[:, j, None]) & (score > lower[:, j, None])
                           & (score >= lowest[part, None])) for j in range(upper.shape[1])]
            else:
                wanted = [(np.zeros(len(part), np.int64), same & (anchor_ids[part][:, None] != ids[places]))]
            for slot, valid in wanted:
                lines, columns = best(score, valid, k)
                for out, values in zip(found, (anchor_ids[part][lines], slot[lines], score[lines, columns],
                                               ids[places][columns])):
                    out.append(values)
    return pa.table([np.concatenate(v) if v else np.zeros(0, np.int64) for v in found],
                    names=["anchor_id", "slot", "score", "vec_id"])


def hundredths(score: Column, share: int, up: bool = False) -> Column:
    """``share`` hundredths of a score from 0 on, rounded down or up."""
    rest = score % 100
    return F.call_function("div", score - rest, F.lit(100)) * share + F.call_function(
        "div", rest * share + (99 if up else 0), F.lit(100))


def meet(anchors: DataFrame, rows: DataFrame, bucket: Column, scale: int, k: int) -> DataFrame:
    """Search all rows for the anchors of the same bucket, in blocks of bounded size."""
    sizes = rows.groupBy(bucket.alias("bucket")).agg(F.ceil(F.count("*") / ROWS).alias("row_parts"))
    anchor_sizes = anchors.groupBy(bucket.alias("bucket")).agg(F.ceil(F.count("*") / ANCHORS).alias("anchor_parts"))
    grid = sizes.join(anchor_sizes, "bucket")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.withColumn("bucket", bucket).join(F.broadcast(grid.withColumn("parts", F.col(own))), "bucket")
        return placed.select(*(F.col(c).alias(c) for c in side.columns), F.col("bucket").alias("bucket"), part.alias(own[:-1]),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other[:-1]))

    key = ["bucket", "row_part", "anchor_part"]
    return (spread(anchors, "anchor_parts", "row_parts").groupBy(key)
            .cogroup(spread(rows, "row_parts", "anchor_parts").groupBy(key))
            .applyInArrow(lambda left, right: search(left, right, scale, k), FOUND))


def first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each anchor and slot over all blocks."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """The ranked negatives of every anchor and positive.

    ``vectors`` has the columns vec_id, embedding and label; ``is_anchor``
    tells which of them to mine negatives for.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("vec_id", "row.label", "row.embedding"))
    rows = stored(rows, "negatives_rows")
    anchors = rows.where(is_anchor)

    by_label = F.pmod(F.xxhash64("label"), F.lit(LABEL_BUCKETS))
    score = F.col("score")
    asked = (first(meet(anchors, rows, by_label, scale, positives), positives).where(score >= 0)
             .select("anchor_id", F.col("vec_id").alias("positive_id"), score.alias("positive_score"),
                     hundredths(score, high).alias("highest"), hundredths(score, low, up=True).alias("lowest")))
    asked = stored(asked, "negatives_positives")
    limits = asked.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list("highest"), asc=False).alias("limits"), F.min("lowest").alias("lowest"))
    padding = F.array_repeat(F.element_at("limits", -1), F.lit(positives) - F.size("limits"))
    limited = stored(anchors.join(limits.withColumn("limits", F.concat("limits", padding)), "vec_id"),
                     "negatives_anchors")

    by_slot = first(meet(limited, rows, F.lit(0), scale, negatives), negatives)
    ranked = by_slot.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("slot")).alias("slot"), (-score).alias("score"), "vec_id"))).alias("slots"))
    in_window = F.filter("slots", lambda r: (-r["slot"] <= F.col("highest")) & (-r["score"] >= F.col("lowest")))
    return (asked.join(ranked, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score",
                    F.posexplode(F.slice(in_window, 1, negatives)).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"),
                    F.col("negative.vec_id").alias("negative_id"), "positive_score",
                    (-F.col("negative.score")).alias("negative_score")))
