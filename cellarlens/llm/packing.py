"""Pack tokenised documents into sequences of a fixed length, best two fit.

A bin is filled greedily, the longest piece that fits first. Then its
smallest piece is exchanged for two unpacked pieces if they fill the widened
gap more tightly. Pieces of one length are interchangeable, so the plan is
made on the number of pieces of each length, at most as many numbers as the
capacity, and one pattern of lengths serves as many bins as its pieces last.
Pieces then take their places by their rank among those of equal length.

Defined cases: a null or empty text is a piece that holds only the end id;
repeated rows are packed as often as they occur; an empty table gives no
rows; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarlens.llm.runtime import partitions_for, ship_package, stored
from cellarlens.llm.texts import text_blocks
from cellarlens.llm.tokens import encode, vocabulary_text

CAPACITY = 2048
END_ID = 0
RANK_BITS = 44


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                 tokenizer: str | None = None) -> DataFrame:
    """Each document's ids with ``end_id`` after them, in pieces of at most
    ``capacity``: only a longer document is cut, and only its first piece may
    then be shorter. Returns doc_id, piece, start, length, ids_crc32."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary_text(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for doc, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                ids = np.append(encode(shared.value, text), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc, i, a, b - a, crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Bins for ``counts`` pieces of each length.

    Returns ``(times, [(length, how many in each bin), ...])`` patterns that
    use up every piece.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths = np.flatnonzero(left)
    patterns = []
    while len(lengths):
        used: dict[int, int] = {}
        gap = capacity
        at = len(lengths) - 1
        while at >= 0 and gap:
            length = int(lengths[at])
            if take := min(gap // length, int(left[length])):
                used[length] = take
                gap -= take * length
            at = min(at - 1, int(np.searchsorted(lengths, gap, "right")) - 1)
        if gap and sum(used.values()) > 1:
            smallest = min(used)
            room = gap + smallest
            free = left[lengths] - np.array([used.get(int(x), 0) for x in lengths])
            usable = lengths[(free > 0) & (lengths < room)]
            if len(usable):
                partner = np.searchsorted(usable, room - usable, "right") - 1
                single = {int(x) for x, f in zip(lengths, free) if f == 1}
                partner -= (partner == np.arange(len(usable))) & np.isin(usable, list(single))
                total = np.where(partner >= 0, usable + usable[partner], 0)
                best = int(total.argmax())
                if total[best] > smallest:
                    used[smallest] -= 1
                    for length in (int(usable[best]), int(usable[partner[best]])):
                        used[length] = used.get(length, 0) + 1
                    used = {k: v for k, v in used.items() if v}
        times = min(int(left[k]) // v for k, v in used.items())
        for k, v in used.items():
            left[k] -= times * v
        patterns.append((times, sorted(used.items(), reverse=True)))
        lengths = lengths[left[lengths] > 0]
    return patterns


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: a gapless number from 0 among the pieces of equal length.

    Each length is numbered in several parts, so that a length that many
    copies share is not one task's work."""
    parts = partitions_for(pieces)
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    sizes = split.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = split.withColumn("inside", F.row_number().over(inside) - 1)
    return (numbered.join(offsets, ["length", "part"])
            .withColumn("rank", F.col("inside") + F.col("before")).drop("part", "inside", "before"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, sequence, taken = [], 0, dict.fromkeys(counts, 0)
    for times, pattern in plan_bins(counts, capacity):
        offset = 0
        for length, each in pattern:
            runs.append(((length << RANK_BITS) + taken[length], each, sequence, offset))
            taken[length] += times * each
            offset += each * length
        sequence += times
    runs.sort()
    shared = pieces.sparkSession.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 4))
    kept = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, each, first, offset = shared.value.T
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(key, (length << RANK_BITS) + rank, "right") - 1
            inside = rank - (key[run] & ((1 << RANK_BITS) - 1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(first[run] + inside // each[run]),
                 pa.array(offset[run] + inside % each[run] * length)],
                [*kept, "sequence_id", "offset"])

    ranked = ranked_by_length(pieces).select(*pieces.columns, "rank")
    return ranked.mapInArrow(place, ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long")


def packed_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences, one row per piece."""
    pieces = stored(token_pieces(docs, capacity, tokenizer=tokenizer), "token_pieces")
    return pack(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2,048 ids."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
