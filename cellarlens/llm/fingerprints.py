"""Fingerprints of texts by locally consistent parsing.

Deterministic coin tossing compares each symbol with its left neighbour and
keeps only the lowest bit at which the two differ; after three rounds the labels
are tiny, and phrases begin at their local minima. Each phrase gets a hash of its
symbols as its name, and the names are parsed in the same way. Where phrases
begin depends on a few neighbours only, so equal passages get equal phrases
wherever they stand. The fingerprint keeps 64 minimum hashes over the phrase
names of the higher levels; the share of equal ones estimates how many phrases
two texts have in common.

Defined cases: a null text counts as empty; all empty texts share one
fingerprint; rows with equal ``doc_id`` follow each other by text; a table with
one row is its own next document; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarlens.llm.runtime import ship_package, stored
from cellarlens.llm.texts import mix, range_hashes, text_blocks

SLOTS = 64
LEVELS = 5
#: Phrases of lower levels are too short to tell texts apart.
FIRST_LEVEL = 2
BLOCK_BYTES = 1 << 20
_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, (SLOTS, 2)).astype(np.uint32) * 2 + 1


def toss_coins(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Small labels that differ between neighbours, from symbols that do.

    ``begins`` marks the first symbol of each text, which has no neighbour."""
    for _ in range(3):
        differ = symbols.copy()
        differ[1:] ^= symbols[:-1]
        differ[begins] = 1
        place = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        symbols = place * np.uint64(2) + (symbols >> place & np.uint64(1))
    return symbols


def parse(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of every text, and the phrases before each one's end
    (``ends`` and the result have one more entry than texts, the first 0)."""
    begins = np.zeros(len(symbols) + 1, bool)
    begins[ends] = True
    begins = begins[:-1]
    run = begins.copy()
    run[1:] |= symbols[1:] != symbols[:-1]
    runs = np.flatnonzero(run)  # a run of equal symbols counts as one
    labels = toss_coins(symbols[runs], begins[runs])
    start = begins[runs].copy()
    start[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~begins[runs][2:]
    first = runs[start]
    return range_hashes(symbols, first, np.append(first[1:], len(symbols))), np.searchsorted(first, ends)


def shortened(minima: np.ndarray) -> np.ndarray:
    """16 bits of each minimum, mixed first: the minima of long texts are all small."""
    return (mix(minima.astype(np.uint64) + np.uint64(1)) >> np.uint64(48)).astype(">u2")


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of SLOTS 16-bit values for each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
    out = np.full((len(texts), SLOTS), np.iinfo(np.uint32).max, np.uint32)
    some = np.flatnonzero(np.diff(ends))
    symbols = points
    for level in range(1, LEVELS + 1 if len(some) else 0):
        symbols, ends = parse(symbols, ends)
        if level >= FIRST_LEVEL:
            short = (symbols >> np.uint64(32)).astype(np.uint32)
            for slot, (factor, shift) in enumerate(_FACTORS):
                out[some, slot] = np.minimum(out[some, slot], np.minimum.reduceat(short * factor + shift, ends[some]))
    return shortened(out)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values in each pair of fingerprints."""
    return (a == b).mean(1)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of another one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare(ids: pa.Array, texts: list[str], following: list[str], own: np.ndarray, other: np.ndarray) -> list[pa.Array]:
    """The columns of RESULT, given the fingerprints of both lists of texts."""
    changed = [edited(t, f) for t, f in zip(texts, following)]
    marks = fingerprints(changed)
    return [ids, pa.array([len(t) for t in texts], pa.int64()), pa.array([sha256(t.encode()).hexdigest() for t in changed]),
            pa.array([m.tobytes().hex() for m in own]), pa.array([m.tobytes().hex() for m in marks]),
            pa.array(likeness(own, marks)), pa.array(likeness(own, other))]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited form, and compare them with each other
    and with the next document in descending ``doc_id`` order (see RESULT)."""
    spark = docs.sparkSession
    ship_package(spark)
    names = [c.split()[0] for c in RESULT.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each row with the one before it. The first row of the
        partition goes out with its text, as does the last text."""
        part, head, before = TaskContext.get().partitionId(), None, None
        extra = lambda n: [pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())]
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            texts = [t or "" for t in block.column("text").to_pylist()]
            own = fingerprints(texts)
            skip = int(before is None)
            if skip:
                head, before = (block.column("doc_id")[0].as_py(), texts[0]), (texts[0], own[:1])
            if len(texts) > skip:
                following, other = [before[0], *texts[:-1]][skip:], np.concatenate([before[1], own[:-1]])[skip:]
                found = compare(block.column("doc_id")[skip:], texts[skip:], following, own[skip:], other)
                yield pa.RecordBatch.from_arrays(found + extra(len(following)), columns)
            before = (texts[-1], own[-1:])
        if head is not None:
            row = [pa.array([head[0]], pa.int64())] + [pa.nulls(1, t) for t in (
                pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays(
                row + [pa.array([part], pa.int32()), pa.array([head[1]]), pa.array([before[0]])], columns)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch.column("text").to_pylist(), batch.column("following").to_pylist()
            if texts:
                yield pa.RecordBatch.from_arrays(compare(
                    batch.column("doc_id"), texts, following, fingerprints(texts), fingerprints(following)), names)

    columns = [*names, "part", "text", "last_text"]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = stored(ordered.mapInArrow(scan, f"{RESULT}, part int, text string, last_text string"), "fingerprints")
    heads = rows.where("part is not null")
    # the partition before each one; before the first comes the last
    order = heads.select("part").withColumn("previous", F.coalesce(
        F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy(F.lit(0)))))
    following = heads.select(F.col("part").alias("previous"), F.col("last_text").alias("following"))
    pairs = heads.select("part", "doc_id", "text").join(order, "part").join(following, "previous")
    return rows.where("part is null").select(names).union(pairs.select("doc_id", "text", "following").mapInArrow(mend, RESULT))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table and of its edited texts."""
    return compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))
