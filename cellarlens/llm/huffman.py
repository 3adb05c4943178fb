"""Token ids in compact files: canonical Huffman codes of bounded length.

The number of times each id occurs in the whole corpus gives it a code of at
most 18 bits. Documents are written in ascending ``doc_id`` order, in blocks
that can be read alone. A block holds the codes one after the other and, for
every 256th id, the bit at which it begins; a reader decodes all those
stretches side by side with one table lookup for each id.

A file folder has two Parquet tables: ``codes`` (id, bits: the code lengths,
from which the canonical codes follow) and ``blocks`` (part and block: the
order; doc_id and n_tokens: the documents; checkpoints; payload).

Defined cases: a null or empty text has only the end id; repeated rows are
written as often as they occur; an empty table gives an empty file; other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarlens.llm.runtime import ship_package, stored
from cellarlens.llm.texts import text_blocks
from cellarlens.llm.tokens import encode, vocabulary_text
from cellarlens.session import output_path

END_ID = 2
MAX_BITS = 18
STRETCH = 256
#: Text in a block, which bounds what coding and decoding hold in memory.
BLOCK_BYTES = 1 << 20
BLOCK_COLUMNS = "part int, block long, doc_id array<long>, n_tokens array<long>"


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol (0 for those that never occur) that makes
    the coded corpus shortest while none exceeds ``limit``, by package-merge."""
    lengths = np.zeros(len(counts), np.int64)
    symbols = np.flatnonzero(counts)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    if len(symbols) > 1 << limit:
        raise ValueError(f"{len(symbols)} symbols need codes of more than {limit} bits")
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    leaves = counts[symbols].astype(np.float64)
    row, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        pairs = len(row) // 2
        merged = np.concatenate([leaves, row[:2 * pairs].reshape(-1, 2).sum(1)])
        order = np.argsort(merged, kind="stable")
        row = merged[order]
        is_leaf.append(order < len(leaves))
    need = 2 * len(leaves) - 2
    for level in reversed(is_leaf):
        single = int(level[:need].sum())
        lengths[symbols[:single]] += 1
        need = 2 * (need - single)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol, each one more than the last."""
    codes = np.zeros(len(lengths), np.uint64)
    code, before = 0, 0
    used = np.flatnonzero(lengths)
    for symbol in used[np.lexsort((used, lengths[used]))].tolist():
        bits = int(lengths[symbol])
        code <<= bits - before
        codes[symbol] = code
        code, before = code + 1, bits
    return codes


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` in one run of bits, and where every stretch begins."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    bits, code = lengths[ids], codes[ids]
    ends = np.cumsum(bits)
    at = ends - bits
    out = np.zeros((int(ends[-1]) + 63) // 64 + 1, np.uint64)
    cell, shift = at >> 6, 64 - (at & 63) - bits
    inside = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64), code >> np.maximum(-shift, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    out[cell[first]] = np.add.reduceat(inside, first)
    over = np.flatnonzero(shift < 0)
    out[cell[over] + 1] += code[over] << (64 + shift[over]).astype(np.uint64)
    return out.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], at[::STRETCH]


@lru_cache(maxsize=2)
def decoding_table(packed_lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every possible value of the next MAX_BITS bits."""
    lengths = np.frombuffer(packed_lengths, np.uint8).astype(np.int64)
    symbols, widths = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.uint8)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    spans = 1 << (MAX_BITS - lengths[order])
    symbols[:spans.sum()], widths[:spans.sum()] = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return symbols, widths


def decode_ids(payload: bytes, checkpoints: np.ndarray, count: int, packed_lengths: bytes) -> np.ndarray:
    """The ids of one block."""
    symbols, widths = decoding_table(packed_lengths)
    data = np.frombuffer(payload + bytes(STRETCH * MAX_BITS // 8 + 8), np.uint8).astype(np.uint32)
    ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at = checkpoints.astype(np.int64)
    out = np.empty((STRETCH, len(at)), np.uint32)
    for i in range(STRETCH):
        value = ahead[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32) & np.uint32((1 << MAX_BITS) - 1)
        out[i] = symbols[value]
        at += widths[value]
    return out.T.ravel()[:count]


def token_blocks(docs: DataFrame, end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """Ids of whole documents in ascending ``doc_id`` order, block by block."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary_text(tokenizer))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, block in enumerate(text_blocks(batches, limit=BLOCK_BYTES)):
            ids = [np.append(encode(shared.value, t), np.uint32(end_id)) for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int64()),
                 pa.array([block.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                 pa.array([np.concatenate(ids).astype("<u4").tobytes()], pa.binary())],
                ["part", "block", "doc_id", "n_tokens", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(tokenize, f"{BLOCK_COLUMNS}, ids binary")


def id_counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks; as long as the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "times"])

    rows = blocks.select("ids").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["times"]
    return counts


def write_token_files(docs: DataFrame, path: str, end_id: int = END_ID, tokenizer: str | None = None) -> None:
    """Write the ids of all documents to the folder ``path``."""
    blocks = stored(token_blocks(docs, end_id, tokenizer), "token_blocks")
    lengths = code_lengths(id_counts(blocks))
    codes = canonical_codes(lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                payload, checkpoints = encode_ids(np.frombuffer(row.column("ids")[0].as_buffer(), "<u4"), codes, lengths)
                yield pa.RecordBatch.from_arrays(
                    [*(row.column(c) for c in ("part", "block", "doc_id", "n_tokens")),
                     pa.array([checkpoints.tolist()], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
                    ["part", "block", "doc_id", "n_tokens", "checkpoints", "payload"])

    table = [(i, int(bits)) for i, bits in enumerate(lengths) if bits]
    docs.sparkSession.createDataFrame(table, "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
    blocks.mapInArrow(compress, f"{BLOCK_COLUMNS}, checkpoints array<long>, payload binary").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: part, block, doc_id, its place ``begin`` in the
    block, n_tokens and ``ids`` (little-endian unsigned 32-bit integers)."""
    ship_package(spark)
    table = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r["id"] for r in table), default=-1) + 1, np.uint8)
    for r in table:
        lengths[r["id"]] = r["bits"]
    packed = lengths.tobytes()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                sizes = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(sizes)
                ids = decode_ids(row["payload"], np.array(row["checkpoints"], np.int64), int(ends[-1]), packed)
                raw = ids.astype("<u4").tobytes()
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int64()),
                     pa.array(row["doc_id"], pa.int64()), pa.array(ends - sizes), pa.array(sizes),
                     pa.array([raw[4 * (e - s):4 * e] for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary())],
                    ["part", "block", "doc_id", "begin", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        expand, "part int, block long, doc_id long, begin long, n_tokens long, ids binary")


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """The number of ids before each block, from the blocks' headers alone."""
    sizes = spark.read.parquet(f"{path}/blocks").select(
        "part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(parts, "part")
            .select("part", "block", (F.col("part_start") + F.col("before")).alias("block_start")))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of the ``documents`` table and report, from the files read
    back, each document's place, length and checksum."""
    path = output_path(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    docs = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return docs.join(block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
