"""Join texts that share most of their five-word groups.

The Jaccard similarity of two texts is the number of word groups they share
over the number that either has; a pair links at 0.8 or more. Candidates come
from a forest of 24 prefix tries: in each tree a text has a signature of eight
minimum hashes, and texts whose signatures begin alike meet. How much of them must
agree is found for each table: all texts that meet with a short prefix are compared by
their whole signatures, and the matched prefix is the longest with which all but one in
10,000 of the pairs close to the threshold meet in some tree. If the table has few
such pairs, the length follows from their probability to meet. All candidates are
then compared exactly.

Texts with the same words form one class from the start and are compared once.
Pairs are counted inside the tasks and never written out; a pair that meets in
several trees counts in the first one only. A large group of near copies is
compared block by block, and each pair of blocks is a piece of work of its own.

Word groups are told apart by hashes of 64 bits. Defined cases: a text of one to
four words has one group, all of its words; a text without words (or null)
links with nothing; repeated rows are copies of each other; an empty table
gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm.components import connected_components, local_roots
from cellarlens.llm.marks import bitmap, marked
from cellarlens.llm.runtime import ship_package, stored
from cellarlens.llm.texts import flat_bytes, gram_hashes, mix, range_hashes, text_blocks, word_hashes, words

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
TREES = 24
FULL_LENGTH = 8
#: Texts of one bucket that a task compares with each other or another block.
BLOCK = 500
#: Pairs up to this far above the threshold tell how long matched prefixes may be,
#: and the fewest of them to learn from.
CLOSE = 0.1
FEWEST = 30
COLUMNS = 4096
#: What a piece of work is known by: a bucket and two of its blocks.
BUCKET = ["tree", "label", "low", "high"]


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest prefix with which two texts at ``threshold`` meet in one of
    the trees with probability ``recall``."""
    length = FULL_LENGTH
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def meeting_depths(signed: DataFrame, threshold: float, trees: int) -> np.ndarray:
    """Pairs of texts by the longest prefix that they share in any tree. Only pairs
    close above the threshold count.

    All texts take part that share a prefix one value shorter than the threshold
    calls for; of the pairs at the threshold, it misses next to none. A pair that
    meets in several trees counts in the first."""
    shortest = max(1, prefix_length(threshold, trees=trees) - 1)
    members = bucket_members(signed.select("id", prefixes(shortest, trees).alias("labels")))
    rows = (dealt_buckets(members).join(signed, "id")
            .repartition(*BUCKET).sortWithinPartitions(*BUCKET, "id"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FULL_LENGTH + 1, np.int64)
        for bucket in buckets_of(batches, BUCKET):
            ids, first = np.unique(bucket.column("id").to_numpy(), return_index=True)
            sides = bucket.column("side").to_numpy()[first]
            tree = bucket.column("tree")[0].as_py()
            values = np.array([np.frombuffer(s, np.uint32) for s in bucket.column("signature").take(pa.array(first)).to_pylist()])
            for i in range(len(ids) - 1):
                others = values[i + 1:] if sides.min() == sides.max() else values[i + 1:][sides[i + 1:] != sides[i]]
                same = others == values[i]
                alike = same.mean(1)
                close = same[(alike >= threshold) & (alike < threshold + CLOSE)].reshape(-1, trees, FULL_LENGTH)
                depth = np.cumprod(close, axis=2).sum(2)
                depth = depth[~(depth[:, :tree] >= shortest).any(1)].max(1, initial=0)
                counts += np.bincount(depth, minlength=FULL_LENGTH + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(FULL_LENGTH + 1), pa.int64()), pa.array(counts)], ["depth", "pairs"])

    found = rows.mapInArrow(measure, "depth long, pairs long").groupBy("depth").agg(F.sum("pairs").alias("pairs"))
    depths = np.zeros(FULL_LENGTH + 1, np.int64)
    for r in found.collect():
        depths[r["depth"]] = r["pairs"]
    return depths


def matched_length(depths: np.ndarray, threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest prefix with which ``recall`` of the measured pairs meet."""
    if depths.sum() < FEWEST:
        return prefix_length(threshold, recall, trees)
    length = FULL_LENGTH
    while length > 1 and depths[length:].sum() < recall * depths.sum():
        length -= 1
    return length


def word_groups(block: pa.RecordBatch, n: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every text's word groups, the groups before each text's end,
    and a hash of each text's words."""
    data, offsets = flat_bytes(block.column("text"))
    first, last, ends = words(data, offsets)
    hashes = word_hashes(data, first, last)
    sizes = np.diff(ends)
    groups = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    group_ends = np.append(0, np.cumsum(groups))
    out = np.zeros(int(group_ends[-1]), np.uint64)
    long = np.repeat(sizes >= n, groups)
    at = np.arange(len(out)) - np.repeat(group_ends[:-1], groups) + np.repeat(ends[:-1], groups)
    out[long] = gram_hashes(hashes, n)[at[long]]
    whole = range_hashes(hashes, ends[:-1], ends[1:])
    out[~long] = whole[np.repeat(np.arange(len(sizes)), groups)[~long]]
    return out, group_ends, whole


def signatures(docs: DataFrame, trees: int = TREES, n: int = WORDS) -> DataFrame:
    """For each text with words: doc_id, a hash of its words, and its signature,
    ``FULL_LENGTH`` minimum hashes of 32 bits for each tree in turn."""
    factors = np.random.default_rng(11).integers(0, 1 << 31, (trees * FULL_LENGTH, 2)).astype(np.uint32) * 2 + 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            groups, ends, whole = word_groups(block, n)
            some = np.flatnonzero(np.diff(ends))
            short = (groups >> np.uint64(32)).astype(np.uint32)
            least = np.zeros((len(some), len(factors)), np.uint32)
            for i, (factor, shift) in enumerate(factors if len(some) else ()):
                least[:, i] = np.minimum.reduceat(short * factor + shift, ends[some])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(some)), pa.array(whole[some].view(np.int64)),
                 pa.array([row.tobytes() for row in least], pa.binary())], ["doc_id", "words", "signature"])

    return docs.mapInArrow(sign, "doc_id long, words long, signature binary")


def prefixes(length: int, trees: int) -> Column:
    """A number for the first ``length`` values of a signature in every tree."""
    return F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: F.xxhash64(
        F.substring("signature", tree * (4 * FULL_LENGTH) + 1, F.lit(4 * length))))


def bucket_members(labelled: DataFrame) -> DataFrame:
    """The texts (``id, labels``) that meet others in some tree, with the size of their bucket."""
    places = labelled.select("id", F.posexplode("labels").alias("tree", "label"))
    # buckets with the same members are one bucket, that of the first tree
    buckets = (places.groupBy("tree", "label").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
               .where("size > 1").groupBy("size", "members").agg(F.min(F.struct("tree", "label")).alias("bucket")))
    return stored(places.join(buckets.select("bucket.*", "size"), ["tree", "label"]), "bucket_members")


def dealt_buckets(members: DataFrame) -> DataFrame:
    """The members of each bucket, once for every pair of blocks that they belong to."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    side = F.pmod(F.xxhash64("id"), blocks).cast("int")
    spread = (members.select("*", side.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
              .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    return spread.select(*BUCKET, "side", "id")


def compare_bucket(ids: np.ndarray, copies: np.ndarray, labels: np.ndarray, sides: np.ndarray, tree: int,
                   groups: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links among the texts of one bucket: the linked ids, the number of texts
    each links with, and the smallest id that each reaches.

    If ``sides`` differ, only pairs from different sides are compared."""
    sizes = np.array([len(g) for g in groups])
    owner = np.repeat(np.arange(len(ids)), sizes)
    values, column, times = np.unique(np.concatenate(groups), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    common = np.zeros((len(ids), len(ids)), np.float32)
    used = shared[column]
    owner, column = owner[used], number[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(ids), COLUMNS), np.float32)
        holds[owner[part], column[part] - start] = 1
        common += holds @ holds.T
    alike = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-3
    a, b = np.nonzero(np.triu(alike, 1))
    new = np.ones(len(a), bool) if sides.min() == sides.max() else sides[a] != sides[b]
    for earlier in range(tree):
        new &= labels[a, earlier] != labels[b, earlier]
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), ids[local_roots(a, b, len(ids))][linked]


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, n: int = WORDS, trees: int = TREES) -> DataFrame:
    """Each document's class and links: doc_id, class_id (the smallest doc_id
    that links lead to, itself included) and n_links (other documents that it
    links with directly)."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(signatures(docs, trees, n), "signatures")
    texts = stored(signed.groupBy("words").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"),
                                               F.first("signature").alias("signature")), "different_texts")
    length = matched_length(meeting_depths(texts.select("id", "signature"), threshold, trees), threshold, trees=trees)
    classes = stored(texts.select("words", "id", "copies", prefixes(length, trees).alias("labels")), "text_classes")
    members = bucket_members(classes.select("id", "labels"))
    wanted = spark.sparkContext.broadcast(bitmap(members.select("id"), "id"))

    def group_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = marked(wanted.value, batch.column("doc_id").to_numpy())
            for block in text_blocks([batch.take(pa.array(kept))]):
                groups, ends, _ = word_groups(block, n)
                sets = [np.unique(groups[i:j]).tobytes() for i, j in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sets, pa.binary())], ["id", "groups"])

    sets = stored(docs.where("doc_id is not null").mapInArrow(group_sets, "id long, groups binary"), "group_sets")
    rows = (dealt_buckets(members).join(sets, "id").join(classes.select("id", "copies", "labels"), "id")
            .repartition(*BUCKET).sortWithinPartitions(*BUCKET, "id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in buckets_of(batches, BUCKET):
            ids, first = np.unique(bucket.column("id").to_numpy(), return_index=True)
            if len(ids) > 1:
                bucket = bucket.take(pa.array(first))
                found = compare_bucket(
                    ids, bucket.column("copies").to_numpy(), np.array(bucket.column("labels").to_pylist()),
                    bucket.column("side").to_numpy(), bucket.column("tree")[0].as_py(),
                    [np.frombuffer(g, np.uint64) for g in bucket.column("groups").to_pylist()], threshold)
                yield pa.RecordBatch.from_arrays([pa.array(f, pa.int64()) for f in found], ["a", "links", "b"])

    found = stored(rows.mapInArrow(compare, "a long, links long, b long"), "text_links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = (classes.select("words", "id", "copies").join(links, "id", "left")
              .join(connected_components(found), "id", "left"))
    joined = stored(joined.select("words", F.coalesce("component", "id").alias("class_id"),
                                  (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "class_links")
    with_words = signed.select("doc_id", "words").join(joined, "words").drop("words")
    bare = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return with_words.union(bare.select("doc_id", "doc_id", F.lit(0).cast("long"))).select("doc_id", "class_id", "n_links")


def buckets_of(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Rows with equal ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in key], 1)
        edges = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(values)]):
            if stop > start:
                now = tuple(values[start])
                if held and now != last:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held = []
                held.append(batch.slice(start, stop - start))
                last = now
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class and the number of links of each row of the ``documents`` table."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
