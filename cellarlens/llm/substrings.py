"""Find and remove passages that an earlier document already has.

A passage is a window of 13 consecutive words. Each shard holds a compressed
FM-index: a wavelet matrix of the Burrows-Wheeler transform and every eighth place of
the suffix array. The shard's texts run through it by backward search, which gives their
matching statistics: how many words before each place also stand elsewhere. Where
these reach 13, the interval of suffixes tells all documents with that window. A window
that also begins in a document with a smaller ``doc_id`` is removed.

Windows go to shards by anchor, the five-word group of the window with the
smallest hash. Equal windows have equal anchors, so each window is searched in
one shard only and the work grows with the text. Windows in a row with the
same anchor travel as one region. Anchors that only one document has cannot
hold a shared window; a bitmap of fixed size keeps most of them at home.

A frequent phrase can be the anchor of more regions than one index should hold.
Windows of such anchors travel one by one, and a hash of all their words is
their anchor instead, which spreads them over all shards and keeps equal ones together.

Words are compared by 32-bit hashes, so two windows are taken for equal if
all 13 hashes agree.

Defined cases: a null text has no words; shorter documents than a window keep
all words; repeated text within one document stays; of rows with equal
``doc_id`` none counts as earlier, and each is judged by its own text; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm.marks import bitmap, marked
from cellarlens.llm.runtime import ship_package, stored
from cellarlens.llm.texts import flat_bytes, gram_hashes, range_hashes, text_blocks, word_hashes, words

WINDOW = 13
ANCHOR = 5
REGIONS_PER_SHARD = 50_000


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, ones: np.ndarray):
        self.packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.packed), dtype=np.int64)])

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.packed[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        cell = places >> 6
        inside = self.packed[cell] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[cell] + np.bitwise_count(inside)


class FMIndex:
    """A compressed index of a text of symbols >= 1, searched backwards.

    It keeps the Burrows-Wheeler transform as a wavelet matrix and the places of
    every ``STEP``-th suffix of the text; the text and all other places follow
    from these."""

    STEP = 8

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)  # the end sorts before all symbols
        n, size = len(text), int(text.max()) + 1
        width = 62 // size.bit_length()
        key = np.zeros(n, np.int64)
        for i in range(width):  # sort by as many symbols as fit a number, then by twice as many
            key <<= size.bit_length()
            key[:max(0, n - i)] |= text[i:]
        while True:
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if fresh[-1] == n - 1:
                break
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            key = rank * (n + 1)
            key[:n - width] += rank[width:] + 1
            width *= 2
        self.length = n
        self.known = Bits(order % self.STEP == 0)
        self.places = order[order % self.STEP == 0]
        row = text[order - 1]  # the Burrows-Wheeler transform
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.levels = []
        for bit in reversed(range(size.bit_length())):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), n - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        self.begin = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, level, zeros in self.levels:
            ones = level.ones_before(at)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def matching_statistics(self, text: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
        """For each end in a ``text`` that the index holds: how many symbols before
        it, up to ``longest``, also stand elsewhere, and the interval of suffixes
        that begin with them."""
        length = np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.length)
        active = np.arange(len(ends))
        for step in range(1, longest + 1):
            symbols = text[ends[active] - step]
            base = self.smaller[symbols] - self.begin[symbols]
            lows, highs = (base + self._descend(symbols, side[active]) for side in (low, high))
            more = highs - lows > 1
            active = active[more]
            low[active], high[active], length[active] = lows[more], highs[more], step
        return length, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows begin: each steps back
        through the text to one whose place is kept."""
        found, at, active = np.zeros(len(rows), np.int64), rows, np.arange(len(rows))
        for step in range(self.STEP):
            kept = self.known.at(at)
            found[active[kept]] = self.places[self.known.ones_before(at[kept])] + step
            at, active = at[~kept], active[~kept]
            symbols = np.zeros(len(at), np.int64)
            for bit, level, zeros in self.levels:
                one, ones = level.at(at), level.ones_before(at)
                symbols |= one.astype(np.int64) << bit
                at = np.where(one, zeros + ones, at - ones)
            at = at + self.smaller[symbols] - self.begin[symbols]
        return found


def anchored_regions(block: pa.RecordBatch, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: each one's anchor, row in the block,
    first word in the document, first word in the block and number of words;
    and the hashes of all words."""
    data, offsets = flat_bytes(block.column("text"))
    first, last, ends = words(data, offsets)
    hashes = word_hashes(data, first, last)
    grams = gram_hashes(hashes, ANCHOR)
    reach = window - ANCHOR + 1
    count = max(0, len(hashes) - window + 1)
    best, where = grams[:count].copy(), np.arange(count)
    for i in range(1, reach):
        less = np.flatnonzero(grams[i:i + count] < best)
        best[less] = grams[i + less]
        where[less] = less + i
    row = np.repeat(np.arange(block.num_rows), np.diff(ends))
    whole = np.flatnonzero(row[:count] == row[window - 1:]) if count else np.zeros(0, np.int64)
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(whole) != 1) | (np.diff(where[whole]) != 0) | (np.diff(row[whole]) != 0)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(whole))) + window - 1
    start = whole[begin]
    return best[start].view(np.int64), row[start], start - ends[row[start]], start, size, hashes


def shared_anchors(docs: DataFrame, window: int = WINDOW) -> np.ndarray:
    """A bitmap of the anchors that more than one document has."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            anchor, row, *_ = anchored_regions(block, window)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), block.column("doc_id").take(pa.array(row))], ["anchor", "doc_id"])

    return bitmap(docs.mapInArrow(anchors, "anchor long, doc_id long").groupBy("anchor")
                  .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most"), "anchor")


def first_documents(regions: pa.Table, window: int = WINDOW) -> pa.Table:
    """For each window of each distinct region, the smallest ``doc_id`` that has
    it. Regions whose windows no other document has are left out."""
    data = regions.column("words").combine_chunks()
    sizes = np.array([len(w) // 4 for w in data.to_pylist()])
    symbols = np.unique(np.frombuffer(b"".join(data.to_pylist()), "<u4"), return_inverse=True)[1] + 2
    ends = np.cumsum(sizes + 1)
    text = np.ones(int(ends[-1]), np.int64)  # a 1 ends each region
    starts = ends - sizes - 1
    at = np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)), sizes)
    text[at] = symbols
    index = FMIndex(text)
    windows = sizes - window + 1
    region = np.repeat(np.arange(len(sizes)), windows)
    place = np.arange(len(region)) - np.repeat(np.cumsum(windows) - windows, windows)
    length, low, high = index.matching_statistics(text, starts[region] + place + window, window)
    owner = regions.column("first").to_numpy()
    first = owner[region]
    shared = length == window
    if shared.any():
        lows, one, back = np.unique(low[shared], return_index=True, return_inverse=True)
        counts = high[shared][one] - lows
        begins = np.cumsum(counts) - counts
        rows = np.arange(counts.sum()) + np.repeat(lows - begins, counts)
        holders = owner[np.searchsorted(ends, index.locate(rows), "right")]
        first[shared] = np.minimum.reduceat(holders, begins)[back]
    copied = regions.column("most").to_numpy() > regions.column("first").to_numpy()
    keep = np.flatnonzero(copied | (np.bincount(region, weights=shared, minlength=len(sizes)) > 0))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(windows)), pa.int32()), pa.array(first))
    return pa.table({"region": regions.column("region").combine_chunks().take(pa.array(keep)), "firsts": lists.take(pa.array(keep))})


def crowded_anchors(distinct: DataFrame, shards: int) -> list[int]:
    """Anchors with more distinct regions than a shard should hold."""
    part = F.pmod("anchor", F.lit(4 * shards))  # few counts to send; single anchors are counted in full parts only
    many = F.col("count") > REGIONS_PER_SHARD
    full = [r["part"] for r in distinct.groupBy(part.alias("part")).count().where(many).collect()]
    return sorted(r["anchor"] for r in distinct.where(part.isin(full)).groupBy("anchor").count().where(many).collect()) if full else []


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document, the word numbers at which repeated windows begin:
    doc_id, text_key (a hash of the text), begins."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("text_key"))
    shared = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, window))

    def regions(crowded: list[int]) -> DataFrame:
        """All regions; windows of crowded anchors are regions of their own, without an anchor."""
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                anchor, row, start, begin, size, hashes = anchored_regions(block, window)
                kept = marked(shared.value, anchor)
                alone = np.isin(anchor[kept], np.array(crowded, np.int64))
                parts = np.where(alone, size[kept] - window + 1, 1)
                shift = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                kept, alone = np.repeat(kept, parts), np.repeat(alone, parts)
                size, begin = np.where(alone, window, size[kept]), begin[kept] + shift
                ends = np.cumsum(size)
                content = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begin - ends + size, size)
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(kept), [
                    None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(hashes[content].astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range_hashes(hashes, begin, begin + size).view(np.int64)), pa.array(anchor[kept], mask=alone),
                     *(block.column(c).take(pa.array(row[kept])) for c in ("doc_id", "text_key")), pa.array(start[kept] + shift), packed],
                    ["region", "anchor", "doc_id", "text_key", "start", "words"])

        return docs.mapInArrow(cut, "region long, anchor long, doc_id long, text_key int, start long, words binary")

    # cut again for each use, which takes less than to store every region's words
    owners = F.min("doc_id").alias("first"), F.max("doc_id").alias("most")
    distinct = stored(regions([]).groupBy("region", "anchor", "words").agg(*owners), "distinct_regions")
    shards = 1 + distinct.count() // REGIONS_PER_SHARD
    crowded = crowded_anchors(distinct, shards)
    indexed = distinct.where(~F.col("anchor").isin(crowded))
    if crowded:
        single = regions(crowded).where("anchor is null").groupBy("region", "words").agg(*owners)
        indexed = indexed.unionByName(single.withColumn("anchor", F.col("region")))
        shards *= window - ANCHOR + 1  # a region has at most as many windows
    found = indexed.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInArrow(
        lambda rows: first_documents(rows, window), "region long, firsts array<long>")
    found = stored(found, "repeated_regions")
    earlier = F.filter(F.transform("firsts", lambda first, i: F.when(first < F.col("doc_id"), F.col("start") + i)), F.isnotnull)
    key = ["doc_id", "text_key"]
    return (regions(crowded).select("region", *key, "start").join(found, "region").select(*key, earlier.alias("begins"))
            .where(F.size("begins") > 0).groupBy(key).agg(F.flatten(F.collect_list("begins")).alias("begins")))


def remove_repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of its repeated windows: doc_id,
    n_words, n_removed, kept (the other words, one space between them), the
    unchanged text, and ``others``, a struct of the input's further columns."""
    begins = repeated_windows(docs, window)
    further = [c for c in docs.columns if c not in ("doc_id", "text")]
    others = (F.struct(*further) if further else F.lit(None).cast("int")).alias("others")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for text, begin in zip(block.column("text").to_pylist(), block.column("begins")):
                kept = found = (text or "").encode().split()
                if begin.is_valid:
                    change = np.zeros(len(found) + window + 1, np.int64)
                    at = np.unique(begin.values.to_numpy())
                    change[at] += 1
                    change[at + window] -= 1
                    kept = [found[i] for i in np.flatnonzero(np.cumsum(change)[:len(found)] == 0)]
                rows.append((len(found), len(found) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string()),
                 *(block.column(c) for c in ("text", "others"))], names)

    names = ["doc_id", "n_words", "n_removed", "kept", "text", "others"]
    rows = (docs.select(F.col("doc_id").cast("long"), "text", others, F.hash("text").alias("text_key"))
            .join(begins, ["doc_id", "text_key"], "left"))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(
        strip, f"doc_id long, n_words long, n_removed long, kept string, text string, others {kinds['others']}")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document of the ``documents`` table, as a digest."""
    kept = remove_repeated(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
