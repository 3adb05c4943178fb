"""Find periodic runs of words: stretches that repeat themselves without a gap.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that is at least ``2 * q`` and ``least`` words long and that no
neighbouring word extends. All runs of a text are found by a suffix automaton.
Each of its states stands for substrings that end at the same places, and the
links between states form a tree. Every appended word recolours the path from
its state to the root with its own position, as a link-cut tree does on access:
the path falls into segments by the colour they had before, which is where
their longest substring ended last. If the distance between the two ends is
within that substring's length, the text between is a square, and the words
around it that keep the period belong to the same run.

Only stretches in which half of ``least`` consecutive words occur twice can hold
a run, so only those enter the automaton. No text is cut for it: a run lies
within one such stretch as a whole.

Words are maximal runs of characters other than white space (U+0020, U+0009 to
U+000D). They are compared by hashes of 64 bits.

Defined cases: a null, empty or blank text has no words and no runs and
collapses to the empty text; every row is treated by itself, repeated ones
too; an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellarlens.llm.runtime import ship_package
from cellarlens.llm.texts import flat_bytes, gram_hashes, mix, text_blocks, word_hashes, words

LEAST = 12
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_links(word: list[int]) -> tuple[list[int], list[int]]:
    """The suffix automaton's links and longest lengths, state by state.

    State i up to ``len(word)`` is reached by the first i words, so its edge to
    state i + 1 need not be stored; states that split others follow. State 0 is
    the root.
    """
    n = len(word)
    link, length = [0] * (n + 1), list(range(n + 1))
    link[0] = -1
    edges: dict[int, dict[int, int]] = {}
    for i in range(1, n + 1):
        c = word[i - 1]
        p, q = link[i - 1], 0
        while p >= 0:
            if p < i and word[p] == c:
                q = p + 1
                break
            own = edges.get(p)
            if own is None:
                edges[p] = {c: i}
            elif c in own:
                q = own[c]
                break
            else:
                own[c] = i
            p = link[p]
        if p < 0:
            continue
        if length[q] == length[p] + 1:
            link[i] = q
            continue
        split = len(link)
        link.append(link[q])
        length.append(length[p] + 1)
        edges[split] = dict(edges.get(q, ()))
        if q <= n:
            edges[split][word[q]] = q + 1
        link[q] = link[i] = split
        while p >= 0 and edges.get(p, {}).get(c) == q:
            edges[p][c] = split
            p = link[p]
    return link, length


class Paths:
    """A link-cut tree over fixed parents whose preferred paths carry colours.

    Each preferred path is a splay tree ordered by depth, and its top node
    holds the colour of the whole path. Node 0 means none.
    """

    def __init__(self, parents: list[int]):
        self.up = [max(p, 0) for p in parents]
        self.left, self.right, self.colour = ([0] * len(parents) for _ in range(3))

    def recolour(self, x: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from the root to a node one colour. Yields the old
        colour of each segment, from the node upwards, and its deepest node."""
        below = 0
        while x:
            self.lift(x)
            old = self.colour[x]
            self.colour[self.right[x]] = old
            self.right[x] = below
            yield old, x
            below, x = x, self.up[x]
        self.colour[below] = colour

    def lift(self, x: int) -> None:
        """Bring a node to the top of its path's splay tree."""
        up, left, right = self.up, self.left, self.right
        top = x
        while not self.is_top(top):
            top = up[top]
        colour = self.colour[top]
        while not self.is_top(x):
            p = up[x]
            if not self.is_top(p):
                self.rotate(p if (left[up[p]] == p) == (left[p] == x) else x)
            self.rotate(x)
        self.colour[x] = colour

    def is_top(self, x: int) -> bool:
        p = self.up[x]
        return not p or (self.left[p] != x and self.right[p] != x)

    def rotate(self, x: int) -> None:
        """Exchange a node with the one above it."""
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            up[child] = p
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        up[p], up[x] = x, g


def word_runs(word: list[int], least: int = LEAST) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a sequence of numbers."""
    link, length = suffix_links(word)
    paths = Paths(link)
    ends = {}
    for end in range(1, len(word) + 1):
        for before, state in paths.recolour(end, end):
            if before and end - before <= length[state]:
                ends[before - length[state], end - before] = end
    return [(start, end - start, period) for (start, period), end in ends.items() if end - start >= least]


def repeated_stretches(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of the stretches whose every word lies in ``size``
    consecutive words that the same stretch of the same text has twice."""
    grams = gram_hashes(hashes, size)
    place = np.flatnonzero(text[:len(grams)] == text[size - 1:])
    key = mix(grams[place] + text[place].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    twin = np.flatnonzero(key[order][1:] == key[order][:-1])
    first, second = place[order[twin]], place[order[twin + 1]]
    while True:
        depth = np.zeros(len(hashes) + 1, np.int64)
        for side in (first, second):
            np.add.at(depth, side, 1)
            np.add.at(depth, side + size, -1)
        inside = np.cumsum(depth[:-1]) > 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (text[1:] != text[:-1])
        stretch = np.cumsum(begins)
        near = stretch[first] == stretch[second]
        if near.all():
            ends = inside.copy()
            ends[:-1] &= ~inside[1:] | begins[1:]
            return np.flatnonzero(begins), np.flatnonzero(ends) + 1
        first, second = first[near], second[near]


def joined(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, last: np.ndarray, text: np.ndarray) -> pa.Array:
    """The given words of each text, joined by single spaces."""
    depth = np.zeros(len(data) + 1, np.int8)
    depth[first] += 1
    depth[last] -= 1
    taken = np.cumsum(depth[:-1], dtype=np.int8) > 0
    gaps = last[:-1][text[1:] == text[:-1]]
    out = data.copy()
    out[gaps] = 32
    taken[gaps] = True
    ends = np.concatenate([[0], np.cumsum(taken)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)),
                                            pa.py_buffer(out[taken])).cast(pa.string())


def find_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The runs and the collapsed text of every row."""
    for batch in text_blocks(batches):
        data, offsets = flat_bytes(batch.column("text"))
        first, last, before = words(data, offsets)
        text = np.repeat(np.arange(batch.num_rows), np.diff(before))
        hashes = word_hashes(data, first, last)
        dropped = np.zeros(len(first) + 1, np.int64)
        runs = [[] for _ in range(batch.num_rows)]
        for begin, end in zip(*repeated_stretches(hashes, text, max(1, least // 2))):
            numbers = np.unique(hashes[begin:end], return_inverse=True)[1].tolist()
            row = text[begin]
            for start, length, period in word_runs(numbers, least):
                runs[row].append((int(begin - before[row]) + start, length, period))
                dropped[begin + start + period] += 1
                dropped[begin + start + length] -= 1
        kept = np.cumsum(dropped[:-1]) == 0
        found = pa.array([[dict(zip(("start", "length", "period"), r)) for r in sorted(rs, key=lambda r: (r[0], r[2]))]
                          for rs in runs], pa.list_(RUN))
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(before), pa.int64()), found,
                               joined(data, offsets, first[kept], last[kept], text[kept])],
                              names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every document's runs, ordered by start and period, and its text without
    the repetitions: of each run only the first period stays."""
    ship_package(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        lambda batches: find_runs(batches, least), FOUND)
