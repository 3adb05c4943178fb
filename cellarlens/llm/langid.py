"""Language identification by unigrams of word pieces, summed over segmentations.

Each language gives every piece of a fixed public vocabulary a probability.
The probability of a word is the sum, over all ways to cut it into pieces, of
the products of their probabilities; a forward pass over the word computes it.
A text is scored by all of its words. The probabilities are fitted by expected
counts over the same segmentations.

The classifier is fitted on a bounded sample: at most ``PER_LANGUAGE``
documents of each of the ``LANGUAGES`` most frequent languages. Prediction
covers every text, and depends on the text alone.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
equal texts get equal results; without a labelled document the other texts
get null;
other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarlens.llm.runtime import ship_package
from cellarlens.llm.texts import range_hashes, range_sums, text_blocks

UNKNOWN = "und"
PER_LANGUAGE = 200
LANGUAGES = 256
ROUNDS = 3
#: Share of a probability that pieces not seen in a language divide among them.
UNSEEN = 0.01
LONGEST_PIECE = 8
#: Words that a worker remembers before it starts afresh.
MEMORY = 150_000
SIDE_BY_SIDE = 8192

find_words = re.compile(r"[^\W\d_]+").findall


@lru_cache(maxsize=1)
def vocabulary(path: str | None = None) -> tuple[str, ...]:
    """Pieces of letters, lower case, some with a space before them, from a
    vocabulary of byte strings; by default that for many languages in the
    folder that TOKENIZER_DIR names."""
    path = path or str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken")
    pieces = set()
    for line in Path(path).read_bytes().splitlines():
        piece = base64.b64decode(line.split()[0]).decode("utf-8", "replace").lower()
        if len(piece) <= LONGEST_PIECE and piece.removeprefix(" ").isalpha():
            pieces.add(piece)
    return tuple(sorted(pieces))


def expected_counts(word: str, chance: dict[str, float], unknown: float) -> dict[str, float]:
    """How often each piece is expected in a random segmentation of ``word``."""
    n = len(word)
    forward, backward = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    arcs = []
    for end in range(1, n + 1):
        for begin in range(max(0, end - LONGEST_PIECE), end):
            p = chance.get(word[begin:end], unknown if begin == end - 1 else 0.0)
            if p:
                arcs.append((begin, end, p))
                forward[end] += forward[begin] * p
    for begin, end, p in reversed(arcs):
        backward[begin] += backward[end] * p
    counts: dict[str, float] = {}
    for begin, end, p in arcs:
        if forward[n]:
            piece = word[begin:end]
            counts[piece] = counts.get(piece, 0.0) + forward[begin] * p * backward[end] / forward[n]
    return counts


def fit_pieces(texts: list[str], pieces: tuple[str, ...]) -> dict[str, float]:
    """Piece probabilities of one language, by expectation maximisation."""
    words = Counter(w[i:i + 64] for t in texts for w in find_words(t.lower()) for i in range(0, len(w), 64))
    floor = UNSEEN / len(pieces)
    chance = dict.fromkeys(pieces, 1 / len(pieces))
    for _ in range(ROUNDS):
        total: dict[str, float] = {}
        for word, times in words.items():
            for piece, n in expected_counts(" " + word, chance, floor).items():
                total[piece] = total.get(piece, 0.0) + n * times
        whole = sum(total.values()) or 1.0
        chance = {p: floor + (1 - UNSEEN) * total.get(p, 0.0) / whole for p in pieces}
    return {p: c for p, c in chance.items() if c > floor * (1 + 1e-9)}


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


class Scorer:
    """Log probabilities of words in each language, remembered by word."""

    def __init__(self, languages: list[str], model: list[tuple[str, list[float]]], pieces: int):
        self.languages = languages
        self.unknown = np.full(len(languages), UNSEEN / max(pieces, 1))
        joined = code_points("".join(piece for piece, _ in model))
        ends = np.cumsum([len(piece) for piece, _ in model], dtype=np.int64)
        keys = range_hashes(joined, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) if model else np.zeros(0, np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.chance = np.array([p for _, p in model]).reshape(len(model), len(languages))[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[keys >> np.uint64(42)] = True
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each word over all of its segmentations, by a
        forward pass over many words side by side."""
        words = [" " + w for w in words]
        sizes = np.array([len(w) for w in words])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        data = code_points("".join(words[i] for i in order))
        starts = np.cumsum(sizes) - sizes
        sums = range_sums(data)
        reach = [np.ones((len(words), len(self.languages)))]
        result, scale = np.zeros((len(words), len(self.languages))), np.zeros((len(words), len(self.languages)))
        for end in range(1, int(sizes[0]) + 1):
            n = int(np.searchsorted(-sizes, -end, "right"))
            now = np.zeros((n, len(self.languages)))
            for length in range(1, min(end, LONGEST_PIECE) + 1):
                key = range_hashes(data, starts[:n] + end - length, starts[:n] + end, sums)
                there = np.flatnonzero(self.maybe[key >> np.uint64(42)])
                at = np.minimum(np.searchsorted(self.keys, key[there]), len(self.keys) - 1)
                same = self.keys[at] == key[there]
                there, at = there[same], at[same]
                if length == 1:
                    now += reach[-1][:n] * self.unknown
                    now[there] = reach[-1][there] * self.chance[at]
                else:
                    now[there] += reach[-length][there] * self.chance[at]
            reach = [*reach[1 - LONGEST_PIECE:], now]
            if end % 16 == 0:  # keep long words within the range of floats
                top = np.maximum(now, 1e-290)
                scale[:n] += np.log(top)
                reach = [r[:n] / top for r in reach]
                now = reach[-1]
            done = slice(int(np.searchsorted(-sizes, -end, "left")), n)
            result[order[done]] = scale[done] + np.log(np.maximum(now[done], 1e-300))
        return result

    def predict(self, texts: list[str | None]) -> list[tuple[str | None, float]]:
        """Each text's likeliest language and its share of the probability."""
        found = [find_words((t or "").lower()) for t in texts]
        # numerals such as fractions are found as well, but are no letters
        found = [words if any(any(map(str.isalpha, w)) for w in words) else [] for words in found]
        if not self.languages:
            return [(None if words else UNKNOWN, 0.0) for words in found]
        if len(self.rows) > MEMORY:
            self.rows, self.scores = {}, self.scores[:0]
        new = list(set().union(*found).difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            parts = [self.forward(new[i:i + SIDE_BY_SIDE]) for i in range(0, len(new), SIDE_BY_SIDE)]
            self.scores = np.concatenate([self.scores, *parts])
        out = []
        for words in found:
            total = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(0)
            best = int(total.argmax())
            share = 1 / np.exp(np.maximum(total - total[best], -700)).sum()
            out.append((self.languages[best], float(share)) if words else (UNKNOWN, 0.0))
        return out


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, languages: int = LANGUAGES) -> DataFrame:
    """Piece probabilities (lang, piece, chance) from rows with ``text`` and
    ``lang``; a sample bounded by the two parameters is enough for them."""
    ship_package(labelled.sparkSession)
    rows = labelled.where("text is not null and lang is not null")
    frequent = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).select("lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (rows.select("doc_id", "lang").join(F.broadcast(frequent), "lang")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id").distinct())
    sample = rows.select("doc_id", "lang", "text").join(F.broadcast(picked), "doc_id", "left_semi")

    pieces = vocabulary()  # read here, as executors may lack the file

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        chance = fit_pieces(group["text"].tolist(), pieces)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "piece": list(chance), "chance": list(chance.values())})

    return sample.groupBy("lang").applyInPandas(learn, "lang string, piece string, chance double")


def identify(docs: DataFrame, model: DataFrame, rows: bool = False) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score. With ``rows``
    also the text and ``others``, a struct of the input's further columns."""
    spark = docs.sparkSession
    ship_package(spark)
    learned = model.collect()
    languages = sorted({r["lang"] for r in learned})
    pieces = len(vocabulary())
    table: dict[str, list[float]] = {}
    for r in learned:
        table.setdefault(r["piece"], [UNSEEN / pieces] * len(languages))[languages.index(r["lang"])] = r["chance"]
    shared = spark.sparkContext.broadcast((languages, list(table.items()), pieces))
    key = os.urandom(8).hex()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = scorer_for(key, shared)
        for block in text_blocks(batches):
            found = scorer.predict(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 *map(block.column, carried)], ["doc_id", "lang_pred", "score", *carried])

    carried = ["text", "others"] if rows else []
    further = [c for c in docs.columns if c not in ("doc_id", "text")]
    others = (F.struct(*further) if further else F.lit(None).cast("int")).alias("others")
    sent = docs.select(F.col("doc_id").cast("long"), "text", *([others] if rows else []))
    kinds = dict(sent.dtypes)
    return sent.mapInArrow(predict, ", ".join(["doc_id long, lang_pred string, score double", *(f"{c} {kinds[c]}" for c in carried)]))


_scorers: dict[str, Scorer] = {}


def scorer_for(key: str, shared) -> Scorer:
    """The worker's scorer of one broadcast model, kept from task to task."""
    if key not in _scorers:
        _scorers.clear()
        _scorers[key] = Scorer(*shared.value)
    return _scorers[key]


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that the classifier never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
