"""Byte-pair encoding and decoding by a tokenization automaton.

A byte-pair vocabulary is a list of merges. The automaton starts with one
state for each byte, from which an arc leads to every byte's state. Each merge
(u, v), in order, adds a gadget: arcs labelled ``uv`` run from wherever ``u``
and then ``v`` could be read to a new state that copies the arcs which the
state after ``v`` has at that time, and the arc ``v`` is taken off the state
after ``u``. What is left accepts exactly one sequence of labels for each
word: its encoding.

Copies are not written out: a state keeps which state it copies and when, and
an arc is looked up by following the copies back. Answers are kept in a
transition table.

Defined cases: a null or empty text has no ids; texts of any length are
encoded whole; names of special tokens in a text become their ids; repeated
rows give repeated results; other columns of the input are ignored.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm.runtime import ship_package
from cellarlens.llm.texts import text_blocks
from cellarlens.llm.tokens import PATTERN, token_bytes, vocabulary_text

#: Words and arcs that a worker remembers before it starts afresh.
MEMORY = 1_000_000
NEVER = 1 << 62


class Automaton:
    """States are token ids: the state after a token has been read."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.label = {i: t for t, i in vocabulary.items()}
        self.made: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.arcs: dict[int, bool] = {}
        tokens = {t: i for t, i in vocabulary.items() if len(t) == 1}
        for step, (left, right) in enumerate(merges):
            pair = (vocabulary[left], vocabulary[right])
            self.merged[pair] = step
            if left in tokens and right in tokens and left + right not in tokens and self.leaves(*pair, step):
                token = vocabulary[left + right]
                self.made[token], self.parts[token] = step, pair
                tokens[left + right] = token
        self.tokens = tokens
        self.longest = max(map(len, tokens), default=0)

    def leaves(self, state: int, token: int, time: int = NEVER) -> bool:
        """Whether the arc ``token`` leaves ``state`` once the merges before
        ``time`` have been applied."""
        made, merged = self.made, self.merged
        while True:
            removed = merged.get((state, token))
            if removed is not None and removed < time:
                return False
            of_state, of_token = made.get(state, -1), made.get(token, -1)
            if of_state < 0 and of_token < 0:
                return True
            if of_state > of_token:
                state, time = self.parts[state][1], of_state
            elif of_token > of_state:
                # a merge of two equal tokens takes the earlier pair of three
                token, time = self.parts[token][0], of_token + 1
            else:
                state, token, time = self.parts[state][1], self.parts[token][0], of_state

    def arc(self, state: int, token: int) -> bool:
        """Enter the arc from ``state`` that ``token`` labels, or its absence,
        in the transition table."""
        if len(self.arcs) >= MEMORY:
            self.arcs.clear()
        there = self.arcs[state << 32 | token] = self.leaves(state, token)
        return there

    def encode(self, word: bytes) -> list[int]:
        """The labels of the one path that reads ``word``.

        The longest label is tried first. Only one path leads to any place in
        a word, so a place from which no arc went on is not entered again.
        """
        get, known, size, longest = self.tokens.get, self.arcs.get, len(word), self.longest
        path: list[int] = []
        dead: set[int] = set()
        at, state, limit = 0, -1, min(size, longest)
        while at < size:
            for end in range(limit, at, -1):
                token = get(word[at:end])
                if token is None or end in dead:
                    continue
                there = state < 0 or known(state << 32 | token)
                if there or there is None and self.arc(state, token):
                    path.append(token)
                    at, state, limit = end, token, min(size, end + longest)
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary cannot encode {word!r}")
                dead.add(at)
                limit = at - 1
                at -= len(self.label[path.pop()])
                state = path[-1] if path else -1
        return path


class Encoder(dict):
    """Words (as text) and their ids (little-endian unsigned 32-bit)."""

    def __init__(self, tokenizer: str):
        super().__init__()
        spec = json.loads(tokenizer)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = token_bytes({t: i for t, i in spec["model"]["vocab"].items() if t not in self.special})
        letters = {i: t for t, i in vocabulary.items()}
        names = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.automaton = Automaton(vocabulary, [(letters[names[a]], letters[names[b]]) for a, b in merges])
        self.labels = [b""] * (1 + max([*letters, *self.special.values()]))
        for i, label in [*letters.items(), *((i, name.encode()) for name, i in self.special.items())]:
            self.labels[i] = label
        self.split_words = regex.compile(PATTERN).findall
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")").split

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        path = self.automaton.encode(word.encode())
        ids = self[word] = struct.pack(f"<{len(path)}I", *path)
        return ids

    def encode(self, text: str) -> bytes:
        parts = self.split_special(text) if self.special else [text]
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if i % 2
                        else b"".join(map(self.__getitem__, self.split_words(part))) for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every whole text encoded, and its ids decoded again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    the decoded text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary_text(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            coder = encoder(shared.value)
            ids = [coder.encode(t or "") for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([coder.decode(x) for x in ids], pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded string")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of the ids and of the decoded text of every document."""
    docs = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return docs.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
