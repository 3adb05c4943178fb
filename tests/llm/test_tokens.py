"""Encoding, packing and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellarlens.llm import automaton, huffman, packing
from cellarlens.llm.tokens import encode, vocabulary_text
from tests.llm.corpora import SCHEMA, odd_texts, rows

FRAGMENTS = ["a", "aa", "b", "the", " ", "  ", "\n", "ing", "é", "中", "😀", "12", ".", "!!", "'s", "<|endoftext|>", "\x00", "　", "==="]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))


def test_automaton_and_encoder_agree_with_the_library(library):
    rng = random.Random(1)
    coder = automaton.encoder(vocabulary_text())
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(2000)] + ["a" * 3000, "ab" * 500, "-" * 999]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids
        assert encode(vocabulary_text(), text).tolist() == ids
        assert coder.decode(coder.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_automaton_follows_each_merge_in_order():
    # merges that compete for the same bytes, among them one of equal parts
    merges = [(b"a", b"a"), (b"b", b"a"), (b"aa", b"b"), (b"aa", b"aa"), (b"a", b"b")]
    names = [b"a", b"b", *(x + y for x, y in merges)]
    machine = automaton.Automaton({t: i for i, t in enumerate(names)}, merges)
    for n in range(1, 9):
        for code in range(2 ** n):
            word = "".join("ab"[code >> i & 1] for i in range(n)).encode()
            parts = [word[i:i + 1] for i in range(n)]
            for left, right in merges:
                i = 0
                while i < len(parts) - 1:
                    if (parts[i], parts[i + 1]) == (left, right):
                        parts[i:i + 2] = [left + right]
                    i += 1
            assert [names[i] for i in machine.encode(word)] == parts


def test_encoded_documents(spark, library):
    texts = odd_texts()
    found = {r["doc_id"]: r for r in automaton.encode_documents(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["n_tokens"] == len(ids)
        assert sha256(found[i]["ids"]).digest() == sha256(np.array(ids, "<u4").tobytes()).digest()
        assert found[i]["decoded"] == (text or "")


def test_packed_pieces_fill_sequences_without_gaps(spark, library):
    texts = odd_texts() | {i: "word " * (i % 90) for i in range(100, 300)}
    found = packing.packed_documents(spark.createDataFrame(rows(texts), SCHEMA), capacity=256).toPandas()
    total = 0
    for i, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = found[found.doc_id == i].sort_values("piece")
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == 256).all()
        assert pieces.ids_crc32.tolist() == [crc32(ids[s:s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)]
        total += len(ids)
    for _, bin_ in found.sort_values("offset").groupby("sequence_id"):
        assert bin_.offset.tolist() == [0, *bin_.length.cumsum()[:-1]] and bin_.length.sum() <= 256
    assert found.sequence_id.nunique() <= -(-total // 256) + 1


def test_two_pieces_replace_a_smallest_one():
    # 60 + 30 leaves a gap of 10; 20 + 20 fills the widened gap of 40
    plan = packing.plan_bins({60: 1, 30: 1, 20: 2}, 100)
    assert plan[0] == (1, [(60, 1), (20, 2)])
    assert sum(times * each for times, pattern in plan for _, each in pattern) == 4


@pytest.mark.parametrize("seed", range(4))
def test_codes_are_bounded_and_invertible(seed):
    rng = np.random.default_rng(seed)
    counts = (rng.pareto(0.5, 3000) * 3).astype(np.int64)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.MAX_BITS and ((lengths > 0) == (counts > 0)).all()
    assert (0.5 ** lengths[lengths > 0]).sum() == pytest.approx(1)
    ids = rng.choice(np.flatnonzero(counts), 5000 + seed)
    payload, checkpoints = huffman.encode_ids(ids, huffman.canonical_codes(lengths), lengths)
    assert (huffman.decode_ids(payload, checkpoints, len(ids), lengths.astype(np.uint8).tobytes()) == ids).all()


def test_shortest_codes_of_a_known_case():
    # 1 1 2 4 8: without a limit 4 4 3 2 1 bits; with 3 bits at most, 3 3 3 3 1
    counts = np.array([1, 1, 2, 4, 8])
    assert huffman.code_lengths(counts, 10).tolist() == [4, 4, 3, 2, 1]
    assert huffman.code_lengths(counts, 3).tolist() == [3, 3, 3, 3, 1]


def test_token_files_hold_documents_in_order(spark, library, tmp_path):
    texts = odd_texts()
    huffman.write_token_files(spark.createDataFrame(rows(texts), SCHEMA).repartition(5), str(tmp_path / "f"))
    found = huffman.read_token_files(spark, str(tmp_path / "f")).join(huffman.block_starts(spark, str(tmp_path / "f")), ["part", "block"])
    start = 0
    for row in sorted(found.collect(), key=lambda r: r["doc_id"]):
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["block_start"] + row["begin"] == start
        start += len(ids)


def test_very_long_runs_of_one_character(spark, library, tmp_path):
    texts = {i: f"x{c * 2_000_000}y" for i, c in enumerate(" \na")}
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(3)
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    for i, text in texts.items():
        assert encode(vocabulary_text(), text).tolist() == ids[i]
    packed = packing.packed_documents(docs).groupBy("doc_id").agg({"length": "sum"}).collect()
    assert {r[0]: r[1] for r in packed} == {i: len(v) + 1 for i, v in ids.items()}
    huffman.write_token_files(docs, str(tmp_path / "f"))
    for row in huffman.read_token_files(spark, str(tmp_path / "f")).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids[row["doc_id"]] + [2]
