"""Near copies, repeated passages and near vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellarlens.llm import ngram_join, substrings, vector_graphs
from cellarlens.llm.texts import gram_hashes
from tests.llm.corpora import SCHEMA, odd_texts, rows, sentences


def near_copies() -> dict[int, str | None]:
    rng = random.Random(5)
    texts = odd_texts()
    for i in range(100, 160):  # made-up edits of one text, some beyond the threshold
        words = sentences(50, 150).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(99)}"
        texts[i] = " ".join(words)
    return texts


def components(ids, links) -> dict[int, int]:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_text_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 16)  # so that the large group is compared in blocks
    texts = near_copies()
    groups = {}
    for i, text in texts.items():
        words = (text or "").split()
        groups[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in texts for b in texts if a < b and groups[a] and groups[b]
             and len(groups[a] & groups[b]) >= 0.8 * len(groups[a] | groups[b])]
    root = components(texts, links)
    found = {r["doc_id"]: r for r in ngram_join.similar_texts(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert set(found) == set(texts)
    for i in texts:
        assert (found[i]["class_id"], found[i]["n_links"]) == (root[i], sum(i in link for link in links)), i


def test_prefixes_shorten_until_the_wanted_recall():
    assert ngram_join.prefix_length(0.8, 0.9999, 24) == 4 or 1 - (1 - 0.8 ** 5) ** 24 >= 0.9999
    assert ngram_join.prefix_length(0.8, 0.5, 24) > ngram_join.prefix_length(0.8, 0.999999, 24)


def edited_copies(words: int, edits: int) -> list[tuple]:
    """Made-up texts of which each pair differs in a number of words."""
    rng, base, texts = random.Random(edits), sentences(60, words).split(), {}
    for i in range(40):
        copy = list(base)
        for place in rng.sample(range(5, words, 10), edits):
            copy[place] = f"edit{i}"
        texts[i] = " ".join(copy)
    return rows(texts)


def test_matched_prefixes_differ_between_tables(spark):
    """Few changes leave long prefixes in common; more changes call for shorter ones,
    with which nearly all pairs of similar texts still meet."""
    lengths = []
    for edits in (4, 8):
        docs = spark.createDataFrame(edited_copies(800, edits), SCHEMA)
        signed = ngram_join.signatures(docs.select("doc_id", "text")).select(F.col("doc_id").alias("id"), "signature")
        depths = ngram_join.meeting_depths(signed, 0.8, 24)
        lengths.append(ngram_join.matched_length(depths))
        assert depths.sum() > ngram_join.FEWEST and depths[lengths[-1]:].sum() >= 0.999 * depths.sum()
    assert lengths[0] > lengths[1]


def test_all_similar_texts_are_measured(spark, monkeypatch):
    """Every pair counts once, however many texts there are and however a bucket is cut."""
    docs = spark.createDataFrame([(40 * copy + i, " ".join(f"{word}c{copy}" for word in text.split()))
                                  for copy in range(12) for i, text, *_ in edited_copies(300, 2)], "doc_id long, text string")
    signed = ngram_join.signatures(docs).select(F.col("doc_id").alias("id"), "signature").cache()
    values = [np.frombuffer(r["signature"], np.uint32) for r in signed.orderBy("id").collect()]
    alike = np.array([[(a == b).mean() for b in values] for a in values])
    close = int(np.triu((alike >= 0.8) & (alike < 0.9), 1).sum())
    assert close > 1000
    for block in (500, 16):
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        assert ngram_join.meeting_depths(signed, 0.8, 24).sum() == close


def assert_passages_equal_those_of_all_windows(spark, texts: dict[int, str | None]) -> dict:
    first: dict[tuple, int] = {}
    words = {i: (texts[i] or "").split() for i in sorted(texts)}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = {r["doc_id"]: r for r in substrings.remove_repeated(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert set(found) == set(texts)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        assert found[i]["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
    return found


def test_passages_equal_those_of_all_windows(spark):
    found = assert_passages_equal_those_of_all_windows(spark, near_copies())
    assert found[13]["n_removed"] == 30 and found[13]["others"]["rank"] == 1


def test_a_frequent_phrase_does_not_fill_one_index(spark, monkeypatch):
    search = substrings.first_documents

    def bounded(regions, window):
        assert regions.num_rows <= 150
        return search(regions, window)

    monkeypatch.setattr(substrings, "REGIONS_PER_SHARD", 50)
    monkeypatch.setattr(substrings, "first_documents", bounded)
    # of many phrases, the one with the smallest hash is the anchor of all windows around it
    words = [f"p{i}" for i in range(3000)]
    *_, hashes = substrings.anchored_regions(pa.RecordBatch.from_pydict({"text": [" ".join(words)]}))
    least = int(np.argmin(gram_hashes(hashes, substrings.ANCHOR)))
    phrase = " ".join(words[least:least + substrings.ANCHOR])
    around = lambda name: " ".join(f"{name}x{k}" for k in range(10))
    texts = {i: f"{around(f'a{i}')} {phrase} {around(f'b{i // 2}')}" for i in range(400)}
    assert_passages_equal_those_of_all_windows(spark, texts)


def test_rows_that_share_a_doc_id_lose_only_their_own_passages(spark):
    passage = sentences(8, 20)
    table = [(1, passage), (2, f"{sentences(9, 40)} {passage}"), (2, "short text"), (2, sentences(10, 70)), (None, passage)]
    found = substrings.remove_repeated(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found) == [
        (0, 20, 0), (1, 20, 0), (2, 2, 0), (2, 60, 20), (2, 70, 0)]


@pytest.mark.parametrize("symbols", [1, 4, 3000])
def test_matching_statistics_equal_those_of_all_places(symbols):
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(2, 2 + symbols, 500), 1)
    index = substrings.FMIndex(text)
    ends = np.arange(6, len(text))
    length, low, high = index.matching_statistics(text, ends, 6)
    for end, found, a, b in zip(ends, length, low, high):
        alike = [[i for i in range(len(text) - size + 1) if (text[i:i + size] == text[end - size:end]).all()]
                 for size in range(1, 7)]
        assert found == sum(len(places) > 1 for places in alike)
        if found:
            assert sorted(index.locate(np.arange(a, b))) == alike[found - 1]
    assert sorted(index.locate(np.arange(len(text) + 1))) == list(range(len(text) + 1))



@pytest.mark.parametrize("shard", [8192, 150])
def test_vector_links_equal_those_of_all_pairs(spark, shard, monkeypatch):
    monkeypatch.setattr(vector_graphs.linked_vectors.__globals__["shard_graphs"], "__defaults__", (shard,))
    rng = np.random.default_rng(2)
    centre = rng.normal(size=16)
    vectors = np.concatenate([rng.normal(size=(300, 16)), centre + 0.05 * rng.normal(size=(120, 16)), np.tile(centre, (5, 1))]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]
    table = [(i, v, 1) for i, v in enumerate([*vectors.tolist(), *odd])]
    root = components(range(len(table)), links)
    found = {r["vec_id"]: r for r in vector_graphs.linked_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, copies int")).collect()}
    assert set(found) == set(range(len(table)))
    degree = np.bincount(np.ravel(links), minlength=len(table))
    assert sum(r["n_links"] for r in found.values()) >= 0.99 * degree.sum()
    assert all(found[i]["n_links"] <= degree[i] and found[i]["component_id"] == root[i] for i in root)
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())
