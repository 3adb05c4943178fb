"""Periodic runs against a search of every period, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from cellarlens.llm.periodic import periodic_runs, word_runs
from tests.llm.corpora import SCHEMA, odd_texts, rows


def plain_runs(word, least=12):
    """Every maximal stretch of every smallest period, by comparing words."""
    found = []
    for q in range(1, len(word) // 2 + 1):
        i = 0
        while i + q < len(word):
            start = i
            while i + q < len(word) and word[i] == word[i + q]:
                i += 1
            n = i - start + q
            if i > start and n >= max(least, 2 * q) and not any(
                    word[start:start + n - d] == word[start + d:start + n] for d in range(1, q)):
                found.append((start, n, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(word, runs):
    gone = {i for start, n, q in runs for i in range(start + q, start + n)}
    return " ".join(w for i, w in enumerate(word) if i not in gone)


@pytest.mark.parametrize("least", [2, 5, 12])
def test_all_runs_of_short_sequences(least):
    for seed in range(400):
        rng = random.Random(seed)
        word = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(40))]
        assert sorted(word_runs(word, least), key=lambda r: (r[0], r[2])) == plain_runs(word, least)


def made_up_texts():
    texts = odd_texts()
    rng = random.Random(5)
    for i in range(100, 260):
        word = [f"w{rng.randrange(rng.choice([2, 30]))}é" for _ in range(rng.randrange(1, 120))]
        a, p = rng.randrange(len(word)), rng.randrange(1, 20)
        word[a:] = [word[a + (j - a) % p] for j in range(a, len(word))]
        texts[i] = "".join(w + rng.choice([" ", "\n", " \t ", "\r\n"]) for w in word)
    return texts


def test_whole_texts(spark):
    texts = made_up_texts()
    data = rows(texts) + rows({6: texts[6], 100: texts[100]})
    got = periodic_runs(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()
    assert len(got) == len(data)
    assert sum(len(r["runs"]) for r in got) > 50
    for r in got:
        word = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        runs = plain_runs(word)
        assert r["n_words"] == len(word)
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == collapsed(word, runs)


def test_very_long_text(spark):
    """A million equal words, and a phrase that returns after 100,000 others."""
    phrase = [f"p{i}" for i in range(100_000)]
    texts = {1: "a " * 1_000_000, 2: " ".join(phrase + phrase + phrase[:7]), 3: " " * 2_000_000}
    got = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert [tuple(x) for x in got[1]["runs"]] == [(0, 1_000_000, 1)] and got[1]["collapsed"] == "a"
    assert [tuple(x) for x in got[2]["runs"]] == [(0, 200_007, 100_000)] and got[2]["collapsed"] == " ".join(phrase)
    assert got[3]["n_words"] == 0 and got[3]["runs"] == [] and got[3]["collapsed"] == ""


def test_rows_without_text_and_empty_table(spark):
    got = periodic_runs(spark.createDataFrame([(None, None, None, None, None, None, None)], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(None, 0, [], "")]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
