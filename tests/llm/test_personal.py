"""Personal data against Python's regular expressions. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cellarlens.llm.personal import KINDS, personal_data, span_report
from tests.llm.corpora import SCHEMA, odd_texts, rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def strict_spans(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS)
                  for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m.group()))


def card(rng):
    stem = "".join(str(rng.randrange(10)) for _ in range(15))
    return next(stem + c for c in "0123456789" if luhn(stem + c))


def made_up_texts(n=300):
    rng = random.Random(4)
    texts = odd_texts()
    for i in range(100, 100 + n):
        word = [f"wörd{rng.randrange(50)}" for _ in range(30)]
        for _ in range(rng.randrange(4)):
            d = [rng.randrange(10) for _ in range(30)]
            word.insert(rng.randrange(30), rng.choice([
                f"ann.{d[0]}@mail{d[1]}.example.com", ".".join(str(rng.randrange(290)) for _ in range(4)), card(rng),
                f"+1 ({d[0]}{d[1]}5) 555-{d[2]}{d[3]}{d[4]}5", "".join(map(str, d[:rng.randrange(5, 20)])),
                f"a{''.join(map(str, d[:14]))}b", f"+{''.join(map(str, d[:20]))}", "1.2.3.4.5.6.7.8.9", "x@y", "a@b.c_d@e.f",
                " ".join(map(str, d)), "😀" * 3]))
        texts[i] = rng.choice([" ", "\n"]).join(word)
    return texts


def test_strict_spans_equal_a_plain_search(spark):
    texts = made_up_texts()
    data = rows(texts) + rows({101: texts[101], 102: "another text of the same id"})
    got = personal_data(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in data)
    for r in got:
        strict = [tuple(s) for s in r["strict"]]
        if r["doc_id"] != 102:
            assert strict == strict_spans(texts[r["doc_id"]])
        assert set(strict) <= {tuple(s) for s in r["spans"]}


def test_other_formats_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(9)
    texts = made_up_texts()
    other = {}
    for i in range(1000, 1040):
        d = [rng.randrange(10) for _ in range(8)]
        digits = card(rng)
        hidden = [f"bob{d[0]} at mail{d[1]} dot example dot com", f"{d[0] + 1}0[.]{d[1]}1[.]22[.]{d[2]}3",
                  ".".join(digits[j:j + 4] for j in range(0, 16, 4)), f"({d[0]}{d[1]}5) 555-{d[2]}{d[3]}{d[4]}5"][i % 4]
        other[i] = ("some words here ", hidden)
    clean = {i: f"chapter {i} of 1{i} pages, costs {i}.50, code ab{i}{i}{i}{i}cd, in {i} to 2{i}" for i in range(2000, 2040)}
    texts |= {i: f"{a}{b} and more" for i, (a, b) in other.items()} | clean
    got = {r["doc_id"]: r["spans"] for r in personal_data(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    hits = [any(s["start"] < len(a + b) and s["end"] > len(a) for s in got[i]) for i, (a, b) in other.items()]
    assert sum(hits) >= 0.9 * len(hits)
    assert all([tuple(s) for s in got[i]] == strict_spans(text) for i, text in clean.items())


def test_report(spark, tmp_path):
    texts = made_up_texts(60)
    spark.createDataFrame(rows(texts), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = span_report(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = strict_spans(texts[r["doc_id"]])
        text = ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in spans)
        assert tuple(r)[1:5] == tuple(sum(s[1] == k for s in spans) for k in range(4))
        assert r["base_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert set(filter(None, text.split(","))) <= set(r["spans"].split(","))


@pytest.mark.parametrize("unit", ["1", "a", "1 ", "a.", "+1", "1.", " "])
def test_very_long_runs(spark, unit):
    text = unit * (300_000 // len(unit)) + " me@example.org"
    got = personal_data(spark.createDataFrame(rows({1: text}), SCHEMA)).first()
    assert [tuple(s) for s in got["strict"] if s["kind"] == 0] == [(len(text) - 14, 0, len(text))]


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
