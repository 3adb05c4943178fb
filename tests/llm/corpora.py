"""Small invented corpora for the operator tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, rank int, ids string"


def rows(texts: dict[int, str | None], lang: str = "en") -> list[tuple]:
    """Rows of a documents table with two further columns whose names the
    operators use themselves."""
    return [(i, t, lang, "s", len(t or ""), 1, "x") for i, t in texts.items()]


def sentences(seed: int, words: int, stock: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(stock)}" for _ in range(words))


def odd_texts() -> dict[int, str | None]:
    """Nulls, empty and blank texts, copies, near copies, a shared passage and a
    text far longer than the others; all of it made up for the tests."""
    passage = sentences(1, 30)
    long = sentences(2, 6000)
    base = sentences(3, 60)
    return {1: None, 2: "", 3: " \n\t ", 4: "one two", 5: "one two", 6: base, 7: base, 8: base + " tail",
            9: f"{sentences(4, 20)} {passage} {sentences(5, 20)}", 10: f"{sentences(6, 9)}\n{passage}", 11: long,
            12: "é中😀 " * 5, 13: passage, 14: "!!! ... 123", 15: sentences(7, 12), 16: sentences(7, 13), 20: f"{base} {base}"}
