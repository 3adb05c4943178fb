"""Byte-level BPE ids of whole texts, with the vocabulary of a tokenizer file.

The ids are those that the tokenizers library gives for the same file without
added special tokens; tiktoken computes them from the same vocabulary several
times faster. It gives up on very long runs of white space, and such texts are
left to the tokenizers library.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file's content; by default that of the shared 50k
    vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY).read_text(encoding="utf-8")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes:
    printable Latin-1 characters stand for themselves, the others for the
    letters from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Vocabulary entries as the bytes they stand for."""
    letters = byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if all(c in letters for c in token)}


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer file's content."""
    spec = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = token_bytes({t: i for t, i in spec["model"]["vocab"].items() if t not in special})
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def plain_encoder(tokenizer: str) -> Tokenizer:
    """The tokenizers library's own encoder of a tokenizer file's content."""
    plain = Tokenizer.from_str(tokenizer)
    plain.no_truncation()
    plain.no_padding()
    return plain


def encode(tokenizer: str, text: str | None) -> np.ndarray:
    """The ids of a whole text (null: none) as unsigned 32-bit integers."""
    if not text:
        return np.zeros(0, np.uint32)
    try:
        return encoder(tokenizer).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the split pattern ran out of stack
        return np.array(plain_encoder(tokenizer).encode(text, add_special_tokens=False).ids, np.uint32)
