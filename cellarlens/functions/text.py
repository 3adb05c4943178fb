"""Column expressions for preparing attribute and pairing text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop lists used for matching. They hold literal words, not languages:
# the attribute matcher drops these two tokens ...
ATTRIBUTE_STOP_WORDS = ("portuguese", "english")
# ... and the pairing-text matcher these two (the second is spelt this way
# on purpose, so the English word "english" is kept there).
PAIRING_STOP_WORDS = ("portuguese", "inglish")

# A token is a maximal run of two or more Unicode letters, digits or
# underscores. Combining marks are not in the class, so they break a run.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# The multi-valued columns join their values with this separator.
LIST_SEPARATOR = ", "


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: Column | str) -> Column:
    """Remove every U+0020 space and lower-case; null becomes ''.

    Other whitespace, accents and punctuation are kept.
    """
    return F.lower(F.replace(F.coalesce(as_column(c), F.lit("")), F.lit(" "), F.lit("")))


def normalize_list(c: Column | str) -> Column:
    """:func:`normalize` applied to each element of an array column."""
    return F.transform(as_column(c), lambda x: normalize(x))


def letter_spaced(c: Column | str) -> Column:
    """Put one space between every two adjacent code points ('' stays '')."""
    return F.regexp_replace(as_column(c), r"(?s)(?<=.)(?=.)", " ")


def tokenize(c: Column | str) -> Column:
    """Tokens of the lower-cased text, in text order, repeats kept; null gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(as_column(c), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def remove_words(tokens: Column | str, words: Sequence[str]) -> Column:
    """Drop the listed words from a token array, keeping repeats of the others."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(as_column(tokens), lambda t: ~F.array_contains(stop, t))


def split_list(c: Column | str) -> Column:
    """Split a ', '-joined list exactly at the separator; null or '' gives []."""
    col = as_column(c)
    return (F.when(col.isNull() | (col == ""), F.array().cast("array<string>"))
            .otherwise(F.split(col, F.lit(LIST_SEPARATOR), -1)))
