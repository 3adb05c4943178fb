"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns what it keeps;
``run`` writes each result as Parquet to the shared folder and reads it back
for the next stage. All stages but the last return the columns of their input.

Rows are told apart by ``doc_id``: rows that repeat one stay or go together,
and rows without one stay. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm.langid import UNKNOWN, fit, identify
from cellarlens.llm.ngram_join import similar_texts
from cellarlens.llm.packing import packed_documents
from cellarlens.llm.runtime import stored
from cellarlens.llm.substrings import remove_repeated


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language that each text is in, and drop documents that
    are in none: those without a single letter."""
    found = identify(docs, fit(docs), rows=True).where(F.coalesce("lang_pred", F.lit("")) != UNKNOWN)
    known = {"doc_id": F.col("doc_id"), "text": F.col("text"), "lang": F.coalesce("lang_pred", "others.lang")}
    return found.select(*((known[c] if c in known else F.col(f"others.`{c}`")).cast(kind).alias(c) for c, kind in docs.dtypes))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts."""
    copies = similar_texts(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out of the text that an earlier document already has.

    Texts that lose nothing keep their line breaks; ``n_chars`` follows the text."""
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    changed = {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("others.n_chars"))
    rows = remove_repeated(docs).select(*((changed.get(c, F.col(f"others.`{c}`"))).alias(c) for c in docs.columns))
    return rows.select(*(F.col(f"`{c}`").cast(kind) for c, kind in docs.dtypes))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids."""
    return packed_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_two_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
