"""Integrity reports: the declared constraints of the catalogue (required
columns, maximum lengths, unique keys, references between tables) checked as
table jobs that list what breaks them, instead of rejecting writes."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.functions import text
from cellarlens.operators import joins
from cellarlens.sources.tables import Tables

# Executors need not have this package installed: the Python functions of
# this module run inside tasks, so they travel with the tasks by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Declared constraints: (table, column) pairs that must not be null ...
NOT_NULL = {
    "wines": ["wine_id", "wine_name", "type", "country", "region", "service", "volume"],
    "wine_users": ["user_id", "user_name"],
    "wine_ratings": ["wine_id", "user_id", "rating"],
}
# ... and maximum lengths in Unicode code points.
MAX_LENGTH = {
    "wines": [("region", 45), ("wine_name", 255), ("type", 255), ("country", 255), ("producer", 255),
              ("grape", 255)],
    "wine_users": [("user_name", 255), ("gender", 255), ("profession", 255)],
}
# Primary and unique keys.
KEYS = [
    ("wines", ["wine_id"]),
    ("wines", ["wine_name"]),
    ("wine_users", ["user_id"]),
    ("wine_ratings", ["wine_id", "user_id"]),
]


def column_checks_of(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check with the number of rows violating it.

    Each table is scanned once: all of its checks are counters in one
    aggregate, turned into rows afterwards.
    """
    out = None
    for name in ("wines", "wine_users", "wine_ratings"):
        df = tables[name]
        checks = [(c, "not_null", None, F.col(c).isNull()) for c in NOT_NULL.get(name, [])]
        checks += [(c, "max_length", n, F.length(F.col(c)) > n) for c, n in MAX_LENGTH.get(name, [])]
        counted = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, _, _, cond) in enumerate(checks)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(check).alias("check_name"),
                     F.lit(n).cast("int").alias("max_chars"), F.col(f"_c{i}").alias("bad_rows"))
            for i, (c, check, n, _) in enumerate(checks)])).alias("r")
        part = counted.select(rows).select(
            F.lit(name).alias("table_name"), "r.column_name", "r.check_name", "r.max_chars",
            F.col("r.bad_rows").cast("long").alias("bad_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required values and over-long strings per declared column."""
    t = Tables(spark, data_dir)
    return column_checks_of({"wines": t.wines, "wine_users": t.wine_users, "wine_ratings": t.wine_ratings})


def key_duplicates_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row; keys with a null part are skipped."""
    out = None
    for name, cols in KEYS:
        df = tables[name]
        not_null = F.lit(True)
        for c in cols:
            not_null = not_null & F.col(c).isNotNull()
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        part = (df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                        value.alias("key_value"), "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated wine ids, wine names, user ids and (wine, user) rating pairs."""
    t = Tables(spark, data_dir)
    return key_duplicates_of({"wines": t.wines, "wine_users": t.wine_users, "wine_ratings": t.wine_ratings})


def fold_text(s: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, then case folding."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).casefold()


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text` (Spark has no built-in Unicode decomposition)."""
    return names.map(fold_text)


def with_folded_names(wines: DataFrame) -> DataFrame:
    """Named wines with ``_fold``, which is equal for names that differ only
    in case and accents. Plain ASCII names are folded without Python."""
    named = wines.where(F.col("wine_name").isNotNull())
    ascii_only = F.col("wine_name").rlike(r"^[\x00-\x7F]*$")
    return (named.where(ascii_only).withColumn("_fold", F.lower("wine_name"))
            .unionByName(named.where(~ascii_only).withColumn("_fold", folded(F.col("wine_name")))))


def folded_name_groups(wines: DataFrame) -> DataFrame:
    """Wines whose names collide when case and accents are ignored.

    The fold key is computed once per row; groups are a partial aggregate on
    the key joined back to the rows, so a popular name is never gathered in
    one task.
    """
    keyed = with_folded_names(wines.select("wine_id", "wine_name"))
    groups = (keyed.groupBy("_fold")
              .agg(F.min("wine_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return keyed.join(groups, "_fold").select("wine_id", "wine_name", "group_id", "group_size")


def folded_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wine names that collide under a case- and accent-insensitive comparison."""
    return folded_name_groups(Tables(spark, data_dir).wines)


def orphan_ratings_of(ratings: DataFrame, wines: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings whose wine or user is unknown, with which one is missing."""
    known_w = wines.select("wine_id").distinct().withColumn("_w", F.lit(True))
    known_u = users.select("user_id").distinct().withColumn("_u", F.lit(True))
    flagged = joins.spread_join(ratings, known_w, "wine_id", "left")
    flagged = joins.spread_join(flagged, known_u, "user_id", "left", counts=joins.key_counts(ratings, "user_id"))
    missing = (F.when(F.col("_w").isNull() & F.col("_u").isNull(), "both")
               .when(F.col("_w").isNull(), "wine").when(F.col("_u").isNull(), "user"))
    return (flagged.withColumn("missing", missing).where(F.col("missing").isNotNull())
            .select("wine_id", "user_id", "rating", "missing"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose wine or user does not exist."""
    t = Tables(spark, data_dir)
    return orphan_ratings_of(t.wine_ratings, t.wines, t.wine_users)


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grape and pairing rows that point at wines that do not exist."""
    t = Tables(spark, data_dir)
    ids = t.wines.select("wine_id")
    grapes = (t.wine_grape.join(ids, "wine_id", "left_anti")
              .select(F.lit("wine_grape").alias("table_name"), "wine_id", F.col("grape").alias("value")))
    pairings = (t.wine_harmonization.join(ids, "wine_id", "left_anti")
                .select(F.lit("wine_harmonization").alias("table_name"), "wine_id",
                        F.col("harmonization").alias("value")))
    return grapes.unionByName(pairings)


def catalog_source_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wines whose inline grape or pairing list differs from their child
    rows, compared as multisets of exact strings."""
    t = Tables(spark, data_dir)
    out = None
    for field, child in (("grape", t.wine_grape), ("harmonization", t.wine_harmonization)):
        lists = (child.where(F.col(field).isNotNull()).groupBy("wine_id")
                 .agg(F.array_sort(F.collect_list(field)).alias("_child")))
        column_list = F.when(F.col(field).isNull(), F.array().cast("array<string>")).otherwise(
            F.split(F.col(field), F.lit(text.LIST_SEPARATOR), -1))
        child_list = F.coalesce(F.col("_child"), F.array().cast("array<string>"))
        part = (t.wines.select("wine_id", field).join(lists, "wine_id", "left")
                .where(F.array_sort(column_list) != child_list)
                .select("wine_id", F.lit(field).alias("field"), F.col(field).alias("column_value"),
                        F.when(F.size(child_list) > 0, F.array_join(child_list, text.LIST_SEPARATOR))
                        .alias("child_value")))
        out = part if out is None else out.unionByName(part)
    return out
