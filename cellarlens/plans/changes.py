"""What a delivery changes: every added or updated row, the upload line behind it,
and the old values, with which the import can be undone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens import session
from cellarlens.operators import pairs as P
from cellarlens.plans.enforcement import one_row_per
from cellarlens.plans.imports import assign_ids, with_assigned_ids
from cellarlens.plans.neighbors import store
from cellarlens.sources import sinks
from cellarlens.sources import uploads as U
from cellarlens.sources.tables import WINE_RATINGS, WINE_USERS, WINES, Tables

# Numbers that differ by less are equal.
SAME = 1e-9


def differs(old: Column, new: Column, kind: T.DataType) -> Column:
    """Whether two values differ; null equals only null."""
    if isinstance(kind, T.NumericType):
        return F.coalesce(F.abs(old - new) >= SAME, old.isNull() != new.isNull())
    return ~old.eqNullSafe(new)


def changed_rows(before: DataFrame, lines: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    """Rows that the last line of each key adds or changes: the keys, ``old``
    (null for added rows) and ``new`` values, the changed columns, file and line."""
    fields = [f for f in schema.fields if f.name not in keys]
    values = F.struct(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in fields))
    place = F.struct("file_name", "line_no")
    last = lines.groupBy(*keys).agg(F.max_by(values, place).alias("new"), F.max(place).alias("line"))
    rows = last.join(before.select(*keys, values.alias("old")), keys, "left")
    changed = F.array_compact(F.array(*(
        F.when(differs(F.col(f"old.{f.name}"), F.col(f"new.{f.name}"), f.dataType), f.name) for f in fields)))
    return (rows.withColumn("changed_columns", F.when(F.col("old").isNotNull(), changed))
            .where(F.col("old").isNull() | (F.size("changed_columns") > 0))
            .select(*keys, "old", "new", "changed_columns", "line.file_name", "line.line_no"))


def import_change_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every row that the waiting uploads add or change, by table and key.

    The old and new values are written under ``path``, in one table for each of
    wines, wine_users and wine_ratings. Only keys that the delivery names are looked at.
    """
    base = path or session.output_path(spark, "import_change_log")
    t = Tables(spark, data_dir)
    lines = store(spark, U.classify(t.upload_lines), "", f"{base}/lines")
    wine_lines = U.typed_rows(lines, "wines.csv")
    user_lines = U.typed_rows(lines, "users.csv").where("user_id is not null")
    rating_lines = U.typed_rows(lines, "ratings.csv").where(
        "wine_id is not null and user_id is not null and rating is not null")
    tables = {
        "wines": (one_row_per(t.wines, "wine_id"), with_assigned_ids(wine_lines, assign_ids(wine_lines, t.wines)),
                  ["wine_id"], WINES),
        "wine_users": (one_row_per(t.wine_users, "user_id"), user_lines, ["user_id"], WINE_USERS),
        "wine_ratings": (P.collapse_ratings(t.wine_ratings), rating_lines, ["wine_id", "user_id"], WINE_RATINGS),
    }
    log = None
    for name, (before, new, keys, schema) in tables.items():
        sinks.write_table(changed_rows(before, new, keys, schema), f"{base}/{name}")
        rows = spark.read.parquet(f"{base}/{name}")
        part = rows.select(
            F.lit(name).alias("table_name"),
            *((F.col(k) if k in keys else F.lit(None).cast("long")).alias(k) for k in ("wine_id", "user_id")),
            F.when(F.col("old").isNull(), "added").otherwise("updated").alias("change"),
            "changed_columns", "file_name", "line_no")
        log = part if log is None else log.unionByName(part)
    return log
