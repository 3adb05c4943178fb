"""Sinks: typed table writes, JSON records and committed write attempts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                schema: T.StructType | None = None) -> None:
    """Write ``df`` as Parquet at ``path``; ``mode`` is overwrite or append.

    With ``schema`` the columns are first conformed to the declared types.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    out = conform(df, schema) if schema is not None else df
    out.write.mode(mode).parquet(path)


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``json``; null fields are written
    as JSON null rather than left out."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as a JSON Lines folder, keeping null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_attempt(df: DataFrame, base: str, partition_by: str | None = None) -> str:
    """Write ``df`` as one attempt of the output at ``base`` and commit it.

    The rows go to a fresh ``attempt=<id>`` folder; only once that write
    has finished is an empty marker ``_committed/<id>`` created. A crashed
    attempt leaves an uncommitted folder that readers ignore, and a retry
    simply writes another attempt, so nothing is ever deleted or rewritten.
    ``partition_by`` names a column to lay the rows out by.
    """
    attempt = uuid.uuid4().hex
    df.write.parquet(f"{base}/attempt={attempt}", partitionBy=partition_by)
    fs, marker = _fs(df.sparkSession, f"{base}/_committed/{attempt}")
    fs.create(marker, False).close()
    return f"{base}/attempt={attempt}"


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The committed attempt under ``base`` (the first by id), if any.

    Committed attempts of one output hold the same rows, so any serves.
    """
    fs, marker_dir = _fs(spark, f"{base}/_committed")
    if not fs.exists(marker_dir):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(marker_dir))
    return f"{base}/attempt={names[0]}" if names else None


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none if it is missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
