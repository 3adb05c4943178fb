"""Declared schemas of the catalogue tables and readers for them.

Every job reads its inputs through :func:`read_table`, which selects the
declared columns only, so a scan never carries more than the job needs and
Catalyst can prune further down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WINES = T.StructType([
    T.StructField("wine_id", T.LongType()),
    T.StructField("wine_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("alcohol_content", T.DoubleType()),
    T.StructField("producer", T.StringType()),
    T.StructField("service", T.IntegerType()),
    T.StructField("volume", T.IntegerType()),
    T.StructField("grape", T.StringType()),
    T.StructField("harvest", T.IntegerType()),
    T.StructField("harmonization", T.StringType()),
    T.StructField("image", T.StringType()),
])

WINE_GRAPE = T.StructType([
    T.StructField("wine_id", T.LongType()),
    T.StructField("grape", T.StringType()),
])

WINE_HARMONIZATION = T.StructType([
    T.StructField("wine_id", T.LongType()),
    T.StructField("harmonization", T.StringType()),
])

WINE_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("profession", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

WINE_RATINGS = T.StructType([
    T.StructField("wine_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

RATING_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("wine_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "wines": WINES,
    "wine_grape": WINE_GRAPE,
    "wine_harmonization": WINE_HARMONIZATION,
    "wine_users": WINE_USERS,
    "wine_ratings": WINE_RATINGS,
    "rating_feed": RATING_FEED,
    "upload_lines": UPLOAD_LINES,
}

# The five tables of the catalogue proper, in the order they are written.
CATALOG_TABLES = ("wines", "wine_grape", "wine_harmonization", "wine_users", "wine_ratings")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared column types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
