"""Reading query results from a relational database in parallel.

Spark's JDBC source splits a numeric column's range into ``partitions``
strides and issues one query per stride, so a large join result is fetched
by many tasks at once instead of through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The widest load the catalogue service issues: each rating with its wine and
# its rater (the column lists follow the declared table schemas).
RATING_ROWS_QUERY = """
SELECT w.wine_id, w.wine_name, w.type, w.country, w.region, w.alcohol_content, w.producer,
       w.service, w.volume, w.grape, w.harvest, w.harmonization,
       r.rating, u.user_id, u.user_name, u.gender, u.profession, u.age
FROM wine w
JOIN rating r ON r.wine_id = w.wine_id
JOIN user u ON u.user_id = r.user_id
"""


def read_query(spark: SparkSession, url: str, query: str, partition_column: str, lower: int, upper: int,
               partitions: int, properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Rows of ``query`` read by ``partitions`` parallel range queries on
    ``partition_column`` between ``lower`` and ``upper`` (rows outside the
    bounds still go to the first or last partition)."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", f"({query}) AS q")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower))
              .option("upperBound", str(upper))
              .option("numPartitions", str(partitions))
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
