"""What the operators share with Spark: stored tables and code on executors."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cellarlens.session import output_path

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PACKAGE = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per Spark application.

    Functions that run inside tasks are imported there, so that what they
    cache in their modules lasts for a worker's lifetime.
    """
    sc = spark.sparkContext
    if getattr(sc, "_cellarlens_shipped", False):
        return
    archive = Path(tempfile.mkdtemp(prefix="cellarlens-code-")) / "cellarlens.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(PACKAGE.rglob("*.py")):
            out.write(source, source.relative_to(PACKAGE.parent))
    sc.addPyFile(str(archive))
    sc._cellarlens_shipped = True


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared directory and read it back.

    This cuts the lineage: a lost executor costs no recomputation, and
    later steps see sizes that Spark has measured. The shuffle files behind
    ``df`` serve nothing more, so Spark may drop them after the write.
    """
    spark = df.sparkSession
    path = output_path(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES)
        else:
            spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def partitions_for(df: DataFrame, least: int = 1) -> int:
    """Shuffle partitions that the session is set to, ``least`` at least."""
    return max(least, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
