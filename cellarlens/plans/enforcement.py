"""Make the wine, user and rating tables obey the declared constraints.

Where the integrity reports only list what breaks a rule, this job repairs it:
rows with missing or over-long values go to quarantine, wines that share a
unique name become one, and each wine and user keep one rating. What comes out
passes all checks, so a second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens import session
from cellarlens.operators import joins
from cellarlens.plans.integrity import MAX_LENGTH, NOT_NULL, with_folded_names
from cellarlens.sources import sinks
from cellarlens.sources.tables import WINE_RATINGS, WINE_USERS, WINES, Tables


def broken_rules(table: str) -> Column:
    """The declared rules that a row of ``table`` breaks, as an array of texts."""
    rules = [F.when(F.col(c).isNull(), f"{c} is missing") for c in NOT_NULL[table]]
    rules += [F.when(F.length(c) > n, f"{c} is longer than {n}") for c, n in MAX_LENGTH.get(table, [])]
    return F.array_compact(F.array(*rules))


def one_row_per(rows: DataFrame, key: str) -> DataFrame:
    """One row per key; of several the lowest by the other columns."""
    others = [c for c in rows.columns if c != key]
    return (rows.groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(key, "_row.*").select(*rows.columns))


def united_wines(wines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wines with different names, and the id that stands for every wine's id.

    Names are compared without case and accents; the lowest wine_id of a name
    stays as it is. The second result has the columns ``wine_id, united_id``.
    """
    named = with_folded_names(one_row_per(wines, "wine_id"))
    lowest = named.groupBy("_fold").agg(F.min("wine_id").alias("united_id"))
    placed = named.join(lowest, "_fold").drop("_fold")
    return placed.where("wine_id = united_id").drop("united_id"), placed.select("wine_id", "united_id")


def judged_ratings(ratings: DataFrame, ids: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating with the wine that its own now belongs to and what is
    wrong with it: a broken rule, or a wine or user that is not there."""
    found = joins.spread_join(ratings.withColumn("problems", broken_rules("wine_ratings")), ids, "wine_id", "left")
    known = users.select("user_id", F.lit(True).alias("_user"))
    found = joins.spread_join(found, known, "user_id", "left", counts=joins.key_counts(ratings, "user_id"))
    orphaned = F.array_compact(F.array(F.when(F.col("united_id").isNull(), "unknown wine"),
                                       F.when(F.col("_user").isNull(), "unknown user")))
    problems = F.when(F.size("problems") > 0, F.col("problems")).otherwise(orphaned)
    return found.select("wine_id", "user_id", "rating", "united_id", problems.alias("problems"))


def enforce_schema(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the repaired tables under ``path`` and return the rating table.

    ``wines.parquet``, ``wine_users.parquet`` and ``wine_ratings.parquet`` hold the repaired
    tables, so that the folder can serve as a data folder; ``united_ids`` says which wine stands for which, and ``quarantine`` keeps
    every row that was taken out, with the reasons. Several ratings of one
    wine by one user become their mean, repeats counted.
    """
    base = path or session.output_path(spark, "enforce_schema")
    t = Tables(spark, data_dir)
    clean = {}
    for name, rows in (("wines", t.wines), ("wine_users", t.wine_users)):
        judged = rows.withColumn("problems", broken_rules(name))
        sinks.write_table(judged.where(F.size("problems") > 0), f"{base}/quarantine/{name}")
        clean[name] = judged.where(F.size("problems") == 0).drop("problems")
    wines, ids = united_wines(clean["wines"])
    sinks.write_table(wines, f"{base}/wines.parquet", schema=WINES)
    sinks.write_table(ids, f"{base}/united_ids")
    sinks.write_table(one_row_per(clean["wine_users"], "user_id"), f"{base}/wine_users.parquet", schema=WINE_USERS)

    judged = judged_ratings(t.wine_ratings, spark.read.parquet(f"{base}/united_ids"),
                            spark.read.parquet(f"{base}/wine_users.parquet"))
    # The joins run once: good and bad rows are written side by side and read apart.
    judged.withColumn("good", F.size("problems") == 0).write.mode("overwrite").partitionBy("good").parquet(
        f"{base}/judged_ratings")
    judged = spark.read.schema("wine_id long, user_id long, rating double, united_id long, problems array<string>, "
                               "good boolean").parquet(f"{base}/judged_ratings")
    sinks.write_table(judged.where(~F.col("good")).drop("good", "united_id"), f"{base}/quarantine/wine_ratings")
    ratings = (judged.where("good").groupBy(F.col("united_id").alias("wine_id"), "user_id")
               .agg(F.avg("rating").alias("rating")))
    sinks.write_table(ratings, f"{base}/wine_ratings.parquet", schema=WINE_RATINGS)
    return spark.read.schema(WINE_RATINGS).parquet(f"{base}/wine_ratings.parquet")
