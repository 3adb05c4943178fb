"""Catalogue views and summaries: the wine catalogue with its child lists,
rating rows joined to it, the rating matrix, previews, lookups, profiles,
and typed writes and JSON export of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens import session
from cellarlens.operators import catalog as C
from cellarlens.operators import pairs as P
from cellarlens.operators import joins, ranking
from cellarlens.operators import stats as S
from cellarlens.sources import sinks
from cellarlens.sources.tables import CATALOG_TABLES, SCHEMAS, Tables


def wine_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per wine with grape and pairing lists from the child tables."""
    t = Tables(spark, data_dir)
    return C.wine_catalog(t.wines, t.wine_grape, t.wine_harmonization)


def split_multivalue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inline grape and pairing lists of wines as child rows."""
    return C.split_multivalue(Tables(spark, data_dir).wines)


def wine_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null rating of a catalogued wine with the wine's catalogue row."""
    t = Tables(spark, data_dir)
    cat = C.wine_catalog(t.wines, t.wine_grape, t.wine_harmonization)
    ratings = t.wine_ratings.where(F.col("rating").isNotNull()).select("wine_id", "rating")
    return joins.spread_join(ratings, cat, "wine_id").select(*C.CATALOG_COLUMNS, "rating")


def wine_user_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null rating of a known wine by a known user, with the
    wine's catalogue row and the user's attributes."""
    t = Tables(spark, data_dir)
    cat = C.wine_catalog(t.wines, t.wine_grape, t.wine_harmonization)
    ratings = t.wine_ratings.where(F.col("rating").isNotNull())
    of_users = joins.spread_join(ratings, t.wine_users, "user_id")
    return (joins.spread_join(of_users, cat, "wine_id", counts=joins.key_counts(ratings, "wine_id"))
            .select(*C.CATALOG_COLUMNS, "rating", "user_id", "user_name", "gender", "profession", "age"))


def collapse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long rating matrix: one mean value per (wine, user), with how many
    rows were averaged."""
    return P.collapse_ratings(Tables(spark, data_dir).wine_ratings).select(
        "wine_id", "user_id", "rating", F.col("rows").cast("long"))


def most_active_raters(pairs: DataFrame, n: int) -> list[int]:
    """The ``n`` users with the most rated wines (ties to the lower id)."""
    top = (pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.desc("_n"), F.asc("user_id")).limit(n))
    return [r.user_id for r in top.collect()]


def rating_matrix_wide(spark: SparkSession, data_dir: str, users: list[int] | None = None,
                       n_users: int = 20) -> DataFrame:
    """The wine-by-user rating matrix in wide form: one row per rated wine,
    one column ``u<user_id>`` per listed user, missing ratings as 0.

    A wide matrix has one column per user, so it is meant for a bounded
    list of users; by default the ``n_users`` most active raters. The long
    form (:func:`collapse_ratings`) serves the whole table.
    """
    t = Tables(spark, data_dir)
    pairs = P.collapse_ratings(t.wine_ratings)
    listed = users if users is not None else most_active_raters(pairs, n_users)
    wide = (pairs.where(F.col("user_id").isin(listed))
            .groupBy("wine_id").pivot("user_id", listed).agg(F.first("rating")))
    wide = wide.select("wine_id", *[F.col(str(u)).alias(f"u{u}") for u in listed])
    rated = pairs.select("wine_id").distinct()
    return rated.join(wide, "wine_id", "left").na.fill(0.0, [f"u{u}" for u in listed])


def preview_wines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` wines with the smallest ids, all columns as stored."""
    return Tables(spark, data_dir).wines.orderBy("wine_id").limit(n)


def find_wine_by_name(spark: SparkSession, data_dir: str, name: str | None = C.FIRST_WINE) -> DataFrame:
    """The wine whose name equals ``name`` exactly (the lowest id if
    several), all columns as stored; no match gives no rows. Without a
    ``name`` it looks up the catalogue's first wine by its own name."""
    from cellarlens.plans.similar import default_seed_name

    wines = Tables(spark, data_dir).wines
    names = default_seed_name(wines) if name is C.FIRST_WINE else C.seed_names(spark, name)
    seeds = C.find_seeds(wines, names)
    return wines.join(seeds.select(F.col("seed_id").alias("wine_id")), "wine_id", "left_semi")


PROFILED_TABLES = ("wines", "wine_grape", "wine_harmonization", "wine_users", "wine_ratings",
                   "rating_feed", "upload_lines")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and per column its type and non-null count, of every table."""
    t = Tables(spark, data_dir)
    out = None
    for name in PROFILED_TABLES:
        part = S.table_profile(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Counts of rating values in ``bins`` equal-width bins."""
    return S.rating_histogram(Tables(spark, data_dir).wine_ratings, "rating", bins)


def export_popular_json(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The popular-wines ranking as JSON records (null fields kept), written
    as a JSON Lines folder and read back one object per row."""
    from cellarlens.plans.popularity import popular_wines

    target = path or session.output_path(spark, "export_popular_json")
    sinks.write_json_lines(popular_wines(spark, data_dir), target)
    return spark.read.text(target).select(F.col("value").alias("json"))


def write_typed_tables(spark: SparkSession, data_dir: str, mode: str = "overwrite",
                       path: str | None = None) -> DataFrame:
    """Write the five catalogue tables with their declared types, replacing
    (``overwrite``) or adding to (``append``) what is at ``path``. Returns
    the rows written per table."""
    base = path or session.output_path(spark, "write_typed_tables")
    t = Tables(spark, data_dir)
    counts = None
    for name in CATALOG_TABLES:
        df = getattr(t, name)
        sinks.write_table(df, f"{base}/{name}", mode=mode, schema=SCHEMAS[name])
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts
