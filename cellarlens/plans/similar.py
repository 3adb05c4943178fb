"""Similar-wine requests: for one named seed wine, or a batch of names, the
wines most alike by shared raters, by attribute tokens or by pairing text.

Candidates that share nothing with a seed still fill its list (with score
0, or null for unrated wines under rating similarity). They are never
enumerated seed by seed: because ties are broken by the lowest wine_id, the
filling rows of any seed are among the ``k + 1`` lowest ids of the catalogue,
a list whose size depends on ``k`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens import session
from cellarlens.operators import catalog as C
from cellarlens.operators import pairs as P
from cellarlens.operators import ranking, shared
from cellarlens.operators import similarity as SIM
from cellarlens.plans import features
from cellarlens.sources.tables import Tables


def pair_vectors(pairs: DataFrame) -> DataFrame:
    """Rating pairs as wine vectors: ``key=wine_id, feature=user_id, weight``."""
    return pairs.select(F.col("wine_id").alias("key"), F.col("user_id").alias("feature"),
                        F.col("value").alias("weight"))


def unit_rating_vectors(wines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating vectors of catalogue wines, divided by their norms."""
    return SIM.normalized(pair_vectors(P.rating_pairs(ratings)), known=wines.select(F.col("wine_id").alias("key"))
                          ).select("key", "feature", "weight")


def _lowest_ids(ids: DataFrame, n: int):
    """The ``n`` lowest wine ids of ``ids`` as one array (a scalar subquery
    whose size is bounded by ``n``)."""
    return ids.select("wine_id").orderBy("wine_id").limit(n).agg(
        F.collect_list("wine_id")).scalar()


def rank_for_seeds(wines: DataFrame, seeds: DataFrame, sims: DataFrame, k: int,
                   keep_seed: bool, vector_ids: DataFrame | None) -> DataFrame:
    """Rank the candidates of each seed and keep ``k``.

    ``sims``: ``seed_id, key, similarity`` for keys sharing a feature with a
    seed. ``vector_ids``: wines that have a vector (others rank last with a
    null score); ``None`` means every wine has one. With ``keep_seed`` the
    seed is a candidate with score 0, otherwise it is excluded.
    Output: ``seed_name, seed_id, wine_id, similarity, rank``.
    """
    seed_keys = seeds.select("seed_name", "seed_id")
    scored = (sims.where(F.col("key") != F.col("seed_id"))
                  .select("seed_id", F.col("key").alias("wine_id"), "similarity"))
    with_vector = wines.select("wine_id") if vector_ids is None else vector_ids.select("wine_id")
    fill_n = k + (0 if keep_seed else 1)
    zero_fill = seed_keys.select("seed_id", F.explode(_lowest_ids(with_vector, fill_n)).alias("wine_id"),
                                 F.lit(0.0).alias("similarity"))
    candidates = scored.unionByName(zero_fill)
    if vector_ids is not None:
        without = wines.select("wine_id").join(with_vector, "wine_id", "left_anti")
        null_fill = seed_keys.select("seed_id", F.explode(_lowest_ids(without, k)).alias("wine_id"),
                                     F.lit(None).cast("double").alias("similarity"))
        candidates = candidates.unionByName(null_fill)
    if not keep_seed:
        candidates = candidates.where(F.col("wine_id") != F.col("seed_id"))
    best = (candidates.groupBy("seed_id", "wine_id").agg(F.max("similarity").alias("similarity")))
    ranked = ranking.top_k_per_group(best, ["seed_id"],
                                     [ranking.rounded_desc("similarity"), F.asc("wine_id")], k)
    return ranked.join(seed_keys, "seed_id")


def _seeds(spark: SparkSession, wines: DataFrame, names) -> DataFrame:
    return C.find_seeds(wines, C.seed_names(spark, names))


def default_seed_name(wines: DataFrame) -> DataFrame:
    """The name of the catalogue's first wine (lowest wine_id), used as the
    seed when a request names none."""
    return wines.where(F.col("wine_name").isNotNull()).orderBy("wine_id").limit(1).select(
        F.col("wine_name").alias("seed_name"))


def _resolve(spark: SparkSession, wines: DataFrame, seed_name) -> DataFrame:
    names = default_seed_name(wines) if seed_name is C.FIRST_WINE else C.seed_names(spark, seed_name)
    return C.find_seeds(wines, names)


def ratings_for_seeds(spark: SparkSession, t: Tables, seeds: DataFrame, k: int) -> DataFrame:
    """The ``k`` wines most like each seed. Wines below a seed's best ``k`` never
    become rows; wines without a shared rater come from the lowest ids."""
    wines = t.wines
    session.ensure_checkpoint_dir(spark)
    pairs = P.rating_pairs(t.wine_ratings).checkpoint(eager=True)
    rated = wines.select("wine_id").distinct().join(pairs.select("wine_id"), "wine_id", "left_semi").checkpoint(eager=True)
    seeds = seeds.join(rated.select(F.col("wine_id").alias("seed_id")), "seed_id", "left_semi")
    best = shared.top_neighbors(pair_vectors(pairs), k, rated.select(F.col("wine_id").alias("key")),
                                seeds.select(F.col("seed_id").alias("key")))
    sims = best.select(F.col("a").alias("seed_id"), F.col("b").alias("key"), "similarity")
    return rank_for_seeds(wines, seeds, sims, k, keep_seed=True, vector_ids=rated)


def similarity_to_seed(wines: DataFrame, ratings: DataFrame, seed: DataFrame) -> DataFrame:
    """``wines`` with the ``similarity`` of their ratings to those of one seed.

    The seed itself and wines that share no rater with it have 0, unrated wines
    null; a seed that is missing or unrated gives no rows. Each pair gets the
    seed's value from the same rater (a rater has at most one pair per wine),
    then one sum per wine gives its norm and its product with the seed. The
    seed's raters are few rows or many; Spark sends them to the ratings or
    shuffles both by rater, as their measured size allows. The small table of
    sums is kept, so the ratings are not read again.
    """
    session.ensure_checkpoint_dir(wines.sparkSession)
    seed_id = seed.select(F.min("seed_id")).scalar()
    raters = P.rating_pairs(ratings.where(F.col("wine_id") == seed_id)).select("user_id", F.col("value").alias("_seed"))
    beside = (P.rating_pairs(ratings).join(raters, "user_id", "left")
              .withColumn("_is_seed", F.col("wine_id") == seed_id))
    sums = (beside.groupBy("wine_id")
            .agg(F.sum(F.col("value") * F.col("value")).alias("_sq"), F.sum(F.col("value") * F.col("_seed")).alias("_dot"),
                 F.max("_is_seed").alias("_is_seed")).checkpoint(eager=True))
    seed_sq = sums.where("_is_seed").select(F.max("_sq")).scalar()
    cosine = F.coalesce(F.try_divide(F.col("_dot"), F.sqrt("_sq") * F.sqrt(seed_sq)), F.lit(0.0))
    return (wines.where(seed_sq.isNotNull()).join(sums, "wine_id", "left")
            .withColumn("similarity", F.when(F.col("_is_seed"), 0.0).when(F.col("_sq").isNotNull(), cosine))
            .drop("_sq", "_dot", "_is_seed"))


def similar_by_ratings(spark: SparkSession, data_dir: str, seed_name: str | None = C.FIRST_WINE,
                       k: int = 10) -> DataFrame:
    """The ``k`` wines whose ratings are most like the seed's (item-item
    cosine over raters). The seed itself is listed with score 0; unrated
    wines have a null score and rank last. Without a ``seed_name`` it uses the
    catalogue's first wine."""
    t = Tables(spark, data_dir)
    scored = similarity_to_seed(t.wines.select("wine_id").distinct(), t.wine_ratings,
                                _resolve(spark, t.wines, seed_name))
    ranked = ranking.top_k(scored, [ranking.rounded_desc("similarity"), F.asc("wine_id")], k)
    return (ranked.join(t.wines.select("wine_id", "wine_name"), "wine_id")
            .select("wine_id", "wine_name", "similarity", "rank"))


def similar_by_ratings_batch(spark: SparkSession, data_dir: str, seed_names=None,
                             k: int = 10) -> DataFrame:
    """:func:`similar_by_ratings` for a whole list of seed names in one job.

    ``seed_names`` is a list or a DataFrame with a ``seed_name`` column;
    ``None`` asks for every catalogue wine whose id is the lowest for its
    name, i.e. one request per distinct name.
    """
    t = Tables(spark, data_dir)
    names = (t.wines.select(F.col("wine_name").alias("seed_name"))
             if seed_names is None else C.seed_names(spark, seed_names))
    ranked = ratings_for_seeds(spark, t, C.find_seeds(t.wines, names), k)
    return (ranked.join(t.wines.select("wine_id", "wine_name"), "wine_id")
            .select("seed_name", "wine_id", "wine_name", "similarity", "rank"))


def similar_by_ratings_all(spark: SparkSession, data_dir: str, seed_name: str | None = C.FIRST_WINE) -> DataFrame:
    """Every catalogue wine with its rating similarity to one seed, ranked
    1..n (seed 0, no shared rater 0, unrated null and last)."""
    t = Tables(spark, data_dir)
    rows = similarity_to_seed(t.wines.select("wine_id", "wine_name"), t.wine_ratings,
                              _resolve(spark, t.wines, seed_name))
    return ranking.top_k(rows, [ranking.rounded_desc("similarity"), F.asc("wine_id")], None)


def _content_similar(spark: SparkSession, wines: DataFrame, vectors: DataFrame, seed_name,
                     k: int, prenormalized: bool) -> DataFrame:
    seeds = _resolve(spark, wines, seed_name)
    sims = SIM.seeded_cosine(vectors, seeds, prenormalized=prenormalized)
    return rank_for_seeds(wines, seeds, sims, k, keep_seed=False, vector_ids=None)


def _count_vectors(counts: DataFrame) -> DataFrame:
    return counts.select(F.col("wine_id").alias("key"), F.col("term").alias("feature"),
                         F.col("count").cast("double").alias("weight"))


def similar_by_region_tokens(spark: SparkSession, data_dir: str, seed_name: str | None = C.FIRST_WINE,
                             k: int = 10) -> DataFrame:
    """Wines whose attribute tokens are most like the seed's under the
    letter-spaced preparation, where only region tokens survive."""
    t = Tables(spark, data_dir)
    vectors = _count_vectors(features.region_counts(t.wines))
    ranked = _content_similar(spark, t.wines, vectors, seed_name, k, prenormalized=False)
    return (ranked.join(t.wines.select("wine_id", "wine_name"), "wine_id")
            .select("wine_id", "wine_name", "similarity", "rank"))


def similar_by_all_attributes(spark: SparkSession, data_dir: str, seed_name: str | None = C.FIRST_WINE,
                              k: int = 10) -> DataFrame:
    """Wines sharing the most normalized type, country, region, producer,
    grape and pairing tokens with the seed (cosine of token counts)."""
    t = Tables(spark, data_dir)
    vectors = _count_vectors(features.attribute_counts(spark, data_dir, "all_fields"))
    ranked = _content_similar(spark, t.wines, vectors, seed_name, k, prenormalized=False)
    return (ranked.join(t.wines.select("wine_id", "wine_name"), "wine_id")
            .select("wine_id", "wine_name", "similarity", "rank"))


def similar_by_pairing_text(spark: SparkSession, data_dir: str, seed_name: str | None = C.FIRST_WINE,
                            k: int = 10) -> DataFrame:
    """Wines whose food-pairing text is most like the seed's by TF-IDF
    cosine; the pairing text is returned as stored."""
    t = Tables(spark, data_dir)
    weights = features.pairing_weights(t.wines).select(
        F.col("wine_id").alias("key"), F.col("term").alias("feature"), "weight")
    ranked = _content_similar(spark, t.wines, weights, seed_name, k, prenormalized=True)
    return (ranked.join(t.wines.select("wine_id", "wine_name", "harmonization"), "wine_id")
            .select("wine_id", "wine_name", "harmonization", "similarity", "rank"))
