"""Sparse cosine similarity over long vectors ``(key, feature, weight)``.

One kernel serves every similarity in the library: wines over their raters,
raters over the wines they rated, and wines over attribute or pairing
tokens. A vector is a set of rows; an absent row is a zero. The dot product
of two vectors is a self-join on ``feature`` followed by a sum per
``(key_a, key_b)``, so the cost follows the pairs that actually overlap,
never the full key-by-key matrix.

Weights are divided by their vector's Euclidean norm before the join, so
each norm is computed once per key (not once per pair) and the sum is the
cosine directly. A zero vector stays zero and scores 0 against everything.

Hot features - a rater who rated a large share of the catalogue, or a
token held by a third of all wines - are split: each hot feature's rows on
the left are spread over several salt values by a hash of the key, and its
rows on the right are copied once per salt value, so its pairs are
produced by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.operators import joins, ranking

# A feature is hot when it holds more than this many vector rows ...
SALT_CHUNK = 2000
# ... or more than this share of all rows; the hot list therefore never has
# more than 1 / HOT_SHARE rows and can be broadcast.
HOT_SHARE = 1.0 / 10000


def normalized(vectors: DataFrame, key: str = "key", weight: str = "weight",
               known: DataFrame | None = None, short: bool = False) -> DataFrame:
    """Divide each weight by the Euclidean norm of its key's vector.

    Also returns ``norm`` so callers can tell a zero vector from an absent
    one. With ``known`` (a table with the column ``key``) only vectors of
    those keys are returned; they are selected among the norms, one row per
    key, not among the vectors' rows. A vector may hold a large share of all
    rows unless ``short`` says that none does, as for texts.
    """
    norms = vectors.groupBy(key).agg(F.sqrt(F.sum(F.col(weight) * F.col(weight))).alias("norm"))
    if known is not None:
        norms = norms.join(known.select(key), key, "left_semi")
    joined = vectors.join(norms, key) if short else joins.spread_join(vectors, norms, key)
    return (joined
            .withColumn(weight, F.coalesce(F.try_divide(F.col(weight), F.col("norm")), F.lit(0.0))))


def _hot_features(vectors: DataFrame, feature: str) -> DataFrame:
    """Features whose row count passes the hot threshold, with their salt count.

    The threshold is at least ``HOT_SHARE`` of all rows, so the result has
    at most ``1 / HOT_SHARE`` rows - a proven bound for broadcasting.
    """
    degree = vectors.groupBy(feature).agg(F.count(F.lit(1)).alias("_deg"))
    total = vectors.agg(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(SALT_CHUNK).cast("double"), total * F.lit(HOT_SHARE))
    return (degree.where(F.col("_deg") > threshold)
            .select(feature, F.ceil(F.col("_deg") / F.lit(SALT_CHUNK)).cast("int").alias("_salts")))


def _pair_sums(joined: DataFrame, upper_only: bool) -> DataFrame:
    if upper_only:
        joined = joined.where(F.col("a") < F.col("b"))
    return joined.select("a", "b", (F.col("wa") * F.col("wb")).alias("_p"))


def dot_products(left: DataFrame, right: DataFrame, feature: str = "feature",
                 key: str = "key", weight: str = "weight", upper_only: bool = False,
                 split_hot: bool = False) -> DataFrame:
    """Sum of ``weight_a * weight_b`` over shared features for every pair of
    keys ``(a, b)`` with at least one feature in common.

    A plain equi-join on the feature suits a small ``left`` (one seed, which
    adaptive execution can broadcast after measuring it). For many seeds,
    ``split_hot`` deals the right rows of each hot feature over several tasks
    and copies its left rows to them. ``upper_only`` keeps ``a < b``.
    Output: ``a, b, dot, shared``.
    """
    lhs = left.select(F.col(key).alias("a"), F.col(feature).alias("_f"), F.col(weight).alias("wa"))
    rhs = right.select(F.col(key).alias("b"), F.col(feature).alias("_f"), F.col(weight).alias("wb"))
    on = ["_f"]
    if split_hot:
        on = ["_f", "_salt"]
        hot = F.broadcast(_hot_features(rhs, "_f"))
        salts = F.coalesce("_salts", F.lit(1))
        lhs = lhs.join(hot, "_f", "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        rhs = rhs.join(hot, "_f", "left").withColumn("_salt", F.pmod(F.xxhash64("b"), salts).cast("int"))
    products = _pair_sums(lhs.join(rhs, on), upper_only)
    return (products.groupBy("a", "b")
            .agg(F.sum("_p").alias("dot"), F.count(F.lit(1)).alias("shared")))


def self_dot_products(vectors: DataFrame, feature: str = "feature", key: str = "key",
                      weight: str = "weight", upper_only: bool = True,
                      partitioned: bool = False) -> DataFrame:
    """All-pairs dot products of one set of vectors, with hot features split.

    The vectors are hash-partitioned by feature once and checkpointed to
    the shared folder (which also cuts the lineage of what produced them).
    Cold features then join within their partitions with no further
    shuffle. Only the rows of hot features are shuffled again, on
    ``(feature, salt)``: left rows are spread over the feature's salt values
    by a hash of the key, right rows are copied to each, so every pair is
    still produced exactly once. ``partitioned=True`` says the caller has
    already done this (the vectors are hash-partitioned by feature and
    materialised). Output: ``a, b, dot, shared``.
    """
    from cellarlens.session import ensure_checkpoint_dir

    unit = vectors.select(F.col(key).alias("_k"), F.col(feature).alias("_f"), F.col(weight).alias("_w"))
    if not partitioned:
        ensure_checkpoint_dir(vectors.sparkSession)
        unit = unit.repartition("_f").checkpoint(eager=True)
    hot = F.broadcast(_hot_features(unit, "_f"))
    marked = unit.join(hot, "_f", "left")
    cold = marked.where(F.col("_salts").isNull())
    cold_pairs = _pair_sums(
        cold.select(F.col("_k").alias("a"), "_f", F.col("_w").alias("wa"))
        .join(cold.select(F.col("_k").alias("b"), "_f", F.col("_w").alias("wb")), "_f"), upper_only)
    warm = marked.where(F.col("_salts").isNotNull())
    left = warm.select(F.col("_k").alias("a"), "_f", F.col("_w").alias("wa"),
                       F.pmod(F.xxhash64("_k"), F.col("_salts")).cast("int").alias("_salt"))
    right = warm.select(F.col("_k").alias("b"), "_f", F.col("_w").alias("wb"),
                        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"))
    hot_pairs = _pair_sums(left.join(right, ["_f", "_salt"]), upper_only)
    return (cold_pairs.unionByName(hot_pairs).groupBy("a", "b")
            .agg(F.sum("_p").alias("dot"), F.count(F.lit(1)).alias("shared")))


def seeded_cosine(vectors: DataFrame, seeds: DataFrame, key: str = "key", feature: str = "feature",
                  weight: str = "weight", prenormalized: bool = False, many: bool = False) -> DataFrame:
    """Cosine between each seed key and every key sharing a feature with it.

    ``seeds`` has a ``seed_id`` column of keys. The seeds' vectors are
    selected before the join, so only rows that share a feature with some
    seed are ever paired. ``many`` says that the seeds may be a large share of
    all keys, with long vectors and hot features among them. Vectors that are
    not ``prenormalized`` must be short. Output: ``seed_id, key, similarity``.
    """
    unit = vectors if prenormalized else normalized(vectors, key, weight, short=True)
    unit = unit.select(key, feature, weight)
    seed_keys = seeds.select(F.col("seed_id").alias(key)).distinct()
    seed_vectors = joins.spread_join(unit, seed_keys, key) if many else unit.join(seed_keys, key)
    dots = dot_products(seed_vectors, unit, feature, key, weight, split_hot=many)
    return dots.select(F.col("a").alias("seed_id"), F.col("b").alias(key), F.col("dot").alias("similarity"))


def top_neighbors(pairs: DataFrame, k: int, seed: str = "a", other: str = "b") -> DataFrame:
    """Per seed, the other keys with rounded similarity > 0, ranked 1..k by
    rounded similarity descending, then key ascending."""
    positive = pairs.where((F.col(seed) != F.col(other)) &
                           (F.round(F.col("similarity"), ranking.SCORE_DECIMALS) > 0))
    return ranking.top_k_per_group(positive, [seed],
                                   [ranking.rounded_desc("similarity"), F.asc(other)], k)


def grouped_top_neighbors(vectors: DataFrame, k: int, key: str = "key", feature: str = "feature",
                          weight: str = "weight") -> DataFrame:
    """Exact top-``k`` neighbours of every key, scoring identical vectors once.

    Keys whose (normalized) vectors are equal have equal similarity to
    everything, so they form one group, represented by its lowest key. The
    group-by-group cosine is computed with the sparse kernel; a seed's list
    then comes from the ``k + 1`` lowest keys of each neighbouring group
    (one of them may be the seed itself), which is exact because ties are
    broken by the lowest key. Vectors must be short (bounded per key), as
    for text; each is collected into one array to find its group.

    Output: ``a`` (seed), ``b`` (neighbour), ``similarity``, ``rank``.
    """
    from cellarlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(vectors.sparkSession)
    unit = normalized(vectors, key, weight, short=True).select(key, feature, weight)
    # Signatures are join keys made of floating-point weights, whose last
    # bits depend on summation order; they are materialised once so that
    # every later use sees the same bits.
    signature = (unit.groupBy(key)
                 .agg(F.array_sort(F.collect_list(F.struct(F.col(feature).alias("f"),
                                                           F.col(weight).alias("w")))).alias("_sig"))
                 .checkpoint(eager=True))
    groups = signature.groupBy("_sig").agg(F.min(key).alias("_g"))
    members = signature.join(groups, "_sig").select(F.col(key).alias("_k"), "_g")
    group_vectors = (groups.select("_g", F.explode("_sig").alias("e"))
                     .select(F.col("_g").alias(key), F.col("e.f").alias(feature), F.col("e.w").alias(weight)))
    group_pairs = self_dot_products(group_vectors, feature, key, weight, upper_only=False)
    return member_lists(members, group_pairs.select("a", "b", F.col("dot").alias("similarity")), k)


def member_lists(members: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """Neighbour lists of single keys from the similarities of their groups.

    ``members`` (``_k, _g``) names the group of every key, after its lowest
    key; all keys of a group have the same vector. ``near`` (``a, b,
    similarity``) holds for every group at least its own similarity to itself
    and its best ``k`` other groups. Each group gets one list of ``k + 1``
    keys, from which every member takes those that are not itself. Output:
    ``a, b, similarity, rank``.
    """
    near = near.where(F.round("similarity", ranking.SCORE_DECIMALS) > 0)
    lowest = ranking.top_k_per_group(members, ["_g"], [F.asc("_k")], k + 1, rank_col="_r")
    candidates = (near.join(lowest.select(F.col("_g").alias("b"), F.col("_k").alias("_m")), "b")
                  .select(F.col("a").alias("_g"), "_m", "similarity"))
    best = ranking.top_k_per_group(candidates, ["_g"], [ranking.rounded_desc("similarity"), F.asc("_m")], k + 1,
                                   rank_col="_r")
    lists = best.groupBy("_g").agg(F.array_sort(F.collect_list(F.struct("_r", "_m", "similarity"))).alias("_list"))
    others = F.slice(F.filter("_list", lambda e: e["_m"] != F.col("_k")), 1, k)
    return (joins.spread_join(members, lists, "_g")
            .select(F.col("_k").alias("a"), F.posexplode(others).alias("_p", "_e"))
            .select("a", F.col("_e._m").alias("b"), F.col("_e.similarity").alias("similarity"),
                    (F.col("_p") + 1).cast("int").alias("rank")))
