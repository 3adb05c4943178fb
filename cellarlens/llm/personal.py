"""Find personal data: mail addresses, IP addresses, payment cards and phone numbers.

Matches of four strict patterns that pass their checks (number ranges, check
digits, lengths) are always reported. Looser patterns then propose further
spans, which may overlap, such as addresses spelled out with "at" and "dot" or
numbers with unusual separators. Boosted trees judge a proposal by its
format and by the characters and words around it, and it is reported if its
score reaches the threshold of its kind.

The trees learn from the strict matches of the same texts: those that pass the
checks, also rewritten in other formats, are examples of personal data. Strict matches
that fail, examples with a wrong check digit, range or length, and proposals inside
longer words are counterexamples. At most ``LEARNED`` of them per kind and answer
are used, chosen by hash. A quarter of these is held out to set the thresholds: the lowest
score above which ``PRECISION`` of the held-out ones are right.

Everything runs on built-in functions. Texts are read once; only matches, with a
few characters around them, are stored and shuffled.

Defined cases: a null text counts as empty and has no spans; rows that repeat are
reported as often as they occur; if a corpus has no examples or no
counterexamples, only strict matches are reported; of further spans that overlap
in a row, the best one stays, and none where a strict match is among them; an
empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarlens.llm.runtime import stored
from cellarlens.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
ROW, STRICT, PROPOSED = range(3)

# The possessive quantifiers and the conditions at the start change no match; they
# keep the time in proportion to the text however long a run of characters is.
STRICT_PATTERNS = {
    EMAIL: r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT = r"(?:\x20?@\x20?|\x20?[\[(]at[\])]\x20?|\x20at\x20)"
_DOT = r"(?:\.|\x20?[\[(](?:dot|\.)[\])]\x20?|\x20dot\x20)"
PROPOSING_PATTERNS = {
    EMAIL: rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]{{1,64}}{_AT}[\p{{L}}0-9-]{{1,63}}(?:{_DOT}[\p{{L}}0-9-]{{1,63}}){{1,4}}",
    IP: r"(?<![0-9])[0-9]{1,3}(?:(?:\x20?\.\x20?|\[\.\]|\(\.\)|\x20dot\x20)[0-9]{1,3}){3}(?![0-9])",
    CARD: r"(?<![0-9])[0-9](?:[\x20._/-]{0,2}[0-9]){11,18}(?![0-9])",
    PHONE: r"(?<![0-9])(?:\+|\()?[0-9](?:[\x20()./-]{0,2}[0-9]){8,14}(?![0-9])",
}
CUES = {
    EMAIL: "mail|contact|kontakt|contacto|correo|courriel|write|schreib",
    IP: "ip|host|server|address|adresse|direcci",
    CARD: "card|visa|master|credit|karte|tarjeta|carte",
    PHONE: "phone|tel|call|mobile|fax|ruf|handy|llam|appel",
}
AROUND = 24
LEARNED = 1000
PRECISION = 0.99
FEATURES = ("email", "ip", "card", "phone", "n", "digits", "letters", "spaces", "dots", "dashes", "brackets", "other",
            "groups", "longest_group", "plus", "check_digit", "in_range", "letter_before", "digit_before", "letter_after",
            "digit_after", "mark_before", "cue")


def matches(origin: int, kind: int, pattern: str) -> Column:
    """All matches in ``text`` from left to right, each with the length of the
    text since the one before it and the characters around it."""
    between = F.split("text", pattern, -1)
    rows = F.arrays_zip(between.alias("between"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                        F.slice(between, F.lit(2), F.size(between)).alias("next"))
    made = F.transform(rows, lambda r, i: F.struct(
        F.lit(origin).alias("origin"), F.lit(kind).alias("kind"), i.alias("place"),
        F.length(r["between"]).alias("gap"), r["match"].alias("match"),
        F.substring(r["between"], -AROUND, AROUND).alias("before"), F.substring(r["next"], 1, AROUND).alias("after")))
    return F.filter(made, lambda r: r["match"].isNotNull())


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def in_range(match: Column) -> Column:
    """Whether four numbers are all at most 255."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return match.rlike(rf"^{part}(?:[^0-9]+{part}){{3}}$")


def passes(kind: Column, match: Column) -> Column:
    """The checks of a strict match."""
    digits = digits_of(match)
    n = F.length(digits)
    return (F.when(kind == IP, in_range(match)).when(kind == CARD, n.between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == PHONE, n.between(9, 15)).otherwise(True))


def spans_of(docs: DataFrame) -> DataFrame:
    """Strict and proposed matches of all texts with their places in code
    points, and one row of origin ROW for every text."""
    own = F.array(F.struct(
        F.lit(ROW).alias("origin"), F.lit(0).alias("kind"), F.lit(0).alias("place"), F.lit(0).alias("gap"),
        F.lit("").alias("match"), F.lit("").alias("before"), F.lit("").alias("after")))
    found = [matches(origin, kind, pattern) for origin, patterns in
             ((STRICT, STRICT_PATTERNS), (PROPOSED, PROPOSING_PATTERNS)) for kind, pattern in patterns.items()]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(F.concat(own, *found)))
    # Equal rows have equal matches, so they are told apart by their number alone.
    rows = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    so_far = Window.partitionBy("doc_id", "text_hash", "origin", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return (rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
            .drop("place", "gap"))


def with_features(spans: DataFrame) -> DataFrame:
    """Format and surroundings of spans in numbers, as the vector ``features``."""
    match, kind = F.col("match"), F.col("kind")

    def count(pattern: str) -> Column:
        return F.length(match) - F.length(F.regexp_replace(match, pattern, ""))

    groups = F.filter(F.split(match, "[^0-9]+"), lambda g: g != "")
    cue = F.lit(False)
    for k, words in CUES.items():
        cue = cue | ((kind == k) & F.lower("before").rlike(words))
    values = [kind == EMAIL, kind == IP, kind == CARD, kind == PHONE, F.length(match), count("[0-9]"), count(r"\p{L}"),
              count(r"\x20"), count(r"\."), count("-"), count(r"[()\[\]]"), count(r"[^\p{L}0-9\x20.()\[\]-]"),
              F.size(groups), F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), match.startswith("+"),
              F.call_function("luhn_check", digits_of(match)), in_range(match), F.col("before").rlike(r"\p{L}$"),
              F.col("before").rlike("[0-9]$"), F.col("after").rlike(r"^\p{L}"), F.col("after").rlike("^[0-9]"),
              F.col("before").rlike(r"[^\p{L}0-9\s]$"), cue]
    named = spans.select("*", *(F.coalesce(v.cast("double"), F.lit(0.0)).alias(f"feature_{n}")
                                for n, v in zip(FEATURES, values)))
    columns = [f"feature_{n}" for n in FEATURES]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(named).drop(*columns)


def rewritten(match: Column) -> Column:
    """A strict match in the formats that proposals may have, by kind."""
    digits = digits_of(match)
    replace = F.regexp_replace

    def spelled(at: str, dot: str) -> Column:
        return replace(replace(match, "@", at), r"\.", dot)

    national = replace(match, r"^\+[0-9]{1,3}[\x20.-]*(?=.*[0-9]{4})", "")
    return (F.when(F.col("kind") == EMAIL, F.array(match, spelled(" at ", " dot "), spelled("(at)", "."),
                                                   spelled("[at]", "[dot]"), spelled(" @ ", ".")))
            .when(F.col("kind") == IP, F.array(match, spelled("", "[.]"), spelled("", "(.)"), spelled("", " dot ")))
            .when(F.col("kind") == CARD, F.array(match, *(replace(digits, "(.{4})(?=.)", f"$1{s}") for s in "./_")))
            .otherwise(F.array(match, national, replace(match, r"[\x20-]+", "."), replace(match, r"[\x20-]+", "/"))))


def spoiled(match: Column) -> Column:
    """A valid strict match made wrong: a check digit, a range or a length, by kind."""
    digits = digits_of(match)
    wrong = F.concat(F.left(digits, F.length(digits) - 1), ((F.right(digits, F.lit(1)).cast("int") + 1) % 10).cast("string"))
    return (F.when(F.col("kind") == EMAIL, F.regexp_replace(match, "@.*", "@1.2.3"))
            .when(F.col("kind") == IP, F.regexp_replace(match, "^[0-9]+", "999"))
            .when(F.col("kind") == CARD, wrong).otherwise(digits))


def examples(spans: DataFrame) -> DataFrame:
    """A bounded number of known spans per kind and answer, in a fixed order."""
    strict = spans.where(F.col("origin") == STRICT).withColumn("label", passes(F.col("kind"), F.col("match")).cast("double"))
    strict = strict.where((F.col("label") == 1) | (F.length(digits_of(F.col("match"))) >= 9))
    made_wrong = strict.where("label = 1").withColumn("match", spoiled(F.col("match"))).withColumn("label", F.lit(0.0))
    inside = spans.where((F.col("origin") == PROPOSED) & (
        F.col("before").rlike(r"[\p{L}0-9]$") | F.col("after").rlike(r"^[\p{L}0-9]"))).withColumn("label", F.lit(0.0))
    columns = ["kind", "label", "match", "before", "after"]
    known = strict.union(made_wrong).select("kind", "label", F.explode(rewritten(F.col("match"))).alias("match"),
                                            "before", "after").union(inside.select(columns))
    known = known.groupBy("kind", "label", "match").agg(F.min(F.struct("before", "after")).alias("around"))
    order = F.xxhash64("match", "kind")
    chosen = known.withColumn("order", order).withColumn("nth", F.row_number().over(
        Window.partitionBy("kind", "label").orderBy("order", "match"))).where(F.col("nth") <= LEARNED)
    return chosen.select("kind", "label", "match", "around.*", "order").orderBy("order", "kind", "match").limit(
        2 * LEARNED * len(KINDS))


def scored(model, spans: DataFrame) -> DataFrame:
    """Spans with the probability that they are personal data."""
    return (model.transform(with_features(spans)).withColumn("score", vector_to_array("probability")[1])
            .select(*spans.columns, "score"))


def learn(spans: DataFrame):
    """The trees and each kind's threshold; None if nothing can be learned."""
    ensure_checkpoint_dir(spans.sparkSession)
    known = stored(examples(spans), "personal_examples").coalesce(1)
    held_out = F.pmod("order", F.lit(4)) == 0
    taught = known.where(~held_out)
    if taught.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=7, labelCol="label", featuresCol="features")
    model = trees.fit(with_features(taught).select("label", "features"))
    above = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    right = scored(model, known.where(held_out)).withColumn("right", F.avg("label").over(above))
    thresholds = right.where(F.col("right") >= PRECISION).groupBy("kind").agg(F.min("score").alias("threshold"))
    return model, {r["kind"]: r["threshold"] for r in thresholds.collect()}


def best_of_overlapping(spans: DataFrame) -> DataFrame:
    """All strict spans, and of further ones the best in each row of overlapping spans."""
    key = ["doc_id", "text_hash"]
    before = Window.partitionBy(key).orderBy("start", "end", "kind", "origin")
    apart = F.coalesce(F.col("start") >= F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    rows = spans.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(before))
    best = Window.partitionBy(*key, "group").orderBy("origin", F.desc("score"), "start", "end", "kind")
    return rows.withColumn("nth", F.row_number().over(best)).where((F.col("origin") == STRICT) | (F.col("nth") == 1))


def personal_data(docs: DataFrame) -> DataFrame:
    """Each document's strict spans and all its spans, ordered by start and kind.

    Spans have a start, a kind (its number in ``KINDS``) and an end, which is
    the first code point after them.
    """
    spans = stored(spans_of(docs), "personal_spans")
    columns = ["doc_id", "text_hash", "origin", "kind", "start", "end"]
    found = spans.where((F.col("origin") == STRICT) & passes(F.col("kind"), F.col("match"))).select(
        *columns, F.lit(1.0).alias("score"))
    learned = learn(spans)
    if learned:
        model, thresholds = learned
        least = F.lit(None).cast("double")
        for kind, threshold in thresholds.items():
            least = F.when(F.col("kind") == kind, threshold).otherwise(least)
        further = scored(model, spans.where(F.col("origin") == PROPOSED)).where(F.col("score") >= least)
        found = best_of_overlapping(found.union(further.select(*columns, "score")))
    span = F.struct("start", "kind", "end")
    lists = found.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.when(F.col("origin") == STRICT, span))).alias("strict"),
        F.sort_array(F.collect_list(span)).alias("spans"))
    texts = spans.where(F.col("origin") == ROW).select("doc_id", "text_hash", "copies")
    same = texts["doc_id"].eqNullSafe(lists["doc_id"]) & (texts["text_hash"] == lists["text_hash"])
    empty = F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")
    return (texts.join(lists, same, "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(texts["doc_id"], F.coalesce("strict", empty).alias("strict"), F.coalesce("spans", empty).alias("spans")))


def written(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table: strict spans counted by kind and digested, and all spans."""
    rows = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.size(F.filter("strict.kind", F.lit(k).eqNullSafe)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(written("strict"), 256).alias("base_sha256"),
                       written("spans").alias("spans"))
