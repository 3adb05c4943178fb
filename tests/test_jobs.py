"""Round trips, brute-force comparisons and laws for jobs without an SQL statement of their result."""

from __future__ import annotations

import json
import tempfile
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellarlens.plans import catalog, integrity, similar
from cellarlens.plans.integrity import fold_text

from .conftest import assert_same_rows


def test_json_keeps_null_fields(spark):
    df = spark.createDataFrame([(1, None)], "wine_id long, wine_name string")
    from cellarlens.sources.sinks import json_records
    assert json.loads(json_records(df).first().json) == {"wine_id": 1, "wine_name": None}


def test_write_typed_tables_overwrite_and_append(spark, sf0001):
    target = tempfile.mkdtemp(prefix="typed-", dir="/tmp") + "/out"
    first = {r.table_name: r.rows for r in catalog.write_typed_tables(spark, sf0001, "overwrite", target).collect()}
    assert spark.read.parquet(f"{target}/wine_ratings").count() == first["wine_ratings"]
    catalog.write_typed_tables(spark, sf0001, "append", target)
    for name, n in first.items():
        assert spark.read.parquet(f"{target}/{name}").count() == 2 * n
    catalog.write_typed_tables(spark, sf0001, "overwrite", target)
    assert spark.read.parquet(f"{target}/wines").count() == first["wines"]
    assert dict(spark.read.parquet(f"{target}/wines").dtypes)["service"] == "int"


def test_folded_name_duplicates_match_python(spark, sf001):
    wines = pd.read_parquet(f"{sf001}/wines.parquet")
    named = wines[wines.wine_name.notna()].copy()
    named["fold"] = named.wine_name.map(fold_text)
    sizes = named.groupby("fold").wine_id.agg(group_id="min", group_size="count")
    expected = named.join(sizes, on="fold")
    expected = expected[expected.group_size >= 2]
    got = integrity.folded_name_duplicates(spark, sf001).toPandas()
    assert set(got.wine_id) == set(expected.wine_id)
    by_id = got.set_index("wine_id")
    for r in expected.itertuples():
        assert by_id.loc[r.wine_id, "group_id"] == r.group_id
        assert by_id.loc[r.wine_id, "group_size"] == r.group_size


def test_fold_ignores_case_and_accents_only():
    assert fold_text("Dália ROSÉ") == fold_text(unicodedata.normalize("NFD", "dália rosé"))
    assert fold_text("Dalia Rose") != fold_text("Dalia  Rose")


def test_rating_matrix_wide_agrees_with_long_form(spark, sf0001):
    wide = catalog.rating_matrix_wide(spark, sf0001, n_users=5).toPandas().set_index("wine_id")
    long = catalog.collapse_ratings(spark, sf0001).toPandas()
    users = [int(c[1:]) for c in wide.columns]
    assert len(users) == 5
    lookup = {(r.wine_id, r.user_id): r.rating for r in long.itertuples()}
    for w, row in wide.iterrows():
        for u in users:
            assert row[f"u{u}"] == pytest.approx(lookup.get((w, u), 0.0))
    assert set(wide.index) == set(long.wine_id)


def test_batch_requests_equal_single_requests(spark, sf0001):
    names = [r.wine_name for r in spark.read.parquet(f"{sf0001}/wines.parquet")
             .where(F.col("wine_name").isNotNull()).orderBy("wine_id").limit(3).collect()]
    batch = similar.similar_by_ratings_batch(spark, sf0001, names + [names[0], None]).toPandas()
    for name in names:
        single = similar.similar_by_ratings(spark, sf0001, name).toPandas()
        part = batch[batch.seed_name == name].drop(columns="seed_name").reset_index(drop=True)
        assert_same_rows(part, single)
