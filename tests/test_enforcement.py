"""Repaired tables against hand-written rows and a plain computation. All rows are made up for the tests."""

from __future__ import annotations

import pandas as pd

from cellarlens.plans.enforcement import enforce_schema
from cellarlens.plans.integrity import MAX_LENGTH, NOT_NULL, column_checks, fold_text
from cellarlens.sources.tables import SCHEMAS


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def wine(wine_id, name, region="Minho"):
    return (wine_id, name, "Tinto", "Portugal", region, 13.0, "Casa", 16, 750, None, None, None, None)


def test_chain_of_bad_united_and_orphaned_rows(spark, tmp_path):
    data = write_tables(
        spark, tmp_path / "in",
        wines=[wine(9, "ÁLBA"), wine(4, "Alba"), wine(2, "alba", region=None), wine(3, None), wine(7, "Al ba"),
               wine(8, "Bela", region="x" * 46), wine(5, "Álba")],
        wine_users=[(1, "Ana", None, None, None), (2, None, "F", None, None), (3, "Rui", "M" * 256, None, None),
                    (4, "Eva", None, None, None)],
        wine_ratings=[(9, 1, 5.0), (4, 1, 2.0), (5, 1, 2.0), (2, 1, 1.0), (3, 4, 1.0), (8, 4, 1.0), (7, 4, 3.5), (7, 2, 4.0),
                      (7, 3, 4.0), (7, 9, 4.0), (70, 4, 4.0), (70, 90, 4.0), (7, 4, None), (None, 4, 3.0), (5, None, 3.0),
                      (5, 4, 0.0)])
    out = str(tmp_path / "out")
    got = {tuple(r) for r in enforce_schema(spark, data, out).collect()}
    assert got == {(4, 1, 3.0), (7, 4, 3.5), (4, 4, 0.0)}
    assert {r.wine_id: r.wine_name for r in spark.read.parquet(f"{out}/wines.parquet").collect()} == {4: "Alba", 7: "Al ba"}
    assert {r.user_id for r in spark.read.parquet(f"{out}/wine_users.parquet").collect()} == {1, 4}
    assert {r.wine_id: r.united_id for r in spark.read.parquet(f"{out}/united_ids").collect()} == {4: 4, 5: 4, 9: 4, 7: 7}
    assert {r.wine_id: r.problems for r in spark.read.parquet(f"{out}/quarantine/wines").collect()} == {
        2: ["region is missing"], 3: ["wine_name is missing"], 8: ["region is longer than 45"]}
    taken_out = {(r.wine_id, r.user_id): r.problems for r in spark.read.parquet(f"{out}/quarantine/wine_ratings").collect()}
    assert taken_out == {
        (2, 1): ["unknown wine"], (3, 4): ["unknown wine"], (8, 4): ["unknown wine"], (7, 2): ["unknown user"],
        (7, 3): ["unknown user"], (7, 9): ["unknown user"], (70, 4): ["unknown wine"],
        (70, 90): ["unknown wine", "unknown user"], (7, 4): ["rating is missing"], (None, 4): ["wine_id is missing"],
        (5, None): ["user_id is missing"]}


def test_own_output_stays_as_it_is(spark, sf0001, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    once = enforce_schema(spark, sf0001, first).toPandas()
    assert all(r.bad_rows == 0 for r in column_checks(spark, first).collect())
    enforce_schema(spark, first, second)
    for name in ("wines", "wine_users", "wine_ratings"):
        before, after = (spark.read.parquet(f"{p}/{name}.parquet") for p in (first, second))
        assert before.count() == after.count() and before.exceptAll(after).count() == 0
    assert len(once) == len(once.drop_duplicates(["wine_id", "user_id"]))


def test_equals_plain_computation(spark, sf0001, tmp_path):
    tables = {n: pd.read_parquet(f"{sf0001}/{n}.parquet") for n in ("wines", "wine_users", "wine_ratings")}
    for name, rows in tables.items():
        for column in NOT_NULL[name]:
            rows = rows[rows[column].notna()]
        for column, most in MAX_LENGTH.get(name, []):
            rows = rows[~(rows[column].str.len() > most)]
        tables[name] = rows
    names = tables["wines"].wine_name.map(fold_text)
    stands_for = dict(zip(tables["wines"].wine_id, tables["wines"].groupby(names).wine_id.transform("min")))
    ratings = tables["wine_ratings"]
    ratings = ratings[ratings.user_id.isin(tables["wine_users"].user_id) & ratings.wine_id.isin(stands_for)]
    expected = ratings.groupby([ratings.wine_id.map(stands_for), "user_id"]).rating.mean()
    got = enforce_schema(spark, sf0001, str(tmp_path / "out")).toPandas().set_index(["wine_id", "user_id"]).rating
    pd.testing.assert_series_equal(got.sort_index(), expected.sort_index())
