"""Hand-checked answers on the seven-wine fixture."""

from __future__ import annotations

import tempfile

import pytest

from cellarlens.plans import catalog, similar

from .fixture import write_fixture


@pytest.fixture(scope="module")
def fx(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="fixture-", dir="/tmp"))


def ids(df, order="rank"):
    return [r.wine_id for r in df.orderBy(order).collect()]


def test_similar_by_ratings(spark, fx):
    df = similar.similar_by_ratings(spark, fx, "Alba Tinto")
    assert ids(df) == [2, 3, 5, 1, 6, 7, 4]
    scores = {r.wine_id: r.similarity for r in df.collect()}
    assert round(scores[2], 6) == 0.929668 and scores[1] == 0.0 and scores[4] is None


def test_unknown_or_unrated_seed_gives_no_rows(spark, fx):
    assert similar.similar_by_ratings(spark, fx, "Dália Rosé").count() == 0
    assert similar.similar_by_ratings(spark, fx, "alba tinto").count() == 0
    assert similar.similar_by_region_tokens(spark, fx, "alba tinto").count() == 0
    assert similar.similar_by_pairing_text(spark, fx, "alba tinto").count() == 0


def test_attribute_modes(spark, fx):
    assert ids(similar.similar_by_region_tokens(spark, fx, "Cume Reserva")) == [4, 1, 2, 5, 6, 7]
    assert ids(similar.similar_by_all_attributes(spark, fx, "Cume Reserva")) == [1, 5, 4, 2, 6, 7]
    zeros = similar.similar_by_region_tokens(spark, fx, "Gala Doce")
    assert ids(zeros) == [1, 2, 3, 4, 5, 6]
    assert {r.similarity for r in zeros.collect()} == {0.0}


def test_histogram(spark, fx):
    counts = {r.bin: r["count"] for r in catalog.rating_histogram(spark, fx).collect()}
    assert {b: c for b, c in counts.items() if c} == {1: 1, 7: 1, 13: 3, 19: 5, 22: 2, 25: 4}
    assert len(counts) == 25


EXPECTED_PAIRS = {
    # (a, b): (ratings, region_only, all_fields, tfidf)
    (1, 2): (0.929668, 1.0, 0.400892, 0.375133),
    (1, 3): (0.678824, 0, 0.707107, 1.0),
    (1, 5): (0.624695, 0, 0.375, 0.655292),
    (2, 3): (0.370056, 0, 0.125988, 0.375133),
    (2, 5): (0.744097, 0, 0, 0),
    (2, 6): (0, 0, 0.154303, 0.485513),
    (2, 7): (0, 0, 0.188982, 0),
    (3, 5): (0, 0, 0.353553, 0.655292),
    (6, 7): (1.0, 0, 0.408248, 0),
}


def test_null_name_matches_nothing(spark, sf0001):
    from cellarlens.plans import catalog, similar

    assert catalog.find_wine_by_name(spark, sf0001, None).isEmpty()
    for job in (similar.similar_by_ratings, similar.similar_by_region_tokens, similar.similar_by_pairing_text):
        assert job(spark, sf0001, None).isEmpty()
