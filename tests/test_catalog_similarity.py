"""Catalogue and similarity jobs against their SQL statements in DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from shelfwise.plans import catalog, similar_books

CASES = [
    (catalog.book_catalog, catalog.BOOK_CATALOG_SQL),
    (catalog.book_review_counts, catalog.BOOK_REVIEW_COUNTS_SQL),
    (catalog.reviews_with_min_support, catalog.FILTER_MIN_SUPPORT_SQL),
    (catalog.book_rating_matrix, catalog.RATING_MATRIX_SQL),
    (catalog.signup_popular_books, catalog.SIGNUP_POPULAR_BOOKS_SQL),
    (similar_books.similar_books_top10, similar_books.SIMILAR_BOOKS_TOP10_SQL),
    (similar_books.similar_books_for_book, similar_books.SIMILAR_BOOKS_FOR_BOOK_SQL),
    (similar_books.next_books, similar_books.NEXT_BOOKS_SQL),
    (similar_books.recommend_from_signup_picks, similar_books.RECOMMEND_FROM_SIGNUP_PICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("scale", [16.0, 4.0])
def test_approximate_lists_recall_and_exact_values(spark, sf001, scale):
    exact = similar_books.similar_books_top10(spark, sf001).where("similarity > 0").collect()
    approx = similar_books.similar_books_approx(spark, sf001, sample_scale=scale).collect()
    want = {}
    for r in exact:
        want.setdefault(r["asin"], {})[r["neighbor_asin"]] = r["similarity"]
    got = {}
    for r in approx:
        got.setdefault(r["asin"], {})[r["neighbor_asin"]] = r["similarity"]
        assert r["similarity"] > 0
    pairs = {(r["asin"], r["neighbor_asin"]): r["similarity"] for r in
             similar_books.similar_books_top10(spark, sf001, k=5000).where("similarity > 0").collect()}
    for a, lst in got.items():
        assert len(lst) <= 10
        for b, s in lst.items():
            assert abs(pairs[(a, b)] - s) < 1e-6
    recalls = [len(set(got.get(a, {})) & set(w)) / len(w) for a, w in want.items()]
    assert sum(recalls) / len(recalls) >= 0.9


def test_unknown_or_unsupported_book_gives_no_rows(spark, odd):
    from shelfwise.operators.aggregates import item_review_counts
    from shelfwise.sources.tables import reviews_once
    counts = item_review_counts(reviews_once(spark, odd, ["asin"]))
    thin = counts.where("n_reviews < 4").orderBy("asin").first()
    assert similar_books.similar_books_for_book(spark, odd, asin="B1NOTABOOK").count() == 0
    if thin is not None:
        assert similar_books.similar_books_for_book(spark, odd, asin=thin["asin"]).count() == 0
