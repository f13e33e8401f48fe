"""Factors of readers the model doesn't know, against a plain solver."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.operators.fold_in import fold_in_readers
from shelfwise.plans import factor_serving
from shelfwise.sources.tables import read_table


def plain_factors(books: np.ndarray, ratings: np.ndarray, reg: float = 0.01) -> np.ndarray:
    """Minimise by moving one element at a time until nothing changes."""
    gram = books.T @ books + reg * len(ratings) * np.eye(books.shape[1])
    moment, found = books.T @ ratings, np.zeros(books.shape[1])
    for _ in range(20_000):
        before = found.copy()
        for k in range(len(found)):
            found[k] = max(0.0, found[k] + (moment[k] - gram[k] @ found) / gram[k, k])
        if np.abs(found - before).max() < 1e-13:
            break
    return found


@pytest.mark.parametrize("part_values", [65_536, 50])
def test_factors_equal_a_plain_solver(spark, part_values):
    rng = np.random.default_rng(3)
    books = {f"B{i}": np.round(rng.random(6) * 8) / 8 for i in range(40)}
    ratings = [(i, f"reader{rng.integers(12) if i % 3 else 0}", f"B{rng.integers(45)}", float(rng.integers(0, 6))) for i in range(400)]
    odd = [(500, None, "B1", 5.0), (501, "silent", "B1", None), (502, "elsewhere", "unknown", 4.0), (503, "zero", "B2", 0.0)]
    got = fold_in_readers(spark.createDataFrame(ratings + odd, "review_id long, reviewer_id string, asin string, overall double"),
                          spark.createDataFrame([(k, v.tolist()) for k, v in books.items()], "asin string, features array<float>"),
                          part_values=part_values).collect()
    want = {}
    for reader in {r[1] for r in ratings} | {"zero"}:
        own = [r for r in ratings + odd if r[1] == reader and r[2] in books]
        want[reader] = plain_factors(np.array([books[r[2]] for r in own]), np.array([r[3] for r in own]))
    assert {r["reviewer_id"] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert np.allclose(r["features"], want[r["reviewer_id"]], atol=1e-7) and min(r["features"]) >= 0


def test_new_readers_get_unread_books(spark, odd):
    rows = factor_serving.recommend_before_retrain(spark, odd).collect()
    known = {r[0] for r in read_table(spark, odd, "user_factors").select("reviewer_id").collect()}
    factors = {r["asin"]: np.array(r["features"], float) for r in read_table(spark, odd, "book_factors").collect()}
    history = {r["review_id"]: r for r in read_table(spark, odd, "book_reviews").collect()}
    for r in sorted(read_table(spark, odd, "reader_activity").collect(), key=lambda r: (r["received_at"], r["event_id"])):
        history.setdefault(r["review_id"], r)
    own, catalogue = {}, sorted({r["asin"] for r in history.values()} & set(factors), key=str)
    for r in history.values():
        if r["reviewer_id"] is not None and r["reviewer_id"] not in known and r["asin"] is not None:
            own.setdefault(r["reviewer_id"], []).append(r)
    want = []
    for reader, reviews in own.items():
        usable = [r for r in reviews if r["overall"] is not None and r["asin"] in factors]
        if usable:
            u = plain_factors(np.array([factors[r["asin"]] for r in usable]), np.array([r["overall"] for r in usable]))
            scores = sorted((-round(float(u @ factors[b]), 6), b) for b in set(catalogue) - {r["asin"] for r in reviews})
            want += [(reader, k + 1, b, -s) for k, (s, b) in enumerate(scores[:5])]
    got = sorted(tuple(r) for r in rows)
    assert len(got) == len(want) > 50
    same = sum(a[:3] == b[:3] for a, b in zip(got, sorted(want)))
    # A score on the edge of two roundings may swap neighbours.
    assert same >= 0.99 * len(want) and all(abs(a[3] - b[3]) < 1e-5 for a, b in zip(got, sorted(want)))
