"""Erased readers are gone from every table, all other rows stay as they were."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import assert_same_rows, duck
from shelfwise.operators.erasure import keys_to_erase, without_erased
from shelfwise.plans import erasure
from shelfwise.sources import artifacts


@pytest.mark.parametrize("data", ["odd", "sf0001"])
def test_inactive_readers_match_sql(spark, request, data):
    root = request.getfixturevalue(data)
    assert_same_rows(erasure.erase_readers(spark, root), duck(root, erasure.ERASE_READERS_SQL))


def test_reviews_go_with_their_readers(spark):
    reviews = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "A"), (5, "a ")], "review_id long, reviewer_id string")
    # Review 2 was logged under another reader, review 1 under none.
    activity = spark.createDataFrame([(2, "a"), (1, None), (6, "b"), (6, "b")], "review_id long, reviewer_id string")
    logits = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.5)], "review_id long, score double")
    picks = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "member_id string, pick_id int")
    tables = [reviews, activity, logits, picks]
    erased = keys_to_erase(tables, spark.createDataFrame([("a",), ("a",), (None,), ("unknown",)], "reader string"))
    kept = [Counter(map(tuple, without_erased(t, erased).collect())) for t in tables]
    assert kept == [Counter([(3, None), (4, "A"), (5, "a ")]), Counter([(6, "b"), (6, "b")]),
                    Counter([(3, 0.5)]), Counter([(None, 2), ("b", 3)])]


def test_a_second_erasure_finds_nothing(spark, sf0001, tmp_path):
    readers = spark.read.parquet(f"{sf0001}/book_reviews.parquet").selectExpr("reviewer_id AS reader").distinct().orderBy("reader").limit(40)
    first = erasure.erase_readers(spark, sf0001, readers, str(tmp_path), "1").collect()
    assert {r["table_name"] for r in first if r["n_erased"]} >= {"book_reviews", "review_logits", "user_factors"}
    again = erasure.erase_readers(spark, artifacts.completed_attempt(spark, str(tmp_path), "1"), readers, str(tmp_path), "2").collect()
    assert {r["table_name"]: (r["n_rows"], r["n_erased"]) for r in again} == {r["table_name"]: (r["n_rows"] - r["n_erased"], 0) for r in first}
