"""Physical-plan properties the jobs rely on for scale, read from ``explain()``."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from shelfwise.operators import aggregates, similarity
from shelfwise.plans import catalog
from shelfwise.sources.tables import reviews_once


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_dedup_is_a_hash_aggregate_over_pruned_columns(spark, sf0001):
    plan = plan_of(reviews_once(spark, sf0001, ["asin"]).groupBy("asin").count())
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "ReadSchema: struct<review_id:bigint,asin:string>" in plan


def test_book_counts_push_the_projection_into_the_scan(spark, sf0001):
    plan = plan_of(catalog.book_review_counts(spark, sf0001))
    assert "review_text" not in plan and "summary" not in plan


def test_top_k_lists_limit_each_group_before_the_shuffle(spark, sf0001):
    reviews = reviews_once(spark, sf0001, ["asin", "reviewer_id", "overall"])
    cells = aggregates.rating_matrix(reviews)
    plan = plan_of(similarity.top_k_per_group(similarity.cosine_pairs(cells), "asin", 10))
    assert "WindowGroupLimit" in plan


def test_sign_up_list_is_a_top_n_not_a_full_sort(spark, sf0001):
    reviews = reviews_once(spark, sf0001, ["asin"])
    plan = plan_of(aggregates.item_review_counts(reviews).orderBy("n_reviews").limit(30))
    assert "TakeOrderedAndProject" in plan
