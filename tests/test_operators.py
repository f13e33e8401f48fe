"""Operator properties on small tables built here, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import aggregates, similarity
from shelfwise.operators.ordering import with_global_position


def test_global_position_matches_row_number(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(200)] + [(3, None)]
    df = spark.createDataFrame(rows, "n int, key string").repartition(5)
    order = [F.col("n").desc(), F.col("key").asc_nulls_first()]
    got = with_global_position(df, order, "pos").select("n", "key", "pos")
    want = df.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
    def key(r):
        return (r["pos"], r["n"], r["key"] or "")
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def _brute_cosine(cells):
    items = sorted({i for i, _, _ in cells})
    vec = {i: {} for i in items}
    for i, u, v in cells:
        vec[i][u] = v
    out = {}
    for a, b in itertools.permutations(items, 2):
        dot = sum(vec[a][u] * vec[b].get(u, 0.0) for u in vec[a])
        na = math.sqrt(sum(x * x for x in vec[a].values()))
        nb = math.sqrt(sum(x * x for x in vec[b].values()))
        if dot > 0 and na > 0 and nb > 0:
            out[(a, b)] = dot / (na * nb)
    return out


def test_cosine_pairs_match_brute_force_with_hot_reader_split(spark):
    rng = np.random.default_rng(3)
    cells = [(f"b{i}", f"u{u}", float(rng.integers(0, 6)))
             for i in range(12) for u in range(15) if rng.random() < 0.5]
    # one reader rates every book, so the salted path is exercised
    cells += [(f"b{i}", "hot", 4.0) for i in range(12)]
    df = spark.createDataFrame(cells, "asin string, reviewer_id string, rating double")
    want = _brute_cosine(cells)
    for chunk in (2, 1000):
        got = {(r[0], r[1]): r[2] for r in similarity.cosine_pairs(df, hot_reader_chunk=chunk)
               .where("similarity > 0").collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
        assert all(got[(a, b)] == got[(b, a)] for a, b in got)


def test_cosine_pairs_tasks_follow_the_products(spark, monkeypatch):
    # 20 readers of all 12 books: 720 products with the three distinct books asked for, 2880 with all.
    cells = [(f"b{i}", f"u{u}", float(1 + (i * u) % 5)) for i in range(12) for u in range(20)] + [("b0", None, 2.0)]
    df = spark.createDataFrame(cells, "asin string, reviewer_id string, rating double")
    items = spark.createDataFrame([("b1",), ("b1",), ("b3",), ("b7",), ("unread",), (None,)], "asin string")
    every = {(r[0], r[1]): r[2] for r in similarity.cosine_pairs(df).collect()}
    monkeypatch.setattr(similarity, "TASK_PRODUCTS", 100)
    for wanted, tasks in ((items, 8), (None, 29)):
        pairs = similarity.cosine_pairs(df, wanted)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        dealt = [line for line in plan.splitlines() if "hashpartitioning(reviewer_id" in line and "_salt" in line]
        assert len(dealt) == 2 and all(f", {tasks})" in line for line in dealt)
        got = {(r[0], r[1]): r[2] for r in pairs.collect()}
        assert got.keys() == {k for k in every if wanted is None or k[0] in ("b1", "b3", "b7")}
        assert all(abs(got[k] - every[k]) < 1e-12 for k in got)


def test_similar_items_fill_and_tie_order(spark):
    # Book D has no common reader with anything; A and B tie at 1.0 with each other.
    rows = [(r, u, i, s) for r, (u, i, s) in enumerate([
        ("u1", "A", 5.0), ("u2", "A", 4.0), ("u1", "B", 5.0), ("u2", "B", 4.0),
        ("u1", "C", 1.0), ("u3", "C", 2.0), ("u4", "C", 2.0), ("u5", "C", 4.0),
        ("u6", "D", 3.0), ("u6", "D", 3.0), ("u6", "D", 3.0), ("u6", "D", 3.0),
        ("u1", "A", None), ("u7", "A", 2.0), ("u7", "B", 2.0), ("u8", "B", None), (None, "C", 3.0),
    ])]
    reviews = spark.createDataFrame(rows, "review_id long, reviewer_id string, asin string, overall double")
    got = {(r["asin"], r["rank"]): (r["neighbor_asin"], r["similarity"])
           for r in similarity.similar_items(reviews, k=10).collect()}
    assert got[("A", 1)][0] == "B" and abs(got[("A", 1)][1] - 1.0) < 1e-12
    assert [got[("A", k)][0] for k in (1, 2, 3)] == ["B", "C", "D"]
    assert got[("D", 1)] == ("A", 0.0) and got[("D", 3)] == ("C", 0.0)
    assert ("A", 4) not in got


def test_encode_ids_skips_or_fails_on_unknown_keys(spark):
    from shelfwise.operators import indexing
    import pytest
    reviews = spark.createDataFrame([(1, "r1", "b1"), (2, "r2", "b1"), (3, None, "b2"), (4, "r9", "b9")],
                                    "review_id long, reviewer_id string, asin string")
    known = reviews.where("review_id < 3")
    readers = indexing.fit_id_index(known, "reviewer_id", "reviewer_idx")
    books = indexing.fit_id_index(known, "asin", "asin_idx")
    assert sorted(r["review_id"] for r in indexing.encode_ids(reviews, readers, books).collect()) == [1, 2]
    with pytest.raises(Exception):
        indexing.encode_ids(reviews, readers, books, invalid="error").collect()
    ok = indexing.encode_ids(known, readers, books, invalid="error").collect()
    assert sorted((r["review_id"], r["reviewer_idx"], r["asin_idx"]) for r in ok) == [(1, 0, 0), (2, 1, 0)]


def test_pick_recommendations_equal_uncut_lists_with_a_heavy_member(spark):
    rng = np.random.default_rng(12)
    reviews = spark.createDataFrame(
        [(f"u{u}", f"b{b:02d}", float(rng.integers(1, 6)))
         for u in range(30) for b in range(20) if rng.random() < 0.35],
        "reviewer_id string, asin string, overall double")
    picks = [("heavy", f"b{b:02d}") for b in range(15)]
    picks += [(f"m{m}", f"b{int(b):02d}") for m in range(12) for b in rng.choice(20, 2, replace=False)]
    picks += [("m0", None), ("m1", "B1UNKNOWN")]
    picks_df = spark.createDataFrame(picks, "member_id string, asin string")
    got = sorted(tuple(r) for r in similarity.recommend_from_picks(reviews, picks_df, n=3).collect())

    supported = aggregates.supported_items(reviews)
    cells = aggregates.rating_matrix(reviews.join(supported, "asin", "left_semi"))
    every_pair = similarity.cosine_pairs(cells).where("similarity > 0")
    member_picks = (picks_df.where("asin IS NOT NULL").distinct().join(supported, "asin", "left_semi"))
    want = sorted(tuple(r) for r in similarity.rank_from_picks(every_pair, member_picks, 3).collect())
    assert [w[:3] for w in want] == [g[:3] for g in got]
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(want, got))
