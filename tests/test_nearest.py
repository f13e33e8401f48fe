"""Nearest books from blocks of ratings, against the join of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import similarity
from shelfwise.operators.nearest import nearest_items


def _cells(spark, n_books=300, n_readers=120):
    """Readers of one book up to readers of most, with many equal ratings."""
    rng = np.random.default_rng(3)
    rows = [(f"b{b:03d}", f"r{r}", float(rng.integers(0, 6)))
            for r in range(n_readers) for b in rng.choice(n_books, 1 + (r * r) // 60, replace=False)]
    return spark.createDataFrame(rows, "asin string, reviewer_id string, rating double")


def test_nearest_items_equal_the_first_of_all_pairs_in_any_number_of_blocks(spark):
    cells = similarity.checkpoint(_cells(spark))
    heads = cells.select("asin").distinct().withColumn("_k", F.pmod(F.hash("asin"), F.lit(9)) + 1)

    def listed(pairs):
        ranked = similarity.top_k_per_group(pairs.where("similarity > 0"), "asin", 9).join(heads, "asin").where("rank <= _k")
        return {(r["asin"], r["rank"]): (r["neighbor_asin"], round(r["similarity"], 9)) for r in ranked.collect()}

    want = listed(similarity.cosine_pairs(cells))
    normalized = similarity.normalized_cells(cells)
    assert len(want) > 1000
    for block_cells in (1000, 1_000_000):
        assert listed(nearest_items(normalized, heads, block_cells=block_cells)) == want


def test_similar_books_pass_on_only_the_best_of_each_book(spark):
    cells = _cells(spark)
    books = cells.select("asin").distinct().withColumn("_k", F.lit(2))
    pairs = similarity.nearest_pairs(cells, books)
    assert pairs.groupBy("asin").count().agg(F.max("count")).first()[0] == 2


def test_no_ratings_have_no_nearest_items(spark):
    cells = _cells(spark).where("false")
    assert similarity.nearest_pairs(cells, cells.select("asin", F.lit(2).alias("_k"))).isEmpty()
