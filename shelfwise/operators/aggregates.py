"""Counts, catalogues and the sparse rating matrix.

All aggregations group with partial (map-side) aggregation, so a book that
holds a large share of the reviews is combined inside each map task before
the shuffle rather than landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def item_catalog(reviews: DataFrame, item: str = "asin") -> DataFrame:
    """Distinct non-null books that have at least one review."""
    return reviews.where(F.col(item).isNotNull()).select(item).distinct()


def item_review_counts(reviews: DataFrame, item: str = "asin",
                       name: str = "n_reviews") -> DataFrame:
    """Review rows per book; null ratings and null readers count."""
    return (reviews.where(F.col(item).isNotNull())
            .groupBy(item).agg(F.count(F.lit(1)).alias(name)))


def filter_min_support(reviews: DataFrame, min_reviews: int = 4,
                       item: str = "asin") -> DataFrame:
    """Reviews of books with at least ``min_reviews`` review rows."""
    supported = (item_review_counts(reviews, item, "_n")
                 .where(F.col("_n") >= min_reviews).select(item))
    return reviews.join(supported, item, "left_semi").select(reviews.columns)


def supported_items(reviews: DataFrame, min_reviews: int = 4, item: str = "asin") -> DataFrame:
    """Books with at least ``min_reviews`` review rows."""
    return (item_review_counts(reviews, item, "_n")
            .where(F.col("_n") >= min_reviews).select(item))


def rating_matrix(reviews: DataFrame, item: str = "asin", user: str = "reviewer_id",
                  rating: str = "overall") -> DataFrame:
    """Sparse (book, reader, rating) cells; repeated ratings are averaged.

    Rows lacking a book, reader or rating add no cell, and an absent cell
    stands for 0 to later steps.
    """
    return (reviews.where(F.col(item).isNotNull() & F.col(user).isNotNull()
                          & F.col(rating).isNotNull())
            .groupBy(item, user).agg(F.avg(rating).alias("rating")))


def score_distribution(df: DataFrame, column: str = "composite_score") -> DataFrame:
    """Rows per non-null value of ``column``."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def popular_items(reviews: DataFrame, n: int = 30, item: str = "asin") -> DataFrame:
    """The ``n`` most-reviewed books, ties by key, as rank 1..n.

    A top-n sort (``TakeOrderedAndProject``) keeps only ``n`` rows per task.
    """
    counts = item_review_counts(reviews, item)
    top = counts.orderBy(F.col("n_reviews").desc(), F.col(item).asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(
            Window.orderBy(F.col("n_reviews").desc(), F.col(item).asc())).cast("int"))
    return ranked.select("rank", item, "n_reviews")


def dense_rating_matrix(cells: DataFrame, users, item: str = "asin",
                        user: str = "reviewer_id", value: str = "rating") -> DataFrame:
    """Pivot cells into one float column per chosen reader, zero-filled.

    ``users`` is an explicit list: pivoting on every reader would build one
    column per reader, which does not scale, so the caller names them.
    """
    users = list(users)
    wide = (cells.where(F.col(user).isin(users))
            .groupBy(item).pivot(user, users).agg(F.first(value)))
    items = cells.select(item).distinct()
    filled = items.join(wide, item, "left")
    return filled.select(item, *[F.coalesce(F.col(f"`{u}`"), F.lit(0.0)).cast("float").alias(u)
                                 for u in users])
