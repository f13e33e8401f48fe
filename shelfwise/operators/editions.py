"""Editions of one book, recognised by title and author and treated as one work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_name(column: str):
    """Lower case, every run of Unicode white space one space, none at the ends; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(F.col(column)), r"(?U)\s+", " "))
    return F.when(plain != "", plain)


def edition_works(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """(edition_asin, _work_asin) for the editions whose work goes by another edition's key.

    Editions are one work if their plain titles and authors are equal.  It goes by
    the edition with most rows in ``reviews``, then by the smallest key.  Editions
    without a title or an author stand for themselves.
    """
    counts = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("_n"))
    named = (books.select("asin", plain_name("title").alias("_title"), plain_name("author").alias("_author"))
             .where(F.col("_title").isNotNull() & F.col("_author").isNotNull()))
    first = F.min_by("asin", F.struct(-F.coalesce("_n", F.lit(0)), "asin"))
    works = named.join(counts, "asin", "left").groupBy("_title", "_author").agg(first.alias("_work_asin"))
    return (named.join(works, ["_title", "_author"]).where(F.col("asin") != F.col("_work_asin"))
            .select(F.col("asin").alias("edition_asin"), "_work_asin"))


def merge_editions(reviews: DataFrame, works: DataFrame) -> DataFrame:
    """``reviews`` under the keys that ``works`` gives, the edition reviewed in ``edition_asin``.

    No review is dropped; one without a book stays so.  Merging the result again
    changes nothing: its ``edition_asin`` is kept.
    """
    if "edition_asin" not in reviews.columns:
        reviews = reviews.withColumn("edition_asin", F.col("asin"))
    return (reviews.join(works.withColumnRenamed("edition_asin", "asin"), "asin", "left")
            .withColumn("asin", F.coalesce("_work_asin", "asin")).select(*reviews.columns))
