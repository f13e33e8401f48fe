"""Similar-book lists computed once, published as a version and answered by lookup.

A version holds all that later requests need: the ranked lists for book pages,
deeper neighbour lists for new members' sign-up picks, and the rating cells they
come from.  It never changes; new reviews count from the next version on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import similarity
from shelfwise.sources import artifacts

LISTS = "asin string, rank int, neighbor_asin string, similarity double"
NEIGHBOURS = "asin string, neighbor_asin string, similarity double, _rank int"
CELLS = "asin string, reviewer_id string, rating double"
#: Neighbours kept for each book: 10 recommendations besides the 30 books of the sign-up page.
DEPTH = 40


def publish_lists(reviews: DataFrame, lists_root: str, version: str, k: int = 10, depth: int = DEPTH,
                  min_reviews: int = 4) -> str:
    """Save the lists of all supported books as ``version``; returns its folder.

    A version that is complete already stays as it is.  The completion marker is
    written last, so a stopped attempt is never served.
    """
    spark = reviews.sparkSession
    done = artifacts.completed_attempt(spark, lists_root, version)
    if done:
        return done
    attempt = artifacts.new_attempt(lists_root, version)
    tables = similarity.neighbour_lists(reviews, k, depth, min_reviews)
    for name, table in zip(("lists", "neighbours", "cells"), tables):
        # Sorted by book, so a lookup reads only the row groups that hold its books.
        table.repartitionByRange("asin").sortWithinPartitions("asin").write.mode("errorifexists").parquet(f"{attempt}/{name}")
    artifacts.mark_complete(spark, lists_root, version, attempt)
    return artifacts.completed_attempt(spark, lists_root, version)


def look_up_similar(spark: SparkSession, lists_root: str, asin: str | None = None, version: str | None = None) -> DataFrame:
    """The saved lists of one book, or of all, from ``version`` or the newest complete one.

    An unknown or unsupported book has no rows; nor has anything before the first version.
    """
    if version is None:
        marker = artifacts.latest_complete(spark, lists_root)
        attempt = marker["attempt"] if marker else None
    else:
        attempt = artifacts.completed_attempt(spark, lists_root, version)
    if attempt is None:
        return spark.createDataFrame([], LISTS)
    lists = spark.read.schema(LISTS).parquet(f"{attempt}/lists")
    return lists if asin is None else lists.where(F.col("asin") == asin)


def recommend_from_lists(spark: SparkSession, attempt: str, picks: DataFrame, n: int = 10,
                         depth: int = DEPTH) -> DataFrame:
    """The ``n`` books most similar to each member's picks, from the published version in ``attempt``.

    A member with ``p`` distinct picks needs ``n + p`` neighbours of each.  Members
    for whom the saved lists are too short are answered from the saved cells.
    """
    chosen = picks.where(F.col("asin").isNotNull()).select("member_id", "asin").distinct()
    counts = chosen.groupBy("member_id").agg(F.count(F.lit(1)).alias("_p"))
    counted = chosen.join(counts, "member_id")
    neighbours = spark.read.schema(NEIGHBOURS).parquet(f"{attempt}/neighbours")
    found = similarity.rank_from_picks(neighbours, counted.where(F.col("_p") <= depth - n), n)
    many = counted.where(F.col("_p") > depth - n).drop("_p")
    if many.isEmpty():
        return found
    cells = spark.read.schema(CELLS).parquet(f"{attempt}/cells")
    return found.unionByName(similarity.recommend_from_cells(cells.select("asin").distinct(), cells, many, n))
