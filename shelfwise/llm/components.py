"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of ``links(a, b)``; a component is named by its smallest id.

    Alternates large-star and small-star steps, which attach each node's
    neighbours to the smallest of them, until every node hangs on its root.  A
    node's degree only ever grows at roots, where sums combine before the shuffle.
    """
    def stars(pairs: DataFrame) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = large.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b")
        return small.unionByName(least.select("a", F.col("root").alias("b"))).distinct()

    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    pairs, before = materialise(pairs, "components"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        pairs, before = materialise(stars(pairs), "components"), state
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
