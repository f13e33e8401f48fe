"""Reasons for recommendations: the reader's own book that speaks most for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.similarity import cosine_pairs


def strongest_reasons(served: DataFrame, own: DataFrame, cells: DataFrame) -> DataFrame:
    """``served`` rows (reader_id, rank, asin, source) with ``reason_asin`` and ``similarity``.

    ``own`` holds the readers' books that may be named, as (reader_id, source,
    reason_asin, weight).  A book speaks for a recommendation by its weight times
    the cosine similarity of the two, computed from the rating ``cells``; weights
    are compared to 6 places, then by key.  Both new columns are null where no
    own book has a similarity and weight above 0.

    Each recommendation meets its reader's own books only, so the work grows with
    the readers' histories.  The strongest is kept by a partial aggregation.
    """
    pairs = cosine_pairs(cells, served.select("asin")).withColumnRenamed("neighbor_asin", "reason_asin")
    weighed = (served.select("reader_id", "rank", "asin", "source").join(own, ["reader_id", "source"])
               .join(pairs, ["asin", "reason_asin"])
               .withColumn("_w", F.col("similarity") * F.col("weight")).where(F.col("_w") > 0))
    best = weighed.groupBy("reader_id", "rank").agg(
        F.min_by(F.struct("reason_asin", "similarity"), F.struct(-F.round("_w", 6), "reason_asin")).alias("_best"))
    return (served.join(best, ["reader_id", "rank"], "left")
            .select("reader_id", "rank", "asin", "source", "_best.reason_asin", "_best.similarity"))
