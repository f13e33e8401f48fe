"""Factors of readers that joined after the model was trained, books' factors unchanged.

A reader's factors are the non-negative vector ``u`` that minimises::

    sum over the reader's ratings of (rating - u.b)^2  +  reg * m * |u|^2

for the factors ``b`` of the rated books and ``m`` ratings.  Only two sums over the
ratings are needed: of ``b b'`` and of ``rating * b``.  They are formed for up to
``part_values`` numbers at a time, so a reader with very many ratings is summed in
parts by several tasks, and the parts are added up position by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint


def _reader_factors(reg_param: float):
    """Solves readers given whole, and sums the parts of the others.

    A row's ``ratings`` are a flat array: each rating and its book's factors; or,
    with ``rank`` set, the sums themselves.
    """
    def smallest(gram: np.ndarray, moment: np.ndarray) -> np.ndarray:
        # Active set: free the most promising element, solve, and step back to the first that would turn negative.
        found, free = np.zeros(len(moment)), np.zeros(len(moment), bool)
        least = 1e-11 * max(1.0, np.abs(moment).max())
        while True:
            slope = np.where(free, -np.inf, moment - gram @ found)
            if slope.max() <= least:
                return found
            free[slope.argmax()] = True
            while free.any():
                target = np.zeros(len(moment))
                target[free] = np.linalg.solve(gram[np.ix_(free, free)], moment[free])
                low = free & (target < 0)
                if not low.any():
                    found = target
                    break
                ratio = found[low] / (found[low] - target[low])
                found = found + ratio.min() * (target - found)
                free[np.flatnonzero(low)[ratio == ratio.min()]] = False
                found[~free] = 0

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            factors, sums = [], []
            for values, width, size, parts in zip(frame["ratings"], frame["width"], frame["size"], frame["parts"]):
                values = np.asarray(values, float)
                if parts:
                    rows = values.reshape(-1, width + 1)
                    gram, moment = rows[:, 1:].T @ rows[:, 1:], rows[:, 1:].T @ rows[:, 0]
                else:
                    gram, moment = values[:width * width].reshape(width, width), values[width * width:]
                whole = parts < 2
                factors.append(smallest(gram + reg_param * size * np.eye(width), moment) if whole else None)
                sums.append(None if whole else np.append(gram.ravel(), moment))
            yield pd.DataFrame({"reader": frame["reader"], "width": frame["width"], "size": frame["size"],
                                "features": pd.Series(factors, dtype=object), "sums": pd.Series(sums, dtype=object)})
    return apply


def fold_in_readers(ratings: DataFrame, item_factors: DataFrame, reg_param: float = 0.01, user: str = "reviewer_id",
                    item: str = "asin", rating: str = "overall", key: str = "review_id",
                    part_values: int = 65_536) -> DataFrame:
    """``(user, features)`` for each reader with a rating of a book that has factors.

    Repeated ratings of a book each count; rows without reader, book or rating don't.
    """
    books = item_factors.select(item, F.col("features").cast("array<double>").alias("_b"))
    usable = (ratings.where(F.col(user).isNotNull() & F.col(rating).isNotNull())
              .select(F.col(user).alias("reader"), item, F.col(rating).cast("double").alias("_r"), key).join(books, item))
    sizes = usable.groupBy("reader").agg(F.count(F.lit(1)).alias("size"), F.max(F.size("_b")).alias("width"))
    sizes = sizes.withColumn("parts", F.ceil(F.col("size") * (F.col("width") + 1) / F.lit(part_values)).cast("int"))
    dealt = usable.join(sizes, "reader").withColumn("part", F.pmod(F.xxhash64(key), F.col("parts")))
    grouped = dealt.groupBy("reader", "part", "size", "width", "parts").agg(
        F.flatten(F.collect_list(F.concat(F.array("_r"), "_b"))).alias("ratings"))
    schema = "reader string, width int, size long, features array<double>, sums array<double>"
    columns = ["reader", "ratings", "width", "size", "parts"]
    solved = checkpoint(grouped.select(columns).mapInPandas(_reader_factors(reg_param), schema))
    added = (solved.where("sums is not null").select("reader", "width", "size", F.posexplode("sums").alias("at", "value"))
             .groupBy("reader", "width", "size", "at").agg(F.sum("value").alias("value"))
             .groupBy("reader", "width", "size").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("all"))
             .select("reader", F.col("all.value").alias("ratings"), "width", "size", F.lit(0).alias("parts")))
    large = added.mapInPandas(_reader_factors(reg_param), schema)
    return solved.where("features is not null").unionByName(large).select(F.col("reader").alias(user), "features")
