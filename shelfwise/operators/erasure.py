"""Erasing readers, and every review they wrote, from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint

#: Columns by which a row belongs to a reader or a review, and the kind of key they hold.
OWNERS = {"reviewer_id": "reader", "member_id": "reader", "review_id": "review"}


def inactive_readers(dated: list[DataFrame], before) -> DataFrame:
    """(reader) keys whose latest date is earlier than ``before``; ``dated`` frames hold (reader, at)."""
    latest = reduce(DataFrame.unionByName, dated).where(F.col("reader").isNotNull()).groupBy("reader").agg(F.max("at").alias("at"))
    return latest.where(F.col("at") < before).select("reader")


def keys_to_erase(tables: list[DataFrame], readers: DataFrame) -> dict[str, DataFrame]:
    """The ``readers`` and the ids of all reviews that ``tables`` store under one of them."""
    gone = checkpoint(readers.select("reader").where(F.col("reader").isNotNull()).distinct())
    theirs = [t.join(gone, t["reviewer_id"] == gone["reader"], "left_semi").select(F.col("review_id").alias("review"))
              for t in tables if {"reviewer_id", "review_id"} <= set(t.columns)]
    return {"reader": gone, "review": checkpoint(reduce(DataFrame.union, theirs).distinct())}


def _joined(table: DataFrame, erased: dict[str, DataFrame], column: str, how: str) -> DataFrame:
    keys = erased[OWNERS[column]].toDF("_erased")
    return table.join(keys, F.col(column) == F.col("_erased"), how)


def without_erased(table: DataFrame, erased: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``table`` that belong to no erased key; repeats and rows without keys stay."""
    return reduce(lambda kept, column: _joined(kept, erased, column, "left_anti"),
                  [c for c in OWNERS if c in table.columns], table)


def names_erased(table: DataFrame, erased: dict[str, DataFrame]) -> bool:
    """Whether any row of ``table`` still belongs to an erased key."""
    return any(not _joined(table.select(c), erased, c, "left_semi").isEmpty() for c in OWNERS if c in table.columns)
