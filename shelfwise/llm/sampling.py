"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int) -> Column:
    """Whether a row belongs to the fold kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 2


def bounded_sample(rows: DataFrame, documents: DataFrame, id_col: str, size: int,
                   max_bytes: int = 32_768) -> list:
    """At most ``size`` of ``rows`` with their document's text as binary.

    The choice depends on ids alone.  Of a longer text come ``max_bytes`` from a
    place that depends on the id, so the driver holds at most ``size * max_bytes`` bytes.
    """
    chosen = rows.orderBy(F.xxhash64(id_col), id_col).limit(size)
    start = F.pmod(F.xxhash64(F.lit("start"), id_col), F.greatest(F.octet_length("text") - max_bytes, F.lit(0)) + 1).cast("int") + 1
    texts = documents.where(F.col("text").isNotNull()).select(
        id_col, F.substring(F.col("text").cast("binary"), start, F.lit(max_bytes)).alias("text"))
    return texts.join(F.broadcast(chosen), id_col).orderBy(F.xxhash64(id_col)).collect()
