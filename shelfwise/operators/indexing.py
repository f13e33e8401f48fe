"""Dense integer ids for readers and books, as the factor model needs them.

An index gives 0 to the most frequent key, then counts down, ties broken by
key in code-point order.  It is a table ``(key, idx, n_reviews)`` built from
a distributed count and a distributed global ordering, so no label list is
held on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import with_global_position


def fit_id_index(df: DataFrame, key: str, idx: str) -> DataFrame:
    """(key, idx, n_reviews) over the non-null values of ``key``."""
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("n_reviews")))
    ranked = with_global_position(counts, [F.col("n_reviews").desc(), F.col(key).asc()], idx)
    return ranked.select(key, F.col(idx).cast("int").alias(idx), "n_reviews")


def encode_ids(df: DataFrame, reader_index: DataFrame, book_index: DataFrame,
               reader: str = "reviewer_id", book: str = "asin",
               reader_idx: str = "reviewer_idx", book_idx: str = "asin_idx",
               invalid: str = "skip") -> DataFrame:
    """Attach both indices.

    ``invalid='skip'`` drops rows whose key is null or missing from an index;
    ``invalid='error'`` fails the job on the first such row instead, so a
    key that validation should have removed cannot slip through silently.
    """
    if invalid == "skip":
        return (df.join(reader_index.select(reader, reader_idx), reader)
                .join(book_index.select(book, book_idx), book))
    if invalid != "error":
        raise ValueError("invalid must be 'skip' or 'error'")
    joined = (df.join(reader_index.select(reader, reader_idx), reader, "left")
              .join(book_index.select(book, book_idx), book, "left"))

    def checked(idx: str, key: str):
        message = F.concat(F.lit(f"unindexed {key}: "), F.coalesce(F.col(key), F.lit("null")))
        return F.when(F.col(idx).isNull(), F.raise_error(message)).otherwise(F.col(idx)).cast("int")

    return (joined.withColumn(reader_idx, checked(reader_idx, reader))
            .withColumn(book_idx, checked(book_idx, book)))


def decode_ids(df: DataFrame, index: DataFrame, idx: str = "asin_idx",
               key: str = "asin") -> DataFrame:
    """Map indices back to keys; an index outside the table gives a null key."""
    return df.join(index.select(idx, key), idx, "left")
