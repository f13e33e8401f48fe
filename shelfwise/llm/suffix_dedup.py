"""Removal of long byte strings that occur earlier in the corpus.

Strings of ``window`` bytes are grouped by the gram with the smallest hash inside
them and compared by hash, as ``repeats`` describes.  No suffix is sorted: equal
strings need only meet, not stand in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.repeats import BYTES, cut, repeated_spans


def remove_repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window: int = 100, gram: int = 40) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that starts earlier.

    Earlier means in a document with a smaller id, or earlier in the same
    document.  Returns ``id, n_units, n_removed, spans, kept``, where ``kept`` is
    binary since a cut may fall inside a character.  Null and empty texts have no
    bytes.  Rows without an id are left out.  Rows that repeat an id with the same
    text are one document and get equal results.
    """
    return cut(repeated_spans(documents, id_col, text_col, BYTES, window, gram), BYTES)


def repeated_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """Each document's size in bytes, removed bytes and spans, and digest of the rest."""
    result = remove_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"))
    return result.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_bytes"), "n_removed",
                         F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
