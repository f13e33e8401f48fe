"""Removal of long word passages that occur earlier in the corpus.

Windows of ``window`` consecutive words are grouped by the gram with the smallest
hash inside them and compared by hash, as ``repeats`` describes.  The document and
word position of each window decide which occurrence is the first and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.repeats import WORDS, cut, repeated_spans


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20, gram: int = 8) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that starts earlier.

    Earlier means in a document with a smaller id, or earlier in the same
    document.  Returns ``id, n_units, n_removed, spans, kept``.  Words are longest
    runs of characters other than space and 0x09-0x0D and are compared as given.
    Null and empty texts have no words.  Rows without an id are left out.  Rows
    that repeat an id with the same text are one document and get equal results.
    """
    return cut(repeated_spans(documents, id_col, text_col, WORDS, window, gram), WORDS)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Each document's word count, removed words and digest of the rest."""
    result = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return result.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_words"), "n_removed",
                         F.sha2("kept", 256).alias("kept_sha256"), F.size("spans").cast("long").alias("n_spans"))
