"""Declared schemas and readers for the review tables.

Every table is read with a declared schema, never an inferred one.  The
``*_once`` readers remove re-delivered copies: rows that agree on the
table's key are identical, so keeping one row per key loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOOK_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_time", T.TimestampType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("helpful_votes", T.IntegerType()),
])

BOOKS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("pub_year", T.IntegerType()),
])

REVIEW_LOGITS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("scorer", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

READER_ACTIVITY = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SIGNUP_PICKS = T.StructType([
    T.StructField("pick_id", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("picked_at", T.TimestampType()),
])

USER_FACTORS = T.StructType([
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

BOOK_FACTORS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

#: Review fields the training and serving jobs read (the key is always added).
REVIEW_FIELDS = ("asin", "reviewer_id", "overall", "review_text", "review_time")
#: Review fields the text classifier reads.
TEXT_FIELDS = ("overall", "review_text")
#: Activity fields folded into the history (the key ``event_id`` is always added).
ACTIVITY_FIELDS = ("review_id", "reviewer_id", "asin", "overall", "review_text", "event_time", "received_at")

SCHEMAS: dict[str, T.StructType] = {
    "book_reviews": BOOK_REVIEWS,
    "books": BOOKS,
    "review_logits": REVIEW_LOGITS,
    "reader_activity": READER_ACTIVITY,
    "signup_picks": SIGNUP_PICKS,
    "user_factors": USER_FACTORS,
    "book_factors": BOOK_FACTORS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _once(df: DataFrame, key, columns) -> DataFrame:
    """One row per ``key``: re-delivered copies are identical in every column.

    With ``columns`` the key and those columns are read and duplicates are
    removed as whole rows (``distinct``), a hash aggregation that prunes
    every other column at the scan.  Without them all columns are kept and
    duplicates are dropped on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        return df.dropDuplicates(keys)
    wanted = keys + [c for c in columns if c not in keys]
    return df.select(*wanted).distinct()


def reviews_once(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Book reviews with each ``review_id`` kept once (``review_id`` plus ``columns``)."""
    return _once(read_table(spark, root, "book_reviews"), "review_id", columns)


def activity_once(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Reader activity with each replayed ``event_id`` kept once."""
    return _once(read_table(spark, root, "reader_activity"), "event_id", columns)


def logits_once(spark: SparkSession, root: str, columns=("logits",)) -> DataFrame:
    """Text-scorer outputs with exact repeats of (review, scorer) kept once."""
    return _once(read_table(spark, root, "review_logits"), ["review_id", "scorer"], columns)


def read_review_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines review records in the public review-dump layout.

    The dump names its fields ``asin``, ``overall``, ``reviewerID`` and
    ``reviewText``; they are converted one by one to the types used throughout
    the package, and a value that doesn't fit its type becomes null.  The time is
    ``review_time`` or, in seconds, ``unixReviewTime``.  ``rest`` holds whatever the
    columns don't: further fields and values that didn't fit, sorted by name.
    ``broken`` is a line that is no JSON object, else null; blank lines are skipped.
    """
    lines = spark.read.text(path, lineSep="\n").where(F.col("value").rlike(r"\S"))
    read = lines.select("value", F.from_json("value", "map<string,string>").alias("fields"))
    count = F.expr("try_cast(fields['helpful_votes'] AS double)")
    columns = {
        "asin": F.expr("fields['asin']"), "reviewer_id": F.expr("fields['reviewerID']"),
        "overall": F.expr("try_cast(fields['overall'] AS double)"), "review_text": F.expr("fields['reviewText']"),
        "summary": F.expr("fields['summary']"),
        "review_time": F.expr("coalesce(try_cast(fields['review_time'] AS timestamp),"
                              " timestamp_seconds(try_cast(fields['unixReviewTime'] AS bigint)))"),
        "verified": F.expr("try_cast(fields['verified'] AS boolean)"),
        "helpful_votes": F.when(count == F.floor(count), F.expr("try_cast(fields['helpful_votes'] AS double)").try_cast("int")),
    }
    given = {"asin": "asin", "reviewerID": "reviewer_id", "overall": "overall", "reviewText": "review_text",
             "summary": "summary", "review_time": "review_time", "verified": "verified", "helpful_votes": "helpful_votes"}
    typed = read.select("value", "fields", *(column.alias(name) for name, column in columns.items()))
    held = F.array_compact(F.array(*(F.when(F.col(column).isNotNull(), F.lit(name)) for name, column in given.items())))
    rest = F.expr("array_sort(map_entries(map_filter(fields, (k, v) -> v IS NOT NULL AND NOT array_contains(held, k))))")
    return typed.withColumn("held", held).select(
        *columns, F.to_json(rest).alias("rest"), F.when(F.col("fields").isNull(), F.col("value")).alias("broken"))


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None, fmt: str = "parquet",
                folder: bool = False) -> DataFrame:
    """A streaming read of table ``name``: new files arrive as micro-batches.

    By default the table is ``<root>/<name>.<fmt>``, a file or a folder of
    part files; with ``folder`` it is every file arriving in
    ``<root>/<name>/`` (how a log usually lands).  ``fmt`` is any file
    source format, e.g. ``parquet`` or ``json``.  The schema is declared.
    """
    reader = spark.readStream.format(fmt).schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if folder:
        return reader.load(f"{root.rstrip('/')}/{name}")
    # A pattern, so that a folder's part files count as well as a single file.
    return reader.load(f"{root.rstrip('/')}/{{{name}.{fmt}}}")
