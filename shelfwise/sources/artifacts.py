"""Persistence of the artefacts serving needs, and versioned publication.

Every write refuses an existing path, so a run never overwrites an earlier
one.  A published version lives under ``<root>/<version>/``: each attempt
writes its artefacts into its own ``attempt-<id>`` folder and, only after
all of them are written, the version's completion marker
``<root>/<version>/_COMPLETE`` naming that attempt.  A stopped attempt thus
leaves an unmarked folder that is never served, and a second attempt at the
same version cannot claim completion once one has.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shelfwise.operators.factors import FactorModel

#: Column order of the headerless interaction file read by serving.
INTERACTION_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("reviewer_idx", T.IntegerType()),
    T.StructField("asin_idx", T.IntegerType()),
])

INDEX_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("n_reviews", T.LongType()),
])

FACTOR_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

MARKER_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("completed_at", T.StringType()),
    T.StructField("cutoff", T.StringType()),
])


#: Characters that a one-line text record can't hold as they are, and their codes; the percent sign comes first.
CODES = {"%": "%25", "\n": "%0A", "\r": "%0D", '"': "%22", "\\": "%5C"}
EMPTY = "%00"


def _coded(key: str):
    out = F.col(key)
    for plain, code in CODES.items():
        out = F.replace(out, F.lit(plain), F.lit(code))
    return F.when(F.col(key) == "", EMPTY).otherwise(out).alias(key)


def _decoded(key: str):
    out = F.col(key)
    for plain, code in reversed(CODES.items()):
        out = F.replace(out, F.lit(code), F.lit(plain))
    return F.when(F.col(key) == EMPTY, "").otherwise(out).alias(key)


def _recoded(df: DataFrame, code) -> DataFrame:
    return df.select(*[code(f.name) if isinstance(f.dataType, T.StringType) else f.name
                       for f in INTERACTION_SCHEMA.fields])


def export_interactions(df: DataFrame, path: str) -> None:
    """Write indexed reviews as headerless CSV with exactly five columns.

    Keys come back as they were; line breaks, quotes and the like are written
    as percent codes.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType) for f in INTERACTION_SCHEMA.fields])
    (_recoded(typed, _coded).write.mode("errorifexists").option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def import_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the interaction file back with its declared positional schema."""
    return _recoded(spark.read.schema(INTERACTION_SCHEMA).option("header", "false")
                    .option("mode", "FAILFAST").csv(path), _decoded)


def save_id_indexes(book_index: DataFrame, reader_index: DataFrame, path: str) -> None:
    """Write both id dictionaries as one table keyed by (kind, id)."""
    books = book_index.select(F.lit("book").alias("kind"), F.col("asin").alias("id"),
                              F.col("asin_idx").alias("idx"), "n_reviews")
    readers = reader_index.select(F.lit("reader").alias("kind"), F.col("reviewer_id").alias("id"),
                                  F.col("reviewer_idx").alias("idx"), "n_reviews")
    books.unionByName(readers).write.mode("errorifexists").partitionBy("kind").parquet(path)


def load_id_indexes(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(book index, reader index) as written by ``save_id_indexes``."""
    table = spark.read.schema(INDEX_SCHEMA).parquet(path)
    books = table.where(F.col("kind") == "book").select(
        F.col("id").alias("asin"), F.col("idx").alias("asin_idx"), "n_reviews")
    readers = table.where(F.col("kind") == "reader").select(
        F.col("id").alias("reviewer_id"), F.col("idx").alias("reviewer_idx"), "n_reviews")
    return books, readers


def save_factors(table: DataFrame, path: str) -> None:
    """Write a factor table (side, id, features) to a new location."""
    table.select("side", "id", "features").write.mode("errorifexists").partitionBy("side").parquet(path)


def load_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read a factor table written by ``save_factors``."""
    return spark.read.schema(FACTOR_SCHEMA).parquet(path).select("side", "id", "features")


def save_factor_model(model: FactorModel, path: str) -> None:
    """Save a fitted factor model; the path must not exist."""
    sides = [table.select(F.lit(side).alias("side"), F.lit(model.rank).alias("rank"), "id", "features")
             for side, table in (("reader", model.userFactors), ("book", model.itemFactors))]
    sides[0].unionByName(sides[1]).write.mode("errorifexists").partitionBy("side").parquet(path)


def load_factor_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a factor model saved by ``save_factor_model``."""
    table = spark.read.parquet(path)
    users, items = (table.where(F.col("side") == side).select("id", "features") for side in ("reader", "book"))
    return FactorModel(table.first()["rank"], users, items)


def save_text_model(model: PipelineModel, path: str) -> None:
    """Save a text classifier; the path must not exist."""
    model.save(path)


def load_text_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def new_attempt(root: str, version: str) -> str:
    """A fresh folder for one attempt at publishing ``version``."""
    return f"{root.rstrip('/')}/{version}/attempt-{uuid.uuid4().hex[:12]}"


def mark_complete(spark: SparkSession, root: str, version: str, attempt: str, cutoff: str | None = None) -> None:
    """Write the attempt's completion marker; the first complete attempt is the version.

    ``cutoff`` says how recent the version's data are and defaults to its name.
    A stop while the marker is written leaves an attempt that never counts.
    """
    now = datetime.now(timezone.utc).isoformat()
    marker = spark.createDataFrame([(version, attempt, now, cutoff or version)], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{attempt}/_COMPLETE")


def _markers(spark: SparkSession, pattern: str) -> DataFrame:
    try:
        return spark.read.schema(MARKER_SCHEMA).json(pattern)
    except AnalysisException:
        return spark.createDataFrame([], MARKER_SCHEMA)


def completed_attempt(spark: SparkSession, root: str, version: str) -> str | None:
    """The attempt folder that completed ``version`` first, or None if none has."""
    first = _markers(spark, f"{root.rstrip('/')}/{version}/*/_COMPLETE").orderBy("completed_at", "attempt").first()
    return first["attempt"] if first else None


def complete_versions(spark: SparkSession, root: str) -> DataFrame:
    """(version, attempt, completed_at, cutoff) for every complete version."""
    first = F.min(F.struct("completed_at", "attempt", "cutoff"))
    return (_markers(spark, f"{root.rstrip('/')}/*/*/_COMPLETE").groupBy("version").agg(first.alias("first"))
            .select("version", "first.attempt", "first.completed_at", "first.cutoff"))


def latest_complete(spark: SparkSession, root: str):
    """The marker row of the complete version with the latest cut-off, or None."""
    return complete_versions(spark, root).orderBy(F.col("cutoff").desc(), F.col("version").desc()).first()
