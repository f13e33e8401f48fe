"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, works on all that the one before kept,
and returns documents with their columns unchanged; the last returns sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, near_duplicates, packing, private_data, toxicity
from shelfwise.llm.storage import materialise, sized_ids


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents with a toxicity score under 0.3; null and empty texts stay, as do rows without an id."""
    field = toxicity.fit_toxicity(spark.read.parquet(f"{root}/documents.parquet"),
                                  spark.read.parquet(f"{root}/labels.parquet"))
    toxic = materialise(toxicity.score_toxicity(docs, field).where("score >= 0.3").select(F.col("id").alias("doc_id")).distinct(), "toxic")
    return docs.join(sized_ids(toxic), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    others = materialise(groups.where("id != component").select(F.col("id").alias("doc_id")).distinct(), "duplicates")
    return docs.join(sized_ids(others), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    found = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    leaks = materialise(found.select(F.col("id").alias("doc_id")).distinct(), "leaks")
    return docs.join(sized_ids(leaks), "doc_id", "left_anti").select(docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in every text; no document is dropped."""
    return private_data.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("private_data", redact_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
