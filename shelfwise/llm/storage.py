"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir

BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def materialise(df: DataFrame, name: str, folders: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Columns in ``folders`` become folders, so a filter on them reads only its part.

    Cuts lineage like ``checkpoint()`` but stores compressed columns; a lost
    executor costs only the tasks that were reading the files.  Python workers get
    ``BATCH_ROWS`` rows at a time meanwhile, as texts may be long.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.option("compression", "zstd").parquet(path, partitionBy=folders)
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def sized_ids(ids: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """A materialised table of ids, marked for broadcast only if it holds at most ``max_rows``.

    Above that bound Spark joins it by a shuffle.
    """
    return F.broadcast(ids) if ids.count() <= max_rows else ids


def join_spread(rows: DataFrame, values: DataFrame, key: str, spread_by: str, most: int = 50_000) -> DataFrame:
    """``rows`` left-joined with ``values(key, rows, ...)``, which says how many rows each key has.

    A key with more than ``most`` rows is dealt over several tasks by ``spread_by``.
    Such keys are broadcast: one for each ``most`` rows at most.
    """
    values = materialise(values.withColumn("parts", F.ceil(F.col("rows") / most)).drop("rows"), "spread-values")
    hot = values.where("parts > 1").select(key, F.col("parts").alias("dealt"))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("dealt")), F.lit(0))).drop("dealt")
    copies = values.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    return dealt.join(copies, [key, "part"], "left").drop("part")
