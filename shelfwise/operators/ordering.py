"""Global positions over a total order without a single-partition window.

``Window.orderBy`` with no partition puts every row in one task.  Here the
rows are range-partitioned and sorted within partitions instead; each row's
position is its offset in the partition plus the row counts of all earlier
partitions.  The per-partition counts form a table with one row per
partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint

_OFFSET_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_position(df: DataFrame, order, name: str = "position",
                         partitions: int | None = None, with_total: bool = False):
    """Add ``name``: the 0-based position of each row under ``order``.

    ``order`` is a list of sort columns; it must be a total order (break ties
    with a key) for positions to be reproducible.  With ``with_total`` the
    result is ``(frame, row count)``; the count comes from the per-partition
    counts, so it costs no extra pass over the data.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = checkpoint(ordered.withColumn("_part", F.spark_partition_id())
                        .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if with_total:
        # Read twice (total and join): materialise the one-row-per-partition table once.
        offsets = checkpoint(offsets)
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _OFFSET_BITS)
    placed = (tagged.join(F.broadcast(offsets.drop("_n")), "_part")
              .withColumn(name, (F.col("_offset") + local).cast("bigint"))
              .drop("_part", "_mid", "_offset"))
    if not with_total:
        return placed
    total = offsets.agg(F.sum("_n")).first()[0] or 0
    return placed, int(total)
