"""Erases readers who left from all stored tables, as a new complete set of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import erasure
from shelfwise.operators.activity import utc_instant
from shelfwise.session import new_run_dir
from shelfwise.sources import artifacts
from shelfwise.sources.tables import table_path

#: Tables with rows about readers.
READER_TABLES = ("book_reviews", "review_logits", "reader_activity", "signup_picks", "user_factors")
#: Where a reader's dates are: table, reader column, date column.
READER_DATES = (("book_reviews", "reviewer_id", "review_time"), ("reader_activity", "reviewer_id", "event_time"),
                ("signup_picks", "member_id", "picked_at"))

ERASE_READERS_SQL = """
WITH dated AS (SELECT reviewer_id AS reader, review_time AS day FROM book_reviews
               UNION ALL SELECT reviewer_id, event_time FROM reader_activity
               UNION ALL SELECT member_id, picked_at FROM signup_picks),
gone AS (SELECT reader FROM dated WHERE reader IS NOT NULL GROUP BY reader HAVING max(day) < TIMESTAMP '2021-04-29 00:00:00'),
ids AS (SELECT review_id FROM book_reviews WHERE reviewer_id IN (SELECT reader FROM gone)
        UNION SELECT review_id FROM reader_activity WHERE reviewer_id IN (SELECT reader FROM gone)),
marked AS (
SELECT 'book_reviews' AS table_name, coalesce(reviewer_id IN (SELECT reader FROM gone), false)
       OR review_id IN (SELECT review_id FROM ids) AS erased FROM book_reviews
UNION ALL SELECT 'review_logits', review_id IN (SELECT review_id FROM ids) FROM review_logits
UNION ALL SELECT 'reader_activity', coalesce(reviewer_id IN (SELECT reader FROM gone), false)
       OR review_id IN (SELECT review_id FROM ids) FROM reader_activity
UNION ALL SELECT 'signup_picks', coalesce(member_id IN (SELECT reader FROM gone), false) FROM signup_picks
UNION ALL SELECT 'user_factors', coalesce(reviewer_id IN (SELECT reader FROM gone), false) FROM user_factors)
SELECT table_name, count(*) AS n_rows, count(*) FILTER (WHERE erased) AS n_erased FROM marked GROUP BY table_name
"""


def erase_readers(spark: SparkSession, root: str, readers: DataFrame | None = None, tables_root: str | None = None,
                  version: str | None = None, inactive_since: str = "2021-04-29") -> DataFrame:
    """Publish all reader tables without ``readers``; returns how many rows each had and lost.

    ``readers`` has a column ``reader``; by default they are all whose last review,
    activity or pick is before ``inactive_since`` (UTC).  Reviews of an erased reader go
    from every table, also where a row names no reader.  The tables under ``root``
    stay as they are: the new ones are written below ``tables_root`` and count as a
    version only after a check that no erased key remains in them.
    """
    tables_root = tables_root or new_run_dir(spark, "reader-tables")
    version = version or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H%M%S.%f")
    # Read as stored, so that columns unknown to the declared schemas are kept too.
    stored = {name: spark.read.parquet(table_path(root, name)) for name in READER_TABLES}
    if readers is None:
        dated = [stored[t].select(F.col(who).alias("reader"), F.col(when).alias("at")) for t, who, when in READER_DATES]
        readers = erasure.inactive_readers(dated, utc_instant(inactive_since))
    erased = erasure.keys_to_erase(list(stored.values()), readers)
    attempt = artifacts.new_attempt(tables_root, version)
    counts = []
    for name, table in stored.items():
        path = table_path(attempt, name)
        erasure.without_erased(table, erased).write.mode("errorifexists").parquet(path)
        kept = spark.read.schema(table.schema).parquet(path)
        if erasure.names_erased(kept, erased):
            raise RuntimeError(f"{name} still names an erased reader or review")
        before = table.count()
        counts.append((name, before, before - kept.count()))
    artifacts.mark_complete(spark, tables_root, version, attempt)
    return spark.createDataFrame(counts, "table_name string, n_rows long, n_erased long")
