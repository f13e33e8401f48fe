"""Id indexing and split jobs that prepare reviews for the factor model and
the text classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import indexing, splits
from shelfwise.operators.prepare import labelled_reviews, usable_ratings
from shelfwise.sources.tables import reviews_once

#: Seeds of the factor-model split and the text-classifier split.
RATING_SPLIT_SEED = 10
TEXT_SPLIT_SEED = 42

FIT_BOOK_INDEX_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews),
c AS (SELECT asin, count(*) AS n_reviews FROM r WHERE asin IS NOT NULL GROUP BY asin)
SELECT asin, CAST(row_number() OVER (ORDER BY n_reviews DESC, asin) - 1 AS INTEGER) AS asin_idx, n_reviews FROM c
"""

FIT_REVIEWER_INDEX_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews),
c AS (SELECT reviewer_id, count(*) AS n_reviews FROM r WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id)
SELECT reviewer_id, CAST(row_number() OVER (ORDER BY n_reviews DESC, reviewer_id) - 1 AS INTEGER) AS reviewer_idx,
       n_reviews FROM c
"""

ENCODE_REVIEW_IDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews WHERE asin IS NOT NULL AND reviewer_id IS NOT NULL),
b AS (SELECT asin, row_number() OVER (ORDER BY count(*) DESC, asin) - 1 AS asin_idx FROM r GROUP BY asin),
u AS (SELECT reviewer_id, row_number() OVER (ORDER BY count(*) DESC, reviewer_id) - 1 AS reviewer_idx
      FROM r GROUP BY reviewer_id)
SELECT r.review_id, r.asin, r.reviewer_id, r.overall,
       CAST(u.reviewer_idx AS INTEGER) AS reviewer_idx, CAST(b.asin_idx AS INTEGER) AS asin_idx
FROM r JOIN u USING (reviewer_id) JOIN b USING (asin)
"""

DECODE_BOOK_INDICES_SQL = """
WITH b AS (""" + FIT_BOOK_INDEX_SQL + """),
q AS (SELECT CAST(i AS INTEGER) AS asin_idx FROM range(-1, (SELECT count(*) FROM b) + 1) t(i))
SELECT q.asin_idx, b.asin FROM q LEFT JOIN b ON b.asin_idx = q.asin_idx
"""

SPLIT_TRAIN_TEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews
           WHERE asin IS NOT NULL AND reviewer_id IS NOT NULL AND overall IS NOT NULL)
SELECT review_id,
       CASE WHEN CAST(('0x' || substr(md5('10:' || CAST(review_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7500
            THEN 'train' ELSE 'test' END AS split
FROM r
"""

SPLIT_TRAIN_VAL_TEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews WHERE overall IN (1.0, 2.0, 3.0, 4.0, 5.0)),
n AS (SELECT count(*) AS n, CAST(ceil(count(*) / 10.0) AS BIGINT) AS h FROM r),
o AS (SELECT review_id, row_number() OVER (
        ORDER BY CAST(('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 15)) AS BIGINT), review_id) - 1 AS pos
      FROM r)
SELECT review_id,
       CASE WHEN pos < CAST(ceil(h / 2.0) AS BIGINT) THEN 'test'
            WHEN pos < h THEN 'validation' ELSE 'train' END AS split
FROM o, n
"""


def fit_book_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense book indices, most reviewed first."""
    return indexing.fit_id_index(reviews_once(spark, root, ["asin"]), "asin", "asin_idx")


def fit_reviewer_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense reader indices, most active first."""
    return indexing.fit_id_index(reviews_once(spark, root, ["reviewer_id"]), "reviewer_id", "reviewer_idx")


def encode_review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with both keys, carrying indices fitted on those same reviews."""
    keyed = (reviews_once(spark, root, ["asin", "reviewer_id", "overall"])
             .where(F.col("asin").isNotNull() & F.col("reviewer_id").isNotNull())
             .select("review_id", "asin", "reviewer_id", "overall"))
    readers = indexing.fit_id_index(keyed, "reviewer_id", "reviewer_idx")
    books = indexing.fit_id_index(keyed, "asin", "asin_idx")
    return (indexing.encode_ids(keyed, readers, books, invalid="error")
            .select("review_id", "asin", "reviewer_id", "overall", "reviewer_idx", "asin_idx"))


def decode_book_indices(spark: SparkSession, root: str) -> DataFrame:
    """Keys for every index from -1 to N; the two out-of-range ends decode to null."""
    books = indexing.fit_id_index(reviews_once(spark, root, ["asin"]), "asin", "asin_idx")
    n = books.count()
    request = spark.range(-1, n + 1).select(F.col("id").cast("int").alias("asin_idx"))
    return indexing.decode_ids(request, books).select("asin_idx", "asin")


def split_train_test(spark: SparkSession, root: str, train_weight: float = 0.75,
                     seed: int = RATING_SPLIT_SEED) -> DataFrame:
    """Usable reviews split about 75/25 by a seeded hash of the review id."""
    usable = usable_ratings(reviews_once(spark, root, ["asin", "reviewer_id", "overall"])).select("review_id")
    return splits.hash_split(usable, "review_id", train_weight, seed)


def split_train_val_test(spark: SparkSession, root: str, seed: int = TEXT_SPLIT_SEED) -> DataFrame:
    """Labelled reviews split 90/5/5 with exact counts."""
    labelled = labelled_reviews(reviews_once(spark, root, ["overall"])).select("review_id")
    return splits.exact_split(labelled, "review_id", seed).select("review_id", "split")
