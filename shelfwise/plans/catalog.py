"""Catalogue jobs: counts, support filter, rating matrix and sign-up list.

Each job reads the tables under ``root`` and returns a DataFrame.  The SQL
constants state the same results in plain SQL over the raw tables; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.scores import is_valid_star
from shelfwise.operators import aggregates
from shelfwise.sources.tables import read_table, reviews_once

BOOK_CATALOG_SQL = """
SELECT DISTINCT asin FROM book_reviews WHERE asin IS NOT NULL
"""

BOOK_REVIEW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews)
SELECT asin, count(*) AS n_reviews FROM r WHERE asin IS NOT NULL GROUP BY asin
"""

FILTER_MIN_SUPPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews),
s AS (SELECT asin FROM r WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 4)
SELECT review_id, asin, reviewer_id, overall FROM r WHERE asin IN (SELECT asin FROM s)
"""

RATING_MATRIX_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews)
SELECT asin, reviewer_id, avg(overall) AS rating FROM r
WHERE asin IS NOT NULL AND reviewer_id IS NOT NULL AND overall IS NOT NULL
GROUP BY asin, reviewer_id
"""

SIGNUP_POPULAR_BOOKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews),
c AS (SELECT asin, count(*) AS n_reviews FROM r WHERE asin IS NOT NULL GROUP BY asin)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, asin) AS INTEGER) AS rank, asin, n_reviews
FROM c ORDER BY n_reviews DESC, asin LIMIT 30
"""


def book_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviewed books: the candidate catalogue for recommendations."""
    return aggregates.item_catalog(reviews_once(spark, root, ["asin"]))


def book_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Review rows per book, the support measure behind filtering and sign-up."""
    return aggregates.item_review_counts(reviews_once(spark, root, ["asin"]))


def reviews_with_min_support(spark: SparkSession, root: str, min_reviews: int = 4) -> DataFrame:
    """Reviews of books with at least ``min_reviews`` review rows."""
    reviews = reviews_once(spark, root, ["review_id", "asin", "reviewer_id", "overall"]).select("review_id", "asin", "reviewer_id", "overall")
    return aggregates.filter_min_support(reviews, min_reviews)


def book_rating_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sparse (book, reader) cells holding the mean of the reader's ratings."""
    return aggregates.rating_matrix(reviews_once(spark, root, ["asin", "reviewer_id", "overall"]))


def signup_popular_books(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The ``n`` most-reviewed books offered on the sign-up page."""
    return aggregates.popular_items(reviews_once(spark, root, ["asin"]), n)


def dense_rating_matrix(spark: SparkSession, root: str, readers=None, n_readers: int = 20) -> DataFrame:
    """Zero-filled float matrix, one row per book, one column per chosen reader.

    Without ``readers`` the ``n_readers`` most active readers are chosen (ties
    by key); a dense matrix over every reader would not fit any machine.
    """
    reviews = reviews_once(spark, root, ["asin", "reviewer_id", "overall"])
    cells = aggregates.rating_matrix(reviews)
    if readers is None:
        active = (cells.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.col("n").desc(), F.col("reviewer_id")).limit(n_readers))
        readers = [r[0] for r in active.collect()]
    return aggregates.dense_rating_matrix(cells, readers)


BOOK_RATING_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews WHERE asin IS NOT NULL),
s AS (SELECT asin, count(*) AS n_reviews, count(overall) FILTER (WHERE overall IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS n_rated,
             avg(overall) FILTER (WHERE overall IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS mean_rating,
             avg(CASE WHEN verified THEN 1.0 ELSE 0.0 END) AS verified_share
      FROM r GROUP BY asin)
SELECT s.asin, b.title, b.author, b.category, s.n_reviews, s.n_rated, s.mean_rating, s.verified_share
FROM s LEFT JOIN books b ON b.asin = s.asin
"""


def book_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed book: catalogue fields, review count, valid-star mean and verified share.

    This is the book card shown next to a recommendation.  Ratings outside
    the whole stars 1..5 are not averaged; every review row counts towards
    ``n_reviews``.
    """
    reviews = reviews_once(spark, root, ["asin", "overall", "verified"]).where(F.col("asin").isNotNull())
    valid = is_valid_star("overall")
    stats = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(valid, F.lit(1))).alias("n_rated"),
        F.avg(F.when(valid, F.col("overall"))).alias("mean_rating"),
        F.avg(F.col("verified").cast("double")).alias("verified_share"))
    books = read_table(spark, root, "books").select("asin", "title", "author", "category")
    return (stats.join(books, "asin", "left")
            .select("asin", "title", "author", "category", "n_reviews", "n_rated",
                    "mean_rating", "verified_share"))


REVIEW_COUNT_TREND_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews WHERE asin IS NOT NULL)
SELECT asin, CAST(date_trunc('week', review_time AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) AS n_reviews
FROM r GROUP BY 1, 2
"""


def review_count_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per book per ISO week (Monday start, UTC) of ``review_time``.

    Recent weeks show which books are popular now, for refreshing the
    sign-up list between full recounts.  A single grouping with map-side
    combine; a hot book spreads over its weeks.
    """
    reviews = reviews_once(spark, root, ["asin", "review_time"]).where(F.col("asin").isNotNull())
    # Whole UTC days since 1970-01-01 (a Thursday), back to that week's Monday.
    days = F.floor(F.unix_seconds("review_time") / F.lit(86400)).cast("int")
    monday = days - F.pmod(days + F.lit(3), F.lit(7))
    week = F.date_add(F.lit("1970-01-01").cast("date"), monday)
    return (reviews.groupBy("asin", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_reviews")))
