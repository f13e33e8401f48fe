"""Jobs over the served factor model: predictions, its error, candidate
generation and top-n recommendations for readers in the model, and the
routing between the factor model and sign-up-pick similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import metrics, recommend
from shelfwise.operators.activity import merge_activity
from shelfwise.operators.aggregates import item_catalog
from shelfwise.operators.fold_in import fold_in_readers
from shelfwise.operators.prepare import usable_ratings
from shelfwise.session import checkpoint
from shelfwise.sources.tables import ACTIVITY_FIELDS, REVIEW_FIELDS, activity_once, read_table, reviews_once

PREDICT_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews)
SELECT r.review_id, r.reviewer_id, r.asin,
       list_dot_product(CAST(u.features AS DOUBLE[]), CAST(b.features AS DOUBLE[])) AS prediction
FROM r JOIN user_factors u ON u.reviewer_id = r.reviewer_id JOIN book_factors b ON b.asin = r.asin
"""

_SCORED_CTE = """
r AS (SELECT DISTINCT * FROM book_reviews),
p AS (SELECT r.overall,
             list_dot_product(CAST(u.features AS DOUBLE[]), CAST(b.features AS DOUBLE[])) AS prediction
      FROM r JOIN user_factors u ON u.reviewer_id = r.reviewer_id JOIN book_factors b ON b.asin = r.asin
      WHERE r.overall IS NOT NULL)
"""

FACTOR_RMSE_SQL = "WITH " + _SCORED_CTE + """
SELECT count(*) AS n_scored, sqrt(avg((overall - prediction) * (overall - prediction))) AS rmse FROM p
"""

FACTOR_MAE_SQL = "WITH " + _SCORED_CTE + """
SELECT count(*) AS n_scored, avg(abs(overall - prediction)) AS mae FROM p
"""

REVIEWER_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews),
q AS (SELECT DISTINCT reviewer_id FROM reader_activity WHERE reviewer_id IS NOT NULL)
SELECT reviewer_id, asin, review_id FROM r
WHERE asin IS NOT NULL AND reviewer_id IN (SELECT reviewer_id FROM q)
"""

ROUTE_SERVING_USERS_SQL = """
WITH q AS (SELECT member_id AS reader_id FROM signup_picks UNION SELECT reviewer_id FROM user_factors)
SELECT reader_id,
       CASE WHEN reader_id IN (SELECT reviewer_id FROM user_factors) THEN 'factors'
            WHEN reader_id IN (SELECT member_id FROM signup_picks WHERE asin IS NOT NULL) THEN 'similar'
            ELSE 'none' END AS route
FROM q
"""

RECOMMEND_ALL_REVIEWERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews),
cat AS (SELECT DISTINCT asin FROM r WHERE asin IS NOT NULL),
c AS (SELECT u.reviewer_id, b.asin,
             list_dot_product(CAST(u.features AS DOUBLE[]), CAST(b.features AS DOUBLE[])) AS score
      FROM user_factors u, book_factors b
      WHERE b.asin IN (SELECT asin FROM cat)
        AND NOT EXISTS (SELECT 1 FROM r WHERE r.reviewer_id = u.reviewer_id AND r.asin = b.asin)),
k AS (SELECT *, row_number() OVER (PARTITION BY reviewer_id ORDER BY round(score, 6) DESC, asin) AS rank FROM c)
SELECT reviewer_id, CAST(rank AS INTEGER) AS rank, asin, score FROM k WHERE rank <= 5
"""


def _activity_readers(spark: SparkSession, root: str) -> DataFrame:
    return (activity_once(spark, root, ["reviewer_id"]).where(F.col("reviewer_id").isNotNull())
            .select("reviewer_id").distinct())


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The served model's prediction for every review with both factor vectors."""
    reviews = (reviews_once(spark, root, ["reviewer_id", "asin"])
               .where(F.col("asin").isNotNull() & F.col("reviewer_id").isNotNull())
               .select("review_id", "reviewer_id", "asin"))
    return recommend.predict_pairs(reviews, read_table(spark, root, "user_factors"),
                                   read_table(spark, root, "book_factors"))


def _scored_reviews(spark: SparkSession, root: str) -> DataFrame:
    reviews = usable_ratings(reviews_once(spark, root, ["reviewer_id", "asin", "overall"])).select(
        "reviewer_id", "asin", "overall")
    return recommend.predict_pairs(reviews, read_table(spark, root, "user_factors"),
                                   read_table(spark, root, "book_factors"))


def factor_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error of the served model against readers' ratings."""
    return metrics.regression_metrics(_scored_reviews(spark, root)).select("n_scored", "rmse")


def factor_mae(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of the served model against readers' ratings."""
    return metrics.regression_metrics(_scored_reviews(spark, root)).select("n_scored", "mae")


def reviewer_history(spark: SparkSession, root: str, readers: DataFrame | None = None) -> DataFrame:
    """Books each requested reader reviewed, one row per review.

    Readers default to everyone active in the activity log.
    """
    requested = readers if readers is not None else _activity_readers(spark, root)
    history = recommend.user_history(reviews_once(spark, root, ["reviewer_id", "asin"]), requested)
    return history.select("reviewer_id", "asin", "review_id")


def default_requested_readers(spark: SparkSession, root: str) -> DataFrame:
    """Every new member who picked books plus every reader in the factor model."""
    members = read_table(spark, root, "signup_picks").select(F.col("member_id").alias("reader_id"))
    readers = read_table(spark, root, "user_factors").select(F.col("reviewer_id").alias("reader_id"))
    return members.union(readers).distinct()


def route_serving_users(spark: SparkSession, root: str, readers: DataFrame | None = None) -> DataFrame:
    """Whether each requested reader is served by the factor model or by pick similarity."""
    requested = readers if readers is not None else default_requested_readers(spark, root)
    return recommend.route_readers(requested, read_table(spark, root, "user_factors"),
                                   read_table(spark, root, "signup_picks"))


def recommend_all_reviewers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Nightly batch: every model reader's ``n`` best unseen catalogue books."""
    reviews = reviews_once(spark, root, ["reviewer_id", "asin"]).select("reviewer_id", "asin")
    catalog = item_catalog(reviews)
    books = read_table(spark, root, "book_factors").join(catalog, "asin", "left_semi")
    seen = reviews.where(F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull())
    return recommend.top_n_unseen_all(read_table(spark, root, "user_factors"), books, seen, n)


RECOMMENDATIONS_WITH_TITLES_SQL = """
WITH k AS (""" + RECOMMEND_ALL_REVIEWERS_SQL + """)
SELECT k.reviewer_id, k.rank, k.asin, b.title, b.author, k.score
FROM k LEFT JOIN books b ON b.asin = k.asin
"""


def recommendations_with_titles(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The nightly top-``n`` per model reader, with the book's title and author for display."""
    top = recommend_all_reviewers(spark, root, n)
    books = read_table(spark, root, "books").select("asin", "title", "author")
    return top.join(books, "asin", "left").select("reviewer_id", "rank", "asin", "title", "author", "score")


RECOMMENDATION_COVERAGE_SQL = """
WITH k AS (""" + RECOMMEND_ALL_REVIEWERS_SQL + """),
r AS (SELECT DISTINCT * FROM book_reviews),
cat AS (SELECT DISTINCT asin FROM r WHERE asin IS NOT NULL AND asin IN (SELECT asin FROM book_factors))
SELECT (SELECT count(*) FROM user_factors) AS n_readers_in_model,
       (SELECT count(DISTINCT reviewer_id) FROM k) AS n_readers_served,
       (SELECT count(*) FROM cat) AS n_candidate_books,
       (SELECT count(DISTINCT asin) FROM k) AS n_books_recommended,
       (SELECT count(DISTINCT asin) FROM k) / (SELECT count(*) FROM cat) AS book_coverage,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM k GROUP BY asin)) / (SELECT count(*) FROM k) AS top_book_share
"""


def recommendation_coverage(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """How widely the nightly top-``n`` lists spread over readers and books.

    One row: readers in the model and readers served, candidate books (in
    the catalogue with factors) and books recommended at least once, the
    share of candidates recommended, and the largest share of all
    recommendation slots taken by a single book -- a popularity-bias alarm.
    Each figure is one aggregate over distributed data; only the six
    numbers reach the driver.
    """
    top = recommend_all_reviewers(spark, root, n)
    reviews = reviews_once(spark, root, ["asin"]).select("asin")
    candidates = item_catalog(reviews).join(read_table(spark, root, "book_factors").select("asin"),
                                            "asin", "left_semi")
    top = top.persist()
    per_book = top.groupBy("asin").agg(F.count(F.lit(1)).alias("_slots"))
    served, slots = top.agg(F.countDistinct("reviewer_id"), F.count(F.lit(1))).first()
    recommended, busiest = per_book.agg(F.count(F.lit(1)), F.max("_slots")).first()
    in_model = read_table(spark, root, "user_factors").count()
    n_candidates = candidates.count()
    top.unpersist()
    row = (in_model, served, n_candidates, recommended,
           recommended / n_candidates if n_candidates else None,
           (busiest or 0) / slots if slots else None)
    return spark.createDataFrame([row], "n_readers_in_model bigint, n_readers_served bigint, "
                                        "n_candidate_books bigint, n_books_recommended bigint, "
                                        "book_coverage double, top_book_share double")


def recommend_before_retrain(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The top ``n`` for readers whom the served model doesn't know yet.

    Only these readers' own factors are learned, from history and all logged
    activity; the books' factors stay.  A reader needs one rating of a book in the
    model.  Books with any review of the reader are left out.
    """
    reviews = checkpoint(merge_activity(reviews_once(spark, root, REVIEW_FIELDS), activity_once(spark, root, ACTIVITY_FIELDS))
                         .select("review_id", "reviewer_id", "asin", "overall").where(F.col("asin").isNotNull()))
    new = reviews.join(read_table(spark, root, "user_factors").select("reviewer_id"), "reviewer_id", "left_anti")
    books = read_table(spark, root, "book_factors")
    readers = checkpoint(fold_in_readers(new, books))
    candidates = books.join(reviews.select("asin").distinct(), "asin", "left_semi")
    seen = new.where(F.col("reviewer_id").isNotNull()).select("reviewer_id", "asin")
    return recommend.top_n_unseen_all(readers, candidates, seen, n)
