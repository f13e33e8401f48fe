"""Item-item similarity jobs: top-10 lists, published versions of them, one-book lookups,
sign-up-pick recommendations and an approximate top-10 for large catalogues.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import aggregates, similarity
from shelfwise.operators.activity import merge_activity
from shelfwise.operators.published_lists import look_up_similar, publish_lists
from shelfwise.plans.intake import APPEND_ACTIVITY_SQL
from shelfwise.session import checkpoint, new_run_dir
from shelfwise.sources.tables import ACTIVITY_FIELDS, REVIEW_FIELDS, activity_once, read_table, reviews_once

_SIMILARITY_CTES = """
r AS (SELECT DISTINCT * FROM book_reviews),
sup AS (SELECT asin FROM r WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 4),
cells AS (SELECT asin, reviewer_id, avg(overall) AS v FROM r
          WHERE asin IN (SELECT asin FROM sup) AND reviewer_id IS NOT NULL AND overall IS NOT NULL
          GROUP BY asin, reviewer_id),
norms AS (SELECT asin, sqrt(sum(v * v)) AS nrm FROM cells GROUP BY asin),
dots AS (SELECT a.asin AS i, b.asin AS j, sum(a.v * b.v) AS dot
         FROM cells a JOIN cells b ON a.reviewer_id = b.reviewer_id AND a.asin <> b.asin
         GROUP BY a.asin, b.asin),
pos AS (SELECT d.i AS asin, d.j AS neighbor_asin, d.dot / (n1.nrm * n2.nrm) AS similarity
        FROM dots d JOIN norms n1 ON n1.asin = d.i JOIN norms n2 ON n2.asin = d.j
        WHERE n1.nrm > 0 AND n2.nrm > 0)
"""

SIMILAR_BOOKS_TOP10_SQL = "WITH " + _SIMILARITY_CTES + """,
allp AS (SELECT s1.asin AS asin, s2.asin AS neighbor_asin, coalesce(p.similarity, 0.0) AS similarity
         FROM sup s1 JOIN sup s2 ON s1.asin <> s2.asin
         LEFT JOIN pos p ON p.asin = s1.asin AND p.neighbor_asin = s2.asin),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asin
                     ORDER BY round(similarity, 6) DESC, neighbor_asin) AS rank FROM allp)
SELECT asin, CAST(rank AS INTEGER) AS rank, neighbor_asin, similarity FROM ranked WHERE rank <= 10
"""

#: The lists of ``similar_books_top10`` over history and all activity.
PUBLISH_SIMILAR_BOOKS_SQL = SIMILAR_BOOKS_TOP10_SQL.replace(
    "r AS (SELECT DISTINCT * FROM book_reviews)",
    "r AS (" + APPEND_ACTIVITY_SQL + ")", 1)

NEXT_BOOKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews),
sup AS (SELECT asin FROM r WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 4),
first AS (SELECT reviewer_id, asin, min((review_time, review_id)) AS began FROM r
          WHERE reviewer_id IS NOT NULL AND asin IN (SELECT asin FROM sup) GROUP BY reviewer_id, asin),
steps AS (SELECT asin, lead(asin) OVER (PARTITION BY reviewer_id ORDER BY began) AS next_asin FROM first),
readers AS (SELECT asin, count(*) AS n FROM first GROUP BY asin),
pairs AS (SELECT asin, next_asin, count(*) AS n_readers FROM steps WHERE next_asin IS NOT NULL GROUP BY asin, next_asin),
scored AS (SELECT p.*, p.n_readers / sqrt(a.n * b.n) AS score FROM pairs p
           JOIN readers a ON a.asin = p.asin JOIN readers b ON b.asin = p.next_asin),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY round(score, 6) DESC, next_asin) AS rank FROM scored)
SELECT asin, CAST(rank AS INTEGER) AS rank, next_asin, n_readers, score FROM ranked WHERE rank <= 10
"""

SIMILAR_BOOKS_BY_CATEGORY_SQL = "WITH " + _SIMILARITY_CTES + """,
shelf AS (SELECT b.asin, b.category FROM books b JOIN sup USING (asin) WHERE b.category IS NOT NULL),
allp AS (SELECT s1.asin AS asin, s1.category, s2.asin AS neighbor_asin, coalesce(p.similarity, 0.0) AS similarity
         FROM shelf s1 JOIN shelf s2 ON s1.category = s2.category AND s1.asin <> s2.asin
         LEFT JOIN pos p ON p.asin = s1.asin AND p.neighbor_asin = s2.asin),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asin
                     ORDER BY round(similarity, 6) DESC, neighbor_asin) AS rank FROM allp)
SELECT asin, category, CAST(rank AS INTEGER) AS rank, neighbor_asin, similarity FROM ranked WHERE rank <= 10
"""

SIMILAR_BOOKS_FOR_BOOK_SQL = "WITH " + _SIMILARITY_CTES + """,
x AS (SELECT asin FROM (SELECT asin, count(*) AS n FROM r WHERE asin IS NOT NULL GROUP BY asin)
      ORDER BY n DESC, asin LIMIT 1),
allp AS (SELECT s1.asin AS asin, s2.asin AS neighbor_asin, coalesce(p.similarity, 0.0) AS similarity
         FROM sup s1 JOIN sup s2 ON s1.asin <> s2.asin
         LEFT JOIN pos p ON p.asin = s1.asin AND p.neighbor_asin = s2.asin
         WHERE s1.asin IN (SELECT asin FROM x)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asin
                     ORDER BY round(similarity, 6) DESC, neighbor_asin) AS rank FROM allp)
SELECT asin, CAST(rank AS INTEGER) AS rank, neighbor_asin, similarity FROM ranked WHERE rank <= 10
"""

RECOMMEND_FROM_SIGNUP_PICKS_SQL = "WITH " + _SIMILARITY_CTES + """,
picks AS (SELECT DISTINCT member_id, asin FROM signup_picks
          WHERE asin IS NOT NULL AND asin IN (SELECT asin FROM sup)),
cand AS (SELECT k.member_id, p.neighbor_asin AS asin, max(p.similarity) AS score
         FROM picks k JOIN pos p ON p.asin = k.asin
         WHERE p.similarity > 0
           AND NOT EXISTS (SELECT 1 FROM picks q WHERE q.member_id = k.member_id AND q.asin = p.neighbor_asin)
         GROUP BY k.member_id, p.neighbor_asin),
ranked AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY round(score, 6) DESC, asin) AS rank
           FROM cand)
SELECT member_id, CAST(rank AS INTEGER) AS rank, asin, score FROM ranked WHERE rank <= 10
"""


def similar_books_top10(spark: SparkSession, root: str, k: int = 10, min_reviews: int = 4) -> DataFrame:
    """The ``k`` most similar books of every supported book, zero-filled."""
    reviews = reviews_once(spark, root, ["asin", "reviewer_id", "overall"]).select("asin", "reviewer_id", "overall")
    return similarity.similar_items(reviews, k, min_reviews)


def similar_books_by_category(spark: SparkSession, root: str, k: int = 10, min_reviews: int = 4) -> DataFrame:
    """For category pages: the ``k`` most similar books of every supported book within its category."""
    reviews = reviews_once(spark, root, ["asin", "reviewer_id", "overall"]).select("asin", "reviewer_id", "overall")
    return similarity.similar_items_by_shelf(reviews, read_table(spark, root, "books"), k, min_reviews)


def most_reviewed_book(reviews: DataFrame) -> DataFrame:
    """One-row frame with the book of most review rows (ties by key)."""
    counts = aggregates.item_review_counts(reviews, name="_n")
    return counts.orderBy(F.col("_n").desc(), F.col("asin")).limit(1).select("asin")


def similar_books_for_book(spark: SparkSession, root: str, asin: str | None = None,
                           k: int = 10, min_reviews: int = 4, lists_root: str | None = None) -> DataFrame:
    """One request: the ``k`` books most similar to ``asin``.

    With ``lists_root`` the answer is looked up in the newest published lists.
    Before any are published, only the requested book's readers and the books they rated are
    touched, so the work is that of one neighbourhood, not the whole matrix.  Without
    ``asin`` the most-reviewed book is used.
    """
    reviews = reviews_once(spark, root, ["asin", "reviewer_id", "overall"]).select("asin", "reviewer_id", "overall")
    if asin is None:
        request = most_reviewed_book(reviews)
    else:
        request = spark.createDataFrame([(asin,)], "asin string")
    if lists_root is not None:
        return look_up_similar(spark, lists_root, asin or request.first()["asin"]).where(F.col("rank") <= k)
    return similarity.similar_items(reviews, k, min_reviews, items=request, request=True)


def similar_books_approx(spark: SparkSession, root: str, k: int = 10, min_reviews: int = 4,
                         sample_scale: float = 16.0) -> DataFrame:
    """Approximate top-``k`` similar books, exact similarity on the returned pairs."""
    reviews = reviews_once(spark, root, ["asin", "reviewer_id", "overall"]).select("asin", "reviewer_id", "overall")
    return similarity.approx_similar_items(reviews, k, min_reviews, sample_scale)


def recommend_from_signup_picks(spark: SparkSession, root: str, n: int = 10,
                                min_reviews: int = 4) -> DataFrame:
    """For each new member, the books most similar to their sign-up picks."""
    reviews = reviews_once(spark, root, ["asin", "reviewer_id", "overall"]).select("asin", "reviewer_id", "overall")
    picks = read_table(spark, root, "signup_picks")
    return similarity.recommend_from_picks(reviews, picks, n, min_reviews)


def publish_similar_books(spark: SparkSession, root: str, lists_root: str | None = None,
                          version: str | None = None) -> DataFrame:
    """Publish the lists over history and all logged activity, then look every book up."""
    lists_root = lists_root or new_run_dir(spark, "similar-books")
    version = version or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H%M%S.%f")
    merged = merge_activity(reviews_once(spark, root, REVIEW_FIELDS), activity_once(spark, root, ACTIVITY_FIELDS))
    publish_lists(merged.select("asin", "reviewer_id", "overall"), lists_root, version)
    return look_up_similar(spark, lists_root, version=version)


def next_books(spark: SparkSession, root: str, k: int = 10, min_reviews: int = 4) -> DataFrame:
    """The books that readers most often go on to directly after each book.

    Readers' books are in order of their first review.  ``score`` sets the readers
    who go on against the readers of both books, so a book that everybody reads
    doesn't follow everything.  Only sufficiently reviewed books count.
    """
    reviews = reviews_once(spark, root, ["asin", "reviewer_id", "review_time"])
    supported = aggregates.supported_items(reviews, min_reviews)
    first = checkpoint(reviews.where(F.col("reviewer_id").isNotNull()).groupBy("reviewer_id", "asin")
                       .agg(F.min(F.struct("review_time", "review_id")).alias("_at")).join(supported, "asin", "left_semi"))
    in_order = Window.partitionBy("reviewer_id").orderBy("_at")
    steps = first.select("asin", F.lead("asin").over(in_order).alias("next_asin")).where(F.col("next_asin").isNotNull())
    readers = first.groupBy("asin").agg(F.count(F.lit(1)).alias("_n"))
    scored = (steps.groupBy("asin", "next_asin").agg(F.count(F.lit(1)).alias("n_readers"))
              .join(readers, "asin").join(readers.select(F.col("asin").alias("next_asin"), F.col("_n").alias("_next_n")), "next_asin")
              .withColumn("score", F.col("n_readers") / F.sqrt(F.col("_n") * F.col("_next_n"))))
    return similarity.top_k_per_group(scored, "asin", k, "score", "next_asin").select("asin", "rank", "next_asin", "n_readers", "score")
