"""Jobs over stored text-scorer outputs: sentiment, composite score and the
scorers' accuracy, loss and per-class report against readers' ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.scores import class_from_logits, composite_score, is_valid_star
from shelfwise.operators import metrics
from shelfwise.operators.aggregates import score_distribution
from shelfwise.sources.tables import logits_once, reviews_once

DEFAULT_SCORER = "bert-v1"

SENTIMENT_FROM_LOGITS_SQL = """
WITH l AS (SELECT DISTINCT review_id, scorer, logits FROM review_logits WHERE scorer = 'bert-v1')
SELECT review_id, CAST(list_position(logits, list_max(logits)) AS INTEGER) AS sentiment FROM l
"""

COMPOSITE_SCORES_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews),
l AS (SELECT DISTINCT review_id, scorer, logits FROM review_logits WHERE scorer = 'bert-v1'),
s AS (SELECT review_id, CAST(list_position(logits, list_max(logits)) AS INTEGER) AS sentiment FROM l)
SELECT r.review_id, r.overall, s.sentiment, (r.overall + s.sentiment) / 2.0 AS composite_score
FROM r LEFT JOIN s ON s.review_id = r.review_id
"""

COMPOSITE_SCORE_DISTRIBUTION_SQL = """
WITH c AS (""" + COMPOSITE_SCORES_SQL + """)
SELECT composite_score, count(*) AS n FROM c WHERE composite_score IS NOT NULL GROUP BY composite_score
"""

_EVALUATED_CTE = """
r AS (SELECT DISTINCT * FROM book_reviews),
l AS (SELECT DISTINCT review_id, scorer, logits FROM review_logits),
e AS (SELECT l.scorer, l.logits, CAST(r.overall AS INTEGER) AS label,
             CAST(list_position(l.logits, list_max(l.logits)) AS INTEGER) AS prediction
      FROM l JOIN r ON r.review_id = l.review_id
      WHERE l.logits IS NOT NULL AND r.overall IN (1.0, 2.0, 3.0, 4.0, 5.0))
"""

TEXT_ACCURACY_SQL = "WITH " + _EVALUATED_CTE + """
SELECT scorer, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM e GROUP BY scorer
"""

TEXT_CROSS_ENTROPY_SQL = "WITH " + _EVALUATED_CTE + """
SELECT scorer, count(*) AS n,
       avg(ln(list_sum(list_transform(logits, lambda x: exp(x)))) - logits[label]) AS loss
FROM e GROUP BY scorer
"""

TEXT_CLASSIFICATION_REPORT_SQL = "WITH " + _EVALUATED_CTE + """,
c AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5)) t(cls)),
pc AS (SELECT e.scorer, c.cls,
              sum(CASE WHEN label = cls THEN 1 ELSE 0 END) AS support,
              sum(CASE WHEN prediction = cls THEN 1 ELSE 0 END) AS pred,
              sum(CASE WHEN label = cls AND prediction = cls THEN 1 ELSE 0 END) AS hit
       FROM e, c GROUP BY e.scorer, c.cls),
m AS (SELECT scorer, cls, support,
             CASE WHEN pred = 0 THEN 0.0 ELSE hit / pred END AS p,
             CASE WHEN support = 0 THEN 0.0 ELSE hit / support END AS rc, hit FROM pc),
f AS (SELECT *, CASE WHEN p + rc = 0 THEN 0.0 ELSE 2 * p * rc / (p + rc) END AS f1 FROM m),
tot AS (SELECT scorer, sum(support) AS n, sum(hit) AS hits, avg(p) AS mp, avg(rc) AS mr, avg(f1) AS mf,
               sum(p * support) / sum(support) AS wp, sum(rc * support) / sum(support) AS wr,
               sum(f1 * support) / sum(support) AS wf FROM f GROUP BY scorer)
SELECT scorer, CAST(cls AS VARCHAR) AS class, p AS precision, rc AS recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT scorer, 'accuracy', NULL, NULL, hits / n, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT scorer, 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT scorer, 'weighted avg', wp, wr, wf, CAST(n AS BIGINT) FROM tot
"""


def sentiments(spark: SparkSession, root: str, scorer: str = DEFAULT_SCORER) -> DataFrame:
    """(review_id, sentiment) from one scorer's stored class scores."""
    rows = logits_once(spark, root).where(F.col("scorer") == F.lit(scorer))
    return rows.select("review_id", class_from_logits("logits").alias("sentiment"))


def sentiment_from_logits(spark: SparkSession, root: str, scorer: str = DEFAULT_SCORER) -> DataFrame:
    """A 1-5 star sentiment per review from a text scorer's five class scores."""
    return sentiments(spark, root, scorer)


def composite_scores(spark: SparkSession, root: str, scorer: str = DEFAULT_SCORER) -> DataFrame:
    """Each review's rating blended with its text sentiment."""
    reviews = reviews_once(spark, root, ["review_id", "overall"]).select("review_id", "overall")
    scored = reviews.join(sentiments(spark, root, scorer), "review_id", "left")
    return scored.select("review_id", "overall", "sentiment",
                         composite_score("overall", "sentiment").alias("composite_score"))


def composite_score_distribution(spark: SparkSession, root: str, scorer: str = DEFAULT_SCORER) -> DataFrame:
    """Reviews per composite score value."""
    return score_distribution(composite_scores(spark, root, scorer), "composite_score")


def evaluated_scores(spark: SparkSession, root: str) -> DataFrame:
    """(scorer, logits, label, prediction) for scored reviews with a whole-star rating."""
    labelled = (reviews_once(spark, root, ["overall"]).where(is_valid_star("overall"))
                .select("review_id", F.col("overall").cast("int").alias("label")))
    rows = logits_once(spark, root).where(F.col("logits").isNotNull())
    return (rows.join(labelled, "review_id")
            .select("scorer", "logits", "label", class_from_logits("logits").alias("prediction")))


def text_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer: evaluated rows and the share predicted exactly."""
    return metrics.accuracy(evaluated_scores(spark, root), group=["scorer"])


def text_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer: evaluated rows and mean cross-entropy loss."""
    return metrics.mean_cross_entropy(evaluated_scores(spark, root), group=["scorer"])


def text_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and class: precision, recall, F1, support; plus averages."""
    return metrics.classification_report(evaluated_scores(spark, root), group=["scorer"])
