"""Intake validation, projection and the review subsets the models use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scores import is_valid_star

#: Rejection reasons, in the order the rules are checked.
REJECT_REASONS = ("missing_asin", "missing_reviewer", "bad_rating")


def reject_reason(asin="asin", reviewer="reviewer_id", rating="overall"):
    """The first intake rule a review breaks, or null when it passes.

    A null book key is checked first, then a null reader key, then a rating
    that is present but not a whole star 1..5.  A null rating passes.
    """
    a, r, o = F.col(asin), F.col(reviewer), F.col(rating)
    return (F.when(a.isNull(), F.lit("missing_asin"))
            .when(r.isNull(), F.lit("missing_reviewer"))
            .when(o.isNotNull() & ~is_valid_star(o), F.lit("bad_rating")))


def project_columns(df: DataFrame, columns, missing_type: str = "string") -> DataFrame:
    """Keep ``columns`` in order; a name absent from ``df`` becomes all-null."""
    present = set(df.columns)
    return df.select([F.col(f"`{c}`") if c in present else F.lit(None).cast(missing_type).alias(c)
                      for c in columns])


def usable_ratings(reviews: DataFrame) -> DataFrame:
    """Reviews with a book, a reader and a rating: the factor model's input."""
    return reviews.where(F.col("asin").isNotNull() & F.col("reviewer_id").isNotNull()
                         & F.col("overall").isNotNull())


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose rating is a whole star 1..5: the text classifier's input."""
    return reviews.where(is_valid_star("overall"))
