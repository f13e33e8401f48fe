"""Column expressions for scores, text coercion and factor products.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Star ratings a review may carry; 0.0 and fractions are invalid.
VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_text(text, missing: str = "") -> Column:
    """The review text unchanged, or ``missing`` when it is null."""
    return F.coalesce(_col(text).cast("string"), F.lit(missing))


def class_from_logits(logits) -> Column:
    """1-based position of the largest class score; the first maximum wins.

    Position 1 is one star.  Null scores give null.
    """
    arr = _col(logits)
    return F.array_position(arr, F.array_max(arr)).cast("int")


def composite_score(rating, sentiment) -> Column:
    """Mean of the reader's rating and the text sentiment; null if either is."""
    return ((_col(rating) + _col(sentiment).cast("double")) / F.lit(2.0)).cast("double")


def dot(a, b) -> Column:
    """Dot product of two numeric arrays, summed in double precision."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def log_sum_exp(logits) -> Column:
    """``ln(sum(exp(x)))`` over an array, shifted by its maximum for stability."""
    arr = _col(logits)
    top = F.array_max(arr)
    shifted = F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - top))
    return top + F.log(shifted)


def softmax(logits) -> Column:
    """Class probabilities of class scores; an infinite score takes all."""
    arr = _col(logits)
    top = F.array_max(arr)
    shares = F.transform(arr, lambda x: F.when(x == top, F.lit(1.0)).otherwise(F.exp(x - top)))
    total = F.aggregate(shares, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.transform(shares, lambda x: x / total)


def cross_entropy(logits, label) -> Column:
    """Cross-entropy of class scores against a 1-based class label."""
    return log_sum_exp(logits) - F.element_at(_col(logits), _col(label).cast("int"))


def is_valid_star(rating) -> Column:
    """True when the rating is one of the whole stars 1..5."""
    return _col(rating).isin(*VALID_STARS)
