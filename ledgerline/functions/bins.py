"""Right-closed binning into labels, and the retail bins built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tiers: (low, high] bounds in INR and their labels; the last tier has no upper bound.
PRICE_TIERS: list[tuple[float, float | None, str]] = [
    (0, 500, "Budget"),
    (500, 2000, "Mid-Range"),
    (2000, 10000, "Premium"),
    (10000, None, "Luxury"),
]
# Age groups: (low, high] bounds in years and their labels.
AGE_GROUPS: list[tuple[float, float | None, str]] = [
    (0, 25, "18-25"),
    (25, 35, "26-35"),
    (35, 45, "36-45"),
    (45, 65, "46-65"),
]
# Review sentiment by score: (low, high] bounds and their labels.
SENTIMENTS: list[tuple[float, float | None, str]] = [
    (0, 2, "Negative"),
    (2, 3, "Neutral"),
    (3, 5, "Positive"),
]


def right_closed_bins(col: Column, bins: Sequence[tuple[float, float | None, str]]) -> Column:
    """Label ``col`` by the first bin with ``low < col <= high``; NULL outside every bin.

    ``high`` None means unbounded. Spark's ``Bucketizer`` and ``width_bucket`` are
    left-closed, which would move every edge value into the next bin.
    """
    expr = None
    for low, high, label in bins:
        cond = col > F.lit(low)
        if high is not None:
            cond = cond & (col <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def price_tier(amount: Column) -> Column:
    """Budget, Mid-Range, Premium or Luxury; NULL at or below 0 and for NULL."""
    return right_closed_bins(amount, PRICE_TIERS)


def age_group(age: Column) -> Column:
    """18-25, 26-35, 36-45 or 46-65; NULL for 0, above 65 or NULL."""
    return right_closed_bins(age, AGE_GROUPS)


def sentiment(score: Column) -> Column:
    """Negative, Neutral or Positive from a 1-5 score; NULL outside (0, 5]."""
    return right_closed_bins(score, SENTIMENTS)
