"""Rounding and exact money arithmetic as Spark column expressions.

Money columns arrive as doubles. Adding doubles row by row makes a total that depends on
summation order, which differs between partitionings. Sums therefore add the values as
fixed-point decimals and convert the exact total back to a double once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of money values: whole cents.
MONEY_SCALE = 2
# Scale used for fractions such as discount rates and check failure rates.
RATE_SCALE = 6


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, ties to even, as ``rint(x * 10^p) / 10^p``.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal value, so neither
    agrees with NumPy-style rounding of the binary product; ``rint`` does.
    """
    factor = float(10**places)
    return F.rint(col.cast("double") * F.lit(factor)) / F.lit(factor)


def r2(col: Column) -> Column:
    """Round to two places, ties to even."""
    return round_half_even(col, 2)


def r4(col: Column) -> Column:
    """Round to four places, ties to even."""
    return round_half_even(col, 4)


def _fixed(col: Column, scale: int) -> Column:
    # 20 integer digits hold any plausible amount; try_cast turns NaN into NULL.
    return col.try_cast(f"decimal({20 + scale},{scale})")


def exact_sum(col: Column, scale: int = MONEY_SCALE) -> Column:
    """Order-independent sum of a double column at ``scale`` decimals, as a double.

    NULLs are skipped; a sum over no non-NULL value is NULL (wrap in ``coalesce`` for 0).
    """
    return F.sum(_fixed(col, scale)).cast("double")


def exact_sum_or_zero(col: Column, scale: int = MONEY_SCALE) -> Column:
    """Like :func:`exact_sum`, but 0.0 when there is nothing to add."""
    return F.coalesce(exact_sum(col, scale), F.lit(0.0))


def exact_mean(col: Column, scale: int = MONEY_SCALE) -> Column:
    """Mean of the non-NULL values: the exact sum as a double over their count.

    NULL when there is no non-NULL value.
    """
    return F.try_divide(exact_sum(col, scale), F.count(col).cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct_of(part: Column, whole: Column) -> Column:
    """``R2(part / whole x 100)``; NULL when ``whole`` is 0 or NULL."""
    return r2(safe_ratio(part, whole) * F.lit(100.0))
