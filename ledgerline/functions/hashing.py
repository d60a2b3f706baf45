"""Repeatable pseudo-random draws keyed by row identity.

A draw is a pure function of (seed, salt, key), so it does not depend on partitioning,
task retries or the order in which rows arrive. That makes assignments made with it
repeatable on any cluster and easy to recompute in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of distinct draw values: the first 8 hex digits of an MD5 digest.
DRAW_RANGE = 2**32


def draw_int(key: Column, salt: str, seed: int | str) -> Column:
    """Integer in [0, 2^32) from the first 8 hex digits of MD5 of ``seed:salt:key``."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform_draw(key: Column, salt: str, seed: int | str) -> Column:
    """``U(key, salt)`` in [0, 1): :func:`draw_int` divided by 2^32."""
    return draw_int(key, salt, seed).cast("double") / F.lit(float(DRAW_RANGE))


def whole_percent_in(u: Column, low: int, high: int) -> Column:
    """A whole percentage from ``low`` to ``high`` inclusive, as a fraction, chosen by ``u``."""
    width = high - low + 1
    return (F.lit(low) + F.floor(u * F.lit(float(width)))).cast("double") / F.lit(100.0)
