"""Strict date parsing for landing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The two accepted text shapes: an ISO day, optionally with a time of day that is dropped.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DAY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# The year that does not exist in the calendar.
NO_YEAR = "0000"


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text to a date, else NULL.

    Impossible days such as 2025-02-30, other layouts such as dd/MM/yyyy and free text all
    become NULL instead of failing the job. The shape is checked with a regular expression
    first, because Spark's lenient parsers would otherwise accept values such as ``2024``.
    Year 0000 names no calendar day and is rejected too.
    """
    return (
        F.when(text.startswith(NO_YEAR), F.lit(None).cast("date"))
        .when(text.rlike(ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))
        .when(
            text.rlike(ISO_DAY_TIME),
            F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
        .otherwise(F.lit(None).cast("date"))
    )


def to_contract_date(col: Column, source_type: T.DataType) -> Column:
    """Convert a column of any landing type to a date."""
    if isinstance(source_type, T.DateType):
        return col
    if isinstance(source_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    if isinstance(source_type, T.StringType):
        return parse_iso_date(col)
    return parse_iso_date(col.cast("string"))


def year_month(col: Column) -> Column:
    """The ``yyyy-MM`` month key of a date."""
    return F.date_format(col, "yyyy-MM")
