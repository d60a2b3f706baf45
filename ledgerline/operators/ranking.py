"""Global orderings without a single-partition window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one task. The
helpers here number rows in a global order with range partitioning instead: each range is
sorted and numbered in its own task, and a table with one row per range (bounded by the
partition count) carries the offsets that make the numbers global.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import pct_of
from ledgerline.session import checkpoint_dir

_PID = "__range_id"
_MID = "__row_id"
_OFF = "__offset"


def sequence_by(
    df: DataFrame, order: list[Column], out: str = "seq", num_ranges: int | None = None
) -> DataFrame:
    """Number the rows of ``df`` 1..n in ``order``, without gaps.

    Rows are range-partitioned and sorted within each range, then checkpointed to the
    session's shared checkpoint folder so that the partition layout is fixed even if an
    executor is lost and work is recomputed. Within a checkpointed partition,
    ``monotonically_increasing_id`` counts rows in their sorted order; adding the row
    count of all earlier ranges makes the number global. Ties in ``order`` are numbered in
    an unspecified but stable order, so callers order by a unique key.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stable = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    numbered = stable.withColumn(_PID, F.spark_partition_id()).withColumn(
        _MID, F.monotonically_increasing_id()
    )
    per_range = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: a bounded table, so a window over it and its broadcast are cheap.
    offsets = per_range.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        numbered.join(F.broadcast(offsets), _PID)
        .withColumn(out, (F.col(_OFF) + local + F.lit(1)).cast("long"))
        .drop(_PID, _MID, _OFF)
    )


def dense_rank_desc(df: DataFrame, measure: str, out: str = "rank") -> DataFrame:
    """Dense rank of ``measure``, highest first; equal values share a rank; NULL gets NULL.

    ``df`` is an aggregated table (such as one row per product). It is checkpointed once,
    so the aggregation behind it is not run again for the join; its distinct values are
    numbered with :func:`sequence_by` and joined back, so no step needs all rows in one
    task.
    """
    checkpoint_dir(df.sparkSession)
    base = df.checkpoint(eager=True)
    values = base.select(F.col(measure).alias("__value")).where(F.col("__value").isNotNull()).distinct()
    ranks = sequence_by(values, [F.col("__value").desc()], out="__rank")
    return (
        base.join(ranks, base[measure] == ranks["__value"], "left")
        .withColumn(out, F.col("__rank").cast("int"))
        .drop("__value", "__rank")
    )


def share_of_total(df: DataFrame, measure: str, out: str, total_scale: int = 2) -> DataFrame:
    """``R2(measure / sum(measure) x 100)`` over the rows of an already grouped table.

    Meant for KPI tables with one row per value of a categorical column (category,
    region, segment, payment method, review score): the total is an exact fixed-point
    sum over those few rows, taken with a window so that the grouped table is computed
    once; only the grouped rows, never the facts behind them, meet in one task.
    """
    total = (
        F.sum(F.col(measure).try_cast(f"decimal({20 + total_scale},{total_scale})"))
        .over(Window.partitionBy())
        .cast("double")
    )
    return df.withColumn(out, pct_of(F.col(measure), total))
