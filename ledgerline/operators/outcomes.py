"""Cancellation and return rates for every combination of dimensions, subtotals included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import pct_of
from ledgerline.operators.gold import CANCELLED, RETURNED

DIMENSIONS = ["product_category", "customer_region", "payment_method", "is_prime_active"]


def order_outcome_cube(orders_enriched: DataFrame, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """Order counts, outcome rates and lost revenue for each subset of ``dimensions``.

    A dimension outside the subset is NULL and means all values. Rows whose own value is NULL would look
    the same, so they are left out of the subsets that have the dimension; ``grouping`` tells the two
    apart. Orders are added up once for the full combination, and only those sums are rolled up.
    """
    status, amount = F.col("order_status"), F.col("final_amount").try_cast("decimal(22,2)")
    lost = status.isin(CANCELLED, RETURNED)
    finest = orders_enriched.groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == CANCELLED).alias("cancelled"),
        F.count_if(status == RETURNED).alias("returned"),
        F.sum(F.when(lost, amount)).alias("lost"),
    )
    sums = [F.sum(c).alias(c) for c in ("total", "cancelled", "returned", "lost")]
    outside = [F.grouping(d).alias(f"all_{k}") for k, d in enumerate(dimensions)]
    cube = finest.cube(*dimensions).agg(*sums, *outside).where(F.col("total") > 0)
    for k, d in enumerate(dimensions):
        cube = cube.where((F.col(f"all_{k}") == 1) | F.col(d).isNotNull())
    return cube.select(
        *dimensions,
        F.col("total").alias("total_orders"),
        F.col("cancelled").alias("cancelled_orders"),
        F.col("returned").alias("returned_orders"),
        pct_of(F.col("cancelled"), F.col("total")).alias("cancellation_rate_pct"),
        pct_of(F.col("returned"), F.col("total")).alias("return_rate_pct"),
        F.coalesce(F.col("lost").cast("double"), F.lit(0.0)).alias("lost_revenue_inr"),
    )
