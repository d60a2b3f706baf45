"""Whether customers come back: retention by month of first purchase, and buying before and after joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import pct_of
from ledgerline.operators.gold import DELIVERED
from ledgerline.session import checkpoint_dir

# Days compared on either side of the day a customer joined.
PAYBACK_DAYS = 180


def _money(name: str):
    return F.col(name).try_cast("decimal(22,2)")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each month of first purchase buy again in later months, and their revenue so far.

    ``orders`` has one current row per order; delivered ones with a customer and a date count. They
    are added up per customer and month first, so a bulk account is a row a month from there on. A
    cohort has a row for every month from its own in which anybody bought.
    """
    bought = orders.where((F.col("order_status") == DELIVERED) & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    monthly = bought.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum(_money("final_amount")).alias("revenue"))
    cells = (
        monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    )
    checkpoint_dir(cells.sparkSession)
    cells = cells.checkpoint()  # a few rows per month, read three times below
    # Everybody in a cohort bought in its first month.
    cohorts = cells.where("cohort = month").select("cohort", F.col("active").alias("customers"))
    months = cells.select("month").distinct()
    so_far = Window.partitionBy("cohort").orderBy("month")
    grid = cohorts.join(F.broadcast(months), F.col("month") >= F.col("cohort")).join(cells, ["cohort", "month"], "left")
    return grid.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.date_format("month", "yyyy-MM").alias("month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        F.col("customers").alias("cohort_customers"),
        F.coalesce("active", F.lit(0)).cast("long").alias("active_customers"),
        pct_of(F.coalesce("active", F.lit(0)), F.col("customers")).alias("retention_pct"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue_inr"),
        F.coalesce(F.sum("revenue").over(so_far).cast("double"), F.lit(0.0)).alias("revenue_to_date_inr"),
    )


def membership_payback(orders: DataFrame, memberships: DataFrame, days: int = PAYBACK_DAYS) -> DataFrame:
    """Delivered orders, revenue and discounts in the ``days`` before and after customers first joined.

    ``orders`` has one current row per order. A customer counts if both periods lie within the dates
    that the delivered orders cover, with or without orders of their own. Orders are added up per
    customer and day first, so a bulk account brings a row a day to the join. Memberships that end
    before they start are left out.
    """
    delivered = orders.where((F.col("order_status") == DELIVERED) & F.col("order_date").isNotNull())
    daily = delivered.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(_money("final_amount")).alias("revenue"),
        F.sum(_money("total_discount")).alias("discount"),
    )
    checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint()  # gives the covered dates, then the sums
    first, last = daily.agg(F.min("order_date"), F.max("order_date")).first()
    joined = F.col("joined")
    members = (
        memberships.where("end_date IS NULL OR end_date >= start_date")
        .groupBy("customer_id")
        .agg(F.min(F.col("start_date").cast("date")).alias("joined"))
        .where((F.date_sub(joined, days) >= F.lit(first).cast("date")) & (F.date_add(joined, days - 1) <= F.lit(last).cast("date")))
    )
    near = (F.col("order_date") >= F.date_sub(joined, days)) & (F.col("order_date") < F.date_add(joined, days))
    same = members["customer_id"] == daily["customer_id"]
    before = F.col("order_date") < joined
    periods = {"before": before, "after": ~before}
    sums = [F.sum(F.when(inside, F.col(c))).alias(f"{c}_{p}") for c in ("orders", "revenue", "discount") for p, inside in periods.items()]
    per_member = members.join(daily, same & near, "left").groupBy(members["customer_id"], "joined").agg(*sums)
    return per_member.groupBy(F.date_format("joined", "yyyy-MM").alias("join_month")).agg(
        F.count(F.lit(1)).alias("members"),
        *[F.coalesce(F.sum(f"orders_{p}"), F.lit(0)).cast("long").alias(f"orders_{p}") for p in periods],
        *[F.coalesce(F.sum(f"{c}_{p}").cast("double"), F.lit(0.0)).alias(f"{c}_{p}_inr") for c in ("revenue", "discount") for p in periods],
    )
