"""How figures moved from month to month: restated revenue and the number of members.

Both are kept as signed changes: what a month gained and lost. Running sums over the few months then
give the state of each one, so no history is compared with itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.gold import DELIVERED

MONTH = "yyyy-MM"


def month_number(date: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def month_text(number: Column) -> Column:
    return F.date_format(F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)), MONTH)


def revenue_restatement(landed: DataFrame) -> DataFrame:
    """Delivered revenue of each order month as it was known at the end of each later month.

    ``landed`` holds order versions: ``order_id``, ``order_date``, ``order_status``, ``final_amount`` and
    ``ingested_at``. Only the last version of an order in a month counts at its end. It adds the order to
    its month, and takes away what the version before it had added. Orders without a date are left out.
    An order has at most one version per month here, so no key gathers many rows.
    """
    arrived = F.date_format("ingested_at", MONTH)
    versions = landed.groupBy("order_id", arrived.alias("known_month")).agg(
        F.max_by(F.struct("order_date", "order_status", "final_amount"), "ingested_at").alias("now")
    )
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("known_month"))
    signed = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")),
    )
    delivered = F.col("v.order_status") == DELIVERED
    amount = F.when(delivered, F.col("v.final_amount").try_cast("decimal(22,2)") * F.col("sign"))
    changes = (
        versions.withColumn("before", before)
        .select("known_month", F.inline(signed))
        .where(F.col("v.order_date").isNotNull())
        .groupBy(F.date_format("v.order_date", MONTH).alias("order_month"), "known_month")
        .agg(F.sum(F.when(delivered, F.col("sign")).otherwise(0)).alias("orders"), F.coalesce(F.sum(amount), F.lit(0)).alias("amount"))
    )
    # One row of all known months. From here on, rows are pairs of months.
    known = landed.select(arrived.alias("m")).distinct().agg(F.sort_array(F.collect_list("m")).alias("known"))
    spans = changes.groupBy("order_month").agg(F.min("known_month").alias("first")).join(F.broadcast(known))
    grid = spans.select("order_month", F.explode(F.filter("known", lambda m: m >= F.col("first"))).alias("known_month"))
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    state = grid.join(changes, ["order_month", "known_month"], "left").select(
        "order_month",
        "known_month",
        F.sum(F.coalesce("orders", F.lit(0))).over(so_far).alias("delivered_orders"),
        F.sum(F.coalesce("amount", F.lit(0))).over(so_far).alias("revenue"),
    )
    return state.select(
        "order_month",
        "known_month",
        F.col("delivered_orders").cast("long").alias("delivered_orders"),
        F.col("revenue").cast("double").alias("revenue_inr"),
        (F.col("revenue") - F.lag("revenue").over(so_far)).cast("double").alias("change_inr"),
    )


def membership_movement(memberships: DataFrame, as_of: dt.date) -> DataFrame:
    """Members at the end of each month up to that of ``as_of``, and how many joined, came back or left.

    Each period becomes the range of months at whose end it holds. Of a customer's ranges with the same
    first month the longest is kept, so a customer has at most one per month. Ranges that overlap or
    follow each other merge into one stay; a stay is one arrival and, once over, one departure.
    """
    last = F.lit(as_of.year * 12 + as_of.month - 1)
    start, end = F.col("start_date"), F.col("end_date")
    through = F.when(end.isNull(), last).when(end == F.last_day(end), month_number(end)).otherwise(month_number(end) - 1)
    ranges = (
        memberships.select("customer_id", month_number(start).alias("from"), F.least(through, last).alias("to"), (end < start).alias("void"))
        .where(~F.coalesce("void", F.lit(False)) & (F.col("from") <= F.col("to")))
        .groupBy("customer_id", "from")
        .agg(F.max("to").alias("to"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("from")
    reached = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("reached", reached)
    stay = F.sum(F.when(F.col("from") <= F.col("reached") + 1, 0).otherwise(1)).over(in_order)
    stays = marked.withColumn("stay", stay).groupBy("customer_id", "stay").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    first = (F.col("stay") == 1).cast("int")
    events = F.array(
        F.struct(F.col("from").alias("m"), first.alias("joined"), (1 - first).alias("rejoined"), F.lit(0).alias("lost")),
        F.struct((F.col("to") + 1).alias("m"), F.lit(0).alias("joined"), F.lit(0).alias("rejoined"), F.lit(1).alias("lost")),
    )
    kinds = ["joined", "rejoined", "lost"]
    moves = stays.select(F.inline(events)).groupBy("m").agg(*[F.sum(k).alias(k) for k in kinds])
    begin = memberships.agg(month_number(F.min("start_date")).alias("begin")).where(F.col("begin") <= last)
    months = begin.select(F.explode(F.sequence(F.col("begin"), last)).alias("m"))
    counted = months.join(moves, "m", "left").select("m", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in kinds])
    # One row per month, so a single task can add them up.
    active = F.sum(F.col("joined") + F.col("rejoined") - F.col("lost")).over(Window.orderBy("m"))
    return counted.select(month_text(F.col("m")).alias("month"), active.cast("long").alias("active_members"), *kinds)
