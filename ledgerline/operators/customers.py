"""One profile per customer, from orders, memberships and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import exact_mean
from ledgerline.operators.commerce import with_membership_active
from ledgerline.operators.gold import CANCELLED, DELIVERED, RETURNED
from ledgerline.session import checkpoint_dir


def with_rows_above(df: DataFrame, measure: str) -> DataFrame:
    """Add ``greater``, the number of rows with a greater ``measure``, and ``all``, that of all rows.

    Rows are counted per value, and values are dealt to ranges in their order. A running count over the
    ranges (a table of bounded size) gives how many rows lie above each range, and a window within a
    range adds those above each value in it. No task needs all values.
    """
    counts = df.groupBy(F.col(measure).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    checkpoint_dir(df.sparkSession)
    # The checkpoint fixes which range a value is in, also if an executor is lost.
    ranged = counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("range").agg(F.sum("n").alias("size"))
    from_top = Window.orderBy(F.col("range").desc())
    above = sizes.select("range", (F.sum("size").over(from_top) - F.col("size")).alias("above"), F.sum("size").over(Window.partitionBy()).alias("all"))
    inside = F.sum("n").over(Window.partitionBy("range").orderBy(F.col("value").desc())) - F.col("n")
    shares = ranged.withColumn("inside", inside).join(F.broadcast(above), "range")
    numbers = shares.select("value", (F.col("above") + F.col("inside")).alias("greater"), "all")
    return df.join(numbers, df[measure] == numbers["value"]).drop("value")


def customer_profile(customers: DataFrame, orders: DataFrame, memberships: DataFrame, feedback: DataFrame) -> DataFrame:
    """Order history, revenue, favourite category, review score and value decile of every customer.

    ``orders`` has one current row per order. Orders are first added up per customer and
    category, so a bulk account's orders shrink before they meet. Customers without orders have
    zero counts and revenue, and NULL for the rest.
    """
    status, amount = F.col("order_status"), F.col("final_amount").try_cast("decimal(22,2)")
    delivered = status == DELIVERED
    bought = with_membership_active(orders.where(F.col("customer_id").isNotNull()), memberships, "as_member")
    per_category = bought.groupBy("customer_id", "product_category").agg(
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(status == CANCELLED).alias("cancelled"),
        F.count_if(status == RETURNED).alias("returned"),
        F.sum(F.when(delivered, amount)).alias("revenue"),
        F.sum(F.when(delivered & F.col("as_member"), amount)).alias("member_revenue"),
    )
    ranked = F.when((F.col("delivered") > 0) & F.col("product_category").isNotNull(), F.struct(-F.col("delivered"), "product_category"))
    history = per_category.groupBy("customer_id").agg(
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        *[F.sum(c).alias(f"{c}_orders") for c in ("delivered", "cancelled", "returned")],
        F.sum("revenue").alias("revenue"),
        F.sum("member_revenue").alias("member_revenue"),
        F.min(ranked)["product_category"].alias("top_category"),
    )
    reviews = feedback.select("feedback_id", "order_id", "review_score").distinct()
    scores = (
        reviews.join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(exact_mean(F.col("review_score"), 0).alias("avg_review_score"))
    )
    zero = F.lit(0).cast("decimal(32,2)")
    profile = (
        customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        .join(history, "customer_id", "left")
        .join(scores, "customer_id", "left")
        .withColumns({"revenue": F.coalesce("revenue", zero), "member_revenue": F.coalesce("member_revenue", zero)})
    )
    checkpoint_dir(profile.sparkSession)
    return with_rows_above(profile.checkpoint(), "revenue").select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        *[F.coalesce(f"{c}_orders", F.lit(0)).cast("long").alias(f"{c}_orders") for c in ("delivered", "cancelled", "returned")],
        F.col("revenue").cast("double").alias("revenue_inr"),
        F.col("member_revenue").cast("double").alias("member_revenue_inr"),
        "top_category",
        "avg_review_score",
        (1 + F.floor(10 * F.col("greater") / F.col("all"))).cast("int").alias("value_decile"),
    )
