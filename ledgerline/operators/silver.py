"""Silver tables: bronze rows enriched with dimension attributes and derived columns.

Nothing here filters or deduplicates. Dimension joins are left equi-joins with SQL
semantics: a NULL key matches nothing and a key repeated k times in the dimension yields
k rows. Derived columns are computed on the narrowest frame (margin on the product
dimension, before the join) so that joins move as few bytes as possible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.bins import age_group, price_tier, sentiment
from ledgerline.functions.numeric import r2, safe_ratio

# Order columns of the bronze orders table, in contract order.
ORDER_COLUMNS = [
    "order_id",
    "product_id",
    "customer_id",
    "order_date",
    "customer_location",
    "customer_region",
    "product_name",
    "product_category",
    "delivery_date",
    "order_status",
    "order_qty",
    "unit_price",
    "unit_price_tax",
    "total_amount",
    "discount_pct",
    "total_discount",
    "final_amount",
    "currency",
    "payment_method",
    "payment_status",
]

# Customer attributes copied onto each order.
CUSTOMER_ATTRIBUTES = [
    "customer_age",
    "customer_gender",
    "is_prime_customer",
    "prime_start_date",
    "prime_end_date",
]
# Product attributes copied onto each order.
PRODUCT_ATTRIBUTES = ["cost_price_per_unit", "retail_price_per_unit"]


def margin_pct(cost: Column, retail: Column) -> Column:
    """``R2((retail - cost) / retail x 100)``; NULL when retail is 0 or NULL."""
    return r2(safe_ratio(retail - cost, retail) * F.lit(100.0))


def membership_active(flag: Column, start: Column, end: Column, on: Column) -> Column:
    """Member flag set and ``start <= on <= end``; false whenever any input is NULL."""
    return F.coalesce(flag & (on >= start) & (on <= end), F.lit(False))


def membership_tenure_days(start: Column, end: Column) -> Column:
    """Whole membership term in days (not time elapsed); 0 when a date is NULL."""
    return F.coalesce(F.datediff(end, start), F.lit(0))


def join_customer_dim(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add age, gender, member flag and membership dates to each order."""
    dim = customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    return orders.join(dim, "customer_id", "left")


def join_product_dim(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add cost and retail price to each order."""
    dim = products.select("product_id", *PRODUCT_ATTRIBUTES)
    return orders.join(dim, "product_id", "left")


def orders_enriched(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Bronze orders with customer and product attributes and derived order columns.

    Columns: the 20 order columns, the customer and product attributes, then
    ``margin_pct, delivery_days, order_year, order_month, order_quarter,
    is_prime_active, price_tier`` (the tier is of ``final_amount``).
    """
    joined = join_product_dim(join_customer_dim(orders, customers), products)
    od = F.col("order_date")
    return joined.select(
        *ORDER_COLUMNS,
        *CUSTOMER_ATTRIBUTES,
        *PRODUCT_ATTRIBUTES,
        margin_pct(F.col("cost_price_per_unit"), F.col("retail_price_per_unit")).alias("margin_pct"),
        F.datediff(F.col("delivery_date"), od).alias("delivery_days"),
        F.year(od).alias("order_year"),
        F.month(od).alias("order_month"),
        F.quarter(od).alias("order_quarter"),
        membership_active(
            F.col("is_prime_customer"), F.col("prime_start_date"), F.col("prime_end_date"), od
        ).alias("is_prime_active"),
        price_tier(F.col("final_amount")).alias("price_tier"),
    )


def customers_clean(customers: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """Bronze customers with membership term, membership active on ``as_of``, and age group."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return customers.select(
        *customers.columns,
        membership_tenure_days(F.col("prime_start_date"), F.col("prime_end_date")).alias(
            "prime_tenure_days"
        ),
        membership_active(
            F.col("is_prime_customer"),
            F.col("prime_start_date"),
            F.col("prime_end_date"),
            as_of_col,
        ).alias("is_prime_active_now"),
        age_group(F.col("customer_age")).alias("age_group"),
    )


def products_clean(products: DataFrame) -> DataFrame:
    """Bronze products with margin percentage and the price tier of the retail price."""
    return products.select(
        *products.columns,
        margin_pct(F.col("cost_price_per_unit"), F.col("retail_price_per_unit")).alias("margin_pct"),
        price_tier(F.col("retail_price_per_unit")).alias("price_tier"),
    )


def join_feedback_orders(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the reviewed order's date, product, category and customer to each feedback row."""
    dim = orders.select(
        "order_id", "order_date", "product_id", "product_name", "product_category", "customer_id"
    )
    return feedback.join(dim, "order_id", "left")


def feedback_enriched(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Bronze feedback with its order's attributes, days to review and score sentiment."""
    joined = join_feedback_orders(feedback, orders)
    return joined.select(
        "feedback_id",
        "order_id",
        "review_date",
        "product_review",
        "review_score",
        "order_date",
        "product_id",
        "product_name",
        "product_category",
        "customer_id",
        F.datediff(F.col("review_date"), F.col("order_date")).alias("days_to_review"),
        sentiment(F.col("review_score")).alias("sentiment"),
    )
