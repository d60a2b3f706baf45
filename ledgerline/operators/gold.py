"""Gold KPI tables built from the silver tables.

Every table is a filter, a grouped aggregate (partial aggregation before the shuffle, so a
hot group never lands whole in one task before being reduced) and, for shares and ranks,
a join to a one-row total or a distributed ranking. Money sums are exact fixed-point sums;
every double output is rounded half to even at two places. NULL group keys are left out
of both the groups and the totals their shares are taken of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import year_month
from ledgerline.functions.numeric import (
    RATE_SCALE,
    exact_mean,
    exact_sum_or_zero,
    pct_of,
    r2,
    round_half_even,
)
from ledgerline.operators.ranking import dense_rank_desc, share_of_total

# Report order of each KPI table: columns, a leading "-" meaning descending (NULLs last).
KPI_ORDER: dict[str, list[str]] = {
    "revenue_summary": [],
    "monthly_revenue_trend": ["month"],
    "category_performance": ["-total_revenue_inr", "product_category"],
    "product_performance": ["-total_revenue_inr", "product_id", "product_name"],
    "customer_segment_summary": ["-total_revenue_inr", "segment"],
    "regional_performance": ["-total_revenue_inr", "customer_region"],
    "payment_method_summary": ["-total_orders", "payment_method"],
    "feedback_score_distribution": ["review_score"],
    "feedback_category_csat": ["-avg_score", "product_category"],
    "order_status_distribution": ["position"],
}

DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"
PRIME = "Prime"
NON_PRIME = "Non-Prime"


def ordered_kpis(df: DataFrame, table: str) -> DataFrame:
    """Sort a KPI table into its report order, ties broken by the group key.

    The KPI operators leave their rows unordered, so tables that are only written or fed
    into other reports are never sorted; a report is sorted once, when it is read.
    """
    order = [
        F.col(o[1:]).desc_nulls_last() if o.startswith("-") else F.col(o) for o in KPI_ORDER[table]
    ]
    return df.orderBy(*order) if order else df


def status_filter(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Rows whose ``order_status`` equals ``status`` exactly (case and spaces count)."""
    return orders.where(F.col("order_status") == F.lit(status))


def _revenue(col: str = "final_amount") -> Column:
    return r2(exact_sum_or_zero(F.col(col)))


def _mean(col: str, scale: int = 2) -> Column:
    return r2(exact_mean(F.col(col), scale))


def category_performance(orders_enriched: DataFrame) -> DataFrame:
    """Delivered revenue, orders, order value, discounts and revenue share per category."""
    grouped = (
        status_filter(orders_enriched)
        .where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            _revenue().alias("total_revenue_inr"),
            F.count("order_id").alias("total_orders"),
            _mean("final_amount").alias("avg_order_value"),
            _revenue("total_discount").alias("total_discount"),
            _mean("discount_pct", RATE_SCALE).alias("avg_discount_pct"),
        )
    )
    return share_of_total(grouped, "total_revenue_inr", "revenue_share_pct")


def monthly_revenue_trend(orders_enriched: DataFrame) -> DataFrame:
    """Delivered revenue and orders (rows with an amount) per ``yyyy-MM`` order month."""
    return (
        status_filter(orders_enriched)
        .where(F.col("order_date").isNotNull())
        .groupBy(year_month(F.col("order_date")).alias("month"))
        .agg(_revenue().alias("revenue"), F.count("final_amount").alias("orders"))
    )


def product_reviews(feedback_enriched: DataFrame) -> DataFrame:
    """Mean score and score count per reviewed product, over every order status."""
    return (
        feedback_enriched.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            _mean("review_score", 0).alias("avg_review_score"),
            F.count("review_score").alias("review_count"),
        )
    )


PRODUCT_KEYS = ["product_id", "product_name", "product_category"]


def product_sales(orders_enriched: DataFrame) -> DataFrame:
    """Delivered revenue, orders, units and order value per product."""
    return (
        status_filter(orders_enriched)
        .where(F.col("product_id").isNotNull())
        .where(F.col("product_name").isNotNull())
        .where(F.col("product_category").isNotNull())
        .groupBy(*PRODUCT_KEYS)
        .agg(
            _revenue().alias("total_revenue_inr"),
            F.count("order_id").alias("total_orders"),
            F.coalesce(F.sum("order_qty"), F.lit(0)).cast("long").alias("total_units_sold"),
            _mean("final_amount").alias("avg_order_value"),
        )
    )


def product_performance(orders_enriched: DataFrame, feedback_enriched: DataFrame) -> DataFrame:
    """:func:`product_sales` with review score, review count and revenue rank.

    Revenue and reviews are aggregated separately and then joined, so reviews never
    multiply revenue. The rank is a dense rank of the rounded revenue, highest first.
    """
    joined = product_sales(orders_enriched).join(product_reviews(feedback_enriched), "product_id", "left")
    ranked = dense_rank_desc(joined, "total_revenue_inr", "revenue_rank")
    return ranked.select(
        *PRODUCT_KEYS,
        "total_revenue_inr",
        "total_orders",
        "total_units_sold",
        "avg_order_value",
        "avg_review_score",
        "review_count",
        "revenue_rank",
    )


def segment_label(is_prime_active: Column) -> Column:
    """``Prime`` for an order placed under an active membership, else ``Non-Prime``."""
    return F.when(is_prime_active, F.lit(PRIME)).when(~is_prime_active, F.lit(NON_PRIME))


def customer_segment_summary(orders_enriched: DataFrame) -> DataFrame:
    """Delivered KPIs for Prime and Non-Prime orders, judged per order at its order date."""
    grouped = (
        status_filter(orders_enriched)
        .withColumn("segment", segment_label(F.col("is_prime_active")))
        .where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            _revenue().alias("total_revenue_inr"),
            F.count("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            _mean("final_amount").alias("avg_order_value"),
            _mean("discount_pct", RATE_SCALE).alias("avg_discount_pct"),
        )
    )
    return share_of_total(grouped, "total_revenue_inr", "revenue_share_pct")


def regional_performance(orders_enriched: DataFrame) -> DataFrame:
    """Delivered KPIs per region as recorded on the order row itself."""
    grouped = (
        status_filter(orders_enriched)
        .where(F.col("customer_region").isNotNull())
        .groupBy("customer_region")
        .agg(
            _revenue().alias("total_revenue_inr"),
            F.count("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            _mean("final_amount").alias("avg_order_value"),
        )
    )
    return share_of_total(grouped, "total_revenue_inr", "revenue_share_pct")


def payment_method_summary(orders_enriched: DataFrame) -> DataFrame:
    """Orders, amount and order share per payment method over **all** order statuses.

    Unlike the other KPIs, cancelled and returned amounts are included here.
    """
    grouped = (
        orders_enriched.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(
            F.count("order_id").alias("total_orders"),
            _revenue().alias("total_revenue_inr"),
            _mean("final_amount").alias("avg_order_value"),
        )
    )
    return share_of_total(grouped, "total_orders", "order_share_pct", total_scale=0)


def feedback_score_distribution(feedback_enriched: DataFrame) -> DataFrame:
    """Number and share of reviews per review score, out-of-range scores included."""
    grouped = (
        feedback_enriched.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count("feedback_id").alias("count"))
    )
    return share_of_total(grouped, "count", "share_pct", total_scale=0)


def feedback_category_csat(feedback_enriched: DataFrame) -> DataFrame:
    """Mean review score and review count per category of the reviewed order."""
    return (
        feedback_enriched.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            _mean("review_score", 0).alias("avg_score"),
            F.count("review_score").alias("review_count"),
        )
    )


def order_status_distribution(orders_enriched: DataFrame) -> DataFrame:
    """Rows per exact status text, most frequent first (ties by status text).

    The position window runs over one row per distinct status value, a small domain.
    """
    counts = (
        orders_enriched.where(F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    w = Window.orderBy(F.col("order_count").desc(), F.col("order_status"))
    return counts.withColumn("position", F.row_number().over(w))


def revenue_summary(
    orders_enriched: DataFrame,
    customers_clean: DataFrame,
    products_clean: DataFrame,
    feedback_enriched: DataFrame,
) -> DataFrame:
    """One row of overall order, revenue, customer, product and review KPIs.

    Each input is reduced by one aggregation to a single row; the rows are then joined.
    """
    status = F.col("order_status")
    is_delivered = status == F.lit(DELIVERED)
    orders = orders_enriched.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_delivered).alias("delivered_orders"),
        F.count_if(status == F.lit(CANCELLED)).alias("cancelled_orders"),
        F.count_if(status == F.lit(RETURNED)).alias("returned_orders"),
        r2(exact_sum_or_zero(F.col("final_amount"))).alias("total_gmv_inr"),
        r2(exact_sum_or_zero(F.when(is_delivered, F.col("final_amount")))).alias(
            "total_revenue_inr"
        ),
        r2(exact_sum_or_zero(F.col("total_discount"))).alias("total_discount_inr"),
        r2(exact_mean(F.when(is_delivered, F.col("final_amount")))).alias("avg_order_value_inr"),
    )
    customers = customers_clean.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("is_prime_customer")).alias("prime_customers"),
    )
    products = products_clean.agg(F.count(F.lit(1)).alias("total_products"))
    score = F.col("review_score")
    reviews = feedback_enriched.agg(
        r2(exact_mean(score, 0)).alias("avg_review_score"),
        F.count_if(score <= 2).alias("low_reviews_count"),
        F.count_if(score >= 4).alias("high_reviews_count"),
    )
    return (
        orders.crossJoin(customers)
        .crossJoin(products)
        .crossJoin(reviews)
        .select(
            "total_orders",
            "delivered_orders",
            "cancelled_orders",
            "returned_orders",
            pct_of(F.col("cancelled_orders"), F.col("total_orders")).alias("cancellation_rate_pct"),
            pct_of(F.col("returned_orders"), F.col("total_orders")).alias("return_rate_pct"),
            "total_gmv_inr",
            "total_revenue_inr",
            "total_discount_inr",
            "avg_order_value_inr",
            "total_customers",
            "prime_customers",
            "total_products",
            "avg_review_score",
            "low_reviews_count",
            "high_reviews_count",
        )
    )


def segment_revenue_split(segment_summary: DataFrame, summary: DataFrame) -> DataFrame:
    """Prime and Non-Prime revenue side by side and the Prime share of customers.

    A segment without orders contributes 0.0. The share uses the member flag and
    ignores membership dates; it is rounded half to even at one place.
    """
    seg = F.col("segment")
    revenues = segment_summary.agg(
        F.coalesce(F.sum(F.when(seg == PRIME, F.col("total_revenue_inr"))), F.lit(0.0)).alias(
            "prime_revenue_inr"
        ),
        F.coalesce(F.sum(F.when(seg == NON_PRIME, F.col("total_revenue_inr"))), F.lit(0.0)).alias(
            "non_prime_revenue_inr"
        ),
    )
    share = summary.select(
        round_half_even(
            F.try_divide(
                F.col("prime_customers").cast("double"), F.col("total_customers").cast("double")
            )
            * F.lit(100.0),
            1,
        ).alias("prime_customer_share_pct")
    )
    return revenues.crossJoin(share)


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest delivered revenue (ties by id, then name).

    A distributed top-k: each task keeps its best ``k`` rows before the final merge.
    """
    best = sales.orderBy(
        F.col("total_revenue_inr").desc(), F.col("product_id"), F.col("product_name")
    ).limit(k)
    w = Window.orderBy(F.col("total_revenue_inr").desc(), F.col("product_id"), F.col("product_name"))
    return best.select(
        F.row_number().over(w).alias("rank"),
        "product_id",
        "product_name",
        "product_category",
        F.col("total_revenue_inr").alias("final_amount"),
    ).orderBy("rank")


def recent_months(monthly: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` latest months with delivered orders, each with its own revenue."""
    return monthly.orderBy(F.col("month").desc()).limit(n).select("month", "revenue").orderBy("month")


def _as_map(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """One-row frame holding a small grouped table as a map (one entry per group)."""
    return df.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value)))).alias(alias)
    )


def metrics_snapshot(
    summary: DataFrame,
    status_dist: DataFrame,
    split: DataFrame,
    top: DataFrame,
    recent: DataFrame,
    categories: DataFrame,
    regions: DataFrame,
    payments: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """One record gathering the headline KPIs and small per-group maps.

    Every input is an already aggregated gold table with one row per group of a small
    domain (statuses, categories, regions, payment methods, scores, five products, six
    months), so each map is bounded.
    """
    top_list = top.agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct("rank", "product_name", "product_category", "final_amount")
                )
            ),
            lambda s: F.struct(
                s["product_name"].alias("product_name"),
                s["product_category"].alias("product_category"),
                s["final_amount"].alias("final_amount"),
            ),
        ).alias("top_products")
    )
    return (
        summary.crossJoin(_as_map(status_dist, "order_status", "order_count", "status_counts"))
        .crossJoin(split.select("prime_revenue_inr", "non_prime_revenue_inr"))
        .crossJoin(top_list)
        .crossJoin(_as_map(recent, "month", "revenue", "recent_revenue"))
        .crossJoin(_as_map(categories, "product_category", "total_revenue_inr", "category_revenue"))
        .crossJoin(_as_map(regions, "customer_region", "total_revenue_inr", "regional_revenue"))
        .crossJoin(_as_map(payments, "payment_method", "total_orders", "payment_counts"))
        .crossJoin(_as_map(scores, "review_score", "count", "score_counts"))
    )


def gold_revenue_reconcile(
    summary: DataFrame,
    categories: DataFrame,
    regions: DataFrame,
    segments: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Check that group revenues add up to delivered revenue and payment counts to orders.

    ``difference`` is the part of the reference total that falls in NULL groups.
    """

    def part(name: str, groups: DataFrame, measure: str, reference: str) -> DataFrame:
        group_sum = groups.agg(exact_sum_or_zero(F.col(measure)).alias("group_sum"))
        ref = summary.select(F.col(reference).cast("double").alias("reference_total"))
        return group_sum.crossJoin(ref).select(
            F.lit(name).alias("breakdown"),
            "group_sum",
            "reference_total",
            round_half_even(F.col("reference_total") - F.col("group_sum"), 2).alias("difference"),
        )

    return (
        part("category", categories, "total_revenue_inr", "total_revenue_inr")
        .unionByName(part("region", regions, "total_revenue_inr", "total_revenue_inr"))
        .unionByName(part("segment", segments, "total_revenue_inr", "total_revenue_inr"))
        .unionByName(part("payment", payments, "total_orders", "total_orders"))
    )


def approx_regional_unique_customers(
    bronze_orders: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Approximate distinct customers with delivered orders per order region.

    HyperLogLog++ keeps a fixed-size sketch per group, so the estimate costs the same
    memory for a hot region as for a small one; at a 1% relative standard deviation the
    estimate stays well inside 5% of the exact count.
    """
    return (
        status_filter(bronze_orders)
        .where(F.col("customer_region").isNotNull())
        .groupBy("customer_region")
        .agg(
            F.approx_count_distinct("customer_id", relative_error)
            .cast("double")
            .alias("approx_unique_customers"),
            F.count(F.lit(1)).alias("delivered_rows"),
        )
        .orderBy("customer_region")
    )

