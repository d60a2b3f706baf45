"""Gold KPI jobs: each reads a landing folder, builds its table from silver and publishes it.

Every job takes ``(spark, landing_dir)``, writes its gold table under the session's lake
root (replacing the previous one) and returns the table as written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.model import RetailTables, WrittenSilver
from ledgerline.operators import gold
from ledgerline.jobs.common import publish
from ledgerline.sources.zones import write_json_report
from ledgerline.jobs.silver import R2_SQL, SILVER_CTES_SQL


# Builders of the nine gold tables from one set of retail tables, and their sort orders.
def build_revenue_summary(t: RetailTables) -> DataFrame:
    return gold.revenue_summary(
        t.orders_enriched(), t.customers_clean(), t.products_clean(), t.feedback_enriched()
    )


def build_monthly_revenue_trend(t: RetailTables) -> DataFrame:
    return gold.monthly_revenue_trend(t.orders_enriched())


def build_category_performance(t: RetailTables) -> DataFrame:
    return gold.category_performance(t.orders_enriched())


def build_product_performance(t: RetailTables) -> DataFrame:
    return gold.product_performance(t.orders_enriched(), t.feedback_enriched())


def build_customer_segment_summary(t: RetailTables) -> DataFrame:
    return gold.customer_segment_summary(t.orders_enriched())


def build_regional_performance(t: RetailTables) -> DataFrame:
    return gold.regional_performance(t.orders_enriched())


def build_payment_method_summary(t: RetailTables) -> DataFrame:
    return gold.payment_method_summary(t.orders_enriched())


def build_feedback_score_distribution(t: RetailTables) -> DataFrame:
    return gold.feedback_score_distribution(t.feedback_enriched())


def build_feedback_category_csat(t: RetailTables) -> DataFrame:
    return gold.feedback_category_csat(t.feedback_enriched())


# Builder of each gold table from one set of retail tables.
GOLD_TABLES: dict[str, Callable[[RetailTables], DataFrame]] = {
    "revenue_summary": build_revenue_summary,
    "monthly_revenue_trend": build_monthly_revenue_trend,
    "category_performance": build_category_performance,
    "product_performance": build_product_performance,
    "customer_segment_summary": build_customer_segment_summary,
    "regional_performance": build_regional_performance,
    "payment_method_summary": build_payment_method_summary,
    "feedback_score_distribution": build_feedback_score_distribution,
    "feedback_category_csat": build_feedback_category_csat,
}


def _gold_job(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    t = RetailTables(spark, landing_dir)
    return gold.ordered_kpis(publish(t, "gold", name, GOLD_TABLES[name](t)), name)


def revenue_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row of overall order, revenue, customer, product and review KPIs."""
    return _gold_job(spark, landing_dir, "revenue_summary")


def monthly_revenue_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivered revenue and order count per order month."""
    return _gold_job(spark, landing_dir, "monthly_revenue_trend")


def category_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivered revenue, orders, order value, discounts and revenue share per category."""
    return _gold_job(spark, landing_dir, "category_performance")


def product_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivered sales per product with reviews and a dense revenue rank."""
    return _gold_job(spark, landing_dir, "product_performance")


def customer_segment_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivered KPIs for Prime and Non-Prime orders."""
    return _gold_job(spark, landing_dir, "customer_segment_summary")


def regional_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivered KPIs per region recorded on the order."""
    return _gold_job(spark, landing_dir, "regional_performance")


def payment_method_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, amount and order share per payment method, all statuses."""
    return _gold_job(spark, landing_dir, "payment_method_summary")


def feedback_score_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Number and share of reviews per score."""
    return _gold_job(spark, landing_dir, "feedback_score_distribution")


def feedback_category_csat(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean review score and review count per category."""
    return _gold_job(spark, landing_dir, "feedback_category_csat")


def order_status_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows per exact order-status text, most frequent first."""
    t = RetailTables(spark, landing_dir)
    return gold.ordered_kpis(gold.order_status_distribution(t.orders_enriched()), "order_status_distribution")


def segment_revenue_split(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Prime and Non-Prime delivered revenue side by side with the Prime customer share."""
    t = RetailTables(spark, landing_dir)
    return gold.segment_revenue_split(
        build_customer_segment_summary(t), build_revenue_summary(t)
    )


def top_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five products with the highest delivered revenue."""
    t = RetailTables(spark, landing_dir)
    return gold.top_products(gold.product_sales(t.orders_enriched()))


def recent_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivered revenue of the six latest months with delivered orders."""
    t = RetailTables(spark, landing_dir)
    return gold.recent_months(build_monthly_revenue_trend(t))


def snapshot_from(t: RetailTables, tables: dict[str, DataFrame]) -> DataFrame:
    """The metrics snapshot from already built gold tables."""
    segments = tables["customer_segment_summary"]
    summary = tables["revenue_summary"]
    return gold.metrics_snapshot(
        summary,
        gold.order_status_distribution(t.orders_enriched()),
        gold.segment_revenue_split(segments, summary),
        gold.top_products(tables["product_performance"]),
        gold.recent_months(tables["monthly_revenue_trend"]),
        tables["category_performance"],
        tables["regional_performance"],
        tables["payment_method_summary"],
        tables["feedback_score_distribution"],
    )


def metrics_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One record of headline KPIs, status counts, segment revenues and per-group maps.

    The record is stored as a one-row gold table and also written as a JSON report.
    """
    t = WrittenSilver(RetailTables(spark, landing_dir))
    builders = GOLD_TABLES | {"product_performance": lambda t: gold.product_sales(t.orders_enriched())}
    tables = {name: builder(t) for name, builder in builders.items()}
    snap = publish(t, "gold", "metrics_snapshot", snapshot_from(t, tables))
    write_json_report(snap, t.lake.path("reports", "metrics_snapshot"))
    return snap


def gold_revenue_reconcile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check that group revenues add up to delivered revenue and payment counts to orders."""
    t = WrittenSilver(RetailTables(spark, landing_dir))
    return gold.gold_revenue_reconcile(
        build_revenue_summary(t),
        build_category_performance(t),
        build_regional_performance(t),
        build_customer_segment_summary(t),
        build_payment_method_summary(t),
    )


def approx_regional_unique_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct customers with delivered orders per order region."""
    t = RetailTables(spark, landing_dir)
    return gold.approx_regional_unique_customers(t.orders)


# DuckDB SQL stating the expected gold tables, over the landing views. Money sums add the
# values as cents (DECIMAL) and convert once; every double is rounded half to even.

_SUM_SQL = "coalesce(sum(({x})::DECIMAL(22,2))::DOUBLE, 0.0)"
_MEAN_SQL = "(sum(({x})::DECIMAL({p},{s}))::DOUBLE / count({x})::DOUBLE)"


def _r2(x: str) -> str:
    return R2_SQL.format(x=x)


def _money_sum(x: str) -> str:
    return _r2(_SUM_SQL.format(x=x))


def _mean(x: str, scale: int = 2) -> str:
    return _r2(_MEAN_SQL.format(x=x, p=20 + scale, s=scale))


def _share(x: str) -> str:
    return _r2(f"({x} / NULLIF(sum({x}::DECIMAL(22,2)) OVER ()::DOUBLE, 0)) * 100.0")


CATEGORY_PERFORMANCE_SQL = f"""
WITH {SILVER_CTES_SQL},
g AS (
  SELECT product_category, {_money_sum("final_amount")} AS total_revenue_inr,
    count(order_id) AS total_orders, {_mean("final_amount")} AS avg_order_value,
    {_money_sum("total_discount")} AS total_discount,
    {_mean("discount_pct", 6)} AS avg_discount_pct
  FROM orders_enriched WHERE order_status = 'Delivered' AND product_category IS NOT NULL
  GROUP BY product_category
)
SELECT *, {_share("total_revenue_inr")} AS revenue_share_pct FROM g
ORDER BY total_revenue_inr DESC, product_category
"""

MONTHLY_REVENUE_TREND_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT strftime(order_date, '%Y-%m') AS month, {_money_sum("final_amount")} AS revenue,
  count(final_amount) AS orders
FROM orders_enriched WHERE order_status = 'Delivered' AND order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {SILVER_CTES_SQL},
sales AS (
  SELECT product_id, product_name, product_category,
    {_money_sum("final_amount")} AS total_revenue_inr, count(order_id) AS total_orders,
    coalesce(sum(order_qty), 0)::BIGINT AS total_units_sold, {_mean("final_amount")} AS avg_order_value
  FROM orders_enriched
  WHERE order_status = 'Delivered' AND product_id IS NOT NULL AND product_name IS NOT NULL
    AND product_category IS NOT NULL
  GROUP BY ALL
),
reviews AS (
  SELECT product_id, {_mean("review_score", 0)} AS avg_review_score,
    count(review_score) AS review_count
  FROM feedback_enriched WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT s.*, r.avg_review_score, r.review_count,
  dense_rank() OVER (ORDER BY s.total_revenue_inr DESC)::INTEGER AS revenue_rank
FROM sales s LEFT JOIN reviews r USING (product_id)
ORDER BY total_revenue_inr DESC, product_id, product_name
"""

CUSTOMER_SEGMENT_SUMMARY_SQL = f"""
WITH {SILVER_CTES_SQL},
g AS (
  SELECT CASE WHEN is_prime_active THEN 'Prime' ELSE 'Non-Prime' END AS segment,
    {_money_sum("final_amount")} AS total_revenue_inr, count(order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, {_mean("final_amount")} AS avg_order_value,
    {_mean("discount_pct", 6)} AS avg_discount_pct
  FROM orders_enriched WHERE order_status = 'Delivered' GROUP BY 1
)
SELECT *, {_share("total_revenue_inr")} AS revenue_share_pct FROM g
ORDER BY total_revenue_inr DESC, segment
"""

REGIONAL_PERFORMANCE_SQL = f"""
WITH {SILVER_CTES_SQL},
g AS (
  SELECT customer_region, {_money_sum("final_amount")} AS total_revenue_inr,
    count(order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    {_mean("final_amount")} AS avg_order_value
  FROM orders_enriched WHERE order_status = 'Delivered' AND customer_region IS NOT NULL
  GROUP BY 1
)
SELECT *, {_share("total_revenue_inr")} AS revenue_share_pct FROM g
ORDER BY total_revenue_inr DESC, customer_region
"""

PAYMENT_METHOD_SUMMARY_SQL = f"""
WITH {SILVER_CTES_SQL},
g AS (
  SELECT payment_method, count(order_id) AS total_orders,
    {_money_sum("final_amount")} AS total_revenue_inr, {_mean("final_amount")} AS avg_order_value
  FROM orders_enriched WHERE payment_method IS NOT NULL GROUP BY 1
)
SELECT *, {_share("total_orders")} AS order_share_pct FROM g
ORDER BY total_orders DESC, payment_method
"""

FEEDBACK_SCORE_DISTRIBUTION_SQL = f"""
WITH {SILVER_CTES_SQL},
g AS (
  SELECT review_score, count(feedback_id) AS count
  FROM feedback_enriched WHERE review_score IS NOT NULL GROUP BY 1
)
SELECT *, {_share("count")} AS share_pct FROM g ORDER BY review_score
"""

FEEDBACK_CATEGORY_CSAT_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT product_category, {_mean("review_score", 0)} AS avg_score, count(review_score) AS review_count
FROM feedback_enriched WHERE product_category IS NOT NULL GROUP BY 1
ORDER BY avg_score DESC NULLS LAST, product_category
"""

ORDER_STATUS_DISTRIBUTION_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT order_status, count(*) AS order_count,
  row_number() OVER (ORDER BY count(*) DESC, order_status)::INTEGER AS position
FROM orders_enriched WHERE order_status IS NOT NULL GROUP BY 1 ORDER BY position
"""

_REVENUE_SUMMARY_CTE = f"""
o AS (
  SELECT count(*) AS total_orders,
    count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_orders,
    count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
    count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
    {_money_sum("final_amount")} AS total_gmv_inr,
    {_money_sum("CASE WHEN order_status = 'Delivered' THEN final_amount END")} AS total_revenue_inr,
    {_money_sum("total_discount")} AS total_discount_inr,
    {_mean("CASE WHEN order_status = 'Delivered' THEN final_amount END")} AS avg_order_value_inr
  FROM orders_enriched
),
c AS (SELECT count(*) AS total_customers,
        count(*) FILTER (WHERE is_prime_customer) AS prime_customers FROM customers_clean),
p AS (SELECT count(*) AS total_products FROM products_clean),
f AS (SELECT {_mean("review_score", 0)} AS avg_review_score,
        count(*) FILTER (WHERE review_score <= 2) AS low_reviews_count,
        count(*) FILTER (WHERE review_score >= 4) AS high_reviews_count FROM feedback_enriched),
revenue_summary AS (
  SELECT total_orders, delivered_orders, cancelled_orders, returned_orders,
    {_r2("(cancelled_orders::DOUBLE / NULLIF(total_orders, 0)) * 100.0")} AS cancellation_rate_pct,
    {_r2("(returned_orders::DOUBLE / NULLIF(total_orders, 0)) * 100.0")} AS return_rate_pct,
    total_gmv_inr, total_revenue_inr, total_discount_inr, avg_order_value_inr,
    total_customers, prime_customers, total_products, avg_review_score,
    low_reviews_count, high_reviews_count
  FROM o, c, p, f
)
"""

REVENUE_SUMMARY_SQL = f"WITH {SILVER_CTES_SQL}, {_REVENUE_SUMMARY_CTE} SELECT * FROM revenue_summary"

SEGMENT_REVENUE_SPLIT_SQL = f"""
WITH seg AS ({CUSTOMER_SEGMENT_SUMMARY_SQL}), rs AS ({REVENUE_SUMMARY_SQL})
SELECT
  coalesce((SELECT sum(total_revenue_inr) FROM seg WHERE segment = 'Prime'), 0.0) AS prime_revenue_inr,
  coalesce((SELECT sum(total_revenue_inr) FROM seg WHERE segment = 'Non-Prime'), 0.0)
    AS non_prime_revenue_inr,
  (SELECT round_even((prime_customers::DOUBLE / NULLIF(total_customers, 0)) * 100.0 * 10.0, 0) / 10.0
     FROM rs) AS prime_customer_share_pct
"""

TOP_PRODUCTS_SQL = f"""
WITH pp AS ({PRODUCT_PERFORMANCE_SQL})
SELECT row_number() OVER (ORDER BY total_revenue_inr DESC, product_id, product_name)::INTEGER AS rank,
  product_id, product_name, product_category, total_revenue_inr AS final_amount
FROM pp ORDER BY rank LIMIT 5
"""

RECENT_MONTHS_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_TREND_SQL})
SELECT month, revenue FROM (SELECT * FROM m ORDER BY month DESC LIMIT 6) ORDER BY month
"""

GOLD_REVENUE_RECONCILE_SQL = f"""
WITH cat AS ({CATEGORY_PERFORMANCE_SQL}), reg AS ({REGIONAL_PERFORMANCE_SQL}),
seg AS ({CUSTOMER_SEGMENT_SUMMARY_SQL}), pay AS ({PAYMENT_METHOD_SUMMARY_SQL}),
rs AS ({REVENUE_SUMMARY_SQL}),
parts AS (
  SELECT 'category' AS breakdown, coalesce(sum(total_revenue_inr::DECIMAL(22,2))::DOUBLE, 0.0) AS group_sum,
    (SELECT total_revenue_inr FROM rs) AS reference_total FROM cat
  UNION ALL SELECT 'region', coalesce(sum(total_revenue_inr::DECIMAL(22,2))::DOUBLE, 0.0),
    (SELECT total_revenue_inr FROM rs) FROM reg
  UNION ALL SELECT 'segment', coalesce(sum(total_revenue_inr::DECIMAL(22,2))::DOUBLE, 0.0),
    (SELECT total_revenue_inr FROM rs) FROM seg
  UNION ALL SELECT 'payment', coalesce(sum(total_orders)::DOUBLE, 0.0),
    (SELECT total_orders::DOUBLE FROM rs) FROM pay
)
SELECT breakdown, group_sum, reference_total,
  round_even((reference_total - group_sum) * 100.0, 0) / 100.0 AS difference
FROM parts
"""
