"""Silver jobs: enrich bronze rows with dimension attributes and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.bronze import BRONZE_CTES_SQL
from ledgerline.jobs.common import publish
from ledgerline.jobs.model import RetailTables


def orders_enriched(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders: customer and product attributes, margin, dates, membership, tier."""
    t = RetailTables(spark, landing_dir)
    return publish(t, "silver", "orders_enriched", t.orders_enriched())


def customers_clean(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver customers: membership term, membership active on the business date, age group."""
    t = RetailTables(spark, landing_dir)
    return publish(t, "silver", "customers_clean", t.customers_clean())


def products_clean(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver products: margin percentage and retail price tier."""
    t = RetailTables(spark, landing_dir)
    return publish(t, "silver", "products_clean", t.products_clean())


def feedback_enriched(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver feedback: the reviewed order's attributes, days to review and sentiment."""
    t = RetailTables(spark, landing_dir)
    return publish(t, "silver", "feedback_enriched", t.feedback_enriched())


# DuckDB text of R2 applied to an expression: x * 100 rounded half to even, over 100.
R2_SQL = "(round_even(({x}) * 100.0, 0) / 100.0)"

# The four silver tables as DuckDB common table expressions over the bronze ones; the
# business date is 2026-05-31.
SILVER_CTES_SQL = f"""
{BRONZE_CTES_SQL},
orders_enriched AS (
  SELECT o.*, c.customer_age, c.customer_gender, c.is_prime_customer, c.prime_start_date,
    c.prime_end_date, p.cost_price_per_unit, p.retail_price_per_unit,
    {R2_SQL.format(x="((p.retail_price_per_unit - p.cost_price_per_unit) / NULLIF(p.retail_price_per_unit, 0)) * 100.0")} AS margin_pct,
    (o.delivery_date - o.order_date)::INTEGER AS delivery_days,
    year(o.order_date)::INTEGER AS order_year, month(o.order_date)::INTEGER AS order_month,
    quarter(o.order_date)::INTEGER AS order_quarter,
    coalesce(c.is_prime_customer AND o.order_date >= c.prime_start_date
             AND o.order_date <= c.prime_end_date, false) AS is_prime_active,
    CASE WHEN o.final_amount > 0 AND o.final_amount <= 500 THEN 'Budget'
         WHEN o.final_amount > 500 AND o.final_amount <= 2000 THEN 'Mid-Range'
         WHEN o.final_amount > 2000 AND o.final_amount <= 10000 THEN 'Premium'
         WHEN o.final_amount > 10000 THEN 'Luxury' END AS price_tier
  FROM bronze_orders o
  LEFT JOIN (SELECT customer_id, customer_age, customer_gender, is_prime_customer,
                    prime_start_date, prime_end_date FROM bronze_customers) c
    ON o.customer_id = c.customer_id
  LEFT JOIN (SELECT product_id, cost_price_per_unit, retail_price_per_unit FROM bronze_products) p
    ON o.product_id = p.product_id
),
customers_clean AS (
  SELECT *, coalesce((prime_end_date - prime_start_date)::INTEGER, 0) AS prime_tenure_days,
    coalesce(is_prime_customer AND DATE '2026-05-31' >= prime_start_date
             AND DATE '2026-05-31' <= prime_end_date, false) AS is_prime_active_now,
    CASE WHEN customer_age > 0 AND customer_age <= 25 THEN '18-25'
         WHEN customer_age > 25 AND customer_age <= 35 THEN '26-35'
         WHEN customer_age > 35 AND customer_age <= 45 THEN '36-45'
         WHEN customer_age > 45 AND customer_age <= 65 THEN '46-65' END AS age_group
  FROM bronze_customers
),
products_clean AS (
  SELECT *,
    {R2_SQL.format(x="((retail_price_per_unit - cost_price_per_unit) / NULLIF(retail_price_per_unit, 0)) * 100.0")} AS margin_pct,
    CASE WHEN retail_price_per_unit > 0 AND retail_price_per_unit <= 500 THEN 'Budget'
         WHEN retail_price_per_unit > 500 AND retail_price_per_unit <= 2000 THEN 'Mid-Range'
         WHEN retail_price_per_unit > 2000 AND retail_price_per_unit <= 10000 THEN 'Premium'
         WHEN retail_price_per_unit > 10000 THEN 'Luxury' END AS price_tier
  FROM bronze_products
),
feedback_enriched AS (
  SELECT f.feedback_id, f.order_id, f.review_date, f.product_review, f.review_score,
    o.order_date, o.product_id, o.product_name, o.product_category, o.customer_id,
    (f.review_date - o.order_date)::INTEGER AS days_to_review,
    CASE WHEN f.review_score > 0 AND f.review_score <= 2 THEN 'Negative'
         WHEN f.review_score > 2 AND f.review_score <= 3 THEN 'Neutral'
         WHEN f.review_score > 3 AND f.review_score <= 5 THEN 'Positive' END AS sentiment
  FROM bronze_feedback f
  LEFT JOIN (SELECT order_id, order_date, product_id, product_name, product_category, customer_id
             FROM bronze_orders) o ON f.order_id = o.order_id
)
"""

ORDERS_ENRICHED_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM orders_enriched"
CUSTOMERS_CLEAN_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM customers_clean"
PRODUCTS_CLEAN_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM products_clean"
FEEDBACK_ENRICHED_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM feedback_enriched"
