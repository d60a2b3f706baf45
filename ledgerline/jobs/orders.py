"""Order jobs: pricing, membership lookups, repeatable assignments, sampling, keys,
denormalisation, opt-in integrity rules and the latest-version table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline import rules
from ledgerline.jobs.bronze import BRONZE_CTES_SQL, BRONZE_ORDERS_WITH_ARRIVAL_SQL
from ledgerline.jobs.model import RetailTables
from ledgerline.jobs.silver import R2_SQL, SILVER_CTES_SQL
from ledgerline.operators import commerce, integrity
from ledgerline.operators.trusted_sales import TrustedSales
from ledgerline.operators.upsert import append_batch, append_under_contract, latest_by_key, read_under_contract, unmerged_files
from ledgerline.operators.conform import conform_with_passthrough

# Seed of the repeatable draws.
DEFAULT_SEED = 42


def price_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each order's tax, total, discount and final amount recomputed from its inputs."""
    return commerce.price_orders(RetailTables(spark, landing_dir).orders)


def membership_interval_join(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For each order, the membership periods of its customer covering the order date."""
    t = RetailTables(spark, landing_dir)
    return commerce.membership_interval_join(t.orders, t.raw("memberships"))


def assign_discount(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A repeatable whole-percent discount per order from membership coverage."""
    t = RetailTables(spark, landing_dir)
    return commerce.assign_discount(t.orders, t.raw("memberships"), DEFAULT_SEED)


def route_payment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A repeatable payment method by amount band, and the payment status."""
    return commerce.route_payment(RetailTables(spark, landing_dir).orders, DEFAULT_SEED)


def derive_term_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repeatable delivery and review dates derived from order dates."""
    return commerce.derive_term_dates(RetailTables(spark, landing_dir).orders, DEFAULT_SEED)


def sample_delivered(spark: SparkSession, landing_dir: str) -> DataFrame:
    """An exact, repeatable 70% sample of distinct delivered order ids."""
    return commerce.sample_delivered(RetailTables(spark, landing_dir).orders, 0.70, DEFAULT_SEED)


def score_reviews(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lexicon score of each review's exact text, compared with the recorded score."""
    t = RetailTables(spark, landing_dir)
    return commerce.score_reviews(t.feedback, t.raw("review_lexicon"))


def assign_business_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gapless sequence numbers and zero-padded business keys for distinct order ids."""
    return commerce.assign_business_keys(RetailTables(spark, landing_dir).orders)


def denormalize_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current product and customer attributes copied onto each order."""
    t = RetailTables(spark, landing_dir)
    return commerce.denormalize_orders(t.orders, t.products, t.customers)


def orders_row_identities(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows breaking the declared price, amount and membership-date identities."""
    t = RetailTables(spark, landing_dir)
    return integrity.row_identities(t.products, t.orders, t.customers)


def identifier_pattern_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing identifiers and phone numbers breaking their declared formats."""
    t = RetailTables(spark, landing_dir)
    return integrity.identifier_patterns(
        t.raw(rules.ORDERS), t.raw(rules.CUSTOMERS), t.raw(rules.PRODUCTS), t.raw(rules.FEEDBACK)
    )


def current_orders(t: RetailTables, columns: list[str] | None = None) -> DataFrame:
    """Bronze orders with their arrival time, one latest row per order id.

    ``columns`` narrows the rows to the attributes a caller needs before the per-key
    reduction, so only those travel through the shuffle.
    """
    landed = conform_with_passthrough(t.raw(rules.ORDERS), t.contracts[rules.ORDERS], ["ingested_at"])
    if columns is not None:
        landed = landed.select("order_id", *[c for c in columns if c != "order_id"], "ingested_at")
    return latest_by_key(landed, "order_id", "ingested_at")


def feedback_cross_table_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Feedback on orders not currently delivered, and reviews dated before delivery."""
    t = RetailTables(spark, landing_dir)
    return integrity.feedback_cross_checks(
        t.feedback, current_orders(t, ["order_status", "delivery_date"])
    )


def discount_band_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders whose discount lies outside the band applying at the order date."""
    return integrity.discount_band_violations(RetailTables(spark, landing_dir).orders_enriched())


def membership_term_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Memberships whose recorded end is checked against one calendar year after the start."""
    return integrity.membership_term_check(RetailTables(spark, landing_dir).customers)


def orders_latest_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge newly landed orders into a table holding one current row per order id.

    The table outlives the run, so orders of earlier deliveries stay. A log beside it lists the landing
    files already merged, and only new or changed ones are read. The log is written last: after a stop,
    files are merged again, which changes nothing, as the latest version of each order is taken on reading.
    """
    t = RetailTables(spark, landing_dir)
    path, log = t.lake.keyed("orders_by_contract"), t.lake.keyed("orders_by_contract_files")
    files = unmerged_files(t.landed_files(rules.ORDERS), log)
    contract = t.contracts[rules.ORDERS]
    current = merge_orders(t.raw_files(rules.ORDERS, [f.path for f in files]) if files else None, t, contract, path)
    if files:
        append_batch(spark.createDataFrame(files).coalesce(1), log)
    return current


def merge_orders(landed: DataFrame | None, t: RetailTables, contract: StructType, path: str) -> DataFrame:
    """Merge landed orders, read under ``contract``, into the keyed table at ``path``; gives its current rows.

    The contract may differ from that of earlier batches: what is stored stays as it is, and is read
    with the columns and types of the contract given last.
    """
    if landed is not None:
        append_under_contract(conform_with_passthrough(landed, contract, ["ingested_at"]), path)
    arrival = t.raw(rules.ORDERS).schema["ingested_at"]
    return read_under_contract(t.spark, path, StructType([*contract.fields, arrival]), "order_id", "ingested_at")


def refresh_trusted_sales(t: RetailTables, batch: DataFrame) -> TrustedSales:
    """Apply one batch of landed orders to the lasting sales table, checked against all products and customers."""
    contract = t.contracts[rules.ORDERS]
    tables = TrustedSales(t.spark, t.lake.keyed("trusted_sales"))
    months = tables.store(conform_with_passthrough(batch, contract, ["ingested_at"]), t.lake.path("bronze", f"orders_batch_{uuid4().hex}"))
    tables.refresh(months, contract, rules.RETAIL_RULES[rules.ORDERS], {rules.PRODUCTS: t.products, rules.CUSTOMERS: t.customers})
    return tables


# DuckDB text of U(key, salt) with seed 42: first 8 hex digits of MD5 over 2^32.
_U_SQL = "(('0x' || left(md5('42:{salt}:' || {key}), 8))::UBIGINT::DOUBLE / 4294967296.0)"

PRICE_ORDERS_SQL = f"""
WITH {BRONZE_CTES_SQL},
p AS (SELECT order_id, unit_price, {R2_SQL.format(x="unit_price * order_qty")} AS total_amount,
        discount_pct FROM bronze_orders)
SELECT order_id, {R2_SQL.format(x="unit_price * 0.18")} AS unit_price_tax, total_amount,
  {R2_SQL.format(x="total_amount * discount_pct")} AS total_discount,
  {R2_SQL.format(x="total_amount - " + R2_SQL.format(x="total_amount * discount_pct"))} AS final_amount
FROM p
"""

MEMBERSHIP_INTERVAL_JOIN_SQL = f"""
WITH {BRONZE_CTES_SQL}
SELECT o.order_id, o.customer_id, o.order_date, m.membership_id, m.start_date, m.end_date, m.plan,
  m.membership_id IS NOT NULL AS covered
FROM bronze_orders o LEFT JOIN memberships m
  ON o.customer_id = m.customer_id AND m.start_date <= o.order_date
 AND (m.end_date IS NULL OR o.order_date <= m.end_date)
"""

ASSIGN_DISCOUNT_SQL = f"""
WITH {BRONZE_CTES_SQL},
a AS (
  SELECT order_id, coalesce(EXISTS (SELECT 1 FROM memberships m WHERE m.customer_id = o.customer_id
      AND m.start_date <= o.order_date AND (m.end_date IS NULL OR o.order_date <= m.end_date)), false)
      AS membership_active,
    {_U_SQL.format(salt="discount", key="order_id")} AS u
  FROM bronze_orders o WHERE order_id IS NOT NULL
)
SELECT order_id, membership_active,
  CASE WHEN membership_active THEN (8 + floor(8 * u)) / 100.0 ELSE (2 + floor(6 * u)) / 100.0 END
    AS discount_pct
FROM a
"""

ROUTE_PAYMENT_SQL = f"""
WITH {BRONZE_CTES_SQL},
a AS (SELECT *, {_U_SQL.format(salt="payment", key="order_id")} AS u FROM bronze_orders
      WHERE order_id IS NOT NULL)
SELECT order_id,
  CASE WHEN final_amount <= 5000 THEN CASE WHEN u < 0.75 THEN 'UPI' ELSE 'Cash on Delivery' END
       WHEN final_amount > 5000 THEN CASE WHEN u < 0.40 THEN 'Credit Card' WHEN u < 0.75 THEN 'Debit Card'
         WHEN u < 0.90 THEN 'Net Banking' ELSE 'EMI' END END AS payment_method,
  CASE WHEN order_status = 'Cancelled' THEN 'Refunded' ELSE 'Paid' END AS payment_status
FROM a
"""

DERIVE_TERM_DATES_SQL = f"""
WITH {BRONZE_CTES_SQL},
d AS (
  SELECT order_id, order_date,
    order_date + (1 + floor(9 * {_U_SQL.format(salt="delivery", key="order_id")}))::INTEGER
      AS derived_delivery_date,
    (1 + floor(14 * {_U_SQL.format(salt="review", key="order_id")}))::INTEGER AS review_gap
  FROM bronze_orders WHERE order_id IS NOT NULL
)
SELECT order_id, order_date, derived_delivery_date, derived_delivery_date + review_gap AS derived_review_date
FROM d
"""

SAMPLE_DELIVERED_SQL = f"""
WITH {BRONZE_CTES_SQL},
pop AS (SELECT DISTINCT order_id FROM bronze_orders
        WHERE order_status = 'Delivered' AND order_id IS NOT NULL),
ranked AS (SELECT order_id, row_number() OVER (ORDER BY
             ('0x' || left(md5('42:sample:' || order_id), 8))::UBIGINT, order_id) AS r FROM pop)
SELECT order_id FROM ranked
WHERE r <= (SELECT round_even(count(*) * 0.70, 0) FROM pop)
"""

SCORE_REVIEWS_SQL = f"""
WITH {BRONZE_CTES_SQL}
SELECT f.feedback_id, f.review_score, l.score AS lexicon_score,
  CASE WHEN f.review_score IS NOT NULL AND l.score IS NOT NULL THEN f.review_score = l.score END AS agrees
FROM bronze_feedback f LEFT JOIN review_lexicon l ON f.product_review = l.review_text
"""

ASSIGN_BUSINESS_KEYS_SQL = f"""
WITH {BRONZE_CTES_SQL},
k AS (SELECT DISTINCT order_id FROM bronze_orders WHERE order_id IS NOT NULL),
s AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS seq FROM k)
SELECT order_id, seq, 'ORD-' || printf('%08d', seq) AS business_key FROM s
"""

DENORMALIZE_ORDERS_SQL = f"""
WITH {BRONZE_CTES_SQL},
p AS (SELECT product_id, any_value(product_name) AS product_name,
        any_value(product_category) AS product_category, any_value(retail_price_per_unit) AS unit_price
      FROM (SELECT DISTINCT * FROM bronze_products) WHERE product_id IS NOT NULL
      GROUP BY product_id HAVING count(*) = 1),
c AS (SELECT customer_id, any_value(customer_location) AS customer_location,
        any_value(customer_region) AS customer_region
      FROM (SELECT DISTINCT * FROM bronze_customers) WHERE customer_id IS NOT NULL
      GROUP BY customer_id HAVING count(*) = 1)
SELECT o.order_id, o.product_id, o.customer_id, o.order_date, p.product_name, p.product_category,
  p.unit_price, c.customer_location, c.customer_region
FROM bronze_orders o LEFT JOIN p ON o.product_id = p.product_id
LEFT JOIN c ON o.customer_id = c.customer_id
"""

_RULE_ROW_SQL = (
    "SELECT '{table}' AS table_name, '{check}' AS \"check\", "
    "count(*) FILTER (WHERE coalesce({cond}, false)) AS rows_failed, count(*) AS total_rows FROM {source}"
)

ORDERS_ROW_IDENTITIES_SQL = f"""
WITH {BRONZE_CTES_SQL},
r AS (
  {_RULE_ROW_SQL.format(table="products_data", check="identity::cost<retail",
                        cond="cost_price_per_unit >= retail_price_per_unit", source="bronze_products")}
  UNION ALL {_RULE_ROW_SQL.format(table="orders_data", check="identity::unit_price_tax",
                        cond="abs(unit_price_tax - 0.18 * unit_price) > 0.010000001", source="bronze_orders")}
  UNION ALL {_RULE_ROW_SQL.format(table="orders_data", check="identity::total_amount",
                        cond="abs(total_amount - unit_price * order_qty) > 0.010000001", source="bronze_orders")}
  UNION ALL {_RULE_ROW_SQL.format(table="orders_data", check="identity::total_discount",
                        cond="abs(total_discount - total_amount * discount_pct) > 0.010000001", source="bronze_orders")}
  UNION ALL {_RULE_ROW_SQL.format(table="orders_data", check="identity::final_amount",
                        cond="abs(final_amount - (total_amount - total_discount)) > 0.010000001", source="bronze_orders")}
  UNION ALL {_RULE_ROW_SQL.format(table="customers_data", check="identity::non_member_no_dates",
                        cond="is_prime_customer = false AND (prime_start_date IS NOT NULL OR prime_end_date IS NOT NULL)",
                        source="bronze_customers")}
)
SELECT table_name, "check", rows_failed, total_rows, rows_failed = 0 AS passed FROM r
"""

IDENTIFIER_PATTERN_CHECKS_SQL = f"""
WITH r AS (
  {_RULE_ROW_SQL.format(table="orders_data", check="pattern::order_id",
                        cond="NOT regexp_full_match(order_id, 'ORD-[0-9]{5,}')", source="orders_data")}
  UNION ALL {_RULE_ROW_SQL.format(table="customers_data", check="pattern::customer_id",
                        cond="NOT regexp_full_match(customer_id, 'Cust-[0-9]{4,}')", source="customers_data")}
  UNION ALL {_RULE_ROW_SQL.format(table="customers_data", check="pattern::customer_contact_no",
                        cond="NOT regexp_full_match(replace(regexp_replace(customer_contact_no, '^\\+91', ''), ' ', ''), '[789][0-9]{9}')",
                        source="customers_data")}
  UNION ALL {_RULE_ROW_SQL.format(table="products_data", check="pattern::product_id",
                        cond="NOT regexp_full_match(product_id, 'PRD-[0-9]{3,}')", source="products_data")}
  UNION ALL {_RULE_ROW_SQL.format(table="feedback_data", check="pattern::feedback_id",
                        cond="NOT regexp_full_match(feedback_id, 'FB-[0-9]{5,}')", source="feedback_data")}
)
SELECT table_name, "check", rows_failed, total_rows, rows_failed = 0 AS passed FROM r
"""

FEEDBACK_CROSS_TABLE_CHECKS_SQL = f"""
WITH {BRONZE_CTES_SQL},
landed AS ({BRONZE_ORDERS_WITH_ARRIVAL_SQL}),
cur AS (SELECT order_id, arg_max_null(order_status, ingested_at) AS order_status,
          arg_max_null(delivery_date, ingested_at) AS delivery_date
        FROM landed WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (SELECT f.review_date, c.order_id AS found, c.order_status, c.delivery_date
      FROM bronze_feedback f LEFT JOIN cur c ON f.order_id = c.order_id),
r AS (
  SELECT 'cross::feedback_delivered' AS "check",
    count(*) FILTER (WHERE found IS NOT NULL AND order_status IS DISTINCT FROM 'Delivered') AS rows_failed,
    count(*) AS total_rows FROM j
  UNION ALL SELECT 'cross::review_after_delivery',
    count(*) FILTER (WHERE found IS NOT NULL AND review_date < delivery_date), count(*) FROM j
)
SELECT "check", rows_failed, total_rows, rows_failed = 0 AS passed FROM r
"""

DISCOUNT_BAND_CHECK_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT order_id, customer_id, order_date, is_prime_active, discount_pct FROM orders_enriched
WHERE discount_pct IS NOT NULL AND (
  (is_prime_active AND (discount_pct < 0.08 - 1e-9 OR discount_pct > 0.15 + 1e-9)) OR
  (NOT is_prime_active AND (discount_pct < 0.02 - 1e-9 OR discount_pct > 0.07 + 1e-9)))
"""

ORDERS_LATEST_UPSERT_SQL = f"""
WITH landed AS ({BRONZE_ORDERS_WITH_ARRIVAL_SQL})
SELECT * FROM landed WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
"""

MEMBERSHIP_TERM_CHECK_SQL = f"""
WITH {BRONZE_CTES_SQL}
SELECT customer_id, is_prime_customer, prime_start_date, prime_end_date,
  (prime_start_date + INTERVAL 1 YEAR)::DATE AS derived_end_date,
  prime_end_date = (prime_start_date + INTERVAL 1 YEAR)::DATE AS matches
FROM bronze_customers WHERE prime_start_date IS NOT NULL
"""
