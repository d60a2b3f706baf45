"""Bronze jobs: conform each landing table to its contract, mask personal data and write it.

Each bronze write is one scan and one projection with no shuffle. Counts of rows and of
values lost to coercion are gathered with ``observe`` during the write itself, so the
report costs no extra pass over the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import rules
from ledgerline.jobs.model import RetailTables
from ledgerline.operators.conform import coerce, conform_columns, schema_drift
from ledgerline.sources.zones import publish, read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeResult:
    table: str
    rows_in: int
    rows_out: int
    lost_values: dict[str, int]
    masked_columns: tuple[str, ...]
    extra_columns: tuple[str, ...]
    missing_columns: tuple[str, ...]
    path: str


def write_bronze(t: RetailTables, table: str) -> BronzeResult:
    """Conform, mask and write one landing table to the bronze zone.

    Extra landing columns are reported as warnings. Rows in, rows out and, per contract
    column, the non-NULL landing values that coercion turned into NULL are observed in
    the same pass that writes the table.
    """
    contract = t.contracts[table]
    landing = t.raw(table)
    report = t.conformed(table)[1]
    for warning in report.warnings:
        log.warning("%s: %s", table, warning)
    source_types = {f.name: f.dataType for f in landing.schema.fields}
    lost_exprs = []
    for c in contract:
        if c.name in source_types:
            src = F.col(f"`{c.name}`")
            out = coerce(src, source_types[c.name], c.dataType)
            lost_exprs.append(F.count_if(src.isNotNull() & out.isNull()).alias(f"lost::{c.name}"))
    obs = Observation(f"bronze_{table}")
    observed = landing.observe(obs, F.count(F.lit(1)).alias("rows"), *lost_exprs)
    conformed = conform_columns(observed, contract, email_salt=t.email_salt)[0]
    written = Observation(f"bronze_{table}_written")
    path = write_table(conformed.observe(written, F.count(F.lit(1)).alias("rows")), t.lake.path("bronze", table))
    metrics = obs.get
    rows = int(metrics.get("rows", 0))
    lost = {k.split("::", 1)[1]: int(v) for k, v in metrics.items() if k.startswith("lost::")}
    for column, n in lost.items():
        if n:
            log.warning("%s: %d values of %s could not be coerced and became NULL", table, n, column)
    return BronzeResult(
        table, rows, int(written.get.get("rows", 0)), lost, report.masked_columns, report.extra_columns, report.missing_columns, path
    )


def _bronze_job(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    t = RetailTables(spark, landing_dir)
    result = write_bronze(t, table)
    publish(spark, t.lake, [result.path])
    return read_table(spark, result.path)


def bronze_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing orders conformed to the orders contract, dates parsed, landing columns dropped."""
    return _bronze_job(spark, landing_dir, rules.ORDERS)


def bronze_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing customers conformed to their contract with name, email and phone masked."""
    return _bronze_job(spark, landing_dir, rules.CUSTOMERS)


def bronze_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing products conformed to the products contract."""
    return _bronze_job(spark, landing_dir, rules.PRODUCTS)


def bronze_feedback(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing feedback conformed to the feedback contract, review dates parsed."""
    return _bronze_job(spark, landing_dir, rules.FEEDBACK)


def schema_drift_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing table and column: missing, extra or present, and values lost to coercion."""
    t = RetailTables(spark, landing_dir)
    parts = [schema_drift(t.raw(name), name, t.contracts[name]) for name in rules.RETAIL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB text of the strict date parse: ISO day, optionally with a valid time of day.
ISO_DATE_SQL = (
    "CASE WHEN starts_with({c}, '0000') THEN NULL "
    "WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE "
    "WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')::DATE END"
)
_NO_NAN_SQL = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

# Bronze orders in DuckDB, as a CTE body over the landing view orders_data.
BRONZE_ORDERS_SQL = f"""
SELECT order_id, product_id, customer_id, {ISO_DATE_SQL.format(c="order_date")} AS order_date,
  customer_location, customer_region, product_name, product_category,
  {ISO_DATE_SQL.format(c="delivery_date")} AS delivery_date, order_status,
  order_qty::BIGINT AS order_qty,
  {_NO_NAN_SQL.format(c="unit_price")} AS unit_price,
  {_NO_NAN_SQL.format(c="unit_price_tax")} AS unit_price_tax,
  {_NO_NAN_SQL.format(c="total_amount")} AS total_amount,
  {_NO_NAN_SQL.format(c="discount_pct")} AS discount_pct,
  {_NO_NAN_SQL.format(c="total_discount")} AS total_discount,
  {_NO_NAN_SQL.format(c="final_amount")} AS final_amount,
  currency, payment_method, payment_status
FROM orders_data
"""

# Bronze orders with their landing arrival time kept.
BRONZE_ORDERS_WITH_ARRIVAL_SQL = BRONZE_ORDERS_SQL.replace(
    "payment_method, payment_status\nFROM orders_data",
    "payment_method, payment_status, ingested_at\nFROM orders_data",
)

# Bronze customers in DuckDB: typed and masked.
BRONZE_CUSTOMERS_SQL = f"""
SELECT customer_id,
  CASE WHEN customer_name IS NOT NULL THEN array_to_string(list_transform(
    list_filter(regexp_split_to_array(customer_name, '\\s+'), lambda x: x <> ''),
    lambda x: left(x, 1) || '***'), ' ') END AS customer_name,
  CASE WHEN customer_email IS NULL THEN NULL
       WHEN strpos(customer_email, '@') > 0
       THEN left(sha256(split_part(customer_email, '@', 1)), 12) || '@'
            || substr(customer_email, strpos(customer_email, '@') + 1)
       ELSE left(sha256(customer_email), 12) || '@' END AS customer_email,
  CASE WHEN customer_contact_no IS NULL THEN NULL
       WHEN len(list_filter(regexp_split_to_array(customer_contact_no, '\\s+'), lambda x: x <> '')) = 1
       THEN 'XXXXX'
       ELSE array_to_string(list_transform(
         list_filter(regexp_split_to_array(customer_contact_no, '\\s+'), lambda x: x <> ''),
         lambda x, i: CASE WHEN i = 1 THEN x ELSE 'XXXXX' END), ' ') END AS customer_contact_no,
  customer_location, customer_region,
  CASE WHEN NOT isnan(customer_age) AND customer_age = floor(customer_age)
       THEN customer_age::BIGINT END AS customer_age,
  customer_gender,
  CASE WHEN lower(trim(is_prime_customer)) IN ('true', '1') THEN true
       WHEN lower(trim(is_prime_customer)) IN ('false', '0') THEN false END AS is_prime_customer,
  {ISO_DATE_SQL.format(c="prime_start_date")} AS prime_start_date,
  {ISO_DATE_SQL.format(c="prime_end_date")} AS prime_end_date
FROM customers_data
"""

# Bronze products in DuckDB.
BRONZE_PRODUCTS_SQL = f"""
SELECT product_id, product_name, product_category,
  {_NO_NAN_SQL.format(c="cost_price_per_unit")} AS cost_price_per_unit,
  {_NO_NAN_SQL.format(c="retail_price_per_unit")} AS retail_price_per_unit
FROM products_data
"""

# Bronze feedback in DuckDB.
BRONZE_FEEDBACK_SQL = f"""
SELECT feedback_id, order_id, {ISO_DATE_SQL.format(c="review_date")} AS review_date,
  product_review, review_score::BIGINT AS review_score
FROM feedback_data
"""

# The four bronze tables as DuckDB common table expressions.
BRONZE_CTES_SQL = f"""
bronze_orders AS ({BRONZE_ORDERS_SQL}),
bronze_customers AS ({BRONZE_CUSTOMERS_SQL}),
bronze_products AS ({BRONZE_PRODUCTS_SQL}),
bronze_feedback AS ({BRONZE_FEEDBACK_SQL})
"""

# Each bronze table on its own, in DuckDB.
BRONZE_ORDERS_TABLE_SQL = f"WITH {BRONZE_CTES_SQL} SELECT * FROM bronze_orders"
BRONZE_CUSTOMERS_TABLE_SQL = f"WITH {BRONZE_CTES_SQL} SELECT * FROM bronze_customers"
BRONZE_PRODUCTS_TABLE_SQL = f"WITH {BRONZE_CTES_SQL} SELECT * FROM bronze_products"
BRONZE_FEEDBACK_TABLE_SQL = f"WITH {BRONZE_CTES_SQL} SELECT * FROM bronze_feedback"

# Schema drift in DuckDB: per contract or landing column, its kind, non-NULL landing values
# and values lost to coercion. Only the columns that coercion can empty are listed with
# their loss rule; for the others nothing is lost.
_LOST_RULES_SQL = {
    "orders_data": {
        "order_date": f"order_date IS NOT NULL AND ({ISO_DATE_SQL.format(c='order_date')}) IS NULL",
        "delivery_date": f"delivery_date IS NOT NULL AND ({ISO_DATE_SQL.format(c='delivery_date')}) IS NULL",
        **{c: f"isnan({c})" for c in ["unit_price", "unit_price_tax", "total_amount", "discount_pct",
                                       "total_discount", "final_amount"]},
    },
    "customers_data": {
        "customer_age": "customer_age IS NOT NULL AND (isnan(customer_age) OR customer_age <> floor(customer_age))",
        "is_prime_customer": "is_prime_customer IS NOT NULL AND lower(trim(is_prime_customer)) NOT IN ('true', '1', 'false', '0')",
        "prime_start_date": f"prime_start_date IS NOT NULL AND ({ISO_DATE_SQL.format(c='prime_start_date')}) IS NULL",
        "prime_end_date": f"prime_end_date IS NOT NULL AND ({ISO_DATE_SQL.format(c='prime_end_date')}) IS NULL",
    },
    "products_data": {c: f"isnan({c})" for c in ["cost_price_per_unit", "retail_price_per_unit"]},
    "feedback_data": {
        "review_date": f"review_date IS NOT NULL AND ({ISO_DATE_SQL.format(c='review_date')}) IS NULL",
    },
}


def _drift_part_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, coalesce(c.column_name, l.column_name) AS column_name,
      CASE WHEN l.column_name IS NULL THEN 'missing' WHEN c.column_name IS NULL THEN 'extra' ELSE 'present' END AS kind
    FROM (SELECT column_name FROM column_contracts WHERE table_name = '{table}') c
    FULL JOIN (SELECT column_name FROM (DESCRIBE {table})) l ON c.column_name = l.column_name
    """


def _counts_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        lost = _LOST_RULES_SQL.get(table, {}).get(c, "false")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS non_null_in, "
            f"count(*) FILTER (WHERE {lost}) AS lost FROM {table}"
        )
    return " UNION ALL ".join(parts)


# Columns of the four landing tables as the test folders hold them.
_LANDING_COLUMNS = {
    "orders_data": ["order_id", "product_id", "customer_id", "order_date", "customer_location",
                    "customer_region", "product_name", "product_category", "delivery_date",
                    "order_status", "order_qty", "unit_price", "unit_price_tax", "total_amount",
                    "discount_pct", "total_discount", "final_amount", "currency", "payment_method",
                    "payment_status"],
    "customers_data": ["customer_id", "customer_name", "customer_email", "customer_contact_no",
                       "customer_location", "customer_region", "customer_age", "customer_gender",
                       "is_prime_customer", "prime_start_date", "prime_end_date"],
    "products_data": ["product_id", "product_name", "product_category", "cost_price_per_unit",
                      "retail_price_per_unit"],
    "feedback_data": ["feedback_id", "order_id", "review_date", "product_review", "review_score"],
}

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH kinds AS ({" UNION ALL ".join(_drift_part_sql(t) for t in _LANDING_COLUMNS)}),
counts AS ({" UNION ALL ".join(_counts_sql(t, cols) for t, cols in _LANDING_COLUMNS.items())})
SELECT k.table_name, k.column_name, k.kind,
  CASE WHEN k.kind = 'present' THEN coalesce(c.non_null_in, 0) ELSE 0 END::BIGINT AS non_null_in,
  CASE WHEN k.kind = 'present' THEN coalesce(c.lost, 0) ELSE 0 END::BIGINT AS lost
FROM kinds k LEFT JOIN counts c USING (table_name, column_name)
"""
