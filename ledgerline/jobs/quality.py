"""Quality jobs: default checks on the bronze tables, scores, quarantine and digests."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline import rules
from ledgerline.contracts import primary_key
from ledgerline.jobs.bronze import BRONZE_CTES_SQL
from ledgerline.jobs.gold import build_revenue_summary
from ledgerline.jobs.common import run_concurrently, small_result
from ledgerline.jobs.model import RetailTables
from ledgerline.operators import quality
from ledgerline.functions.numeric import r2
from ledgerline.sources.zones import publish, read_table, write_quarantine_csv, write_table

log = logging.getLogger(__name__)

# Parents each table's foreign-key checks read.
PARENTS: dict[str, list[str]] = {
    rules.PRODUCTS: [],
    rules.CUSTOMERS: [],
    rules.ORDERS: [rules.PRODUCTS, rules.CUSTOMERS],
    rules.FEEDBACK: [rules.ORDERS],
}


@dataclass
class FlaggedTable:
    table: str
    flagged: DataFrame
    specs: list[quality.CheckSpec]
    columns: list[str]

    def results(self) -> DataFrame:
        return quality.check_results(self.flagged, self.specs)

    def quarantine(self) -> DataFrame:
        return quality.quarantine_rows(self.flagged, self.specs, self.columns)

    def clean(self) -> DataFrame:
        return quality.clean_rows(self.flagged, self.specs, self.columns)


def loadable_parents(t: RetailTables, table: str) -> dict[str, DataFrame]:
    """The table's parents that can be read; a foreign key to a missing parent is skipped."""
    parents = {}
    for p in PARENTS[table]:
        try:
            frame = t.bronze(p)
            frame.schema
            parents[p] = frame
        except AnalysisException as exc:
            log.warning("%s: parent %s cannot be read, its foreign-key check is skipped: %s", table, p, exc)
    return parents


def flag_table(t: RetailTables, table: str, settings: Mapping[str, bool] | None = None) -> FlaggedTable:
    """The bronze table with one failure flag per default check."""
    bronze = t.bronze(table)
    parents = loadable_parents(t, table)
    flagged, specs = quality.flag_checks(
        bronze, t.contracts[table], rules.RETAIL_RULES[table], parents, settings
    )
    return FlaggedTable(table, flagged, specs, bronze.columns)


def _checks(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    return flag_table(RetailTables(spark, landing_dir), table).results()


def orders_quality_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 31 default checks on bronze orders, one result row per check."""
    return _checks(spark, landing_dir, rules.ORDERS)


def customers_quality_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 10 default checks on bronze customers, one result row per check."""
    return _checks(spark, landing_dir, rules.CUSTOMERS)


def products_quality_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 9 default checks on bronze products, one result row per check."""
    return _checks(spark, landing_dir, rules.PRODUCTS)


def feedback_quality_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 7 default checks on bronze feedback, one result row per check."""
    return _checks(spark, landing_dir, rules.FEEDBACK)


def check_report(t: RetailTables) -> DataFrame:
    """All default check results of the four tables, with table name and position.

    The report has one row per check, so it is computed once and kept as a small local
    frame for the scores, digests and reports built from it.
    """
    t.contracts

    def table_part(pos: int, table: str) -> DataFrame:
        try:
            flagged = flag_table(t, table)
            part = flagged.results().select(
                F.lit(table).alias("table_name"),
                F.lit(pos).alias("table_position"),
                *quality.RESULT_COLUMNS,
            )
            return small_result(part, len(flagged.specs))
        except Exception as exc:
            log.warning("%s could not be validated: %s", table, exc)
            return error_row(t.spark, table, pos, exc)

    parts = run_concurrently(
        [lambda p=pos, tb=table: table_part(p, tb) for pos, table in enumerate(rules.RETAIL_TABLES, start=1)]
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Schema of a check report row.
REPORT_SCHEMA = (
    "table_name string, table_position int, position int, check string, passed boolean, "
    "rows_failed long, total_rows long, fail_rate double"
)
# Prefix of the check name of a table that could not be validated.
ERROR_CHECK = "error::"


def error_row(spark: SparkSession, table: str, pos: int, exc: Exception) -> DataFrame:
    """The report row of a table that could not be validated: failed, without counts."""
    return spark.createDataFrame(
        [(table, pos, 0, f"{ERROR_CHECK}{type(exc).__name__}", False, None, None, None)], REPORT_SCHEMA
    )


def quality_check_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All 57 default check results in run order; also persisted as a nested JSON report."""
    t = RetailTables(spark, landing_dir)
    report = check_report(t)
    _write_nested_report(t, report)
    return report.orderBy("table_position", "position")


def _write_nested_report(t: RetailTables, report: DataFrame) -> str:
    """One JSON record per table with its checks as an ordered list (57 small rows)."""
    nested = report.groupBy("table_name", "table_position").agg(
        F.sort_array(
            F.collect_list(
                F.struct("position", "check", "passed", "rows_failed", "total_rows", "fail_rate")
            )
        ).alias("checks")
    )
    path = t.lake.path("reports", "quality_report")
    nested.coalesce(1).write.mode("overwrite").json(path)
    publish(t.spark, t.lake, [path])
    return path


def table_scores(report: DataFrame) -> DataFrame:
    """Score per table from a check report; tables that could not be validated get none."""
    s = F.sum(F.col("fail_rate").try_cast("decimal(24,4)")).cast("double")
    n = F.count(F.lit(1)).cast("double")
    return report.where(~F.col("check").startswith(ERROR_CHECK)).groupBy("table_name", "table_position").agg(
        F.when(n > 0, r2(F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(100.0) * s / n)))
        .otherwise(F.lit(100.0))
        .alias("dq_score"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("rows_failed") > 0).alias("failed_checks"),
    )


def dq_overall_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Plain mean of the four table scores, the number of tables scored and the lowest."""
    t = RetailTables(spark, landing_dir)
    return quality.overall_score(table_scores(check_report(t)))


def failed_check_digest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first ten failed checks in table, then check, order."""
    t = RetailTables(spark, landing_dir)
    return quality.failed_check_digest(check_report(t))


def risk_indicators(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Overall quality score, cancellation and return rates, review indicators and digest."""
    t = RetailTables(spark, landing_dir)
    report = check_report(t)
    score = quality.overall_score(table_scores(report)).select(
        F.col("overall_score").alias("overall_dq_score")
    )
    summary = build_revenue_summary(t).select(
        "cancellation_rate_pct", "return_rate_pct", "low_reviews_count", "avg_review_score"
    )
    digest = quality.failed_check_digest(report).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "table_name", "check", "rows_failed"))),
            lambda s: F.struct(
                s["table_name"].alias("table_name"),
                s["check"].alias("check"),
                s["rows_failed"].alias("rows_failed"),
            ),
        ).alias("failed_checks")
    )
    return score.crossJoin(summary).crossJoin(digest)


def _quarantine(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Write the table's quarantined rows once, copy them to CSV and return them."""
    t = RetailTables(spark, landing_dir)
    rows = read_table(spark, write_table(flag_table(t, table).quarantine(), t.lake.path("quarantine", f"{table}_rows")))
    publish(spark, t.lake, [write_quarantine_csv(rows, t.lake.path("quarantine", table))])
    return rows


def quarantine_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze order rows failing any null, key, allowed-value, range or foreign-key check."""
    return _quarantine(spark, landing_dir, rules.ORDERS)


def quarantine_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze customer rows failing any quarantining check; masked values stay masked."""
    return _quarantine(spark, landing_dir, rules.CUSTOMERS)


def quarantine_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze product rows failing any quarantining check."""
    return _quarantine(spark, landing_dir, rules.PRODUCTS)


def quarantine_feedback(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze feedback rows failing any quarantining check."""
    return _quarantine(spark, landing_dir, rules.FEEDBACK)


# Settings for reviewing failed rows: deliveries before their order are held back, unknown regions aren't.
REVIEW_SETTINGS = {"date_logic::delivery>=order": True, "enum_check::customer_region": False}


def quarantine_reasons(spark: SparkSession, landing_dir: str, settings: Mapping[str, bool] = REVIEW_SETTINGS) -> DataFrame:
    """Every failing bronze row with the checks it failed, what each demands, and whether it is quarantined.

    ``settings`` turn the quarantine on or off per check. The quarantined rows of each table are written
    as CSV files that replace the earlier ones.
    """
    t = RetailTables(spark, landing_dir)
    t.contracts

    def reasons(table: str) -> DataFrame:
        checked = flag_table(t, table, settings)
        path = write_table(quality.failing_rows(checked.flagged, checked.specs, checked.columns), t.lake.path("quarantine", f"{table}_reasons"))
        failing = read_table(spark, path)
        rows = write_quarantine_csv(failing.where("quarantined").select(checked.columns), t.lake.path("quarantine", table))
        publish(spark, t.lake, [path, rows])
        key = F.col(primary_key(t.contracts[table])).alias("row_key")
        return failing.select(F.lit(table).alias("table_name"), key, "failed_checks", "details", "quarantined")

    parts = run_concurrently([lambda tb=table: reasons(tb) for table in rules.RETAIL_TABLES])
    return reduce(DataFrame.unionByName, parts)


def clean_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze order rows passing every quarantining check; order ids are unique here."""
    return flag_table(RetailTables(spark, landing_dir), rules.ORDERS).clean()


def orphan_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order rows whose product or customer is absent from the parent tables."""
    t = RetailTables(spark, landing_dir)
    return quality.orphan_rows(t.orders, t.products, t.customers)


# DuckDB SQL stating the expected results of the default checks. Each check is (name, failing-row predicate,
# whether it quarantines), listed in report order and written against the bronze CTEs.
_ORDER_NOT_NULL = [
    "order_id", "product_id", "customer_id", "order_date", "product_name", "product_category",
    "order_status", "order_qty", "unit_price", "unit_price_tax", "total_amount", "discount_pct",
    "total_discount", "final_amount", "currency", "payment_method", "payment_status",
]
_ORDER_CHECKS_SQL = [
    *[(f"null_check::{c}", f"{c} IS NULL", True) for c in _ORDER_NOT_NULL],
    ("pk_unique::order_id", "count(*) OVER (PARTITION BY order_id) > 1", True),
    ("enum_check::order_status", "order_status NOT IN ('Delivered', 'Cancelled', 'Returned')", True),
    ("enum_check::payment_method", "payment_method NOT IN ('UPI', 'Cash on Delivery', "
     "'Credit Card', 'Debit Card', 'Net Banking', 'EMI')", True),
    ("enum_check::payment_status", "payment_status NOT IN ('Paid', 'Refunded')", True),
    ("enum_check::customer_region", "customer_region NOT IN ('North', 'South', 'East', 'West', "
     "'Central')", True),
    ("enum_check::product_category", "product_category NOT IN ('Electronics', 'Apparel', "
     "'Grocery', 'Furniture', 'Sports')", True),
    ("enum_check::currency", "currency <> 'INR'", True),
    ("range_check::order_qty", "order_qty < 1", True),
    ("range_check::unit_price", "unit_price <= 0", True),
    ("range_check::final_amount", "final_amount < 0", True),
    ("range_check::discount_pct", "discount_pct < 0 OR discount_pct > 1", True),
    ("date_logic::delivery>=order", "delivery_date < order_date", False),
    ("fk_check::orders→products", "product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM "
     "bronze_products p WHERE p.product_id = b.product_id)", True),
    ("fk_check::orders→customers", "customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM "
     "bronze_customers c WHERE c.customer_id = b.customer_id)", True),
]
_CUSTOMER_CHECKS_SQL = [
    *[(f"null_check::{c}", f"{c} IS NULL", True) for c in
      ["customer_id", "customer_name", "customer_email", "customer_contact_no", "is_prime_customer"]],
    ("pk_unique::customer_id", "count(*) OVER (PARTITION BY customer_id) > 1", True),
    ("enum_check::customer_region", "customer_region NOT IN ('North', 'South', 'East', 'West', "
     "'Central')", True),
    ("enum_check::customer_gender", "customer_gender NOT IN ('Male', 'Female', 'Other')", True),
    ("range_check::customer_age", "customer_age < 18 OR customer_age > 65", True),
    ("date_logic::prime_end>prime_start", "prime_end_date <= prime_start_date", False),
]
_PRODUCT_CHECKS_SQL = [
    *[(f"null_check::{c}", f"{c} IS NULL", True) for c in
      ["product_id", "product_name", "product_category", "cost_price_per_unit",
       "retail_price_per_unit"]],
    ("pk_unique::product_id", "count(*) OVER (PARTITION BY product_id) > 1", True),
    ("enum_check::product_category", "product_category NOT IN ('Electronics', 'Apparel', "
     "'Grocery', 'Furniture', 'Sports')", True),
    ("range_check::cost_price_per_unit", "cost_price_per_unit <= 0", True),
    ("range_check::retail_price_per_unit", "retail_price_per_unit <= 0", True),
]
_FEEDBACK_CHECKS_SQL = [
    *[(f"null_check::{c}", f"{c} IS NULL", True) for c in
      ["feedback_id", "order_id", "review_date", "review_score"]],
    ("pk_unique::feedback_id", "count(*) OVER (PARTITION BY feedback_id) > 1", True),
    ("range_check::review_score", "review_score < 1 OR review_score > 5", True),
    ("fk_check::feedback→orders", "order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM "
     "bronze_orders o WHERE o.order_id = b.order_id)", True),
]


def _flagged_sql(bronze: str, checks: list[tuple[str, str, bool]]) -> str:
    flags = ", ".join(f"coalesce({pred}, false) AS f{i}" for i, (_, pred, _) in enumerate(checks))
    return f"flagged AS (SELECT b.*, {flags} FROM {bronze} b)"


def _results_sql(bronze: str, checks: list[tuple[str, str, bool]]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{name}' AS \"check\", count(*) FILTER (WHERE f{i}) AS rows_failed, "
        f"count(*) AS total_rows FROM flagged"
        for i, (name, _, _) in enumerate(checks)
    )
    return (
        f"WITH {BRONZE_CTES_SQL}, {_flagged_sql(bronze, checks)} "
        f"SELECT position::INTEGER AS position, \"check\", rows_failed = 0 AS passed, rows_failed, "
        f"total_rows, coalesce(round_even((rows_failed::DOUBLE / NULLIF(total_rows, 0)) * 10000.0, 0) "
        f"/ 10000.0, 0.0) AS fail_rate FROM ({parts}) ORDER BY position"
    )


def _quarantine_sql(bronze: str, checks: list[tuple[str, str, bool]], keep: bool) -> str:
    cond = " OR ".join(f"f{i}" for i, (_, _, q) in enumerate(checks) if q)
    where = f"({cond})" if keep else f"NOT ({cond})"
    return (
        f"WITH {BRONZE_CTES_SQL}, {_flagged_sql(bronze, checks)} "
        f"SELECT * EXCLUDE ({', '.join(f'f{i}' for i in range(len(checks)))}) FROM flagged WHERE {where}"
    )


ORDERS_QUALITY_CHECKS_SQL = _results_sql("bronze_orders", _ORDER_CHECKS_SQL)
CUSTOMERS_QUALITY_CHECKS_SQL = _results_sql("bronze_customers", _CUSTOMER_CHECKS_SQL)
PRODUCTS_QUALITY_CHECKS_SQL = _results_sql("bronze_products", _PRODUCT_CHECKS_SQL)
FEEDBACK_QUALITY_CHECKS_SQL = _results_sql("bronze_feedback", _FEEDBACK_CHECKS_SQL)
QUARANTINE_ORDERS_SQL = _quarantine_sql("bronze_orders", _ORDER_CHECKS_SQL, True)
CLEAN_ORDERS_SQL = _quarantine_sql("bronze_orders", _ORDER_CHECKS_SQL, False)
QUARANTINE_CUSTOMERS_SQL = _quarantine_sql("bronze_customers", _CUSTOMER_CHECKS_SQL, True)
QUARANTINE_PRODUCTS_SQL = _quarantine_sql("bronze_products", _PRODUCT_CHECKS_SQL, True)
QUARANTINE_FEEDBACK_SQL = _quarantine_sql("bronze_feedback", _FEEDBACK_CHECKS_SQL, True)

QUALITY_CHECK_REPORT_SQL = f"""
SELECT 'products_data' AS table_name, 1 AS table_position, * FROM ({PRODUCTS_QUALITY_CHECKS_SQL})
UNION ALL SELECT 'customers_data', 2, * FROM ({CUSTOMERS_QUALITY_CHECKS_SQL})
UNION ALL SELECT 'orders_data', 3, * FROM ({ORDERS_QUALITY_CHECKS_SQL})
UNION ALL SELECT 'feedback_data', 4, * FROM ({FEEDBACK_QUALITY_CHECKS_SQL})
"""

_SCORES_SQL = f"""
scores AS (
  SELECT table_name,
    round_even(greatest(0.0, 100.0 - 100.0 * sum(fail_rate::DECIMAL(24,4))::DOUBLE / count(*))
      * 100.0, 0) / 100.0 AS dq_score
  FROM ({QUALITY_CHECK_REPORT_SQL}) GROUP BY table_name
)
"""

DQ_OVERALL_SCORE_SQL = f"""
WITH {_SCORES_SQL}
SELECT coalesce(round_even(sum(dq_score::DECIMAL(22,2))::DOUBLE / count(dq_score) * 100.0, 0) / 100.0, 0.0)
    AS overall_score,
  count(dq_score)::INTEGER AS tables_scored, min(dq_score) AS min_table_score FROM scores
"""

FAILED_CHECK_DIGEST_SQL = f"""
SELECT row_number() OVER (ORDER BY table_position, position)::INTEGER AS rank, table_name,
  "check", rows_failed
FROM ({QUALITY_CHECK_REPORT_SQL}) WHERE NOT passed ORDER BY rank LIMIT 10
"""

ORPHAN_ORDERS_SQL = f"""
WITH {BRONZE_CTES_SQL},
x AS (
  SELECT order_id, product_id, customer_id,
    product_id IS NOT NULL AND NOT EXISTS
      (SELECT 1 FROM bronze_products p WHERE p.product_id = o.product_id) AS missing_product,
    customer_id IS NOT NULL AND NOT EXISTS
      (SELECT 1 FROM bronze_customers c WHERE c.customer_id = o.customer_id) AS missing_customer
  FROM bronze_orders o
)
SELECT * FROM x WHERE missing_product OR missing_customer
"""

# The demand of each check and whether it quarantines under REVIEW_SETTINGS.
_DEMANDS_SQL = {
    "null_check": "'Column ''' || {c} || ''' must not be null'",
    "pk_unique": "'Primary key ''' || {c} || ''' must be unique'",
    "range_check": "'Column ''' || {c} || ''' failed range constraint'",
}
_OTHER_DEMANDS_SQL = {
    "enum_check::order_status": "Column 'order_status' must be one of ['Cancelled', 'Delivered', 'Returned']",
    "enum_check::payment_method": "Column 'payment_method' must be one of ['Cash on Delivery', 'Credit Card', 'Debit Card', 'EMI', 'Net Banking', 'UPI']",
    "enum_check::payment_status": "Column 'payment_status' must be one of ['Paid', 'Refunded']",
    "enum_check::customer_region": "Column 'customer_region' must be one of ['Central', 'East', 'North', 'South', 'West']",
    "enum_check::customer_gender": "Column 'customer_gender' must be one of ['Female', 'Male', 'Other']",
    "enum_check::product_category": "Column 'product_category' must be one of ['Apparel', 'Electronics', 'Furniture', 'Grocery', 'Sports']",
    "enum_check::currency": "Column 'currency' must be one of ['INR']",
    "date_logic::delivery>=order": "delivery_date must be >= order_date",
    "date_logic::prime_end>prime_start": "prime_end_date must be > prime_start_date",
    "fk_check::orders→products": "'product_id' references missing values in parent 'product_id'",
    "fk_check::orders→customers": "'customer_id' references missing values in parent 'customer_id'",
    "fk_check::feedback→orders": "'order_id' references missing values in parent 'order_id'",
}


def _demand_sql(name: str) -> str:
    kind, column = name.split("::")
    if kind in _DEMANDS_SQL:
        return _DEMANDS_SQL[kind].format(c=f"'{column}'")
    return "'" + _OTHER_DEMANDS_SQL[name].replace("'", "''") + "'"


def _reasons_sql(table: str, key: str, bronze: str, checks: list[tuple[str, str, bool]]) -> str:
    names = ", ".join(f"CASE WHEN f{i} THEN '{name}' END" for i, (name, _, _) in enumerate(checks))
    demands = ", ".join(f"CASE WHEN f{i} THEN {_demand_sql(name)} END" for i, (name, _, _) in enumerate(checks))
    held = " OR ".join(f"f{i}" for i, (name, _, on) in enumerate(checks) if REVIEW_SETTINGS.get(name, on))
    return (
        f"(WITH {_flagged_sql(bronze, checks)} SELECT '{table}' AS table_name, {key} AS row_key, "
        f"list_filter([{names}], lambda x: x IS NOT NULL) AS failed_checks, "
        f"list_filter([{demands}], lambda x: x IS NOT NULL) AS details, ({held}) AS quarantined "
        f"FROM flagged WHERE {' OR '.join(f'f{i}' for i in range(len(checks)))})"
    )


QUARANTINE_REASONS_SQL = f"WITH {BRONZE_CTES_SQL} " + " UNION ALL ".join([
    _reasons_sql("products_data", "product_id", "bronze_products", _PRODUCT_CHECKS_SQL),
    _reasons_sql("customers_data", "customer_id", "bronze_customers", _CUSTOMER_CHECKS_SQL),
    _reasons_sql("orders_data", "order_id", "bronze_orders", _ORDER_CHECKS_SQL),
    _reasons_sql("feedback_data", "feedback_id", "bronze_feedback", _FEEDBACK_CHECKS_SQL),
])
