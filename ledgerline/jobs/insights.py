"""Jobs on how the business moves: restated revenue, members, customers, order outcomes and step health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import rules
from ledgerline.jobs.bronze import BRONZE_CTES_SQL, BRONZE_ORDERS_WITH_ARRIVAL_SQL
from ledgerline.jobs.common import publish
from ledgerline.jobs.model import RetailTables
from ledgerline.jobs.orders import ORDERS_LATEST_UPSERT_SQL, current_orders
from ledgerline.jobs.silver import R2_SQL, SILVER_CTES_SQL
from ledgerline.operators import customers, loyalty, movement, outcomes
from ledgerline.operators import step_health as health
from ledgerline.operators.conform import conform_with_passthrough


def revenue_restatement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each order month's delivered revenue as known at the end of every later month."""
    t = RetailTables(spark, landing_dir)
    landed = conform_with_passthrough(t.raw(rules.ORDERS), t.contracts[rules.ORDERS], ["ingested_at"])
    return publish(t, "gold", "revenue_restatement", movement.revenue_restatement(landed))


def membership_movement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Members at each month's end, and how many joined, came back or left."""
    t = RetailTables(spark, landing_dir)
    return publish(t, "gold", "membership_movement", movement.membership_movement(t.raw("memberships"), t.as_of))


def customer_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order history, revenue, favourite category, review score and value decile per customer."""
    t = RetailTables(spark, landing_dir)
    orders = current_orders(t, ["customer_id", "order_date", "order_status", "product_category", "final_amount"])
    profile = customers.customer_profile(t.customers, orders, t.raw("memberships"), t.feedback)
    return publish(t, "gold", "customer_profile", profile)


def cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many customers of each month of first purchase keep buying, and their revenue so far."""
    t = RetailTables(spark, landing_dir)
    orders = current_orders(t, ["customer_id", "order_date", "order_status", "final_amount"])
    return publish(t, "gold", "cohort_retention", loyalty.cohort_retention(orders))


def membership_payback(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, revenue and discounts in equal periods before and after customers became members."""
    t = RetailTables(spark, landing_dir)
    orders = current_orders(t, ["customer_id", "order_date", "order_status", "final_amount", "total_discount"])
    return publish(t, "gold", "membership_payback", loyalty.membership_payback(orders, t.raw("memberships")))


def order_outcome_cube(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cancellation and return rates for every combination of category, region, payment and membership."""
    t = RetailTables(spark, landing_dir)
    return publish(t, "gold", "order_outcome_cube", outcomes.order_outcome_cube(t.orders_enriched()))


def step_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Failures, recoveries and run times per pipeline step and month."""
    t = RetailTables(spark, landing_dir)
    return publish(t, "gold", "step_health", health.step_health(t.raw("step_records")))


# DuckDB SQL stating what each job returns, written straight from its definition: states are looked up
# month by month instead of being added up from changes.
REVENUE_RESTATEMENT_SQL = f"""
WITH landed AS ({BRONZE_ORDERS_WITH_ARRIVAL_SQL}),
known AS (SELECT DISTINCT strftime(ingested_at, '%Y-%m') AS known_month FROM landed),
state AS (
  SELECT k.known_month, l.* FROM known k JOIN landed l ON strftime(l.ingested_at, '%Y-%m') <= k.known_month
  QUALIFY row_number() OVER (PARTITION BY k.known_month, l.order_id ORDER BY l.ingested_at DESC) = 1
),
firsts AS (SELECT strftime(order_date, '%Y-%m') AS order_month, min(known_month) AS first FROM state
           WHERE order_date IS NOT NULL GROUP BY 1),
r AS (
  SELECT f.order_month, k.known_month, count(s.order_id) AS delivered_orders,
    coalesce(sum(s.final_amount::DECIMAL(22,2)), 0) AS revenue
  FROM firsts f JOIN known k ON k.known_month >= f.first
  LEFT JOIN state s ON s.known_month = k.known_month AND strftime(s.order_date, '%Y-%m') = f.order_month
    AND s.order_status = 'Delivered'
  GROUP BY 1, 2
)
SELECT order_month, known_month, delivered_orders, revenue::DOUBLE AS revenue_inr,
  (revenue - lag(revenue) OVER (PARTITION BY order_month ORDER BY known_month))::DOUBLE AS change_inr
FROM r
"""

MEMBERSHIP_MOVEMENT_SQL = """
WITH m AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(start_date) FROM memberships))::TIMESTAMP,
    TIMESTAMP '2026-05-01', INTERVAL 1 MONTH))::DATE AS month
),
at_end AS (SELECT DISTINCT m.month, p.customer_id FROM m JOIN memberships p
  ON p.start_date <= last_day(m.month) AND (p.end_date IS NULL OR last_day(m.month) <= p.end_date)),
entered AS (
  SELECT a.month, a.customer_id, min(a.month) OVER (PARTITION BY a.customer_id) = a.month AS is_first,
    lag(a.month) OVER (PARTITION BY a.customer_id ORDER BY a.month) = a.month - INTERVAL 1 MONTH AS stayed,
    lead(a.month) OVER (PARTITION BY a.customer_id ORDER BY a.month) = a.month + INTERVAL 1 MONTH AS stays
  FROM at_end a
)
SELECT strftime(m.month, '%Y-%m') AS month,
  (SELECT count(*) FROM entered e WHERE e.month = m.month) AS active_members,
  (SELECT count(*) FROM entered e WHERE e.month = m.month AND is_first) AS joined,
  (SELECT count(*) FROM entered e WHERE e.month = m.month AND NOT is_first AND NOT coalesce(stayed, false)) AS rejoined,
  (SELECT count(*) FROM entered e WHERE e.month = m.month - INTERVAL 1 MONTH AND NOT coalesce(stays, false)) AS lost
FROM m
"""

CUSTOMER_PROFILE_SQL = f"""
WITH {BRONZE_CTES_SQL},
cur AS ({ORDERS_LATEST_UPSERT_SQL}),
o AS (SELECT *, EXISTS (SELECT 1 FROM memberships m WHERE m.customer_id = cur.customer_id AND m.start_date <= order_date
        AND (m.end_date IS NULL OR order_date <= m.end_date)) AS as_member FROM cur),
h AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_orders,
    count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
    count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
    sum(final_amount::DECIMAL(22,2)) FILTER (WHERE order_status = 'Delivered') AS revenue,
    sum(final_amount::DECIMAL(22,2)) FILTER (WHERE order_status = 'Delivered' AND as_member) AS member_revenue
  FROM o GROUP BY 1
),
top AS (SELECT customer_id, product_category FROM o WHERE order_status = 'Delivered' AND product_category IS NOT NULL
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category) = 1),
s AS (SELECT customer_id, sum(review_score)::DOUBLE / count(review_score) AS score
      FROM (SELECT DISTINCT feedback_id, order_id, review_score FROM bronze_feedback) f JOIN cur USING (order_id)
      WHERE review_score IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT customer_id FROM bronze_customers),
p AS (SELECT c.customer_id, h.* EXCLUDE (customer_id, revenue, member_revenue), coalesce(revenue, 0) AS revenue,
        coalesce(member_revenue, 0) AS member_revenue, top.product_category, s.score
      FROM c LEFT JOIN h USING (customer_id) LEFT JOIN top USING (customer_id) LEFT JOIN s USING (customer_id))
SELECT customer_id, first_order_date, last_order_date, coalesce(delivered_orders, 0) AS delivered_orders,
  coalesce(cancelled_orders, 0) AS cancelled_orders, coalesce(returned_orders, 0) AS returned_orders,
  revenue::DOUBLE AS revenue_inr, member_revenue::DOUBLE AS member_revenue_inr, product_category AS top_category,
  score AS avg_review_score,
  (1 + (10 * (rank() OVER (ORDER BY revenue DESC) - 1)) // count(*) OVER ())::INTEGER AS value_decile
FROM p
"""

_COUNT_SQL = "count(*) FILTER (WHERE order_status = '{status}')"
_KEPT_SQL = " AND ".join(f"(grouping({d}) = 1 OR {d} IS NOT NULL)" for d in outcomes.DIMENSIONS)
ORDER_OUTCOME_CUBE_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT {", ".join(outcomes.DIMENSIONS)}, count(*) AS total_orders,
  {_COUNT_SQL.format(status="Cancelled")} AS cancelled_orders, {_COUNT_SQL.format(status="Returned")} AS returned_orders,
  {R2_SQL.format(x=_COUNT_SQL.format(status="Cancelled") + "::DOUBLE / count(*) * 100.0")} AS cancellation_rate_pct,
  {R2_SQL.format(x=_COUNT_SQL.format(status="Returned") + "::DOUBLE / count(*) * 100.0")} AS return_rate_pct,
  coalesce(sum(final_amount::DECIMAL(22,2)) FILTER (WHERE order_status IN ('Cancelled', 'Returned')), 0)::DOUBLE
    AS lost_revenue_inr
FROM orders_enriched GROUP BY CUBE ({", ".join(outcomes.DIMENSIONS)})
HAVING count(*) > 0 AND {_KEPT_SQL}
"""

STEP_HEALTH_SQL = """
WITH s AS (SELECT DISTINCT run_id, agent, step, status, elapsed_s, ts FROM step_records),
h AS (
  SELECT agent, step, date_trunc('month', ts) AS m, count(*) AS attempts,
    count(*) FILTER (WHERE status = 'failed') AS failures,
    count(*) FILTER (WHERE status = 'failed' AND EXISTS (SELECT 1 FROM s b WHERE b.run_id = a.run_id AND b.agent = a.agent
      AND b.step = a.step AND b.status = 'success' AND b.ts > a.ts)) AS recovered,
    quantile_cont(elapsed_s, 0.5) FILTER (WHERE NOT isnan(elapsed_s)) AS median_elapsed_s,
    quantile_cont(elapsed_s, 0.95) FILTER (WHERE NOT isnan(elapsed_s)) AS p95_elapsed_s
  FROM s a GROUP BY ALL
)
SELECT h.agent, h.step, strftime(h.m, '%Y-%m') AS month, h.attempts, h.failures, h.recovered, h.median_elapsed_s,
  h.p95_elapsed_s, p.p95_elapsed_s AS previous_p95_s
FROM h LEFT JOIN h p ON p.agent = h.agent AND p.step = h.step AND p.m = h.m - INTERVAL 1 MONTH
"""

COHORT_RETENTION_SQL = f"""
WITH cur AS ({ORDERS_LATEST_UPSERT_SQL}),
p AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS m, final_amount::DECIMAL(22,2) AS amount,
        min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY customer_id) AS cohort
      FROM cur WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
r AS (
  SELECT k.cohort, n.m, count(DISTINCT p.customer_id) AS customers,
    count(DISTINCT p.customer_id) FILTER (WHERE p.m = n.m) AS active,
    sum(amount) FILTER (WHERE p.m = n.m) AS revenue, sum(amount) FILTER (WHERE p.m <= n.m) AS so_far
  FROM (SELECT DISTINCT cohort FROM p) k JOIN (SELECT DISTINCT m FROM p) n ON n.m >= k.cohort JOIN p ON p.cohort = k.cohort
  GROUP BY 1, 2
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(m, '%Y-%m') AS month, date_diff('month', cohort, m)::INTEGER AS months_since,
  customers AS cohort_customers, active AS active_customers, {R2_SQL.format(x="active::DOUBLE / customers * 100")} AS retention_pct,
  coalesce(revenue, 0)::DOUBLE AS revenue_inr, coalesce(so_far, 0)::DOUBLE AS revenue_to_date_inr
FROM r
"""

_DAYS_SQL = {"before": "order_date BETWEEN d - {n} AND d - 1", "after": "order_date BETWEEN d AND d + {n} - 1"}
_PERIODS_SQL = {name: days.format(n=loyalty.PAYBACK_DAYS) for name, days in _DAYS_SQL.items()}
_PAYBACK_SUMS_SQL = ", ".join(
    f"coalesce(sum({column}::DECIMAL(22,2)) FILTER (WHERE {days}), 0)::DOUBLE AS {name}_{period}_inr"
    for name, column in (("revenue", "final_amount"), ("discount", "total_discount"))
    for period, days in _PERIODS_SQL.items()
)
MEMBERSHIP_PAYBACK_SQL = f"""
WITH cur AS ({ORDERS_LATEST_UPSERT_SQL}),
o AS (SELECT * FROM cur WHERE order_status = 'Delivered' AND order_date IS NOT NULL),
j AS (SELECT customer_id, min(start_date) AS d FROM memberships WHERE NOT coalesce(end_date < start_date, false) GROUP BY 1),
m AS (SELECT * FROM j WHERE d - {loyalty.PAYBACK_DAYS} >= (SELECT min(order_date) FROM o)
        AND d + {loyalty.PAYBACK_DAYS} - 1 <= (SELECT max(order_date) FROM o))
SELECT strftime(d, '%Y-%m') AS join_month, count(DISTINCT m.customer_id) AS members,
  count(*) FILTER (WHERE {_PERIODS_SQL["before"]}) AS orders_before, count(*) FILTER (WHERE {_PERIODS_SQL["after"]}) AS orders_after,
  {_PAYBACK_SUMS_SQL}
FROM m LEFT JOIN o USING (customer_id) GROUP BY 1
"""
