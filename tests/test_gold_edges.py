"""Gold operators on small enriched-order rows the tests build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import gold, silver

ENRICHED = (
    "order_id string, customer_id string, product_id string, product_name string, "
    "product_category string, customer_region string, order_date date, order_status string, "
    "order_qty long, final_amount double, total_discount double, discount_pct double, "
    "payment_method string, is_prime_active boolean"
)


def order(i, status="Delivered", amount=100.0, region="North", month=1, method="UPI", category="Sports"):
    return (f"o{i}", f"c{i % 3}", "p1", "Ball", category, region, dt.date(2024, month, 1), status, 1,
            amount, 5.0, 0.05, method, False)


def test_recent_months_keep_their_own_revenue(spark):
    rows = [order(m, amount=float(m * 100), month=m) for m in range(1, 9)]
    monthly = gold.monthly_revenue_trend(spark.createDataFrame(rows, ENRICHED))
    got = [(r["month"], r["revenue"]) for r in gold.recent_months(monthly).collect()]
    assert got == [(f"2024-{m:02d}", float(m * 100)) for m in range(3, 9)]


def test_null_region_is_in_totals_but_not_in_regional_shares(spark):
    df = spark.createDataFrame([order(1, region=None, amount=300.0), order(2, amount=100.0)], ENRICHED)
    regions = {r["customer_region"]: r for r in gold.regional_performance(df).collect()}
    assert set(regions) == {"North"}
    assert regions["North"]["revenue_share_pct"] == 100.0
    empty = spark.createDataFrame([], "customer_id string, is_prime_customer boolean")
    products = spark.createDataFrame([], "product_id string")
    feedback = spark.createDataFrame([], "review_score long")
    summary = gold.revenue_summary(df, empty, products, feedback).first()
    assert summary["total_revenue_inr"] == 400.0


def test_no_orders_give_null_rates_and_zero_price_gives_null_margin(spark):
    none = spark.createDataFrame([], ENRICHED)
    empty = spark.createDataFrame([], "customer_id string, is_prime_customer boolean")
    products = spark.createDataFrame([], "product_id string")
    feedback = spark.createDataFrame([], "review_score long")
    s = gold.revenue_summary(none, empty, products, feedback).first()
    assert s["total_orders"] == 0 and s["cancellation_rate_pct"] is None and s["return_rate_pct"] is None
    prices = spark.createDataFrame([(10.0, 0.0), (None, 5.0), (3.0, 4.0)], "cost double, retail double")
    got = [r[0] for r in prices.select(silver.margin_pct(F.col("cost"), F.col("retail"))).collect()]
    assert got == [None, None, 25.0]


def test_cancelled_orders_count_in_payment_revenue_only(spark):
    df = spark.createDataFrame(
        [order(1, status="Cancelled", amount=50.0), order(2, amount=100.0)], ENRICHED
    )
    pay = {r["payment_method"]: r for r in gold.payment_method_summary(df).collect()}
    assert pay["UPI"]["total_revenue_inr"] == 150.0 and pay["UPI"]["total_orders"] == 2
    empty = spark.createDataFrame([], "customer_id string, is_prime_customer boolean")
    products = spark.createDataFrame([], "product_id string")
    feedback = spark.createDataFrame([], "review_score long")
    assert gold.revenue_summary(df, empty, products, feedback).first()["total_revenue_inr"] == 100.0


def test_a_failed_stage_is_logged(spark, scratch):
    import os
    import uuid

    import pytest

    from ledgerline.jobs.model import RetailTables
    from ledgerline.plans import runs
    from ledgerline.operators.audit import read_lineage

    folder = os.path.join(scratch, "empty-landing-" + uuid.uuid4().hex[:8])
    os.makedirs(folder)
    t = RetailTables(spark, folder)

    def broken(tables, run_id):
        raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        runs.run_stage(t, "run-x", broken)
    log = read_lineage(spark, t.lake.lineage).where(F.col("run_id") == "run-x").collect()
    assert [(r["agent"], r["status"]) for r in log] == [("broken", "failed")]
