"""Reports built from other tables agree with those tables."""

from __future__ import annotations

from ledgerline.jobs import gold as gold_jobs
from ledgerline.jobs import quality as quality_jobs
from ledgerline.plans import runs


def test_snapshot_gathers_the_gold_tables(spark, small_dir):
    snap = gold_jobs.metrics_snapshot(spark, small_dir).collect()
    assert len(snap) == 1
    s = snap[0]
    summary = gold_jobs.revenue_summary(spark, small_dir).first()
    for name in summary.asDict():
        assert s[name] == summary[name], name
    status = {r["order_status"]: r["order_count"] for r in gold_jobs.order_status_distribution(spark, small_dir).collect()}
    assert s["status_counts"] == status
    cats = {r["product_category"]: r["total_revenue_inr"] for r in gold_jobs.category_performance(spark, small_dir).collect()}
    assert s["category_revenue"] == cats
    regions = {r["customer_region"]: r["total_revenue_inr"] for r in gold_jobs.regional_performance(spark, small_dir).collect()}
    assert s["regional_revenue"] == regions
    pays = {r["payment_method"]: r["total_orders"] for r in gold_jobs.payment_method_summary(spark, small_dir).collect()}
    assert s["payment_counts"] == pays
    scores = {r["review_score"]: r["count"] for r in gold_jobs.feedback_score_distribution(spark, small_dir).collect()}
    assert s["score_counts"] == scores
    top = [(r["product_name"], r["product_category"], r["final_amount"]) for r in gold_jobs.top_products(spark, small_dir).collect()]
    assert [tuple(x) for x in s["top_products"]] == top
    recent = {r["month"]: r["revenue"] for r in gold_jobs.recent_months(spark, small_dir).collect()}
    assert s["recent_revenue"] == recent
    split = gold_jobs.segment_revenue_split(spark, small_dir).first()
    assert (s["prime_revenue_inr"], s["non_prime_revenue_inr"]) == (split["prime_revenue_inr"], split["non_prime_revenue_inr"])


def test_risk_indicators_match_their_sources(spark, small_dir):
    risk = quality_jobs.risk_indicators(spark, small_dir).collect()
    assert len(risk) == 1
    r = risk[0]
    assert r["overall_dq_score"] == quality_jobs.dq_overall_score(spark, small_dir).first()["overall_score"]
    digest = [(d["table_name"], d["check"], d["rows_failed"]) for d in quality_jobs.failed_check_digest(spark, small_dir).collect()]
    assert [tuple(x) for x in r["failed_checks"]] == digest
    summary = gold_jobs.revenue_summary(spark, small_dir).first()
    for name in ("cancellation_rate_pct", "return_rate_pct", "low_reviews_count", "avg_review_score"):
        assert r[name] == summary[name]


def test_stage_summaries_count_what_the_tables_hold(spark, small_dir):
    silver = {r["table_name"]: (r["row_count"], r["column_count"]) for r in runs.silver_build(spark, small_dir).collect()}
    assert {k: v[1] for k, v in silver.items()} == {
        "orders_enriched": 34, "customers_clean": 14, "products_clean": 7, "feedback_enriched": 12
    }
    from ledgerline.jobs import silver as silver_jobs

    assert silver["orders_enriched"][0] == silver_jobs.orders_enriched(spark, small_dir).count()
    gold = {r["table_name"]: r["row_count"] for r in runs.gold_build(spark, small_dir).collect()}
    assert gold["revenue_summary"] == 1
    assert gold["category_performance"] == gold_jobs.category_performance(spark, small_dir).count()
    assert gold["product_performance"] == gold_jobs.product_performance(spark, small_dir).count()
