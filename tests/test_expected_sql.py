"""Each job against the DuckDB SQL that states its expected result, on the small and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from ledgerline.jobs import bronze, gold, insights, orders, quality, silver
from ledgerline.plans import runs

CASES = [
    ("bronze_orders", bronze.bronze_orders, bronze.BRONZE_ORDERS_TABLE_SQL),
    ("bronze_customers", bronze.bronze_customers, bronze.BRONZE_CUSTOMERS_TABLE_SQL),
    ("bronze_products", bronze.bronze_products, bronze.BRONZE_PRODUCTS_TABLE_SQL),
    ("bronze_feedback", bronze.bronze_feedback, bronze.BRONZE_FEEDBACK_TABLE_SQL),
    ("schema_drift_report", bronze.schema_drift_report, bronze.SCHEMA_DRIFT_REPORT_SQL),
    ("orders_enriched", silver.orders_enriched, silver.ORDERS_ENRICHED_SQL),
    ("customers_clean", silver.customers_clean, silver.CUSTOMERS_CLEAN_SQL),
    ("products_clean", silver.products_clean, silver.PRODUCTS_CLEAN_SQL),
    ("feedback_enriched", silver.feedback_enriched, silver.FEEDBACK_ENRICHED_SQL),
    ("category_performance", gold.category_performance, gold.CATEGORY_PERFORMANCE_SQL),
    ("monthly_revenue_trend", gold.monthly_revenue_trend, gold.MONTHLY_REVENUE_TREND_SQL),
    ("product_performance", gold.product_performance, gold.PRODUCT_PERFORMANCE_SQL),
    ("customer_segment_summary", gold.customer_segment_summary, gold.CUSTOMER_SEGMENT_SUMMARY_SQL),
    ("regional_performance", gold.regional_performance, gold.REGIONAL_PERFORMANCE_SQL),
    ("payment_method_summary", gold.payment_method_summary, gold.PAYMENT_METHOD_SUMMARY_SQL),
    ("feedback_score_distribution", gold.feedback_score_distribution, gold.FEEDBACK_SCORE_DISTRIBUTION_SQL),
    ("feedback_category_csat", gold.feedback_category_csat, gold.FEEDBACK_CATEGORY_CSAT_SQL),
    ("order_status_distribution", gold.order_status_distribution, gold.ORDER_STATUS_DISTRIBUTION_SQL),
    ("revenue_summary", gold.revenue_summary, gold.REVENUE_SUMMARY_SQL),
    ("segment_revenue_split", gold.segment_revenue_split, gold.SEGMENT_REVENUE_SPLIT_SQL),
    ("top_products", gold.top_products, gold.TOP_PRODUCTS_SQL),
    ("recent_months", gold.recent_months, gold.RECENT_MONTHS_SQL),
    ("gold_revenue_reconcile", gold.gold_revenue_reconcile, gold.GOLD_REVENUE_RECONCILE_SQL),
    ("orders_quality_checks", quality.orders_quality_checks, quality.ORDERS_QUALITY_CHECKS_SQL),
    ("customers_quality_checks", quality.customers_quality_checks, quality.CUSTOMERS_QUALITY_CHECKS_SQL),
    ("products_quality_checks", quality.products_quality_checks, quality.PRODUCTS_QUALITY_CHECKS_SQL),
    ("feedback_quality_checks", quality.feedback_quality_checks, quality.FEEDBACK_QUALITY_CHECKS_SQL),
    ("quality_check_report", quality.quality_check_report, quality.QUALITY_CHECK_REPORT_SQL),
    ("dq_overall_score", quality.dq_overall_score, quality.DQ_OVERALL_SCORE_SQL),
    ("failed_check_digest", quality.failed_check_digest, quality.FAILED_CHECK_DIGEST_SQL),
    ("quarantine_orders", quality.quarantine_orders, quality.QUARANTINE_ORDERS_SQL),
    ("clean_orders", quality.clean_orders, quality.CLEAN_ORDERS_SQL),
    ("quarantine_customers", quality.quarantine_customers, quality.QUARANTINE_CUSTOMERS_SQL),
    ("quarantine_products", quality.quarantine_products, quality.QUARANTINE_PRODUCTS_SQL),
    ("quarantine_feedback", quality.quarantine_feedback, quality.QUARANTINE_FEEDBACK_SQL),
    ("orphan_orders", quality.orphan_orders, quality.ORPHAN_ORDERS_SQL),
    ("price_orders", orders.price_orders, orders.PRICE_ORDERS_SQL),
    ("membership_interval_join", orders.membership_interval_join, orders.MEMBERSHIP_INTERVAL_JOIN_SQL),
    ("assign_discount", orders.assign_discount, orders.ASSIGN_DISCOUNT_SQL),
    ("route_payment", orders.route_payment, orders.ROUTE_PAYMENT_SQL),
    ("derive_term_dates", orders.derive_term_dates, orders.DERIVE_TERM_DATES_SQL),
    ("sample_delivered", orders.sample_delivered, orders.SAMPLE_DELIVERED_SQL),
    ("score_reviews", orders.score_reviews, orders.SCORE_REVIEWS_SQL),
    ("assign_business_keys", orders.assign_business_keys, orders.ASSIGN_BUSINESS_KEYS_SQL),
    ("denormalize_orders", orders.denormalize_orders, orders.DENORMALIZE_ORDERS_SQL),
    ("orders_row_identities", orders.orders_row_identities, orders.ORDERS_ROW_IDENTITIES_SQL),
    ("identifier_pattern_checks", orders.identifier_pattern_checks, orders.IDENTIFIER_PATTERN_CHECKS_SQL),
    ("feedback_cross_table_checks", orders.feedback_cross_table_checks, orders.FEEDBACK_CROSS_TABLE_CHECKS_SQL),
    ("discount_band_check", orders.discount_band_check, orders.DISCOUNT_BAND_CHECK_SQL),
    ("orders_latest_upsert", orders.orders_latest_upsert, orders.ORDERS_LATEST_UPSERT_SQL),
    ("membership_term_check", orders.membership_term_check, orders.MEMBERSHIP_TERM_CHECK_SQL),
    ("quarantine_reasons", quality.quarantine_reasons, quality.QUARANTINE_REASONS_SQL),
    ("revenue_restatement", insights.revenue_restatement, insights.REVENUE_RESTATEMENT_SQL),
    ("membership_movement", insights.membership_movement, insights.MEMBERSHIP_MOVEMENT_SQL),
    ("customer_profile", insights.customer_profile, insights.CUSTOMER_PROFILE_SQL),
    ("cohort_retention", insights.cohort_retention, insights.COHORT_RETENTION_SQL),
    ("membership_payback", insights.membership_payback, insights.MEMBERSHIP_PAYBACK_SQL),
    ("order_outcome_cube", insights.order_outcome_cube, insights.ORDER_OUTCOME_CUBE_SQL),
    ("step_health", insights.step_health, insights.STEP_HEALTH_SQL),
    ("run_summary", runs.run_summary, runs.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql)
