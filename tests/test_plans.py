"""Whole stages: reruns give the same tables, rejected reloads keep old rows, quarantine is replaced."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from conftest import rows_of_spark
from ledgerline import rules
from ledgerline.functions.dates import parse_iso_date
from ledgerline.jobs.bronze import bronze_customers
from ledgerline.jobs.common import run_concurrently
from ledgerline.jobs.model import RetailTables
from ledgerline.jobs.orders import orders_latest_upsert
from ledgerline.operators.audit import read_lineage
from ledgerline.plans import runs, stages
from ledgerline.sources.zones import current_path, read_table, write_quarantine_csv

TABLES = ["orders_data", "customers_data", "products_data", "feedback_data", "memberships",
          "column_contracts", "review_lexicon", "step_records"]


def copy_landing(spark, src: str, dst: str, transform=None) -> None:
    for t in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if transform is not None:
            df = transform(t, df)
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{t}.parquet"))


def test_rerun_gives_the_same_gold_tables(spark, small_dir):
    t = RetailTables(spark, small_dir)
    runs.run_landing_to_gold(t)
    first = {n: rows_of_spark(read_table(spark, t.lake.path("gold", n))) for n in ["revenue_summary", "product_performance", "category_performance"]}
    again = RetailTables(spark, small_dir)
    run_id, _ = runs.run_landing_to_gold(again)
    second = {n: rows_of_spark(read_table(spark, again.lake.path("gold", n))) for n in first}
    assert first == second
    assert rows_of_spark(read_table(spark, t.lake.path("gold", "revenue_summary"))) == first["revenue_summary"]
    assert current_path(spark, t.lake.base, "gold", "revenue_summary") == again.lake.path("gold", "revenue_summary")
    bronze_customers(spark, small_dir)
    assert current_path(spark, t.lake.base, "bronze", "customers_data") != again.lake.path("bronze", "customers_data")
    assert current_path(spark, t.lake.base, "bronze", "orders_data") == again.lake.path("bronze", "orders_data")
    lineage = read_lineage(spark, t.lake.lineage)
    assert lineage.select("run_id").distinct().count() >= 2
    landed = sum(t.raw(name).count() for name in rules.RETAIL_TABLES)
    governed = lineage.where(F.col("agent") == "governance").select("rows_in", "rows_out").collect()
    assert all(r["rows_in"] == landed and r["rows_out"] == landed for r in governed)
    rows_in = {r.agent: r.rows_in for r in lineage.where(F.col("run_id") == run_id).collect()}
    enriched = sum(read_table(spark, again.lake.path("silver", n)).count() for n in stages.SILVER_TABLES)
    assert rows_in == {"governance": landed, "silver_build": landed, "quality": landed, "catalog_load": landed, "insight": enriched}


def test_runs_at_the_same_time_do_not_disturb_each_other(spark, small_dir):
    jobs = [runs.govern_all_tables, runs.silver_build, runs.catalog_load, bronze_customers]
    frames = run_concurrently([lambda job=job: job(spark, small_dir) for job in jobs])
    before = rows_of_spark(frames[-1])
    bronze_customers(spark, small_dir).count()
    assert rows_of_spark(frames[-1]) == before
    assert [frame.count() for frame in frames[:-1]] == [4, 4, 4]


def test_a_changed_contract_holds_on_the_next_run(spark, small_dir, scratch):
    """A column that becomes personal data is masked, and the catalog table takes the new column order."""
    folder = os.path.join(scratch, "landing-" + uuid.uuid4().hex[:8])
    copy_landing(spark, small_dir, folder)
    runs.catalog_load(spark, folder)
    contracts = spark.read.parquet(os.path.join(small_dir, "column_contracts.parquet"))
    here = F.col("table_name") == "products_data"
    name, cost = F.col("column_name") == "product_name", F.col("column_name").isin("cost_price_per_unit", "retail_price_per_unit")
    changed = contracts.withColumns(
        {
            "pii": F.when(here & name, True).otherwise(F.col("pii")),
            "pii_type": F.when(here & name, "name").otherwise(F.col("pii_type")),
            "position": F.when(here & cost, 9 - F.col("position")).otherwise(F.col("position")),
            "nullable": F.when(here, True).otherwise(F.col("nullable")),
        }
    )
    changed.write.mode("overwrite").parquet(os.path.join(folder, "column_contracts.parquet"))
    t = RetailTables(spark, folder)
    stages.govern(t, "changed")
    stages.load_catalog(t, "changed")
    table = spark.table(f"{stages.catalog_namespace(t)}.products_data")
    assert table.columns[-2:] == ["retail_price_per_unit", "cost_price_per_unit"]
    landed = t.raw("products_data")
    assert table.agg(F.sum("cost_price_per_unit")).first()[0] == landed.agg(F.sum("cost_price_per_unit")).first()[0]
    assert table.where(~F.col("product_name").contains("***")).count() == 0


def test_rejected_reload_keeps_previous_rows(spark, small_dir, scratch):
    folder = os.path.join(scratch, "landing-" + uuid.uuid4().hex[:8])
    required_ok = (
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()
        & parse_iso_date(F.col("order_date")).isNotNull() & F.col("product_name").isNotNull()
        & F.col("product_category").isNotNull() & F.col("order_status").isNotNull()
        & F.col("order_qty").isNotNull() & F.col("currency").isNotNull()
        & F.col("payment_method").isNotNull() & F.col("payment_status").isNotNull()
    )
    money = ["unit_price", "unit_price_tax", "total_amount", "discount_pct", "total_discount", "final_amount"]
    for m in money:
        required_ok = required_ok & F.col(m).isNotNull() & ~F.isnan(m)

    copy_landing(spark, small_dir, folder, lambda t, df: df.where(required_ok) if t == "orders_data" else df)
    t = RetailTables(spark, folder)
    stages.govern(t, "r1")
    first = {r["table_name"]: r for r in stages.load_catalog(t, "r1").summary.collect()}
    assert first["orders_data"]["status"] == "loaded"
    loaded = first["orders_data"]["loaded_rows"]
    assert loaded == first["orders_data"]["source_rows"] > 0

    copy_landing(spark, small_dir, folder)
    stages.govern(t, "r2")
    second = {r["table_name"]: r for r in stages.load_catalog(t, "r2").summary.collect()}
    assert second["orders_data"]["status"] == "rejected"
    assert second["orders_data"]["loaded_rows"] == loaded
    assert second["orders_data"]["matches"] is False


def test_quality_run_counts_and_scores(spark, small_dir):
    t = RetailTables(spark, small_dir)
    stages.govern(t, "scores")
    summary = {r["table_name"]: r for r in stages.validate(t, "scores").summary.collect()}
    assert [summary[t]["total_checks"] for t in rules.RETAIL_TABLES] == [9, 10, 31, 7]
    overall = {r["overall_score"] for r in summary.values()}
    assert len(overall) == 1
    quarantined = spark.read.option("header", True).csv(t.lake.path("quarantine", "orders_data")).count()
    assert quarantined == summary["orders_data"]["bad_rows"]


def test_empty_quarantine_replaces_old_files(spark, scratch):
    path = os.path.join(scratch, "q-" + uuid.uuid4().hex[:8])
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    write_quarantine_csv(df, path)
    write_quarantine_csv(df.limit(0), path)
    assert spark.read.option("header", True).schema("k string, v long").csv(path).count() == 0


def test_governance_reports_masks_and_extras(spark, small_dir):
    rows = {r["table_name"]: r for r in runs.govern_all_tables(spark, small_dir).collect()}
    assert rows["customers_data"]["pii_cols_masked"] == [
        "customer_name(name)", "customer_email(email)", "customer_contact_no(phone)"
    ]
    assert rows["orders_data"]["extra_columns"] == ["ingested_at", "landing_file"]
    assert all(r["rows_in"] == r["rows_out"] for r in rows.values())
    assert all(r["compliant"] for r in rows.values())


def test_a_missing_table_is_reported_not_fatal(spark, small_dir, scratch):
    from ledgerline.jobs import quality as quality_jobs

    # a landing folder without its products file
    partial = os.path.join(scratch, "no-products-" + uuid.uuid4().hex[:8])
    for name in TABLES:
        if name != "products_data":
            spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(
                os.path.join(partial, f"{name}.parquet")
            )
    t = RetailTables(spark, partial)
    report = quality_jobs.check_report(t)
    rows = report.collect()
    products = [r for r in rows if r["table_name"] == "products_data"]
    assert len(products) == 1 and products[0]["check"].startswith("error::") and not products[0]["passed"]
    orders_checks = [r["check"] for r in rows if r["table_name"] == "orders_data"]
    assert "fk_check::orders→products" not in orders_checks and len(orders_checks) == 30
    overall = quality_jobs.dq_overall_score(spark, partial).first()
    assert overall["tables_scored"] == 3


def test_orders_of_earlier_deliveries_stay_in_the_merged_table(spark, small_dir, scratch):
    """The landing folder holds one delivery at a time; the second one also corrects an order of the first."""
    folder = os.path.join(scratch, "landing-" + uuid.uuid4().hex[:8])
    copy_landing(spark, small_dir, folder, lambda name, df: df.where("order_id IS NOT NULL").dropDuplicates(["order_id"]).orderBy("order_id").limit(30) if name == rules.ORDERS else df)
    first = [r.order_id for r in orders_latest_upsert(spark, folder).collect()]
    orders = spark.read.parquet(os.path.join(small_dir, "orders_data.parquet")).where("order_id IS NOT NULL").dropDuplicates(["order_id"])
    corrected = orders.where(F.col("order_id") == first[0]).withColumns({"order_status": F.lit("Returned"), "ingested_at": F.lit("2030-01-01").cast(orders.schema["ingested_at"].dataType)})
    second = orders.where(~F.col("order_id").isin(first)).orderBy("order_id").limit(20).unionByName(corrected)
    second.write.mode("overwrite").parquet(os.path.join(folder, "orders_data.parquet"))
    merged = {r.order_id: r.order_status for r in orders_latest_upsert(spark, folder).collect()}
    assert len(first) == 30 and len(merged) == 50 and set(first) <= set(merged)
    assert merged[first[0]] == "Returned"
