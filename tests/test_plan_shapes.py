"""Physical plans: filters and columns reach the scan, no Python evaluation, no global sort."""

from __future__ import annotations

from ledgerline.jobs import gold as gold_jobs
from ledgerline.jobs import quality as quality_jobs
from ledgerline.jobs.model import RetailTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivered_filter_and_pruning_reach_the_scan(spark, small_dir):
    t = RetailTables(spark, small_dir)
    text = plan_text(gold_jobs.build_category_performance(t))
    assert "EqualTo(order_status,Delivered)" in text
    scan = [line for line in text.splitlines() if "orders_data.parquet" in line or "ReadSchema" in line]
    assert not any("landing_file" in line for line in scan)


def test_no_python_evaluation_in_the_main_jobs(spark, small_dir):
    t = RetailTables(spark, small_dir)
    for df in [
        gold_jobs.build_revenue_summary(t),
        gold_jobs.build_product_performance(t),
        quality_jobs.flag_table(t, "orders_data").results(),
    ]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_quality_counts_need_one_aggregation_per_table(spark, small_dir):
    t = RetailTables(spark, small_dir)
    text = plan_text(quality_jobs.flag_table(t, "orders_data").results())
    # no window over the whole table for the key check: key counts are aggregated
    assert "Window" not in text


def test_hot_customer_join_is_split_by_adaptive_execution(spark):
    """One customer holds a third of all orders; the enrichment join splits that partition."""
    from pyspark.sql import functions as F

    from ledgerline.operators import silver

    orders = spark.range(0, 300_000).select(
        F.format_string("o%07d", "id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("c%05d", F.col("id") % 5000)).alias("customer_id"),
        F.lit("p1").alias("product_id"),
    )
    customers = spark.range(0, 5000).select(
        F.format_string("c%05d", "id").alias("customer_id"),
        F.lit(30).cast("long").alias("customer_age"),
        F.lit("Other").alias("customer_gender"),
        F.lit(False).alias("is_prime_customer"),
        F.lit(None).cast("date").alias("prime_start_date"),
        F.lit(None).cast("date").alias("prime_end_date"),
    ).union(
        spark.createDataFrame([("hot", 40, "Male", True, None, None)], customers_schema())
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = silver.join_customer_dim(orders, customers).select("order_id", "customer_age")
        assert len(joined.collect()) == 300_000
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def customers_schema() -> str:
    return (
        "customer_id string, customer_age long, customer_gender string, is_prime_customer boolean, "
        "prime_start_date date, prime_end_date date"
    )


def _single_partition_children(text: str) -> list[str]:
    """For each single-partition exchange, the first operator below it that aggregates,
    limits, joins, shuffles or scans (projections and filters are looked through)."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        for below in lines[i + 1:]:
            if any(k in below for k in ("HashAggregate", "TakeOrdered", "Limit", "Join", "Exchange", "Scan")):
                out.append(below)
                break
    return out


def test_single_partition_exchanges_only_carry_aggregated_rows(spark, small_dir):
    """Whole-table exchanges into one task only move partial aggregates of a few rows."""
    from ledgerline.jobs import orders as order_jobs
    from ledgerline.operators import commerce

    t = RetailTables(spark, small_dir)
    frames = [gold_jobs.build_revenue_summary(t), gold_jobs.build_category_performance(t),
              gold_jobs.build_product_performance(t), quality_jobs.flag_table(t, "orders_data").results(),
              commerce.sample_delivered(t.orders), commerce.assign_business_keys(t.orders),
              order_jobs.current_orders(t)]
    for df in frames:
        for child in _single_partition_children(plan_text(df)):
            assert "HashAggregate" in child or "TakeOrdered" in child or "Limit" in child, child
