"""Invariants: partitioning does not change results, rows are neither lost nor doubled,
and the column maskers agree with straightforward Python versions on random text."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from conftest import rows_of_spark
from ledgerline import rules
from ledgerline.functions.masking import mask_email, mask_name, mask_phone
from ledgerline.functions.numeric import r2
from ledgerline.jobs import gold as gold_jobs
from ledgerline.jobs import quality as quality_jobs
from ledgerline.jobs.model import RetailTables


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    t = RetailTables(spark, odd_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [rows_of_spark(f(t)) for f in (gold_jobs.build_category_performance, gold_jobs.build_product_performance)]
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = [rows_of_spark(f(t)) for f in (gold_jobs.build_category_performance, gold_jobs.build_product_performance)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_clean_and_quarantine_split_bronze(spark, odd_dir):
    t = RetailTables(spark, odd_dir)
    for table in rules.RETAIL_TABLES:
        f = quality_jobs.flag_table(t, table)
        assert f.clean().count() + f.quarantine().count() == t.bronze(table).count()
    assert quality_jobs.flag_table(t, rules.ORDERS).clean().groupBy("order_id").count().where("count > 1").count() == 0


def test_group_revenues_reconcile(spark, small_dir):
    rows = {r["breakdown"]: r for r in gold_jobs.gold_revenue_reconcile(spark, small_dir).collect()}
    for name in ("category", "region", "segment"):
        assert rows[name]["difference"] >= 0
    assert rows["segment"]["difference"] == 0.0


def test_dimension_joins_keep_row_counts_on_unique_keys(spark, small_dir):
    t = RetailTables(spark, small_dir)
    customers = t.customers.dropDuplicates(["customer_id"])
    products = t.products.dropDuplicates(["product_id"])
    from ledgerline.operators import silver

    assert silver.orders_enriched(t.orders, customers, products).count() == t.orders.count()


def _py_name(v):
    if v is None:
        return None
    return " ".join(tok[0] + "***" for tok in v.split())


def _py_email(v):
    if v is None:
        return None
    local, at, rest = v.partition("@")
    return hashlib.sha256(local.encode("utf-8")).hexdigest()[:12] + "@" + rest


def _py_phone(v):
    if v is None:
        return None
    toks = v.split()
    if len(toks) == 1:
        return "XXXXX"
    return " ".join([toks[0]] + ["XXXXX"] * (len(toks) - 1)) if toks else ""


def test_maskers_match_python_on_random_text(spark):
    rng = random.Random(11)
    alphabet = "abcXYZ09 @.+-éßЖ中\t"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    values += [None, "", " ", "@", "a@", "@b", "a@@b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", mask_name(F.col("v")), mask_email(F.col("v")), mask_phone(F.col("v"))).collect()
    for v, name, email, phone in got:
        assert name == _py_name(v), v
        assert email == _py_email(v), v
        assert phone == _py_phone(v), v


def test_r2_matches_python_rint_on_random_values(spark):
    rng = random.Random(5)
    values = [rng.uniform(-1e6, 1e6) for _ in range(500)] + [i / 1000 for i in range(-2000, 2000, 5)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, got in df.select("v", r2(F.col("v"))).collect():
        assert got == round(v * 100) / 100, v


def test_approximate_distinct_customers_within_tolerance(spark, small_dir):
    t = RetailTables(spark, small_dir)
    approx = {r["customer_region"]: r for r in gold_jobs.approx_regional_unique_customers(spark, small_dir).collect()}
    exact = {
        r["customer_region"]: r
        for r in t.orders.where(F.col("order_status") == "Delivered")
        .where(F.col("customer_region").isNotNull())
        .groupBy("customer_region")
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for region, row in exact.items():
        assert abs(approx[region]["approx_unique_customers"] - row["n"]) <= max(0.05 * row["n"], 2)
        assert approx[region]["delivered_rows"] == row["rows"]


def _py_date(v):
    import datetime as dt
    import re

    if v is None:
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d").date()
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S").date()
        except ValueError:
            return None
    return None


def test_strict_dates_match_python_on_random_text(spark):
    from ledgerline.functions.dates import parse_iso_date

    rng = random.Random(9)
    values = []
    for _ in range(600):
        y, m, d = rng.randint(1900, 2100), rng.randint(0, 13), rng.randint(0, 32)
        text = f"{y:04d}-{m:02d}-{d:02d}"
        kind = rng.random()
        if kind < 0.3:
            text += f" {rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}"
        elif kind < 0.4:
            text = f"{d:02d}/{m:02d}/{y:04d}"
        elif kind < 0.45:
            text = " " + text
        values.append(text)
    values += [None, "", "2024-02-29", "2023-02-29", "0000-01-01", "N/A"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for v, got in df.select("v", parse_iso_date(F.col("v"))).collect():
        assert got == _py_date(v), v
