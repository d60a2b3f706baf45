"""Hand-made cases for movements, percentiles, trusted sales, and landing files that differ or arrive later."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import numpy as np
from pyspark.sql import functions as F

from conftest import rows_of_spark
from ledgerline import rules
from ledgerline.jobs.model import RetailTables
from ledgerline.jobs.orders import orders_latest_upsert, refresh_trusted_sales
from ledgerline.operators.loyalty import cohort_retention, membership_payback
from ledgerline.operators.movement import membership_movement, revenue_restatement
from ledgerline.operators.step_health import exact_percentiles
from ledgerline.operators.upsert import append_under_contract, compact, read_under_contract
from ledgerline.session import lake_root
from ledgerline.sources.landing import read_landing

D = dt.date
PERIODS = "customer_id string, start_date date, end_date date"


def test_members_join_leave_and_come_back(spark):
    periods = [("a", D(2024, 1, 5), D(2024, 3, 30)), ("a", D(2024, 5, 1), None), ("b", D(2024, 2, 1), D(2024, 2, 29)), ("b", D(2024, 4, 9), D(2024, 4, 1))]
    got = [tuple(r) for r in membership_movement(spark.createDataFrame(periods, PERIODS), D(2024, 5, 31)).orderBy("month").collect()]
    assert got == [("2024-01", 1, 1, 0, 0), ("2024-02", 2, 1, 0, 0), ("2024-03", 0, 0, 0, 2), ("2024-04", 0, 0, 0, 0), ("2024-05", 1, 0, 1, 0)]
    split = [("a", D(2024, 1, 5), D(2024, 2, 10)), ("a", D(2024, 2, 11), D(2024, 3, 30)), *periods[1:]]
    assert got == [tuple(r) for r in membership_movement(spark.createDataFrame(split, PERIODS), D(2024, 5, 31)).orderBy("month").collect()]
    assert membership_movement(spark.createDataFrame([], PERIODS), D(2024, 5, 31)).count() == 0


def test_a_corrected_order_restates_its_month(spark):
    landed = spark.createDataFrame(
        [
            ("1", D(2024, 1, 3), "Delivered", 10.0, dt.datetime(2024, 1, 4)),
            ("2", D(2024, 1, 9), "Delivered", 5.5, dt.datetime(2024, 2, 1)),
            ("1", D(2024, 1, 3), "Returned", 10.0, dt.datetime(2024, 4, 1)),
        ],
        "order_id string, order_date date, order_status string, final_amount double, ingested_at timestamp_ntz",
    )
    got = [tuple(r) for r in revenue_restatement(landed).orderBy("known_month").collect()]
    assert got == [("2024-01", "2024-01", 1, 10.0, None), ("2024-01", "2024-02", 2, 15.5, 5.5), ("2024-01", "2024-04", 1, 5.5, -10.0)]


def test_percentiles_equal_numpy(spark):
    draw = random.Random(5)
    groups = {"one": [3.0], "ties": [2.0] * 7 + [4.0], "many": [draw.lognormvariate(0, 3) for _ in range(500)], "signed": [-1.5, -0.5, 0.0, 2.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("many", None), ("many", float("nan")), ("none", None)]
    got = exact_percentiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()
    assert {r.g for r in got} == set(groups)
    for r in got:
        assert np.allclose([r.p50, r.p95], np.percentile(groups[r.g], [50, 95]))


def orders_in_batches(spark, small_dir, scratch, cuts):
    """Sales and quarantined ids after the landed orders arrived in as many batches as ``cuts`` makes."""
    folder = os.path.join(scratch, "sales-" + uuid.uuid4().hex[:8])
    os.makedirs(folder)
    for name in [*rules.RETAIL_TABLES, "column_contracts"]:
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    t = RetailTables(spark, folder)
    landed = t.raw(rules.ORDERS)
    bounds = ["1900-01-01", *cuts, "2100-01-01"]
    for low, high in zip(bounds, bounds[1:]):
        tables = refresh_trusted_sales(t, landed.where((F.col("ingested_at") >= low) & (F.col("ingested_at") < high)))
    return t, tables


def test_trusted_sales_do_not_depend_on_batches(spark, small_dir, scratch):
    landed = spark.read.parquet(os.path.join(small_dir, "orders_data.parquet"))
    days = [str(r.day) for r in landed.select(F.to_date("ingested_at").alias("day")).distinct().orderBy("day").collect()]
    _, once = orders_in_batches(spark, small_dir, scratch, [])
    t, tables = orders_in_batches(spark, small_dir, scratch, [days[len(days) // 3], days[2 * len(days) // 3]])
    sales = rows_of_spark(tables.sales())
    assert sales == rows_of_spark(once.sales())
    held = tables.quarantined().count()
    total = landed.where("order_id IS NOT NULL").select("order_id").distinct().count()
    assert sum(r.total_orders for r in tables.sales().collect()) + held == total

    # A made-up correction spoils a good order, and a later one mends it in another month.
    good = t.raw(rules.ORDERS).join(tables.quarantined().select("order_id"), "order_id", "left_anti").orderBy(F.col("ingested_at").desc()).limit(1)
    good = spark.createDataFrame(good.collect(), good.schema)
    at = lambda text: F.lit(text).cast(good.schema["ingested_at"].dataType)
    refresh_trusted_sales(t, good.withColumns({"currency": F.lit("???"), "ingested_at": at("2030-01-01")}))
    assert tables.quarantined().count() == held + 1
    refresh_trusted_sales(t, good.withColumns({"order_date": F.lit("2031-05-01"), "ingested_at": at("2031-05-01")}))
    assert tables.quarantined().count() == held
    assert [r.total_orders for r in tables.sales().where("month = '2031-05'").collect()] == [1]
    refresh_trusted_sales(t, good)
    assert sum(r.total_orders for r in tables.sales().collect()) + held == total
    refresh_trusted_sales(t, good.withColumn("ingested_at", at("2032-01-01")))
    assert rows_of_spark(tables.sales()) == sales


def test_a_second_merge_of_the_same_files_adds_nothing(spark, small_dir):
    first = orders_latest_upsert(spark, small_dir).count()
    path = RetailTables(spark, small_dir).lake.keyed("orders_by_contract")
    stored = spark.read.option("recursiveFileLookup", True).parquet(path).count()
    assert orders_latest_upsert(spark, small_dir).count() == first
    assert spark.read.option("recursiveFileLookup", True).parquet(path).count() == stored


def test_csv_files_of_one_table_may_order_their_columns_differently(spark, scratch):
    folder = os.path.join(scratch, "mixed-" + uuid.uuid4().hex[:8])
    os.makedirs(os.path.join(folder, "t.csv"))
    for name, text in {"1": "a,b\n1,x\n", "2": "b,a\ny,2\n", "3": "a\n3\n", "4": "a,b\n"}.items():
        with open(os.path.join(folder, "t.csv", name + ".csv"), "w") as f:
            f.write(text)
    assert sorted(tuple(r) for r in read_landing(spark, folder, "t", "csv").select("a", "b").collect()) == [("1", "x"), ("2", "y"), ("3", None)]


def test_the_lake_is_not_tied_to_one_session(spark):
    """Sessions get checkpoint folders of their own; the lake lies above these."""
    root = spark.conf.get("spark.ledgerline.lake.root")
    spark.conf.unset("spark.ledgerline.lake.root")
    try:
        own = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[1]
        assert own not in lake_root(spark)
    finally:
        spark.conf.set("spark.ledgerline.lake.root", root)


ORDERS = "customer_id string, order_date date, order_status string, final_amount double, total_discount double"


def test_retention_counts_absent_cohorts_and_skips_other_orders(spark):
    orders = [
        ("a", D(2024, 1, 5), "Delivered", 10.0, 0.0), ("a", D(2024, 1, 6), "Delivered", None, 0.0), ("a", D(2024, 4, 1), "Delivered", 0.1, 0.0),
        ("b", D(2024, 1, 9), "Delivered", 5.0, 0.0), ("c", D(2024, 3, 9), "Delivered", 7.0, 0.0), ("c", D(2024, 1, 9), "Returned", 7.0, 0.0),
        (None, D(2024, 2, 1), "Delivered", 9.0, 0.0), ("d", None, "Delivered", 9.0, 0.0),
    ]
    got = [tuple(r) for r in cohort_retention(spark.createDataFrame(orders, ORDERS)).orderBy("cohort_month", "month").collect()]
    assert got == [
        ("2024-01", "2024-01", 0, 2, 2, 100.0, 15.0, 15.0),
        ("2024-01", "2024-03", 2, 2, 0, 0.0, 0.0, 15.0),
        ("2024-01", "2024-04", 3, 2, 1, 50.0, 0.1, 15.1),
        ("2024-03", "2024-03", 0, 1, 1, 100.0, 7.0, 7.0),
        ("2024-03", "2024-04", 1, 1, 0, 0.0, 0.0, 7.0),
    ]
    assert cohort_retention(spark.createDataFrame([], ORDERS)).count() == 0


def test_payback_periods_are_equal_and_covered(spark):
    joined = D(2024, 1, 11)
    days = {"a": [1, 10, 11, 20, 21], "x": [1, 20]}  # x is no member; its orders set the covered dates
    orders = [(c, D(2024, 1, d), "Delivered", 10.0 + d, 1.0) for c, ds in days.items() for d in ds]
    # b never bought, c joined too early, d's only membership ends before it starts.
    periods = [("a", joined, None), ("a", D(2024, 1, 15), None), ("b", joined, None), ("c", D(2024, 1, 10), None), ("d", joined, D(2024, 1, 1))]
    orders, periods = spark.createDataFrame(orders, ORDERS), spark.createDataFrame(periods, PERIODS)
    assert [tuple(r) for r in membership_payback(orders, periods, days=10).collect()] == [("2024-01", 2, 2, 2, 31.0, 51.0, 2.0, 2.0)]
    assert membership_payback(orders.limit(0), periods).count() == 0


def test_a_keyed_table_outlives_a_change_of_its_contract(spark, scratch):
    path = os.path.join(scratch, "changing-" + uuid.uuid4().hex[:8])
    old = spark.createDataFrame([("1", 2, "x", 10), ("2", 3, "y", 10)], "k string, qty long, gone string, at int")
    new = spark.createDataFrame([("2", 2.5, "f2", 20), ("3", 1.0, "f3", 20)], "k string, qty double, file string, at int")
    assert append_under_contract(old, path) == []
    assert append_under_contract(new, path) == ["added file string", "dropped gone", "retyped qty from bigint to double"]

    def current(path=path):
        return sorted(tuple(r) for r in read_under_contract(spark, path, new.schema, "k", "at").collect())

    want = [("1", 2.0, None, 10), ("2", 2.5, "f2", 20), ("3", 1.0, "f3", 20)]
    assert current() == want
    # Early rows once more, under either contract, change nothing.
    assert append_under_contract(old, path) == []
    append_under_contract(spark.createDataFrame([("1", 2.0, "f1", 10)], new.schema), path)
    assert current() == want
    compact(spark, path, path + "-compact", "k", "at", new.schema)
    append_under_contract(old, path + "-compact")
    assert current(path + "-compact") == want
