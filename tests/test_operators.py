"""Operators on small rows the tests build, checked against hand or brute-force results."""

from __future__ import annotations

import datetime as dt
import os
import uuid
import hashlib
import random

from pyspark.sql import functions as F

from pyspark.sql import types as T

from ledgerline.contracts import column
from ledgerline.operators import commerce, quality, ranking, silver
from ledgerline.operators.upsert import append_batch, compact, latest_by_key, latest_in_place, read_latest
from ledgerline.rules import DateOrderRule, RangeRule, TableRules


def test_duplicate_keys_fail_with_nulls_equal(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    contract = T.StructType([column("k", "string", key=True)])
    flagged, specs = quality.flag_checks(df, contract, TableRules())
    results = {r["check"]: r for r in quality.check_results(flagged, specs).collect()}
    assert results["pk_unique::k"]["rows_failed"] == 4


def test_date_order_rules(spark):
    d = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(d, d, d, d)], "od date, dd date, ps date, pe date")
    contract = T.StructType([column(c, "date") for c in ["od", "dd", "ps", "pe"]])
    rules = TableRules(
        date_order=(
            DateOrderRule("delivery", later="dd", earlier="od", allow_equal=True),
            DateOrderRule("term", later="pe", earlier="ps", allow_equal=False),
        )
    )
    flagged, specs = quality.flag_checks(df, contract, rules)
    results = {r["check"]: r["rows_failed"] for r in quality.check_results(flagged, specs).collect()}
    assert results == {"delivery": 0, "term": 1}
    # date-order failures lower the score, and quarantine only if their rule says so
    assert quality.quarantine_rows(flagged, specs, df.columns).count() == 0
    strict = TableRules(date_order=(DateOrderRule("term", later="pe", earlier="ps", allow_equal=False, quarantine=True),))
    flagged, specs = quality.flag_checks(df, contract, strict)
    assert quality.quarantine_rows(flagged, specs, df.columns).count() == 1


def test_scores_and_rates(spark):
    rows = [(f"c{i}", i, 0.25 if i == 0 else 0.0) for i in range(10)]
    results = spark.createDataFrame(rows, "check string, position int, fail_rate double").withColumn(
        "rows_failed", (F.col("fail_rate") > 0).cast("long")
    )
    assert quality.table_score(results).first()["dq_score"] == 97.5
    df = spark.createDataFrame([(i,) for i in range(100_000)], "v long")
    contract = T.StructType([column("v", "integer")])
    flagged, specs = quality.flag_checks(df, contract, TableRules(ranges=(RangeRule("v", low=1),)))
    r = quality.check_results(flagged, specs).first()
    assert (r["rows_failed"], r["fail_rate"], r["passed"]) == (1, 0.0, False)
    assert quality.table_score(quality.check_results(flagged, specs)).first()["dq_score"] == 100.0


def test_quarantine_keeps_each_physical_row_once(spark):
    rows = [("a", -1), ("a", -1), ("b", 5), ("c", -2)]
    df = spark.createDataFrame(rows, "k string, v long")
    contract = T.StructType([column("k", "string", nullable=False, key=True), column("v", "integer")])
    flagged, specs = quality.flag_checks(df, contract, TableRules(ranges=(RangeRule("v", low=0),)))
    bad = quality.quarantine_rows(flagged, specs, df.columns)
    good = quality.clean_rows(flagged, specs, df.columns)
    assert sorted(bad.collect()) == sorted([("a", -1), ("a", -1), ("c", -2)])
    assert good.collect() == [("b", 5)]


def test_membership_at_order_time(spark):
    start, end = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    cust = spark.createDataFrame(
        [("c1", 30, "Male", True, start, end)],
        "customer_id string, customer_age long, customer_gender string, is_prime_customer boolean, "
        "prime_start_date date, prime_end_date date",
    )
    orders = spark.createDataFrame(
        [("o1", "c1", start), ("o2", "c1", end), ("o3", "c1", end + dt.timedelta(days=1)), ("o4", None, start)],
        "order_id string, customer_id string, order_date date",
    )
    joined = silver.join_customer_dim(orders, cust)
    got = dict(
        joined.select(
            "order_id",
            silver.membership_active(
                F.col("is_prime_customer"), F.col("prime_start_date"), F.col("prime_end_date"), F.col("order_date")
            ),
        ).collect()
    )
    assert got == {"o1": True, "o2": True, "o3": False, "o4": False}


def test_sequence_and_dense_rank_match_brute_force(spark):
    rng = random.Random(3)
    keys = list({f"k{rng.randint(0, 10**6):07d}" for _ in range(3000)}) + ["", "Ω", "a b"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["seq"] for r in ranking.sequence_by(df, [F.col("k")], num_ranges=7).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == want
    vals = spark.createDataFrame([("a", 10.0), ("b", 10.0), ("c", 5.0), ("d", None)], "k string, m double")
    ranks = dict(ranking.dense_rank_desc(vals, "m", "r").select("k", "r").collect())
    assert ranks == {"a": 1, "b": 1, "c": 2, "d": None}


def test_exact_sample_matches_brute_force(spark):
    ids = [f"ORD-{i:06d}" for i in range(5001)]
    df = spark.createDataFrame([(i,) for i in ids], "order_id string").repartition(6)
    got = {r[0] for r in commerce.sample_exact(df, "order_id", 0.7, seed=42, bucket_bits=6).collect()}

    def h(k):
        return int(hashlib.md5(f"42:sample:{k}".encode()).hexdigest()[:8], 16)

    k = round(0.7 * len(ids))
    want = set(sorted(ids, key=lambda x: (h(x), x))[:k])
    assert got == want
    empty = commerce.sample_exact(df.limit(0), "order_id", 0.7)
    assert empty.count() == 0


def test_business_keys_are_gapless_and_never_truncated(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), (None,), ("c",)], "order_id string")
    got = commerce.assign_business_keys(df, prefix="ORD-", width=2).orderBy("seq").collect()
    assert [(r["order_id"], r["seq"], r["business_key"]) for r in got] == [
        ("a", 1, "ORD-01"), ("b", 2, "ORD-02"), ("c", 3, "ORD-03")
    ]
    many = spark.range(120).select(F.format_string("k%03d", "id").alias("order_id"))
    keys = commerce.assign_business_keys(many, width=2).where(F.col("seq") == 120).first()
    assert keys["business_key"] == "ORD-120"


def test_latest_by_key_and_merge_are_idempotent(spark, scratch):
    rows = [
        ("o1", "Delivered", dt.datetime(2024, 1, 1)),
        ("o1", "Returned", dt.datetime(2024, 2, 1)),
        ("o1", "Returned", dt.datetime(2024, 2, 1)),
        ("o2", None, dt.datetime(2024, 1, 3)),
        (None, "Lost", dt.datetime(2024, 1, 4)),
    ]
    df = spark.createDataFrame(rows, "order_id string, order_status string, ingested_at timestamp")
    latest = sorted(latest_by_key(df, "order_id", "ingested_at").collect())
    assert [(r[0], r[1]) for r in latest] == [("o1", "Returned"), ("o2", None)]
    path_once = os.path.join(scratch, "merge-" + uuid.uuid4().hex)
    path_batches = os.path.join(scratch, "merge-" + uuid.uuid4().hex)
    append_batch(df, path_once)
    append_batch(df, path_once)
    for day in sorted({r[2] for r in rows}):
        append_batch(df.where(F.col("ingested_at") == day), path_batches)
    once = sorted(read_latest(spark, path_once, "order_id", "ingested_at").collect())
    batches = sorted(read_latest(spark, path_batches, "order_id", "ingested_at").collect())
    assert once == batches == latest
    compact(spark, path_batches, path_batches + "-compact", "order_id", "ingested_at")
    assert sorted(read_latest(spark, path_batches + "-compact", "order_id", "ingested_at").collect()) == latest


def test_rows_of_keys_that_come_once_are_not_shuffled_for_the_latest(spark, monkeypatch):
    day = F.timestamp_seconds(F.col("id") * 86400)
    rows = spark.range(0, 400, 1, 8).select(F.format_string("o%03d", F.col("id") % 390).alias("order_id"), day.alias("ingested_at"), (F.col("id") % 3).alias("part"))
    odd = spark.createDataFrame([(None, None, 0), ("late", None, 1)], "order_id string, ingested_at timestamp, part long")
    df = rows.union(odd).withColumn("task", F.spark_partition_id()).localCheckpoint()
    for within in ([], ["part"]):
        want = sorted(latest_by_key(df, "order_id", "ingested_at", within).collect(), key=repr)
        latest = latest_in_place(df, "order_id", "ingested_at", within)
        assert sorted(latest.collect(), key=repr) == want
        again = F.regexp_extract("order_id", r"\d+", 0).try_cast("int") < 10
        assert latest.where(~again & (F.col("task") != F.spark_partition_id())).count() == 0
        monkeypatch.setattr("ledgerline.operators.upsert.MAX_REPEATED_KEYS", 2)
        assert sorted(latest_in_place(df, "order_id", "ingested_at", within).collect(), key=repr) == want
        monkeypatch.undo()


def test_a_batch_without_a_column_loses_no_rows(spark, scratch):
    path = os.path.join(scratch, "merge-" + uuid.uuid4().hex)
    append_batch(spark.createDataFrame([("o1", "x", 1), ("o2", "y", 1)], "k string, v string, at int"), path)
    append_batch(spark.createDataFrame([("o2", 2), ("o3", 2)], "k string, at int"), path)
    rows = read_latest(spark, path, "k", "at").select("k", "v", "at").collect()
    assert sorted(rows, key=str) == sorted([("o1", "x", 1), ("o2", None, 2), ("o3", None, 2)], key=str)


def test_weighted_assign_matches_python_draws(spark):
    weights = [("a", 0.5), ("b", 0.3), ("c", 0.2)]
    keys = [f"k{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = dict(commerce.weighted_assign(df, "k", weights, seed=7, salt="w").collect())

    def label(k):
        u = int(hashlib.md5(f"7:w:{k}".encode()).hexdigest()[:8], 16) / 2**32
        return "a" if u < 0.5 else ("b" if u < 0.8 else "c")

    assert got == {k: label(k) for k in keys}
    share = sum(1 for v in got.values() if v == "a") / len(got)
    assert 0.45 < share < 0.55
