"""Streaming jobs over landing files the test writes: restarts neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid


from pyspark.sql import types as T

from ledgerline.contracts import column
from ledgerline.streaming import orders as streaming

# A cut-down orders contract for the test.
CONTRACT = T.StructType(
    [
        column("order_id", "string", nullable=False, key=True),
        column("order_date", "date"),
        column("order_status", "string"),
        column("final_amount", "decimal"),
    ]
)
SCHEMA = "order_id string, order_date string, order_status string, final_amount double, ingested_at timestamp"

# Made-up landed rows, in three arrivals; the last one is a year late for its month.
ARRIVALS = [
    [("o1", "2024-01-05", "Delivered", 10.10, dt.datetime(2024, 1, 6)),
     ("o2", "2024-01-07", "Cancelled", 5.00, dt.datetime(2024, 1, 8)),
     ("o1", "2024-01-05", "Delivered", 10.10, dt.datetime(2024, 1, 6))],
    [("o3", "2024-02-01", "Delivered", None, dt.datetime(2024, 2, 2)),
     ("o4", "bad-date", "Delivered", 7.25, dt.datetime(2024, 2, 3))],
    [("o5", "2024-01-20", "Delivered", 0.30, dt.datetime(2025, 1, 20))],
]


def land(spark, folder, i):
    spark.createDataFrame(ARRIVALS[i], SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch_{i:03d}"))


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    base = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    source, out, cp = base + "/landing", base + "/bronze", base + "/checkpoint"
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, source, 0)
    streaming.ingest_orders(spark, source + "/batch_*", schema, CONTRACT, out, cp)
    assert spark.read.parquet(out).count() == 3
    land(spark, source, 1)
    land(spark, source, 2)
    streaming.ingest_orders(spark, source + "/batch_*", schema, CONTRACT, out, cp)
    streaming.ingest_orders(spark, source + "/batch_*", schema, CONTRACT, out, cp)
    got = sorted(spark.read.parquet(out).select("order_id", "order_date").collect(), key=repr)
    want = sorted(
        [(r[0], dt.date.fromisoformat(r[1]) if r[1] != "bad-date" else None) for a in ARRIVALS for r in a],
        key=repr,
    )
    assert [tuple(r) for r in got] == want


def test_monthly_revenue_counts_late_rows_once(spark, scratch):
    base = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    source, out, cp = base + "/landing", base + "/monthly", base + "/checkpoint"
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, source, 0)
    land(spark, source, 1)
    streaming.maintain_monthly_revenue(spark, source + "/batch_*", schema, CONTRACT, out, cp)
    first = {r["month"]: (r["revenue"], r["orders"]) for r in spark.read.parquet(out).collect()}
    assert first == {"2024-01": (20.2, 2), "2024-02": (0.0, 0)}
    land(spark, source, 2)
    streaming.maintain_monthly_revenue(spark, source + "/batch_*", schema, CONTRACT, out, cp)
    streaming.maintain_monthly_revenue(spark, source + "/batch_*", schema, CONTRACT, out, cp)
    final = {r["month"]: (r["revenue"], r["orders"]) for r in spark.read.parquet(out).collect()}
    assert final == {"2024-01": (20.5, 3), "2024-02": (0.0, 0)}


def test_a_file_with_an_old_time_stamp_is_ingested(spark, scratch):
    base = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    source, out, cp = base + "/landing", base + "/bronze", base + "/checkpoint"
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, source, 0)
    streaming.ingest_orders(spark, source + "/batch_*", schema, CONTRACT, out, cp)
    land(spark, source, 1)
    for folder, _, names in os.walk(source + "/batch_001"):
        for name in names:
            os.utime(os.path.join(folder, name), (0, 0))
    streaming.ingest_orders(spark, source + "/batch_*", schema, CONTRACT, out, cp)
    assert spark.read.parquet(out).count() == 5


def test_monthly_totals_are_updated_by_many_tasks(spark, scratch, monkeypatch):
    base = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, base + "/landing", 0)
    runs, finish = [], streaming.finish_monthly

    def noted(batch):
        runs.append(batch.sparkSession.sparkContext.getLocalProperty("spark.jobGroup.id"))
        return finish(batch)

    monkeypatch.setattr(streaming, "finish_monthly", noted)
    streaming.maintain_monthly_revenue(spark, base + "/landing/batch_*", schema, CONTRACT, base + "/monthly", base + "/checkpoint")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(k) for job in tracker.getJobIdsForGroup(runs[0]) for k in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) == int(spark.conf.get("spark.sql.shuffle.partitions"))
