"""Audit trail: lineage entries per stage and run summaries from step records."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numeric import exact_sum

LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("agent", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
        T.StructField("outputs", T.ArrayType(T.StringType())),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("elapsed_s", T.DoubleType()),
    ]
)

# Decimal places kept when adding step durations exactly.
ELAPSED_SCALE = 6
# Step after which a run counts as completed.
FINAL_AGENT = "insight_agent"
FINAL_STEP = "write_report"


@dataclass
class LineageEntry:
    agent: str
    run_id: str
    inputs: list[str]
    outputs: list[str]
    rows_in: int
    rows_out: int
    status: str
    notes: str = ""
    elapsed_s: float = 0.0
    timestamp: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))

    def as_row(self) -> tuple:
        return (
            self.agent,
            self.run_id,
            self.timestamp.replace(tzinfo=None),
            self.inputs,
            self.outputs,
            int(self.rows_in),
            int(self.rows_out),
            self.status,
            self.notes,
            float(self.elapsed_s),
        )


def append_lineage(spark: SparkSession, path: str, entries: list[LineageEntry]) -> None:
    """Append stage entries to the lineage log; earlier entries are never rewritten.

    Each call writes a folder of its own, so runs can append at the same time.
    """
    if not entries:
        return
    rows = spark.createDataFrame([e.as_row() for e in entries], LINEAGE_SCHEMA)
    rows.coalesce(1).write.parquet(f"{path}/{uuid4().hex}")


def read_lineage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINEAGE_SCHEMA).option("recursiveFileLookup", True).parquet(path)


def run_summary(steps: DataFrame) -> DataFrame:
    """Per run: start, end, step count, failed steps, total step time and completion.

    Identical repeated step rows count once. The per-run aggregate is a partial
    aggregation; the failed-step list holds distinct step names only, a small set per run.
    """
    distinct = steps.distinct()
    failed = F.col("status") == F.lit("failed")
    final = (
        (F.col("agent") == F.lit(FINAL_AGENT))
        & (F.col("step") == F.lit(FINAL_STEP))
        & (F.col("status") == F.lit("success"))
    )
    return distinct.groupBy("run_id").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("step_count"),
        F.sort_array(F.collect_set(F.when(failed, F.col("step")))).alias("failed_steps"),
        exact_sum(F.col("elapsed_s"), ELAPSED_SCALE).alias("total_elapsed_s"),
        F.coalesce(F.max(final), F.lit(False)).alias("completed"),
    )
