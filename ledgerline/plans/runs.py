"""Stage jobs and the whole landing-to-gold run, each taking ``(spark, landing_dir)``."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import rules
from ledgerline.jobs.model import RetailTables
from ledgerline.operators.audit import LineageEntry, read_lineage, run_summary as summarise_runs
from ledgerline.plans import stages
from ledgerline.sources.landing import landing_file_audit as audit_files
from ledgerline.sources.zones import publish, read_table

# Landing entries a complete delivery holds.
EXPECTED_LANDING = [
    "customers_data",
    "products_data",
    "orders_data",
    "feedback_data",
    "memberships",
    "column_contracts",
    "review_lexicon",
]


def run_stage(t: RetailTables, run_id: str, stage) -> stages.StageResult:
    """Run one stage and log it; a failing stage is logged as failed before re-raising."""
    started = time.perf_counter()
    try:
        result = stage(t, run_id)
    except Exception as exc:
        stages.record(
            t,
            [LineageEntry(stage.__name__, run_id, [t.landing_dir], [], 0, 0, "failed",
                          f"{type(exc).__name__}: {exc}", time.perf_counter() - started)],
        )
        raise
    stages.record(t, [result.lineage])
    return result


def run_stages(t: RetailTables, *steps) -> tuple[str, list[stages.StageResult]]:
    """Run stages in order, then publish all tables that they wrote; returns the run's id and their results."""
    run_id = stages.new_run_id()
    results = [run_stage(t, run_id, step) for step in steps]
    publish(t.spark, t.lake, [path for result in results for path in result.lineage.outputs])
    return run_id, results


def govern_all_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Conform and mask the four landing tables into bronze with a compliance row each."""
    return run_stages(RetailTables(spark, landing_dir), stages.govern)[1][-1].summary


def landing_to_bronze(t: RetailTables) -> DataFrame:
    """Bring the four landing tables to bronze, and return their rows as one table.

    For landing files of any format and column order. ``table_name`` names a row's table; columns of the
    others are NULL. A table that can't be brought to bronze stops the job, so no row is lost unnoticed.
    """
    result = run_stages(t, stages.govern)[1][0]
    if result.lineage.status != "success":
        raise RuntimeError(f"not all tables reached bronze: {result.lineage.notes}")
    order = [rules.ORDERS, rules.CUSTOMERS, rules.PRODUCTS, rules.FEEDBACK]
    parts = [read_table(t.spark, t.lake.path("bronze", name)).select(F.lit(name).alias("table_name"), "*") for name in order]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def silver_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write bronze, then build and write the four silver tables from it; row counts."""
    return run_stages(RetailTables(spark, landing_dir), stages.govern, stages.build_silver)[1][-1].summary


def quality_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write bronze, then validate, score and quarantine each table; one row per table."""
    return run_stages(RetailTables(spark, landing_dir), stages.govern, stages.validate)[1][-1].summary


def catalog_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write bronze, then create and fully reload the catalog tables, parents first."""
    return run_stages(RetailTables(spark, landing_dir), stages.govern, stages.load_catalog)[1][-1].summary


def gold_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write bronze and silver, then build the nine gold tables from silver; row counts."""
    return run_stages(RetailTables(spark, landing_dir), stages.govern, stages.build_silver, stages.build_gold)[1][-1].summary


def run_landing_to_gold(t: RetailTables) -> tuple[str, DataFrame]:
    """Every stage in order, then all their tables are published; returns the run's id and a per-stage summary."""
    run_id, done = run_stages(t, stages.govern, stages.build_silver, stages.validate, stages.load_catalog, stages.build_gold)
    results = [result.lineage for result in done]
    summary = t.spark.createDataFrame(
        [(e.agent, e.status, e.rows_in, e.rows_out, round(e.elapsed_s, 3)) for e in results],
        "stage string, status string, rows_in long, rows_out long, elapsed_s double",
    )
    return run_id, summary


def landing_to_gold_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole run from landing through bronze, silver, quality, catalog and gold.

    A run writes to folders of its own and is published at its end. After a stop, the next run gives
    the same tables, and until then readers see the last whole one.
    """
    return run_landing_to_gold(RetailTables(spark, landing_dir))[1]


def lineage_append(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run every stage and return this run's lineage entries from the append-only log."""
    t = RetailTables(spark, landing_dir)
    run_id, _ = run_landing_to_gold(t)
    log = read_lineage(spark, t.lake.lineage)
    return log.where(F.col("run_id") == run_id).orderBy("timestamp")


def run_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per run: start, end, step count, failed steps, total step time and completion."""
    t = RetailTables(spark, landing_dir)
    return summarise_runs(t.raw("step_records"))


def landing_file_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each expected landing entry as present or missing, with its size in bytes."""
    return audit_files(spark, landing_dir, EXPECTED_LANDING)


# DuckDB SQL stating the expected run summary, over the step_records view.
RUN_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM step_records)
SELECT run_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS step_count,
  coalesce(list_sort(list_distinct(list(step) FILTER (WHERE status = 'failed'))), []) AS failed_steps,
  sum(elapsed_s::DECIMAL(26,6))::DOUBLE AS total_elapsed_s,
  coalesce(bool_or(agent = 'insight_agent' AND step = 'write_report' AND status = 'success'), false)
    AS completed
FROM s GROUP BY run_id
"""
