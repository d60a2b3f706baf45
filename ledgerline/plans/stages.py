"""The stages of a landing-to-gold run, each reading the zone the previous one wrote.

    landing ─ govern ─> bronze ─┬─ enrich ─> silver ─ aggregate ─> gold + snapshot
                                ├─ validate ─> check report, scores, quarantine
                                └─ load ─> catalog tables

Every stage replaces its outputs, so a stopped run is resumed by running it again, and
two runs over the same landing files leave the same tables. Each stage returns a small
summary frame and a lineage entry with row counts measured while writing.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline import rules
from ledgerline.jobs.bronze import write_bronze
from ledgerline.jobs.gold import GOLD_TABLES, snapshot_from
from ledgerline.jobs.model import RetailTables
from ledgerline.jobs.common import run_concurrently, small_result
from ledgerline.jobs.quality import error_row, loadable_parents, table_scores
from ledgerline.operators import quality, silver
from ledgerline.operators.audit import LineageEntry, append_lineage
from ledgerline.sources import catalog
from ledgerline.sources.zones import read_table, write_json_report, write_quarantine_csv, write_table

SILVER_TABLES = ["orders_enriched", "customers_clean", "products_clean", "feedback_enriched"]


class ZoneTables(RetailTables):
    """Retail tables whose bronze and silver frames are read from the written zones."""

    def bronze(self, table: str) -> DataFrame:
        return read_table(self.spark, self.lake.path("bronze", table))

    def orders_enriched(self) -> DataFrame:
        return read_table(self.spark, self.lake.path("silver", "orders_enriched"))

    def customers_clean(self) -> DataFrame:
        return read_table(self.spark, self.lake.path("silver", "customers_clean"))

    def products_clean(self) -> DataFrame:
        return read_table(self.spark, self.lake.path("silver", "products_clean"))

    def feedback_enriched(self) -> DataFrame:
        return read_table(self.spark, self.lake.path("silver", "feedback_enriched"))


@dataclass
class StageResult:
    summary: DataFrame
    lineage: LineageEntry


def rows_in_zone(t: RetailTables, zone: str, tables: list[str]) -> int:
    """Rows that a stage finds in its input tables, counted from their Parquet footers."""
    return sum(read_table(t.spark, t.lake.path(zone, name)).count() for name in tables)


def new_run_id() -> str:
    return time.strftime("run_%Y%m%dT%H%M%S_") + uuid.uuid4().hex[:8]


def govern(t: RetailTables, run_id: str) -> StageResult:
    """Conform and mask every landing table into bronze; a failing table does not stop the rest."""
    spark = t.spark
    started = time.perf_counter()
    t.contracts

    def govern_table(table: str) -> tuple:
        try:
            r = write_bronze(t, table)
            return (table, r.rows_in, r.rows_out, list(r.masked_columns), sorted(r.extra_columns),
                    sorted(r.missing_columns), "success", r.path, json.dumps(r.lost_values))
        except Exception as exc:  # a failed table is recorded, not fatal
            return (table, 0, 0, [], [], [], "failed", "", f"{type(exc).__name__}: {exc}")

    records = run_concurrently([lambda tb=table: govern_table(tb) for table in rules.RETAIL_TABLES])
    compliant = all(r[6] == "success" for r in records)
    summary = spark.createDataFrame(
        [(*r[:7], compliant) for r in records],
        "table_name string, rows_in long, rows_out long, pii_cols_masked array<string>, "
        "extra_columns array<string>, missing_columns array<string>, status string, compliant boolean",
    )
    write_json_report(summary, t.lake.path("reports", "compliance"))
    entry = LineageEntry(
        agent="governance",
        run_id=run_id,
        inputs=[f"{t.landing_dir}/{name}" for name in rules.RETAIL_TABLES],
        outputs=[r[7] for r in records if r[7]] + [t.lake.path("reports", "compliance")],
        rows_in=sum(r[1] for r in records),
        rows_out=sum(r[2] for r in records),
        status="success" if compliant else ("failed" if not any(r[6] == "success" for r in records) else "partial"),
        notes="; ".join(f"{r[0]}: {r[8]}" for r in records if r[6] != "success"),
        elapsed_s=time.perf_counter() - started,
    )
    return StageResult(summary, entry)


def build_silver(t: RetailTables, run_id: str) -> StageResult:
    """Build the four silver tables from the bronze zone and write them."""
    spark = t.spark
    started = time.perf_counter()
    z = ZoneTables(spark, t.landing_dir, t.fmt, t.as_of, t.lake)
    frames = {
        "orders_enriched": silver.orders_enriched(z.orders, z.customers, z.products),
        "customers_clean": silver.customers_clean(z.customers, z.as_of),
        "products_clean": silver.products_clean(z.products),
        "feedback_enriched": silver.feedback_enriched(z.feedback, z.orders),
    }
    def write_silver(name: str, df: DataFrame) -> tuple:
        obs = Observation(f"silver_{name}")
        write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), t.lake.path("silver", name))
        return (name, int(obs.get["rows"]), len(df.columns))

    rows = run_concurrently([lambda n=name, d=frame: write_silver(n, d) for name, frame in frames.items()])
    summary = spark.createDataFrame(rows, "table_name string, row_count long, column_count int")
    entry = LineageEntry(
        "silver_build", run_id,
        [t.lake.path("bronze", n) for n in rules.RETAIL_TABLES],
        [t.lake.path("silver", n) for n in SILVER_TABLES],
        rows_in=rows_in_zone(t, "bronze", rules.RETAIL_TABLES), rows_out=sum(r[1] for r in rows), status="success",
        elapsed_s=time.perf_counter() - started,
    )
    return StageResult(summary, entry)


def validate(t: RetailTables, run_id: str) -> StageResult:
    """Check, score and quarantine the four bronze tables, parents first."""
    spark = t.spark
    started = time.perf_counter()
    z = ZoneTables(spark, t.landing_dir, t.fmt, t.as_of, t.lake)
    reports = []
    per_table = []
    for pos, table in enumerate(rules.RETAIL_TABLES, start=1):
        try:
            results, bad_rows = _validate_table(z, table)
            reports.append(
                results.select(F.lit(table).alias("table_name"), F.lit(pos).alias("table_position"), "*")
            )
        except Exception as exc:  # a table that cannot be validated is reported, not fatal
            reports.append(error_row(spark, table, pos, exc))
            bad_rows = None
        per_table.append((table, pos, bad_rows))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    nested = report.groupBy("table_name", "table_position").agg(
        F.sort_array(F.collect_list(F.struct(*quality.RESULT_COLUMNS))).alias("checks")
    )
    write_json_report(nested, t.lake.path("reports", "quality_report"))
    scores = table_scores(report)
    overall = quality.overall_score(scores).select("overall_score")
    counts = report.groupBy("table_name").agg(F.max("total_rows").alias("rows_validated"))
    bad = spark.createDataFrame(per_table, "table_name string, table_position int, bad_rows long")
    summary = (
        bad.join(counts, "table_name", "left").join(scores.drop("table_position"), "table_name", "left")
        .crossJoin(overall)
        .select("table_name", "rows_validated", "total_checks", "failed_checks", "bad_rows",
                "dq_score", "overall_score", "table_position")
        .orderBy("table_position")
        .drop("table_position")
    )
    summary = small_result(summary, len(rules.RETAIL_TABLES))
    entry = LineageEntry(
        "quality", run_id,
        [t.lake.path("bronze", n) for n in rules.RETAIL_TABLES],
        [t.lake.path("quarantine", n) for n in rules.RETAIL_TABLES] + [t.lake.path("reports", "quality_report")],
        rows_in=rows_in_zone(t, "bronze", [name for name, _, bad_rows in per_table if bad_rows is not None]), rows_out=sum(r[2] or 0 for r in per_table),
        status="success" if all(r[2] is not None for r in per_table) else "partial",
        elapsed_s=time.perf_counter() - started,
    )
    return StageResult(summary, entry)


def _validate_table(z: RetailTables, table: str) -> tuple[DataFrame, int]:
    """Check results and quarantined row count of one bronze table.

    Bronze is read once for the counts and once for the quarantine. The key sets that the flags
    need are checkpointed, so only the scan is repeated.
    """
    bronze = z.bronze(table)
    parents = loadable_parents(z, table)
    flagged, specs = quality.flag_checks(bronze, z.contracts[table], rules.RETAIL_RULES[table], parents)
    results = small_result(quality.check_results(flagged, specs), len(specs))
    obs = Observation(f"quarantine_{table}")
    bad = quality.quarantine_rows(flagged, specs, bronze.columns).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_quarantine_csv(bad, z.lake.path("quarantine", table))
    return results, int(obs.get["rows"])


def catalog_namespace(t: RetailTables) -> str:
    return catalog.safe_identifier("retail_" + t.lake.base.rsplit("/", 1)[-1])


def load_catalog(t: RetailTables, run_id: str) -> StageResult:
    """Create each contract table and fully reload it from bronze, parents first.

    A table with NULLs in a non-nullable column is rejected and keeps its rows.
    """
    spark = t.spark
    started = time.perf_counter()
    z = ZoneTables(spark, t.landing_dir, t.fmt, t.as_of, t.lake)
    ns = catalog_namespace(t)
    catalog.ensure_namespace(spark, ns)
    rows = []
    for table in rules.RETAIL_TABLES:
        contract = z.contracts[table]
        name = f"`{ns}`.`{catalog.safe_identifier(table)}`"
        bronze = z.bronze(table)
        stats = catalog.null_violations(bronze, contract).first()
        source_rows, violations = int(stats["source_rows"]), int(stats["null_violations"])
        status = "loaded" if violations == 0 else "rejected"
        if status == "loaded":
            catalog.full_reload(bronze, name, contract, f"{t.lake.path('catalog', table)}/{run_id}")
        elif not spark.catalog.tableExists(name):
            catalog.full_reload(bronze.limit(0), name, contract, f"{t.lake.path('catalog', table)}/{run_id}")
        loaded = spark.table(name).count()
        rows.append((table, source_rows, violations, status, loaded, loaded == source_rows))
    summary = spark.createDataFrame(
        rows,
        "table_name string, source_rows long, null_violations long, status string, "
        "loaded_rows long, matches boolean",
    )
    entry = LineageEntry(
        "catalog_load", run_id,
        [t.lake.path("bronze", n) for n in rules.RETAIL_TABLES],
        [f"{ns}.{n}" for n in rules.RETAIL_TABLES],
        rows_in=sum(r[1] for r in rows), rows_out=sum(r[4] for r in rows),
        status="success" if all(r[3] == "loaded" for r in rows) else "partial",
        notes="; ".join(f"{r[0]} rejected: {r[2]} rows with NULL in required columns" for r in rows if r[3] != "loaded"),
        elapsed_s=time.perf_counter() - started,
    )
    return StageResult(summary, entry)


def build_gold(t: RetailTables, run_id: str) -> StageResult:
    """Build the nine gold tables from the silver zone, write them and the snapshot report."""
    spark = t.spark
    started = time.perf_counter()
    z = ZoneTables(spark, t.landing_dir, t.fmt, t.as_of, t.lake)
    def write_gold(name: str) -> tuple:
        obs = Observation(f"gold_{name}")
        path = write_table(GOLD_TABLES[name](z).observe(obs, F.count(F.lit(1)).alias("rows")), t.lake.path("gold", name))
        return (name, int(obs.get["rows"]), path)

    done = run_concurrently([lambda n=name: write_gold(n) for name in GOLD_TABLES])
    rows = [(name, n) for name, n, _ in done]
    written = {name: read_table(spark, path) for name, _, path in done}
    snap = snapshot_from(z, written)
    snap_path = write_table(snap, t.lake.path("gold", "metrics_snapshot"))
    write_json_report(read_table(spark, snap_path), t.lake.path("reports", "metrics_snapshot"))
    summary = spark.createDataFrame(rows, "table_name string, row_count long")
    entry = LineageEntry(
        "insight", run_id,
        [t.lake.path("silver", n) for n in SILVER_TABLES],
        [t.lake.path("gold", n) for n in GOLD_TABLES] + [t.lake.path("gold", "metrics_snapshot"), t.lake.path("reports", "metrics_snapshot")],
        rows_in=rows_in_zone(t, "silver", SILVER_TABLES), rows_out=sum(r[1] for r in rows), status="success",
        elapsed_s=time.perf_counter() - started,
    )
    return StageResult(summary, entry)


def record(t: RetailTables, entries: list[LineageEntry]) -> None:
    append_lineage(t.spark, t.lake.lineage, entries)
