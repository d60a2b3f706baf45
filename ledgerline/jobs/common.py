"""Shared helpers of the jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame

from ledgerline.jobs.model import RetailTables
from ledgerline.sources import zones
from ledgerline.sources.zones import read_table, write_table


def publish(
    t: RetailTables, zone: str, name: str, df: DataFrame, order_by: list[Column] | None = None
) -> DataFrame:
    """Write ``df`` as the current table ``name`` of ``zone`` and return it read back (sorted if asked)."""
    path = write_table(df, t.lake.path(zone, name))
    zones.publish(t.spark, t.lake, [path])
    out = read_table(t.spark, path)
    return out.orderBy(*order_by) if order_by else out


def small_result(df: DataFrame, max_rows: int) -> DataFrame:
    """Compute a small result once and keep it as a local frame.

    For reports of a bounded number of rows (one per check or per table) that are both
    written and returned, so the work behind them runs once. More than ``max_rows`` rows
    is an error rather than a silent driver load.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, got more")
    return df.sparkSession.createDataFrame(rows, df.schema)


T = TypeVar("T")
# Most independent Spark jobs one stage submits at the same time.
MAX_CONCURRENT_JOBS = 4


def run_concurrently(tasks: Sequence[Callable[[], T]], workers: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Run independent actions (writes, small collects) as concurrent Spark jobs.

    Each task runs in its own thread, so the scheduler can overlap jobs that do not fill
    the cluster on their own. Results keep the order of ``tasks``; the first failure is
    raised after all tasks finish.
    """
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [f.result() for f in futures]
