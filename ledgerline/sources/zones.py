"""Lake zones on a shared file system: landing, bronze, silver, gold, quarantine, reports."""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

ZONES = ("bronze", "silver", "gold", "quarantine", "reports", "catalog")


@dataclass(frozen=True)
class Lake:
    """One run's folders, ``<root>/<zone>/<table>``, in the lake of its landing folder, ``base``."""

    root: str
    base: str

    @property
    def lineage(self) -> str:
        """The log that all runs of the lake append to."""
        return f"{self.base}/lineage"

    def keyed(self, table: str) -> str:
        """A table of current rows per key that all runs of the lake merge into."""
        return f"{self.base}/keyed/{table}"

    def path(self, zone: str, table: str) -> str:
        if zone not in ZONES:
            raise ValueError(f"unknown zone {zone!r}")
        return f"{self.root}/{zone}/{table}"


def new_run(base: str) -> Lake:
    """Folders of a new run. Runs never write to each other's, so earlier results stay readable."""
    return Lake(f"{base}/runs/{time.strftime('%Y%m%dT%H%M%S')}-{uuid4().hex[:8]}", base)


PUBLISHED = "published_ns long, name string, path string"


def publish(spark: SparkSession, lake: Lake, paths: Iterable[str]) -> None:
    """Make tables that a run has written the current ones, all at once, by a small file written last.

    Readers who already hold an earlier version can go on reading it.
    """
    now = time.time_ns()
    tables = [(now, path.removeprefix(lake.root + "/"), path) for path in paths if path.startswith(lake.root + "/")]
    if tables:
        spark.createDataFrame(tables, PUBLISHED).coalesce(1).write.json(f"{lake.base}/published/{uuid4().hex}")


def current_path(spark: SparkSession, base: str, zone: str, table: str) -> str:
    """Folder of the version of a table that was published last."""
    published = spark.read.schema(PUBLISHED).option("recursiveFileLookup", True).json(f"{base}/published")
    last = published.where(published.name == f"{zone}/{table}").orderBy(published.published_ns.desc()).first()
    if last is None:
        raise LookupError(f"{zone}/{table} has not been published in {base}")
    return last.path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the Parquet table at ``path`` with ``df``.

    Overwrite is a single distributed write; rerunning it gives the same table. Never
    pass a plan that reads ``path`` itself.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_quarantine_csv(df: DataFrame, path: str) -> str:
    """Write failing rows as headered CSV text, replacing old files even when there are none."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_json_report(df: DataFrame, path: str) -> str:
    """Persist a (small, already aggregated) report frame as JSON lines."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path
