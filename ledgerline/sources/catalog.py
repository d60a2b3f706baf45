"""Catalog tables that follow their contracts, fully reloaded from bronze."""

from __future__ import annotations

import re
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One reload at a time points a table to its new files.
_POINTING = Lock()


def safe_identifier(text: str) -> str:
    """A catalog identifier made of letters, digits and underscores."""
    return re.sub(r"[^A-Za-z0-9_]", "_", text)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{safe_identifier(namespace)}`")


def null_violations(df: DataFrame, contract: T.StructType) -> DataFrame:
    """One row: source row count and rows with NULL in any non-nullable column."""
    bad = reduce(lambda a, b: a | b, [F.col(f"`{f.name}`").isNull() for f in contract if not f.nullable], F.lit(False))
    return df.agg(F.count(F.lit(1)).alias("source_rows"), F.count_if(bad).alias("null_violations"))


def full_reload(df: DataFrame, table: str, contract: T.StructType, folder: str) -> None:
    """Make ``df`` the whole content of ``table``, with the contract's columns, order and types.

    The rows are written to a new ``folder`` first. Only then is the table defined anew over it, so
    it follows a changed contract, and readers of the old files aren't disturbed.
    """
    spark = df.sparkSession
    df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in contract]).write.parquet(folder)
    with _POINTING:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=folder, source="parquet", schema=contract)
