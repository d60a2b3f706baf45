"""Partitioned reads of source tables over JDBC (PostgreSQL, MySQL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on ``partition_column``.

    The column's bounds are read first with one pushed-down aggregate query, so each
    partition reads one contiguous key range and no executor pulls the whole table.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        )
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
