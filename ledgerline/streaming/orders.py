"""Incremental ingestion of landed order files with Structured Streaming.

Landing files are picked up oldest first, a bounded number per micro-batch. Progress
(which files were read) and any aggregation state live in the query's checkpoint folder,
so a query stopped at any point and started again resumes where it stopped: the file
sink commits each batch exactly once, and stateful aggregates are restored rather than
recounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import year_month
from ledgerline.functions.numeric import MONEY_SCALE, r2
from ledgerline.operators.conform import conform_with_passthrough

# Column kept from landing: when the row arrived.
ARRIVAL_COLUMN = "ingested_at"
# By default a file stream skips files a week older than the newest it has seen. Landed files may be
# late by any time, and all of them count.
MAX_FILE_AGE = "36500d"


def landed_orders(
    spark: SparkSession, source: str, landing_schema: T.StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """A stream of landed order rows, oldest files first."""
    return (
        spark.readStream.schema(landing_schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source)
    )


def conformed_orders(stream: DataFrame, contract: T.StructType) -> DataFrame:
    """Landed rows conformed to the orders contract, with their arrival time kept."""
    return conform_with_passthrough(stream, contract, [ARRIVAL_COLUMN])


def ingest_orders(
    spark: SparkSession,
    source: str,
    landing_schema: T.StructType,
    contract: T.StructType,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> int:
    """Append every landed file not yet ingested to the bronze table, then stop.

    Returns the number of micro-batches run. Running it again after new files land (or
    after a stop) appends only what was not committed before.
    """
    stream = conformed_orders(landed_orders(spark, source, landing_schema, max_files_per_trigger), contract)
    query = (
        stream.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return len(query.recentProgress)


def monthly_revenue_updates(stream: DataFrame) -> DataFrame:
    """Running delivered revenue and counted orders per order month.

    No watermark is set: rows may arrive hundreds of days late and must still count for
    their month. The state holds one small row per month, so it stays bounded by the
    number of months, not by the number of orders.
    """
    delivered = stream.where(
        (F.col("order_status") == F.lit("Delivered")) & F.col("order_date").isNotNull()
    )
    return delivered.groupBy(year_month(F.col("order_date")).alias("month")).agg(
        F.sum(F.col("final_amount").try_cast(f"decimal({20 + MONEY_SCALE},{MONEY_SCALE})")).alias(
            "revenue_exact"
        ),
        F.count("final_amount").alias("orders"),
    )


def finish_monthly(df: DataFrame) -> DataFrame:
    """Rounded monthly revenue table from the running totals."""
    return df.select(
        "month",
        r2(F.coalesce(F.col("revenue_exact").cast("double"), F.lit(0.0))).alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
    )


def maintain_monthly_revenue(
    spark: SparkSession,
    source: str,
    landing_schema: T.StructType,
    contract: T.StructType,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> int:
    """Keep the monthly revenue table up to date with every landed file, then stop.

    Each micro-batch emits the complete, small per-month result, which replaces the
    table; replaying a batch after a failure therefore writes the same table again. The
    rows are brought together by a shuffle, so the state is still updated by many tasks.
    """
    stream = conformed_orders(landed_orders(spark, source, landing_schema, max_files_per_trigger), contract)

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        finish_monthly(batch).repartition(1).write.mode("overwrite").parquet(table_path)

    query = (
        monthly_revenue_updates(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_table)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return len(query.recentProgress)
