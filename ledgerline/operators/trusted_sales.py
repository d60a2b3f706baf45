"""Monthly sales per category from orders that pass their checks, refreshed batch by batch.

Order versions are stored by order month. When a version puts an order in another month, a marker with the
version's arrival time goes to the month it left. The last entry of an order within a month thus tells
whether it is still there, so a month can be rebuilt from its own partition alone. Each batch rebuilds only
the months it touched. Results are appended per month and the last refresh counts, so readers see a month
either as it was or as it is, and a stopped or repeated batch is simply applied again.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numeric import exact_sum_or_zero
from ledgerline.operators import quality
from ledgerline.operators.gold import CANCELLED, DELIVERED, RETURNED
from ledgerline.operators.movement import MONTH
from ledgerline.operators.upsert import latest_in_place
from ledgerline.rules import TableRules

# Month of orders whose date is missing.
NO_MONTH = "none"
STORED_KEY = ["order_id", "ingested_at", "order_month"]


@dataclass(frozen=True)
class TrustedSales:
    """The stored order versions, sales and quarantined orders below ``root``. One batch is applied at a time."""

    spark: SparkSession
    root: str

    def _versions(self, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def store(self, batch: DataFrame, staging: str) -> list[str]:
        """Add a batch of order versions, with ``ingested_at``; returns the months it touches, old and new."""
        month = F.coalesce(F.date_format("order_date", MONTH), F.lit(NO_MONTH))
        new = latest_in_place(batch, "order_id", "ingested_at").withColumns({"moved": F.lit(False), "order_month": month})
        stored = self._versions(new.schema).select(STORED_KEY)
        other = stored.select("order_id", F.col("ingested_at").alias("other_at"), F.col("order_month").alias("other_month"))
        newer, moved = F.col("ingested_at") > F.col("other_at"), F.col("order_month") != F.col("other_month")
        # Of the new versions, only those that move an order or are stored already.
        met = (
            new.select(STORED_KEY)
            .join(other, "order_id")
            .where(moved | (F.col("ingested_at") == F.col("other_at")))
            .select(
                "order_id",
                F.greatest("ingested_at", "other_at").alias("ingested_at"),
                moved.alias("moved"),
                F.when(newer, F.col("other_month")).otherwise(F.col("order_month")).alias("order_month"),
            )
            .distinct()
        )
        met.write.parquet(staging)
        staged = self.spark.read.parquet(staging)
        known, markers = staged.where(~F.col("moved")).select(STORED_KEY), staged.where(F.col("moved"))
        # Months are few, whatever the size of the batch.
        months = [row.order_month for row in new.select("order_month").union(markers.select("order_month")).distinct().collect()]
        added = new.join(known, STORED_KEY, "left_anti").unionByName(markers.join(stored, STORED_KEY, "left_anti"), allowMissingColumns=True)
        added.write.mode("append").partitionBy("order_month").parquet(f"{self.root}/versions")
        return months

    def refresh(self, months: list[str], contract: T.StructType, rules: TableRules, parents: dict[str, DataFrame]) -> None:
        """Judge the current orders of the given months anew, and replace these months' sales and quarantine."""
        if not months:
            return
        stored = self.spark.read.parquet(f"{self.root}/versions").where(F.col("order_month").isin(months))
        current = latest_in_place(stored, "order_id", "ingested_at", ["order_month"]).where(~F.col("moved")).select("order_month", *contract.names)
        flagged, checks = quality.flag_checks(current, contract, rules, parents)
        refreshed = self.spark.createDataFrame([(m,) for m in months], "order_month string").withColumn("refresh", F.lit(time.time_ns()))
        status = F.col("order_status")
        sales = (
            quality.clean_rows(flagged, checks, current.columns)
            .groupBy("order_month", "product_category")
            .agg(
                F.count(F.lit(1)).alias("total_orders"),
                *[F.count_if(status == s).alias(f"{s.lower()}_orders") for s in (DELIVERED, CANCELLED, RETURNED)],
                exact_sum_or_zero(F.when(status == DELIVERED, F.col("final_amount"))).alias("revenue_inr"),
            )
        )
        bad = quality.quarantine_rows(flagged, checks, current.columns)
        # A month that is left without rows keeps one empty row, which replaces what it had.
        for name, rows in (("quarantine", bad), ("sales", sales)):
            refreshed.join(rows, "order_month", "left").write.mode("append").parquet(f"{self.root}/{name}")

    def _latest(self, name: str, filled: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        last = rows.groupBy("order_month").agg(F.max("refresh").alias("refresh"))
        return rows.join(last, ["order_month", "refresh"], "left_semi").where(F.col(filled).isNotNull()).drop("refresh")

    def sales(self) -> DataFrame:
        """One row per month and category with orders that pass all checks."""
        return self._latest("sales", "total_orders").withColumnRenamed("order_month", "month")

    def quarantined(self) -> DataFrame:
        """Current orders that fail a check. A later version can mend an order and release it."""
        return self._latest("quarantine", "order_id").drop("order_month")
