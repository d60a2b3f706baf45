"""Landing readers and sinks on files the tests write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import types as T

from ledgerline.contracts import column
from ledgerline.operators.conform import conform_columns
from ledgerline.sources.landing import landing_file_audit, read_landing_csv


def test_csv_binds_by_name_and_keeps_text(spark, scratch):
    folder = os.path.join(scratch, "csv-" + uuid.uuid4().hex[:8])
    os.makedirs(folder)
    path = os.path.join(folder, "products_data.csv")
    # A made-up landing file: reordered header, one extra and one missing column.
    with open(path, "w", encoding="utf-8") as f:
        f.write('retail_price_per_unit,product_id,extra,product_name\n')
        f.write('12.5,007,x,"Mug ""Large"""\n')
        f.write(',008,y,\n')
    contract = T.StructType(
        [
            column("product_id", "string", nullable=False, key=True),
            column("product_name", "string"),
            column("product_category", "string"),
            column("retail_price_per_unit", "decimal"),
        ]
    )
    bronze, report = conform_columns(read_landing_csv(spark, [path]), contract)
    assert bronze.columns == ["product_id", "product_name", "product_category", "retail_price_per_unit"]
    rows = sorted(bronze.collect())
    assert rows[0] == ("007", 'Mug "Large"', None, 12.5)
    assert rows[1] == ("008", None, None, None)
    assert report.missing_columns == ("product_category",)
    assert report.extra_columns == ("extra",)
    assert len(report.warnings) == 2


def test_file_audit_reports_missing_entries(spark, small_dir):
    rows = {r["file_name"]: r for r in landing_file_audit(spark, small_dir, ["orders_data", "nothing_here"]).collect()}
    assert rows["orders_data"]["present"] and rows["orders_data"]["size_bytes"] > 0
    assert not rows["nothing_here"]["present"] and rows["nothing_here"]["size_bytes"] == 0


def test_file_audit_counts_folders_as_one_entry(spark, scratch):
    folder = os.path.join(scratch, "audit-" + uuid.uuid4().hex[:8])
    spark.range(100).repartition(3).write.parquet(os.path.join(folder, "orders_data.parquet"))
    with open(os.path.join(folder, "products_data.csv"), "w", encoding="utf-8") as f:
        f.write("product_id\nPRD-001\n")
    rows = {
        r["file_name"]: r
        for r in landing_file_audit(spark, folder, ["orders_data", "products_data", "customers_data"]).collect()
    }
    assert rows["orders_data"]["present"] and rows["orders_data"]["file_count"] == 3
    assert rows["products_data"]["present"] and rows["products_data"]["size_bytes"] == len("product_id\nPRD-001\n")
    assert not rows["customers_data"]["present"]
