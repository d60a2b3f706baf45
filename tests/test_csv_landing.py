"""A landing folder of headered CSV files, contracts included, gives the same bronze tables as Parquet."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from conftest import rows_of_spark
from ledgerline import rules
from ledgerline.jobs.model import RetailTables
from ledgerline.plans import runs
from ledgerline.sources.landing import CSV_NULL_TOKENS

# Made-up reviews that are awkward in a CSV file.
AWKWARD = ["two\nlines", "win\r\ndows", 'a "quoted" word', "comma, comma", "back\\", "  spaces ", "#first", "007", "na", "NA", "null", ""]


def write_csv(df, path):
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    text.coalesce(1).write.option("header", True).option("escape", '"').option("quoteAll", True).option("emptyValue", "").option(
        "nullValue", ""
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def test_csv_landing_matches_parquet_landing(spark, small_dir, scratch):
    base = os.path.join(scratch, "landing-" + uuid.uuid4().hex[:8])
    csv_dir, parquet_dir = base + "-csv", base + "-parquet"
    for t in [*rules.RETAIL_TABLES, "column_contracts"]:
        df = spark.read.parquet(os.path.join(small_dir, f"{t}.parquet"))
        if t == rules.FEEDBACK:
            extra = spark.createDataFrame([(f"FB-{k:012d}", review) for k, review in enumerate(AWKWARD)], "feedback_id string, product_review string")
            df = df.unionByName(extra, allowMissingColumns=True)
        write_csv(df, os.path.join(csv_dir, f"{t}.csv"))
        known = [F.when(~F.col(c).isin(CSV_NULL_TOKENS), F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes]
        (df if t == "column_contracts" else df.select(known)).write.parquet(os.path.join(parquet_dir, f"{t}.parquet"))
    from_parquet, from_csv = RetailTables(spark, parquet_dir), RetailTables(spark, csv_dir, fmt="csv")
    for t in rules.RETAIL_TABLES:
        assert rows_of_spark(from_csv.bronze(t)) == rows_of_spark(from_parquet.bronze(t)), t
    _, summary = runs.run_landing_to_gold(from_csv)
    assert summary.count() == 5
