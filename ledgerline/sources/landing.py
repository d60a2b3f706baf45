"""Landing-zone scans: Parquet or headered CSV files, plus an audit of which files arrived."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that stand for a missing value in CSV landing files, quoted or not.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


# Fields may hold line breaks and outer spaces, and doubled quotes for quotes.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Headers read at the same time.
HEADER_READERS = 16


def read_landing(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read landing table ``table`` from ``folder`` as ``<table>.<fmt>``, a file or a folder of files."""
    path = os.path.join(folder, f"{table}.{fmt}")
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_landing_csv(spark, [row.path for row in list_files(spark, path).select("path").collect()])
    raise ValueError(f"unsupported landing format {fmt!r}")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and time of change of each file at or below ``path``; contents aren't read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length", "modificationTime")


def read_files(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Read the given landing files of one table."""
    return read_landing_csv(spark, paths) if fmt == "csv" else spark.read.parquet(*paths)


def read_landing_csv(spark: SparkSession, paths: list[str], null_tokens: Sequence[str] = CSV_NULL_TOKENS) -> DataFrame:
    """Read headered CSV files as text columns, bound by the names in each file's own header.

    Every column stays a string, so identifiers such as ``007`` keep their leading zeros and the
    contract decides the types. Values equal to one of ``null_tokens`` become NULL. Files whose headers
    are the same are read together, whatever their number. A column that a file lacks is NULL there.
    Since fields may hold line breaks, each file is read by one task: land files of 100 to 500 MB.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = pool.map(lambda path: tuple(reader.csv(path).columns), paths)
    alike: dict[tuple[str, ...], list[str]] = {}
    for header, path in zip(headers, paths):
        if header:
            alike.setdefault(header, []).append(path)
    frames = [reader.csv(group) for group in alike.values()] or [spark.createDataFrame([], T.StructType())]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return df.select([F.when(~F.col(f"`{c}`").isin(list(null_tokens)), F.col(f"`{c}`")).alias(c) for c in df.columns])


def landing_file_audit(
    spark: SparkSession, folder: str, expected: Sequence[str]
) -> DataFrame:
    """Report each expected landing entry as present or missing, with its size in bytes.

    An entry ``name`` matches a file or folder called ``name`` or ``name.<extension>``
    directly under ``folder``; folders count all files below them. Only file metadata is
    listed (the binary-file source prunes the content column), so the audit never reads
    data. A missing entry is reported, not raised.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", "length")
    )
    root = folder.rstrip("/")
    # everything up to and including the folder itself, whatever URI scheme the listing uses
    rel = F.regexp_replace(F.col("path"), r"^.*?\Q" + root.split("://")[-1] + r"\E/", "")
    top = F.split(rel, "/").getItem(0)
    entry = F.regexp_replace(top, r"\.[A-Za-z0-9]+$", "")
    found = (
        listing.where(~F.element_at(F.split(rel, "/"), -1).startswith("_"))
        .where(~F.element_at(F.split(rel, "/"), -1).startswith("."))
        .select(entry.alias("entry"), F.col("length"))
        .groupBy("entry")
        .agg(F.sum("length").alias("size_bytes"), F.count("*").alias("file_count"))
    )
    wanted = spark.createDataFrame([(e,) for e in expected], "entry string")
    return (
        wanted.join(found, "entry", "left")
        .select(
            F.col("entry").alias("file_name"),
            F.col("size_bytes").isNotNull().alias("present"),
            F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes"),
            F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
        )
        .orderBy("file_name")
    )
