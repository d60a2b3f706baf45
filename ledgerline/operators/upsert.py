"""Keep one current row per key, later arrivals replacing earlier ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.session import checkpoint_dir

log = logging.getLogger(__name__)


def latest_by_key(df: DataFrame, key: str, order_col: str, within: Sequence[str] = ()) -> DataFrame:
    """The row with the greatest ``order_col`` for each non-NULL ``key`` (per value of ``within``, if given).

    ``max_by`` is a partial aggregate, so each task reduces its rows per key before the
    shuffle and a hot key never gathers all its versions in one place. Rows equal in key
    and ``order_col`` are expected to be identical copies.
    """
    latest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, *within)
        .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in df.columns]), F.col(order_col)).alias("__row"))
    )
    return latest.select("__row.*")


# Most repeated keys that are broadcast, each as a hash of eight bytes.
MAX_REPEATED_KEYS = 2_000_000


def latest_in_place(df: DataFrame, key: str, order_col: str, within: Sequence[str] = ()) -> DataFrame:
    """The rows of :func:`latest_by_key`, for frames in which few keys repeat.

    Only hashes of the keys are shuffled to find the repeated ones, and then the rows of these. All other
    rows stay where they are, so the result can be read several times, with only the columns needed. If
    too many keys repeat, the latest rows are computed once and checkpointed.
    """
    checkpoint_dir(df.sparkSession)
    hashed = df.where(F.col(key).isNotNull()).withColumn("__key", F.xxhash64(key, *within))
    counts = hashed.groupBy("__key").agg(F.count(F.lit(1)).alias("__rows"), F.count(order_col).alias("__ordered"))
    repeated = counts.where((F.col("__rows") > 1) | (F.col("__ordered") == 0)).select("__key").checkpoint()
    if repeated.limit(MAX_REPEATED_KEYS + 1).count() > MAX_REPEATED_KEYS:
        return latest_by_key(df, key, order_col, within).checkpoint()
    once = hashed.join(F.broadcast(repeated), "__key", "left_anti").drop("__key")
    more = hashed.join(F.broadcast(repeated), "__key", "left_semi").drop("__key")
    return once.unionByName(latest_by_key(more, key, order_col, within))


def append_batch(batch: DataFrame, table_path: str) -> None:
    """Add a batch of row versions to a keyed table; nothing that is there is rewritten.

    Each batch has a folder of its own, so batches can arrive at the same time, and adding one
    twice changes nothing for readers.
    """
    batch.write.parquet(f"{table_path}/{uuid4().hex}")


def unmerged_files(files: DataFrame, log_path: str) -> list[Row]:
    """The landing files that the log at ``log_path`` doesn't list with the same size and time of change."""
    try:
        merged = files.sparkSession.read.schema(files.schema).option("recursiveFileLookup", True).parquet(log_path)
        files = files.join(merged, files.columns, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return files.collect()


def read_latest(spark: SparkSession, table_path: str, key: str, order_col: str) -> DataFrame:
    """The current row of each key over all batches. A column that a batch lacks is NULL in its rows."""
    versions = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(table_path)
    return latest_by_key(versions, key, order_col)


def compact(spark: SparkSession, table_path: str, new_path: str, key: str, order_col: str, contract: StructType | None = None) -> None:
    """Write the current rows as the first batch of a new keyed table, to read from instead.

    Give the current ``contract`` for a table that was filled with :func:`append_under_contract`.
    """
    if contract is None:
        append_batch(read_latest(spark, table_path, key, order_col), new_path)
    else:
        append_under_contract(read_under_contract(spark, table_path, contract, key, order_col), new_path)


def _by_contract(spark: SparkSession, table_path: str) -> list[DataFrame]:
    """The stored row versions, one frame for each contract they were stored under, oldest first."""
    found: list[DataFrame] = []
    while True:
        folder = f"{table_path}/contract-{len(found) + 1}"
        try:
            found.append(spark.read.option("recursiveFileLookup", True).parquet(folder))
        except AnalysisException as error:
            # A write that was stopped can leave a folder without files.
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return found


def contract_changes(old: dict[str, str], new: dict[str, str]) -> list[str]:
    """What differs between two contracts, given as the type of each column."""
    added = [f"added {c} {new[c]}" for c in new if c not in old]
    dropped = [f"dropped {c}" for c in old if c not in new]
    return added + dropped + [f"retyped {c} from {old[c]} to {new[c]}" for c in new if old.get(c, new[c]) != new[c]]


def append_under_contract(batch: DataFrame, table_path: str) -> list[str]:
    """Add a batch of row versions to a keyed table whose columns may have changed since the last one.

    Batches with the same columns and types share a folder, so stored rows are never rewritten when
    the contract changes. Returns what is new in a contract not seen before, after a warning about it.
    """
    known = [dict(part.dtypes) for part in _by_contract(batch.sparkSession, table_path)]
    now, changes = dict(batch.dtypes), []
    if now not in known:
        changes = contract_changes(known[-1], now) if known else []
        for change in changes:
            log.warning("contract of %s: %s", table_path, change)
        known.append(now)
    append_batch(batch, f"{table_path}/contract-{known.index(now) + 1}")
    return changes


def read_under_contract(spark: SparkSession, table_path: str, contract: StructType, key: str, order_col: str) -> DataFrame:
    """The current row of each key, whatever contract it was stored under, with the columns of ``contract``.

    Columns that a row was stored without are NULL, and so are values that don't fit a new type. Of
    copies that are equal in ``order_col``, the one under the oldest contract counts, so that merging
    an early batch once more changes nothing.
    """
    versions = []
    for age, part in enumerate(_by_contract(spark, table_path)):
        columns = [(F.col(f"`{c.name}`") if c.name in part.columns else F.lit(None)).try_cast(c.dataType).alias(c.name) for c in contract]
        versions.append(part.select(*columns, F.struct(F.col(order_col), F.lit(-age)).alias("__order")))
    if not versions:
        return spark.createDataFrame([], contract)
    return latest_by_key(reduce(DataFrame.unionByName, versions), key, "__order").drop("__order")
