"""Table contracts as Spark schemas.

A contract table lists the columns that each landing table must have. Each contract becomes a
``StructType``: types, order and nullability are the schema's own, and a field's metadata say whether
it is the primary key and what kind of personal data it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPES = {
    "string": T.StringType(),
    "integer": T.LongType(),
    "decimal": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def column(name: str, dtype: str, nullable: bool = True, pii_type: str | None = None, key: bool = False) -> T.StructField:
    """One contract column. ``dtype`` is a name from ``TYPES``."""
    return T.StructField(name, TYPES[dtype], nullable, {"pii_type": pii_type, "key": key})


def primary_key(contract: T.StructType) -> str | None:
    return next((f.name for f in contract if f.metadata.get("key")), None)


def load_contracts(rows: DataFrame) -> dict[str, T.StructType]:
    """The contract of each table, from one row per column.

    Flags and positions may be text, as in CSV files. A column tagged as personal data without a known
    kind keeps an empty kind, which no masker accepts, so it can't pass unmasked.
    """
    flag = {name: F.coalesce(F.trim(F.col(name).cast("string")).try_cast("boolean"), F.lit(False)) for name in ("nullable", "pii", "is_primary_key")}
    columns = rows.select(
        "table_name",
        F.col("position").cast("double").alias("position"),
        "column_name",
        "dtype",
        flag["nullable"],
        F.when(flag["pii"], F.coalesce("pii_type", F.lit(""))),
        flag["is_primary_key"],
    )
    fields: dict[str, list[T.StructField]] = {}
    for table, _, *details in sorted(columns.collect(), key=lambda row: row[:2]):
        fields.setdefault(table, []).append(column(*details))
    contracts = {table: T.StructType(columns) for table, columns in fields.items()}
    for table, contract in contracts.items():
        if sum(f.metadata["key"] for f in contract) > 1:
            raise ValueError(f"table {table}: more than one primary-key column")
    return contracts
