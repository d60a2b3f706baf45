"""Conform landing tables to their contracts and mask personal data (the bronze step).

Conforming is a single projection per table: columns are bound by name, missing ones are
added as typed NULLs, extra ones dropped, values coerced to the contract type, and
personal-data columns masked. No row is dropped or deduplicated and nothing shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import to_contract_date
from ledgerline.functions.masking import masker_for

# Text that counts as true and false when a landing file carries booleans as text.
TRUE_TEXT = ["true", "1"]
FALSE_TEXT = ["false", "0"]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class ConformReport:
    missing_columns: tuple[str, ...]
    extra_columns: tuple[str, ...]
    masked_columns: tuple[str, ...]

    @property
    def warnings(self) -> list[str]:
        out = [f"missing column {c} added as NULL" for c in self.missing_columns]
        out += [f"extra column {c} dropped" for c in self.extra_columns]
        return out


def _whole_number(x: Column) -> Column:
    """A double that holds a whole number in the long range, as long; otherwise NULL."""
    ok = (~F.isnan(x)) & (x == F.floor(x)) & (F.abs(x) < F.lit(9.2e18))
    return F.when(ok, x.cast("long"))


def coerce(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert a landing column to its contract type, turning unusable values into NULL."""
    if isinstance(target, T.StringType):
        return col if isinstance(source, T.StringType) else col.cast("string")
    if isinstance(target, T.LongType):
        if isinstance(source, _INTEGRAL):
            return col.cast("long")
        if isinstance(source, _FRACTIONAL):
            return _whole_number(col.cast("double"))
        if isinstance(source, T.StringType):
            text = F.trim(col)
            return F.coalesce(text.try_cast("long"), _whole_number(text.try_cast("double")))
        if isinstance(source, T.BooleanType):
            return col.cast("long")
        return col.try_cast("long")
    if isinstance(target, T.DoubleType):
        if isinstance(source, (*_INTEGRAL, *_FRACTIONAL)):
            x = col.cast("double")
        else:
            x = F.trim(col.cast("string")).try_cast("double")
        return F.when(~F.isnan(x), x)
    if isinstance(target, T.BooleanType):
        if isinstance(source, T.BooleanType):
            return col
        if isinstance(source, (*_INTEGRAL, *_FRACTIONAL)):
            return F.when(col == 1, F.lit(True)).when(col == 0, F.lit(False))
        text = F.lower(F.trim(col.cast("string")))
        return F.when(text.isin(TRUE_TEXT), F.lit(True)).when(text.isin(FALSE_TEXT), F.lit(False))
    if isinstance(target, T.DateType):
        return to_contract_date(col, source)
    raise ValueError(f"unsupported contract type {target}")


def _contract_exprs(
    landing: DataFrame, contract: T.StructType, mask: bool, email_salt: str
) -> tuple[list[Column], list[str], list[str]]:
    """Projection onto the contract, plus the masked and the missing column names."""
    source_types = {f.name: f.dataType for f in landing.schema.fields}
    exprs, masked, missing = [], [], []
    for c in contract:
        if c.name in source_types:
            value = coerce(F.col(f"`{c.name}`"), source_types[c.name], c.dataType)
        else:
            missing.append(c.name)
            value = F.lit(None).cast(c.dataType)
        kind = c.metadata.get("pii_type")
        if mask and kind is not None:
            value = masker_for(kind, email_salt)(value)
            masked.append(f"{c.name}({kind})")
        exprs.append(value.cast(c.dataType).alias(c.name))
    return exprs, masked, missing


def conform_columns(
    landing: DataFrame, contract: T.StructType, mask: bool = True, email_salt: str = ""
) -> tuple[DataFrame, ConformReport]:
    """Project a landing table onto its contract; returns the bronze frame and a report.

    Columns are matched by name, so a reordered landing header binds correctly. Each
    personal-data column is masked by the masker its ``pii_type`` names; an unknown type
    raises before any work starts.
    """
    exprs, masked, missing = _contract_exprs(landing, contract, mask, email_salt)
    extra = sorted(n for n in landing.columns if n not in contract.names)
    report = ConformReport(tuple(sorted(missing)), tuple(extra), tuple(masked))
    return landing.select(*exprs), report


def conform_with_passthrough(
    landing: DataFrame, contract: T.StructType, keep: list[str], mask: bool = True, email_salt: str = ""
) -> DataFrame:
    """Conform like :func:`conform_columns` and keep the named landing columns after them."""
    exprs = _contract_exprs(landing, contract, mask, email_salt)[0]
    return landing.select(*exprs, *[F.col(f"`{k}`") for k in keep])


def schema_drift(landing: DataFrame, table: str, contract: T.StructType) -> DataFrame:
    """Per column: missing, extra or present, non-NULL landing values and values lost.

    A value is lost when it is non-NULL on landing and NULL after coercion to the
    contract type. One aggregation pass over the landing table gives every count.
    """
    source_types = {f.name: f.dataType for f in landing.schema.fields}
    aggs = []
    for k, c in enumerate(contract):
        if c.name not in source_types:
            continue
        src = F.col(f"`{c.name}`")
        out = coerce(src, source_types[c.name], c.dataType)
        aggs.append(F.count(src).alias(f"nn_{k}"))
        aggs.append(F.count_if(src.isNotNull() & out.isNull()).alias(f"lost_{k}"))
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("_rows"))
    counts = landing.agg(*aggs)
    entries = []
    for k, c in enumerate(contract):
        if c.name in source_types:
            entries.append(
                F.struct(
                    F.lit(c.name).alias("column_name"),
                    F.lit("present").alias("kind"),
                    F.col(f"nn_{k}").cast("long").alias("non_null_in"),
                    F.col(f"lost_{k}").cast("long").alias("lost"),
                )
            )
        else:
            entries.append(_zero_entry(c.name, "missing"))
    for name in sorted(n for n in source_types if n not in contract.names):
        entries.append(_zero_entry(name, "extra"))
    return counts.select(F.inline(F.array(*entries))).select(
        F.lit(table).alias("table_name"), "column_name", "kind", "non_null_in", "lost"
    )


def _zero_entry(name: str, kind: str) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(kind).alias("kind"),
        F.lit(0).cast("long").alias("non_null_in"),
        F.lit(0).cast("long").alias("lost"),
    )
