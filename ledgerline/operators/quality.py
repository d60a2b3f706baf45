"""Data-quality checks, scores and quarantine on bronze tables.

All checks of a table are evaluated as boolean columns on one flagged frame. A single
aggregation over that frame counts every check at once, and one filter on the OR of the
quarantining flags yields the quarantine, so each physical row is listed at most once and
identical repeats each stay. Only the primary-key and foreign-key checks move rows: the
key check aggregates key counts (partially, before the shuffle) and joins back the keys
that repeat; the foreign-key check joins to the parent's distinct keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.contracts import primary_key
from ledgerline.functions.numeric import exact_mean, r2, r4
from ledgerline.rules import RangeRule, TableRules
from ledgerline.session import checkpoint_dir

RESULT_COLUMNS = ["position", "check", "passed", "rows_failed", "total_rows", "fail_rate"]


@dataclass(frozen=True)
class CheckSpec:
    """One named check: its flag column on the flagged frame, whether it quarantines, and what it demands."""

    name: str
    flag: str
    quarantine: bool = True
    detail: str = ""


def _range_fail(col: Column, rule: RangeRule) -> Column:
    """True when a numeric value lies outside the rule's bounds; NULL and text pass."""
    x = col.try_cast("double")
    bad = F.lit(False)
    if rule.low is not None:
        bad = bad | ((x < rule.low) if rule.low_inclusive else (x <= rule.low))
    if rule.high is not None:
        bad = bad | ((x > rule.high) if rule.high_inclusive else (x >= rule.high))
    return F.coalesce(x.isNotNull() & bad, F.lit(False))


def _is_missing(df: DataFrame, name: str) -> Column:
    col = F.col(f"`{name}`")
    dtype = dict(df.dtypes)[name]
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def flag_checks(
    df: DataFrame,
    contract: StructType,
    rules: TableRules,
    parents: dict[str, DataFrame] | None = None,
    settings: Mapping[str, bool] | None = None,
) -> tuple[DataFrame, list[CheckSpec]]:
    """Add one non-NULL boolean failure flag per check to ``df``.

    Checks, in report order: not-null for each non-nullable contract column, primary-key
    uniqueness, allowed values, numeric ranges, date order, then foreign keys. A check
    whose column is absent is skipped, as is a foreign key whose parent is not given.
    A failed check lowers the score. Whether it also quarantines the row is said by ``settings`` under
    the check's name, or else by its rule: date order doesn't unless asked, the others do.
    """
    parents, settings = parents or {}, settings or {}
    present = set(df.columns)
    specs: list[CheckSpec] = []
    flags: list[Column] = []

    def add(name: str, cond: Column, detail: str, quarantine: bool = True) -> None:
        flag = f"__chk{len(specs)}"
        specs.append(CheckSpec(name, flag, settings.get(name, quarantine), detail))
        flags.append(F.coalesce(cond, F.lit(False)).alias(flag))

    for name in [f.name for f in contract if not f.nullable]:
        if name in present:
            add(f"null_check::{name}", _is_missing(df, name), f"Column '{name}' must not be null")

    flagged = df
    pk = primary_key(contract)
    if pk and pk in present:
        flagged = _with_duplicate_key_flag(flagged, pk, "__dup_key")
        add(f"pk_unique::{pk}", F.col("__dup_key"), f"Primary key '{pk}' must be unique")

    for column, allowed in rules.allowed_values:
        if column in present:
            c = F.col(column)
            add(f"enum_check::{column}", c.isNotNull() & ~c.isin(list(allowed)), f"Column '{column}' must be one of {sorted(allowed)}")

    for rule in rules.ranges:
        if rule.column in present:
            detail = f"Column '{rule.column}' failed range constraint"
            add(f"range_check::{rule.column}", _range_fail(F.col(rule.column), rule), detail, rule.quarantine)

    for rule in rules.date_order:
        if rule.later in present and rule.earlier in present:
            later, earlier = F.col(rule.later), F.col(rule.earlier)
            bad = (later < earlier) if rule.allow_equal else (later <= earlier)
            detail = f"{rule.later} must be {'>=' if rule.allow_equal else '>'} {rule.earlier}"
            add(rule.name, later.isNotNull() & earlier.isNotNull() & bad, detail, rule.quarantine)

    for fk in rules.foreign_keys:
        parent = parents.get(fk.parent_table)
        if fk.column not in present or parent is None:
            continue
        found = f"__fk{len(specs)}"
        flagged = _with_parent_match(flagged, fk.column, parent, fk.parent_column, found, keys_from=df)
        detail = f"'{fk.column}' references missing values in parent '{fk.parent_column}'"
        add(f"fk_check::{fk.label}", F.col(fk.column).isNotNull() & F.col(found).isNull(), detail, fk.quarantine)

    out = flagged.select(*[F.col(f"`{c}`") for c in df.columns], *flags)
    return out, specs


# Largest set of flagged keys (repeated or orphan ids) joined back to the rows as a
# broadcast; a larger set is joined with a shuffle instead.
MAX_BROADCAST_KEYS = 1_000_000


def _stored_keys(keys: DataFrame) -> DataFrame:
    """The keys, computed once and checkpointed to the session's shared checkpoint folder."""
    checkpoint_dir(keys.sparkSession)
    return keys.checkpoint(eager=True)


def _attach_key_flags(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Left-join a stored set of flagged keys (one row per key) to the rows of ``df``.

    The set is usually tiny (a few repeated or orphan ids), so it is broadcast after a bounded
    count proves its size; the rows then never leave their partitions. Should the set exceed
    :data:`MAX_BROADCAST_KEYS`, the join falls back to a shuffle join, where adaptive execution
    splits skewed keys.
    """
    n = stored.limit(MAX_BROADCAST_KEYS + 1).count()
    right = F.broadcast(stored) if n <= MAX_BROADCAST_KEYS else stored
    return df.join(right, key, "left")


def _with_duplicate_key_flag(df: DataFrame, key: str, out: str) -> DataFrame:
    """Flag every row whose key occurs more than once; NULL keys count as equal.

    Key counts are aggregated map-side first, so a hot key is reduced before any shuffle,
    and only the keys that repeat are joined back to the rows. Whether NULL is among them is
    read from the stored keys as one row instead of a join, since NULL never matches in an
    equi-join and a mass of NULL keys would form one hot group.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    repeated = _stored_keys(counts.where(F.col("__n") > 1).select(F.col(key), F.lit(True).alias("__rep")))
    null_repeats = repeated.agg(F.coalesce(F.bool_or(F.col(key).isNull()), F.lit(False)).alias("__null_rep"))
    return (
        _attach_key_flags(df, repeated, key)
        .crossJoin(F.broadcast(null_repeats))
        .withColumn(
            out,
            F.coalesce(F.col("__rep"), F.lit(False)) | (F.col(key).isNull() & F.col("__null_rep")),
        )
        .drop("__rep", "__null_rep")
    )


def _with_parent_match(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    out: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: NULL where the row's key exists among the parent's keys, true if not.

    Only keys move: the child's distinct keys (reduced map-side) are anti-joined with the
    parent's distinct keys, and the orphan keys found are joined back to the rows. A NULL
    key is never an orphan. ``keys_from`` names the frame to read child keys from when
    ``df`` carries extra joined columns that the key set does not need.
    """
    source = df if keys_from is None else keys_from
    child_keys = source.select(F.col(column)).where(F.col(column).isNotNull()).distinct()
    parent_keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = child_keys.join(parent_keys, column, "left_anti").withColumn("__orphan", F.lit(True))
    return _attach_key_flags(df, _stored_keys(orphans), column).withColumn(
        out, F.when(~F.coalesce(F.col("__orphan"), F.lit(False)), F.lit(True))
    ).drop("__orphan")


def check_results(flagged: DataFrame, specs: list[CheckSpec]) -> DataFrame:
    """One result row per check from a single aggregation over the flagged frame.

    ``fail_rate`` is rounded half to even at four places (0 for an empty table);
    ``passed`` comes from the failing row count, never from the rounded rate.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(s.flag)).alias(s.flag) for s in specs]
    counts = flagged.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(s.name).alias("check"),
            F.col(s.flag).cast("long").alias("rows_failed"),
        )
        for i, s in enumerate(specs)
    ]
    if not entries:
        return flagged.sparkSession.createDataFrame(
            [], "position int, check string, passed boolean, rows_failed long, total_rows long, fail_rate double"
        )
    total = F.col("__total").cast("long")
    return (
        counts.select(total.alias("total_rows"), F.inline(F.array(*entries)))
        .select(
            "position",
            "check",
            (F.col("rows_failed") == 0).alias("passed"),
            "rows_failed",
            "total_rows",
            F.coalesce(r4(F.try_divide(F.col("rows_failed").cast("double"), F.col("total_rows").cast("double"))), F.lit(0.0)).alias("fail_rate"),
        )
        .orderBy("position")
    )


def quarantine_condition(specs: list[CheckSpec]) -> Column:
    """OR of the flags of the quarantining checks."""
    cond = F.lit(False)
    for s in specs:
        if s.quarantine:
            cond = cond | F.col(s.flag)
    return cond


def quarantine_rows(flagged: DataFrame, specs: list[CheckSpec], columns: list[str]) -> DataFrame:
    """Rows failing any quarantining check, each physical row once, with their own columns."""
    return flagged.where(quarantine_condition(specs)).select(*[F.col(f"`{c}`") for c in columns])


def failing_rows(flagged: DataFrame, specs: list[CheckSpec], columns: list[str]) -> DataFrame:
    """Rows failing any check, with the names and demands of the failed ones and whether they quarantine it."""
    failed = F.array_compact(F.array(*[F.when(F.col(s.flag), F.struct(F.lit(s.name).alias("name"), F.lit(s.detail).alias("detail"))) for s in specs]))
    rows = flagged.select(*[F.col(f"`{c}`") for c in columns], failed.alias("__failed"), quarantine_condition(specs).alias("quarantined"))
    return rows.where(F.size("__failed") > 0).select(
        *[F.col(f"`{c}`") for c in columns], F.col("__failed.name").alias("failed_checks"), F.col("__failed.detail").alias("details"), "quarantined"
    )


def clean_rows(flagged: DataFrame, specs: list[CheckSpec], columns: list[str]) -> DataFrame:
    """The complement of :func:`quarantine_rows`: rows passing every quarantining check."""
    return flagged.where(~quarantine_condition(specs)).select(*[F.col(f"`{c}`") for c in columns])


def table_score(results: DataFrame) -> DataFrame:
    """``R2(max(0, 100 - 100 x sum(fail_rate) / n_checks))``; 100 with no checks.

    Failure rates are added as fixed-point decimals, so the score does not depend on the
    order the check rows arrive in.
    """
    s = F.sum(F.col("fail_rate").try_cast("decimal(24,4)")).cast("double")
    n = F.count(F.lit(1)).cast("double")
    score = F.when(
        n > 0, r2(F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(100.0) * s / n))
    ).otherwise(F.lit(100.0))
    return results.agg(
        score.alias("dq_score"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("rows_failed") > 0).alias("failed_checks"),
    )


def orphan_rows(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Order rows whose non-NULL product or customer id has no parent row (exact text)."""
    flagged = _with_parent_match(orders, "product_id", products, "product_id", "__p")
    flagged = _with_parent_match(flagged, "customer_id", customers, "customer_id", "__c")
    missing_product = F.col("product_id").isNotNull() & F.col("__p").isNull()
    missing_customer = F.col("customer_id").isNotNull() & F.col("__c").isNull()
    return flagged.where(missing_product | missing_customer).select(
        "order_id",
        "product_id",
        "customer_id",
        missing_product.alias("missing_product"),
        missing_customer.alias("missing_customer"),
    )


def failed_check_digest(report: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` failed checks in table order, then check order."""
    first = (
        report.where(~F.col("passed"))
        .orderBy("table_position", "position")
        .limit(k)
    )
    w = Window.orderBy("table_position", "position")
    return first.select(
        F.row_number().over(w).alias("rank"), "table_name", "check", "rows_failed"
    ).orderBy("rank")


def overall_score(scores: DataFrame) -> DataFrame:
    """Plain mean of the table scores that could be computed (0 if none), with their count."""
    return scores.agg(
        F.coalesce(r2(exact_mean(F.col("dq_score"))), F.lit(0.0)).alias("overall_score"),
        F.count("dq_score").cast("int").alias("tables_scored"),
        F.min("dq_score").alias("min_table_score"),
    )
