"""How often the steps of a pipeline fail and recover, and how long they take."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.movement import MONTH, month_number

# Buckets per factor e of the value, for finding percentiles.
BUCKETS_PER_FACTOR = 256


def exact_percentiles(df: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolated linearly; one column per entry of ``shares``.

    Of n values in ascending order, numbered from 0, a percentile is the one at position share * (n - 1).
    Equal values are counted first. Then values go to buckets whose order is that of the values, so a
    running count of buckets tells which hold the wanted positions, and only those are sorted. A group
    of any size thus never meets in one task. NULL and NaN are skipped; groups without values are absent.
    """
    v = F.col(value)
    bucket = F.floor(F.signum(v) * F.log1p(F.abs(v) * 1000) * BUCKETS_PER_FACTOR)
    counts = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys, v.alias("v")).agg(F.count(F.lit(1)).alias("n"), F.first(bucket).alias("bucket"))
    per_bucket = counts.groupBy(*keys, "bucket").agg(F.sum("n").alias("in_bucket"))
    by_bucket = Window.partitionBy(*keys)
    placed = per_bucket.select(
        *keys,
        "bucket",
        (F.sum("in_bucket").over(by_bucket.orderBy("bucket")) - F.col("in_bucket")).alias("below"),
        "in_bucket",
        F.sum("in_bucket").over(by_bucket).alias("size"),
    )
    at = {name: F.lit(share) * (F.col("size") - 1) for name, share in shares.items()}
    wanted = [p for position in at.values() for p in (F.floor(position), F.ceil(position))]
    holds = reduce(lambda a, b: a | b, [(p >= F.col("below")) & (p < F.col("below") + F.col("in_bucket")) for p in wanted])
    within = Window.partitionBy(*keys, "bucket").orderBy("v")
    ranked = counts.join(placed.where(holds), [*keys, "bucket"]).withColumn("end", F.col("below") + F.sum("n").over(within))

    def value_at(position):
        return F.max(F.when((position >= F.col("end") - F.col("n")) & (position < F.col("end")), F.col("v")))

    found = ranked.groupBy(*keys).agg(
        *[value_at(F.floor(p)).alias(f"{name}_low") for name, p in at.items()],
        *[value_at(F.ceil(p)).alias(f"{name}_high") for name, p in at.items()],
        F.max("size").alias("size"),
    )
    low, high = (lambda name: F.col(f"{name}_low")), (lambda name: F.col(f"{name}_high"))
    return found.select(*keys, *[(low(name) + (high(name) - low(name)) * (p - F.floor(p))).alias(name) for name, p in at.items()])


def step_health(steps: DataFrame) -> DataFrame:
    """Attempts, failures, recoveries and run times per step and month.

    Identical repeated rows count once. A failure has recovered if the same step of the same run
    succeeded later, in any month. Each step's last success is enough to tell.
    """
    step, keys = ["agent", "step"], ["agent", "step", "month"]
    rows = steps.select("run_id", *step, "status", "elapsed_s", "ts").distinct().withColumns({"month": F.date_format("ts", MONTH), "number": month_number(F.col("ts"))})
    success = rows.where(F.col("status") == "success").groupBy("run_id", *step).agg(F.max("ts").alias("last_success"))
    failed = F.col("status") == "failed"
    counts = (
        rows.join(success, ["run_id", *step], "left")
        .groupBy(*keys, "number")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(failed).alias("failures"),
            F.count_if(failed & (F.col("last_success") > F.col("ts"))).alias("recovered"),
        )
    )
    times = exact_percentiles(rows, keys, "elapsed_s", {"median_elapsed_s": 0.5, "p95_elapsed_s": 0.95})
    # One row per step and month from here on.
    earlier = Window.partitionBy(*step).orderBy("number")
    follows = F.lag("number").over(earlier) == F.col("number") - 1
    return counts.join(times, keys, "left").select(
        *keys, "attempts", "failures", "recovered", "median_elapsed_s", "p95_elapsed_s",
        F.when(follows, F.lag("p95_elapsed_s").over(earlier)).alias("previous_p95_s"),
    )
