"""Order pricing, membership lookups, repeatable assignments, sampling and keys.

Assignments draw from :mod:`ledgerline.functions.hashing`, so they depend only on the
row's key and a seed; recomputing a lost partition gives the same values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.hashing import draw_int, uniform_draw, whole_percent_in
from ledgerline.functions.numeric import r2
from ledgerline.operators.ranking import sequence_by
from ledgerline.session import checkpoint_dir

# Tax rate applied to the unit price.
TAX_RATE = 0.18
# Whole-percent discount bands: with an active membership, and without one.
MEMBER_DISCOUNT = (8, 15)
NON_MEMBER_DISCOUNT = (2, 7)
# Payment methods and weights for amounts up to the band limit, and above it.
PAYMENT_BAND_LIMIT = 5000
SMALL_PAYMENTS = [("UPI", 0.75), ("Cash on Delivery", 0.25)]
LARGE_PAYMENTS = [("Credit Card", 0.40), ("Debit Card", 0.35), ("Net Banking", 0.15), ("EMI", 0.10)]
# Days added to derive delivery (1-9 after the order) and review (1-14 after delivery) dates.
DELIVERY_DAYS = (1, 9)
REVIEW_DAYS = (1, 14)
# Tolerance of the declared one-cent amount identities, plus floating-point slack.
CENT = 0.01
FLOAT_SLACK = 1e-9


def price_orders(orders: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Recompute tax, total, discount and final amount from price, quantity and rate.

    Tax is never added to a total; any NULL operand gives NULL.
    """
    price, qty, pct = F.col("unit_price"), F.col("order_qty"), F.col("discount_pct")
    total = r2(price * qty)
    discount = r2(total * pct)
    return orders.select(
        "order_id",
        r2(price * F.lit(tax_rate)).alias("unit_price_tax"),
        total.alias("total_amount"),
        discount.alias("total_discount"),
        r2(total - discount).alias("final_amount"),
    )


def covering_condition(orders: DataFrame, memberships: DataFrame) -> Column:
    """Same customer and ``start <= order_date <= end`` (a NULL end is open-ended)."""
    return (
        (orders["customer_id"] == memberships["customer_id"])
        & (memberships["start_date"] <= orders["order_date"])
        & (memberships["end_date"].isNull() | (orders["order_date"] <= memberships["end_date"]))
    )


def membership_interval_join(orders: DataFrame, memberships: DataFrame) -> DataFrame:
    """Each order row with every membership period of its customer covering the order date.

    An order without a covering period keeps one row with NULL membership columns. The
    join is an equi-join on the customer with a residual range predicate, so it is
    partitioned by customer; adaptive execution splits a skewed customer's partition.
    """
    o = orders.select("order_id", "customer_id", "order_date").alias("o")
    m = memberships.select("membership_id", "customer_id", "start_date", "end_date", "plan").alias("m")
    joined = o.join(m, covering_condition(o, m), "left")
    return joined.select(
        F.col("o.order_id").alias("order_id"),
        F.col("o.customer_id").alias("customer_id"),
        F.col("o.order_date").alias("order_date"),
        F.col("m.membership_id").alias("membership_id"),
        F.col("m.start_date").alias("start_date"),
        F.col("m.end_date").alias("end_date"),
        F.col("m.plan").alias("plan"),
        F.col("m.membership_id").isNotNull().alias("covered"),
    )


def with_membership_active(orders: DataFrame, memberships: DataFrame, out: str) -> DataFrame:
    """Flag orders placed while some membership of their customer was active.

    Coverage depends only on (customer, order date), so it is decided once per distinct
    pair with a semi join and joined back; a bulk account's many orders collapse to its
    distinct order dates before the range join.
    """
    pairs = (
        orders.select("customer_id", "order_date")
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .distinct()
    )
    m = memberships.select("customer_id", "start_date", "end_date")
    p, mm = pairs.alias("p"), m.alias("m")
    covered = p.join(mm, covering_condition(p, mm), "left_semi").select(
        "customer_id", "order_date", F.lit(True).alias("__covered")
    )
    return orders.join(covered, ["customer_id", "order_date"], "left").withColumn(
        out, F.coalesce(F.col("__covered"), F.lit(False))
    ).drop("__covered")


def assign_discount(
    orders: DataFrame,
    memberships: DataFrame,
    seed: int = 42,
    member_band: tuple[int, int] = MEMBER_DISCOUNT,
    other_band: tuple[int, int] = NON_MEMBER_DISCOUNT,
) -> DataFrame:
    """A repeatable whole-percent discount: member band if a membership covers the date."""
    keyed = orders.where(F.col("order_id").isNotNull())
    flagged = with_membership_active(keyed, memberships, "membership_active")
    u = uniform_draw(F.col("order_id"), "discount", seed)
    pct = F.when(F.col("membership_active"), whole_percent_in(u, *member_band)).otherwise(
        whole_percent_in(u, *other_band)
    )
    return flagged.select("order_id", "membership_active", pct.alias("discount_pct"))


def weighted_choice(u: Column, weights: Sequence[tuple[str, float]]) -> Column:
    """Label chosen by ``u`` in [0, 1) in proportion to the normalised weights.

    Cumulative bounds are computed exactly with fractions and only then converted to
    doubles, so bounds such as 0.75 and 0.90 are the same doubles as their literals.
    """
    total = sum(Fraction(str(w)) for _, w in weights)
    expr = None
    cum = Fraction(0)
    for label, w in weights[:-1]:
        cum += Fraction(str(w)) / total
        cond = u < F.lit(float(cum))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)


def weighted_assign(
    df: DataFrame,
    key: str,
    weights: Sequence[tuple[str, float]],
    seed: int = 42,
    salt: str = "label",
    out: str = "label",
) -> DataFrame:
    """Give each row a label in proportion to ``weights``, repeatably by its key.

    Equal keys always get the same label, and the draw depends on nothing but the key, the
    salt and the seed, so the assignment survives repartitioning and recomputation.
    """
    return df.withColumn(out, weighted_choice(uniform_draw(F.col(key), salt, seed), weights))


def route_payment(orders: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable payment method by amount band and weights, and the payment status.

    Status is ``Refunded`` for a cancelled order and ``Paid`` otherwise, returned orders
    included.
    """
    amount = F.col("final_amount")
    u = uniform_draw(F.col("order_id"), "payment", seed)
    method = (
        F.when(amount <= PAYMENT_BAND_LIMIT, weighted_choice(u, SMALL_PAYMENTS))
        .when(amount > PAYMENT_BAND_LIMIT, weighted_choice(u, LARGE_PAYMENTS))
    )
    status = F.when(F.col("order_status") == "Cancelled", F.lit("Refunded")).otherwise(F.lit("Paid"))
    return orders.where(F.col("order_id").isNotNull()).select(
        "order_id", method.alias("payment_method"), status.alias("payment_status")
    )


def _days_after(start: Column, u: Column, span: tuple[int, int]) -> Column:
    low, high = span
    return F.date_add(start, (F.lit(low) + F.floor(u * F.lit(float(high - low + 1)))).cast("int"))


def derive_term_dates(orders: DataFrame, seed: int = 42) -> DataFrame:
    """Repeatable delivery (1-9 days after the order) and review (1-14 after delivery) dates."""
    key = F.col("order_id")
    delivery = _days_after(F.col("order_date"), uniform_draw(key, "delivery", seed), DELIVERY_DAYS)
    review = _days_after(delivery, uniform_draw(key, "review", seed), REVIEW_DAYS)
    return orders.where(key.isNotNull()).select(
        "order_id",
        "order_date",
        delivery.alias("derived_delivery_date"),
        review.alias("derived_review_date"),
    )


def membership_end(start: Column, years: int = 1) -> Column:
    """A membership ends the same calendar day ``years`` later."""
    return F.add_months(start, 12 * years)


def sample_exact(
    keys: DataFrame, key: str, fraction: float, seed: int = 42, salt: str = "sample", bucket_bits: int = 16
) -> DataFrame:
    """Exactly ``round(fraction x n)`` keys (half to even): those with the smallest draws.

    Ties in the draw are broken by key. Draws are uniform, so they are counted in
    ``2^bucket_bits`` buckets of their leading bits (a bounded table); the cut-off bucket
    is found from running counts, and only the keys of that single bucket (about
    ``n / 2^bucket_bits``) are ordered exactly. Every other key is kept or dropped by its
    bucket alone, so no task ever holds the whole population. The keys and their draws are
    checkpointed, since they are read three times.
    """
    shift = 32 - bucket_bits
    checkpoint_dir(keys.sparkSession)
    draws = keys.select(F.col(key), draw_int(F.col(key), salt, seed).alias("__h")).withColumn(
        "__b", F.shiftright(F.col("__h"), shift)
    ).checkpoint()
    counts = draws.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("__total"))
    target = total.select(F.rint(F.col("__total") * F.lit(fraction)).cast("long").alias("__k"))
    # One row per non-empty bucket, at most 2^bucket_bits rows: a bounded window.
    running = counts.withColumn(
        "__before",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).crossJoin(F.broadcast(target))
    cut = running.where((F.col("__before") < F.col("__k")) & (F.col("__before") + F.col("__n") >= F.col("__k")))
    cut = cut.select(
        F.col("__b").cast("long").alias("__cut_b"),
        (F.col("__k") - F.col("__before")).cast("long").alias("__take"),
    )
    # Exactly one row: the cut-off bucket and how many of its keys to take (-1, 0 if none).
    cut_row = cut.unionByName(_no_cut(keys)).agg(
        F.max("__cut_b").alias("__cut_b"), F.max("__take").alias("__take")
    )
    marked = draws.crossJoin(F.broadcast(cut_row))
    below = marked.where(F.col("__b") < F.col("__cut_b")).select(key)
    edge = marked.where(F.col("__b") == F.col("__cut_b"))
    w = Window.partitionBy("__b").orderBy("__h", key)
    edge_taken = (
        edge.withColumn("__r", F.row_number().over(w))
        .where(F.col("__r") <= F.col("__take"))
        .select(key)
    )
    return below.unionByName(edge_taken)


def _no_cut(keys: DataFrame) -> DataFrame:
    """A placeholder row so that an empty sample still yields a one-row cut-off."""
    return keys.sparkSession.createDataFrame([(-1, 0)], "__cut_b long, __take long")


def sample_delivered(orders: DataFrame, fraction: float = 0.70, seed: int = 42) -> DataFrame:
    """Repeatable exact sample of distinct delivered order ids without replacement."""
    population = (
        orders.where((F.col("order_status") == "Delivered") & F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
    )
    return sample_exact(population, "order_id", fraction, seed)


def score_reviews(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Look up the score of each review's exact text and compare it with the recorded one.

    The lexicon is a small reference table; :func:`broadcast_if_small` broadcasts it only
    after checking its row count, and leaves the join to the planner otherwise.
    """
    lex = lexicon.select(
        F.col("review_text").alias("__text"), F.col("score").cast("long").alias("lexicon_score")
    )
    lex = broadcast_if_small(lex, 100_000)
    joined = feedback.join(lex, feedback["product_review"] == lex["__text"], "left")
    recorded, looked_up = F.col("review_score"), F.col("lexicon_score")
    return joined.select(
        "feedback_id",
        "review_score",
        "lexicon_score",
        F.when(recorded.isNotNull() & looked_up.isNotNull(), recorded == looked_up).alias("agrees"),
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows; otherwise return it unhinted.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even on a big table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def assign_business_keys(
    orders: DataFrame, prefix: str = "ORD-", width: int = 8, key: str = "order_id"
) -> DataFrame:
    """Gapless 1-based sequence numbers over distinct keys in code-point order.

    ``business_key`` is ``prefix`` plus the number zero-padded to ``width`` digits; longer
    numbers are kept whole. Numbering uses :func:`sequence_by`, which never gathers all
    keys in one task.
    """
    keys = orders.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = sequence_by(keys, [F.col(key)], out="seq")
    return numbered.select(
        key,
        "seq",
        F.concat(F.lit(prefix), F.format_string(f"%0{width}d", F.col("seq"))).alias("business_key"),
    )


def unique_attributes(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Attributes of keys that have exactly one distinct full row; others are left out.

    Exact repeats count once. A key with several different rows is ambiguous and gets no
    attributes. Counting per key is a partial aggregation, safe for hot keys.
    """
    distinct_rows = df.distinct()
    return (
        distinct_rows.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("__versions"),
            *[F.first(a).alias(a) for a in attributes],
        )
        .where(F.col("__versions") == 1)
        .where(F.col(key).isNotNull())
        .drop("__versions")
    )


def denormalize_orders(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Copy the current product name, category and price and customer city and region."""
    prod = unique_attributes(
        products, "product_id", ["product_name", "product_category", "retail_price_per_unit"]
    )
    cust = unique_attributes(customers, "customer_id", ["customer_location", "customer_region"])
    base = orders.select("order_id", "product_id", "customer_id", "order_date")
    return (
        base.join(prod, "product_id", "left")
        .join(cust, "customer_id", "left")
        .select(
            "order_id",
            "product_id",
            "customer_id",
            "order_date",
            "product_name",
            "product_category",
            F.col("retail_price_per_unit").alias("unit_price"),
            "customer_location",
            "customer_region",
        )
    )
