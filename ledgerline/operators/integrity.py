"""Opt-in integrity rules declared by the contracts: row identities, identifier patterns,
cross-table consistency and discount bands.

These rules are reported separately from the default quality suite, so enabling them
never changes the default scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.commerce import CENT, FLOAT_SLACK, TAX_RATE, membership_end

# Declared identifier formats: the whole value must match.
ID_PATTERNS = {
    "order_id": r"^ORD-[0-9]{5,}\z",
    "customer_id": r"^Cust-[0-9]{4,}\z",
    "product_id": r"^PRD-[0-9]{3,}\z",
    "feedback_id": r"^FB-[0-9]{5,}\z",
}
# A phone number, once one leading +91 and all spaces are removed: ten digits from 7, 8 or 9.
PHONE_PATTERN = r"^[789][0-9]{9}\z"
# Discount bands as fractions: with an active membership and without.
MEMBER_BAND = (0.08, 0.15)
NON_MEMBER_BAND = (0.02, 0.07)


def rule_counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per rule with failing and total rows, from a single aggregation."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__r{i}") for i, (_, cond) in enumerate(rules)]
    entries = [
        F.struct(F.lit(name).alias("check"), F.col(f"__r{i}").cast("long").alias("rows_failed"))
        for i, (name, _) in enumerate(rules)
    ]
    return df.agg(*aggs).select(
        F.lit(table).alias("table_name"),
        F.col("__total").cast("long").alias("total_rows"),
        F.inline(F.array(*entries)),
    ).select(
        "table_name", "check", "rows_failed", "total_rows", (F.col("rows_failed") == 0).alias("passed")
    )


def _off_by_more_than_a_cent(actual: Column, expected: Column) -> Column:
    return F.abs(actual - expected) > F.lit(CENT + FLOAT_SLACK)


def order_identities(orders: DataFrame, tax_rate: float = TAX_RATE) -> list[tuple[str, Column]]:
    price, qty = F.col("unit_price"), F.col("order_qty")
    total, pct, disc = F.col("total_amount"), F.col("discount_pct"), F.col("total_discount")
    return [
        ("identity::unit_price_tax", _off_by_more_than_a_cent(F.col("unit_price_tax"), F.lit(tax_rate) * price)),
        ("identity::total_amount", _off_by_more_than_a_cent(total, price * qty)),
        ("identity::total_discount", _off_by_more_than_a_cent(disc, total * pct)),
        ("identity::final_amount", _off_by_more_than_a_cent(F.col("final_amount"), total - disc)),
    ]


def row_identities(products: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows breaking the declared identities; a NULL operand passes."""
    prod = rule_counts(
        products,
        "products_data",
        [("identity::cost<retail", F.col("cost_price_per_unit") >= F.col("retail_price_per_unit"))],
    )
    ords = rule_counts(orders, "orders_data", order_identities(orders))
    cust = rule_counts(
        customers,
        "customers_data",
        [
            (
                "identity::non_member_no_dates",
                (F.col("is_prime_customer") == F.lit(False))
                & (F.col("prime_start_date").isNotNull() | F.col("prime_end_date").isNotNull()),
            )
        ],
    )
    return prod.unionByName(ords).unionByName(cust)


def _pattern_fail(col: Column, pattern: str) -> Column:
    return col.isNotNull() & ~col.rlike(pattern)


def normalised_phone(col: Column) -> Column:
    """The phone text with one leading ``+91`` and every space removed."""
    return F.regexp_replace(F.regexp_replace(col, r"^\+91", ""), " ", "")


def identifier_patterns(
    orders: DataFrame, customers: DataFrame, products: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Identifiers and phone numbers breaking their declared formats (landing values)."""
    phone = F.col("customer_contact_no")
    return (
        rule_counts(orders, "orders_data", [("pattern::order_id", _pattern_fail(F.col("order_id"), ID_PATTERNS["order_id"]))])
        .unionByName(
            rule_counts(
                customers,
                "customers_data",
                [
                    ("pattern::customer_id", _pattern_fail(F.col("customer_id"), ID_PATTERNS["customer_id"])),
                    ("pattern::customer_contact_no", phone.isNotNull() & ~normalised_phone(phone).rlike(PHONE_PATTERN)),
                ],
            )
        )
        .unionByName(rule_counts(products, "products_data", [("pattern::product_id", _pattern_fail(F.col("product_id"), ID_PATTERNS["product_id"]))]))
        .unionByName(rule_counts(feedback, "feedback_data", [("pattern::feedback_id", _pattern_fail(F.col("feedback_id"), ID_PATTERNS["feedback_id"]))]))
    )


def feedback_cross_checks(feedback: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Feedback for orders that are not (currently) delivered, and reviews before delivery.

    ``current_orders`` holds one current row per order id, so the join cannot multiply
    feedback rows.
    """
    cur = current_orders.select(
        "order_id",
        F.col("order_status").alias("__status"),
        F.col("delivery_date").alias("__delivery"),
        F.lit(True).alias("__found"),
    )
    joined = feedback.join(cur, "order_id", "left")
    found = F.col("__found").isNotNull()
    not_delivered = found & ~F.coalesce(F.col("__status") == F.lit("Delivered"), F.lit(False))
    early = found & (F.col("review_date") < F.col("__delivery"))
    return rule_counts(
        joined,
        "feedback_data",
        [("cross::feedback_delivered", not_delivered), ("cross::review_after_delivery", early)],
    ).drop("table_name")


def discount_band_violations(orders_enriched: DataFrame) -> DataFrame:
    """Orders whose discount lies outside the band applying at the order date."""
    active = F.col("is_prime_active")
    low = F.when(active, F.lit(MEMBER_BAND[0])).otherwise(F.lit(NON_MEMBER_BAND[0]))
    high = F.when(active, F.lit(MEMBER_BAND[1])).otherwise(F.lit(NON_MEMBER_BAND[1]))
    pct = F.col("discount_pct")
    outside = (pct < low - F.lit(FLOAT_SLACK)) | (pct > high + F.lit(FLOAT_SLACK))
    return orders_enriched.where(pct.isNotNull() & outside).select(
        "order_id", "customer_id", "order_date", "is_prime_active", "discount_pct"
    )


def membership_term_check(customers: DataFrame, years: int = 1) -> DataFrame:
    """Each customer row with a membership start: the derived end and whether it matches.

    A membership runs for whole calendar years, so its end is the same calendar day
    ``years`` later (29 February ends on 28 February). ``matches`` is NULL when the
    recorded end is missing.
    """
    start, end = F.col("prime_start_date"), F.col("prime_end_date")
    derived = membership_end(start, years)
    return customers.where(start.isNotNull()).select(
        "customer_id",
        "is_prime_customer",
        "prime_start_date",
        "prime_end_date",
        derived.alias("derived_end_date"),
        (end == derived).alias("matches"),
    )
