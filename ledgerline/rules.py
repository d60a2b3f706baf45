"""Default retail quality rules: allowed values, ranges, date order and foreign keys.

Rules are plain values passed to the quality operators, so another domain supplies its
own. The defaults below describe the retail landing tables.
"""

from __future__ import annotations

from dataclasses import dataclass

# Names of the four retail landing tables, parents before children.
PRODUCTS = "products_data"
CUSTOMERS = "customers_data"
ORDERS = "orders_data"
FEEDBACK = "feedback_data"
RETAIL_TABLES = [PRODUCTS, CUSTOMERS, ORDERS, FEEDBACK]

# Allowed order statuses.
ORDER_STATUSES = ["Delivered", "Cancelled", "Returned"]
# Allowed payment methods.
PAYMENT_METHODS = ["UPI", "Cash on Delivery", "Credit Card", "Debit Card", "Net Banking", "EMI"]
# Allowed payment statuses.
PAYMENT_STATUSES = ["Paid", "Refunded"]
# Allowed customer regions.
REGIONS = ["North", "South", "East", "West", "Central"]
# Allowed customer genders.
GENDERS = ["Male", "Female", "Other"]
# Allowed product categories.
CATEGORIES = ["Electronics", "Apparel", "Grocery", "Furniture", "Sports"]
# Allowed currencies.
CURRENCIES = ["INR"]


@dataclass(frozen=True)
class RangeRule:
    """``low <(=) column <(=) high``; a missing bound is open."""

    column: str
    low: float | None = None
    low_inclusive: bool = True
    high: float | None = None
    high_inclusive: bool = True
    quarantine: bool = True


@dataclass(frozen=True)
class DateOrderRule:
    """``later`` must not precede ``earlier`` (or must follow it when ``allow_equal`` is false)."""

    name: str
    later: str
    earlier: str
    allow_equal: bool = True
    quarantine: bool = False


@dataclass(frozen=True)
class ForeignKeyRule:
    label: str
    column: str
    parent_table: str
    parent_column: str
    quarantine: bool = True


@dataclass(frozen=True)
class TableRules:
    allowed_values: tuple[tuple[str, tuple[str, ...]], ...] = ()
    ranges: tuple[RangeRule, ...] = ()
    date_order: tuple[DateOrderRule, ...] = ()
    foreign_keys: tuple[ForeignKeyRule, ...] = ()


# Default rules per retail table, each list in the order its checks are reported.
RETAIL_RULES: dict[str, TableRules] = {
    PRODUCTS: TableRules(
        allowed_values=(("product_category", tuple(CATEGORIES)),),
        ranges=(
            RangeRule("cost_price_per_unit", low=0, low_inclusive=False),
            RangeRule("retail_price_per_unit", low=0, low_inclusive=False),
        ),
    ),
    CUSTOMERS: TableRules(
        allowed_values=(
            ("customer_region", tuple(REGIONS)),
            ("customer_gender", tuple(GENDERS)),
        ),
        ranges=(RangeRule("customer_age", low=18, high=65),),
        date_order=(
            DateOrderRule(
                "date_logic::prime_end>prime_start",
                later="prime_end_date",
                earlier="prime_start_date",
                allow_equal=False,
            ),
        ),
    ),
    ORDERS: TableRules(
        allowed_values=(
            ("order_status", tuple(ORDER_STATUSES)),
            ("payment_method", tuple(PAYMENT_METHODS)),
            ("payment_status", tuple(PAYMENT_STATUSES)),
            ("customer_region", tuple(REGIONS)),
            ("product_category", tuple(CATEGORIES)),
            ("currency", tuple(CURRENCIES)),
        ),
        ranges=(
            RangeRule("order_qty", low=1),
            RangeRule("unit_price", low=0, low_inclusive=False),
            RangeRule("final_amount", low=0),
            RangeRule("discount_pct", low=0, high=1),
        ),
        date_order=(
            DateOrderRule(
                "date_logic::delivery>=order",
                later="delivery_date",
                earlier="order_date",
                allow_equal=True,
            ),
        ),
        foreign_keys=(
            ForeignKeyRule("orders→products", "product_id", PRODUCTS, "product_id"),
            ForeignKeyRule("orders→customers", "customer_id", CUSTOMERS, "customer_id"),
        ),
    ),
    FEEDBACK: TableRules(
        ranges=(RangeRule("review_score", low=1, high=5),),
        foreign_keys=(ForeignKeyRule("feedback→orders", "order_id", ORDERS, "order_id"),),
    ),
}
