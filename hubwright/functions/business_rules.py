"""ERP credit and loyalty program business rules, using exact decimal arithmetic."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hubwright.functions.columns import ColumnOrName, as_column, map_lookup

MONEY = "decimal(18,2)"

# Customer groups by total spent and loyalty tiers by points, as (name, exclusive upper bound).
CUSTOMER_GROUPS = (
    ("Retail", 1000),
    ("Silver", 5000),
    ("Gold", 15000),
    ("Corporate", None),
)
LOYALTY_TIERS = (
    ("Bronze", 1000),
    ("Silver", 5000),
    ("Gold", 15000),
    ("Platinum", None),
)
GROUP_WITHOUT_PURCHASES = "Prospect"
PAYMENT_TERMS = {
    "Prospect": "PREPAID",
    "Retail": "NET15",
    "Silver": "NET30",
    "Gold": "NET45",
    "Corporate": "NET60",
}

# Credit policy.
MINIMUM_CREDIT = 3000
MAXIMUM_CREDIT = 250000
CREDIT_MULTIPLIER = Decimal("3.5")
FREQUENT_BUYER_ORDERS = 20
FREQUENT_BUYER_BONUS = Decimal("1.5")
MANAGERS_PER_GROUP = 2

# Loyalty program.
POINTS_PER_UNIT_SPENT = 10
POINT_VALUE = Decimal("0.01")
OPENING_REDEEMED_SHARE = Decimal("0.4")

# Maps each customer group to its account manager names.
Roster = Mapping[str, Sequence[str]]


def round_money(value: ColumnOrName) -> Column:
    """Round to two decimal places using HALF_UP (ties round away from zero)."""
    return as_column(value).cast(MONEY)


def customer_group(total_spent: ColumnOrName) -> Column:
    band = _assign_band(total_spent, CUSTOMER_GROUPS)
    return F.nvl2(total_spent, band, F.lit(GROUP_WITHOUT_PURCHASES))


def payment_terms(group: ColumnOrName) -> Column:
    return map_lookup(group, PAYMENT_TERMS)


def credit_limit(
    total_spent: ColumnOrName,
    total_orders: ColumnOrName,
    multiplier: Decimal = CREDIT_MULTIPLIER,
) -> Column:
    """Return a multiple of total spend, with a frequent-buyer bonus, bounded by policy limits."""
    base_limit = F.greatest(F.lit(MINIMUM_CREDIT), as_column(total_spent) * multiplier)
    is_frequent = as_column(total_orders) > FREQUENT_BUYER_ORDERS
    limit = F.when(is_frequent, base_limit * FREQUENT_BUYER_BONUS).otherwise(base_limit)
    return round_money(F.least(limit, F.lit(MAXIMUM_CREDIT)))


def average_ticket(total_spent: ColumnOrName, total_orders: ColumnOrName) -> Column:
    """Return the average order value, or zero for a customer with no orders."""
    order_count = as_column(total_orders)
    return round_money(
        F.when(order_count > 0, as_column(total_spent) / order_count).otherwise(0)
    )


def manager_slot(customer_key: ColumnOrName) -> Column:
    """Deterministically hash the customer key to a 1-based account manager slot."""
    return (
        F.pmod(F.xxhash64(F.lit("manager"), customer_key), MANAGERS_PER_GROUP) + 1
    ).cast("int")


def account_manager(group: ColumnOrName, slot: ColumnOrName, roster: Roster) -> Column:
    """Return the manager name for a group and slot, or null if the roster has no such entry."""
    managers = map_lookup(
        group, {group_name: list(names) for group_name, names in roster.items()}
    )
    return F.try_element_at(managers, slot)


def earned_points(total_spent: ColumnOrName) -> Column:
    """Convert total spend to points, truncating toward zero. Null spend earns zero points."""
    return (F.zeroifnull(total_spent) * POINTS_PER_UNIT_SPENT).cast("bigint")


def share_of_points(points: ColumnOrName, share: Decimal) -> Column:
    """Return the given fraction of the points, truncated toward zero."""
    return (as_column(points) * share).cast("bigint")


def loyalty_tier(points: ColumnOrName) -> Column:
    return _assign_band(points, LOYALTY_TIERS)


def wallet_balance(points: ColumnOrName) -> Column:
    return round_money(as_column(points) * POINT_VALUE)


def clamp_non_negative(points: ColumnOrName) -> Column:
    """Replace negative and null points with zero."""
    return F.greatest(points, F.lit(0)).cast("bigint")


def _assign_band(
    value: ColumnOrName, bands: Sequence[tuple[str, int | None]]
) -> Column:
    *bounded_bands, (top_band, _) = bands
    column = as_column(value)
    return F.coalesce(
        *(F.when(column < limit, name) for name, limit in bounded_bands),
        F.lit(top_band)
    )
