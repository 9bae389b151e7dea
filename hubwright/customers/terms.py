"""ERP terms and opening loyalty balances, derived from purchase history for the initial load."""

from decimal import Decimal

from pyspark.sql import DataFrame

from hubwright.functions import business_rules as rules
from hubwright.sources.datasets import PERSON_KEY


def with_erp_terms(
    spending: DataFrame,
    multiplier: Decimal = rules.CREDIT_MULTIPLIER,
    managers: rules.Roster | None = None,
) -> DataFrame:
    """Add customer group, payment terms, credit limit and manager slot columns.

    Requires `total_spent` and `total_orders`. Also adds `account_manager` if `managers` is given.
    """
    group = rules.customer_group("total_spent")
    slot = rules.manager_slot(PERSON_KEY)
    terms = {
        "customer_group": group,
        "payment_terms": rules.payment_terms(group),
        "credit_limit": rules.credit_limit("total_spent", "total_orders", multiplier),
        "manager_slot": slot,
    }
    if managers:
        terms["account_manager"] = rules.account_manager(group, slot, managers)
    return spending.withColumns(terms)


def with_opening_balance(
    spending: DataFrame, redeemed_share: Decimal = rules.OPENING_REDEEMED_SHARE
) -> DataFrame:
    """Add earned, redeemed and available points, tier and wallet balance from `total_spent`."""
    points = rules.earned_points("total_spent")
    redeemed = rules.share_of_points(points, redeemed_share)
    return spending.withColumns(
        {
            "points": points,
            "redeemed_points": redeemed,
            "available_points": points - redeemed,
            "tier": rules.loyalty_tier(points),
            "wallet_balance": rules.wallet_balance(points),
        }
    )
