"""Set-based application of change events to a source system's state.

A state table has one row per customer. Events are pre-aggregated to one row per customer, so
high-volume customers cannot skew the join. Each function returns the full updated state, with
`changed` flagging the records that had matching events. Events for customers not in the state
are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.changes.events import (
    EVENT_TYPES,
    deduplicate_events,
    has_type,
    last_value,
    order_amount,
    requested_points,
)
from hubwright.functions import business_rules as rules
from hubwright.functions.columns import all_of, quote_all
from hubwright.operators.narrowing import prefilter_by_batch_keys, split_by_batch_keys
from hubwright.sources.datasets import (
    CUSTOMER_DATASETS,
    PERSON_KEY,
    drop_lineage_columns,
)
from hubwright.sources.tables import Tables

# CRM columns that each event type updates together, from payload fields of the same name.
CONTACT_FIELDS = {
    "PHONE_CHANGED": ("phone",),
    "EMAIL_CHANGED": ("email",),
    "ADDRESS_CHANGED": ("street", "city", "state"),
}


def apply_to_all_systems(
    states: Tables, events: DataFrame, managers: rules.Roster | None = None
) -> dict[str, DataFrame]:
    """Return all four updated customer datasets, each with its source columns plus `changed`."""
    crm, erp, accounts, members = (
        drop_lineage_columns(states[name]) for name in CUSTOMER_DATASETS
    )
    updated_erp = apply_new_orders(erp, events, managers)
    return {
        "crm_customers": apply_contact_changes(crm, events),
        "erp_customers": updated_erp.drop("new_orders"),
        "ecommerce_customers": apply_logins(accounts, events).drop("login_count"),
        "loyalty_customers": recompute_loyalty(members, updated_erp, events),
    }


def apply_contact_changes(crm: DataFrame, events: DataFrame) -> DataFrame:
    """Update phone, email and address from each type's latest event with a complete payload."""
    latest_change_aggs, updates = [], {}
    for event_type, fields in CONTACT_FIELDS.items():
        values = [F.col(f"payload.{field}") for field in fields]
        is_complete = has_type(event_type) & all_of(map(F.isnotnull, values))
        latest_change_aggs.append(
            last_value(F.when(is_complete, F.struct(*values))).alias(event_type)
        )
        updates |= {
            field: F.coalesce(f"{event_type}.{field}", field) for field in fields
        }
    events = events.filter(has_type(*CONTACT_FIELDS))
    return _apply_updates(
        crm, events, events.groupBy(PERSON_KEY).agg(*latest_change_aggs), updates
    )


def apply_logins(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Advance `last_login`, update browser and device, and add `login_count`."""
    events = events.filter(has_type("LOGIN"))
    login_summary_df = (
        deduplicate_events(
            events, ["LOGIN"], "event_time", "payload.browser", "payload.device"
        )
        .groupBy(PERSON_KEY)
        .agg(
            F.count("*").alias("logins"),
            F.max("event_time").alias("new_login"),
            last_value("browser").alias("new_browser"),
            last_value("device").alias("new_device"),
        )
    )
    updates = {
        "last_login": F.greatest("last_login", "new_login"),
        "browser": F.coalesce("new_browser", "browser"),
        "device": F.coalesce("new_device", "device"),
    }
    return _apply_updates(
        accounts, events, login_summary_df, updates, login_count=F.zeroifnull("logins")
    )


def apply_new_orders(
    erp: DataFrame, events: DataFrame, managers: rules.Roster | None = None
) -> DataFrame:
    """Update order totals, recompute terms for customers who ordered, and add `new_orders`.

    If `managers` is given, those customers are also assigned an account manager for their group.
    """
    events = events.filter(has_type("NEW_ORDER"))
    order_summary_df = (
        deduplicate_events(events, ["NEW_ORDER"], order_amount().alias("amount"))
        .groupBy(PERSON_KEY)
        .agg(
            F.count("*").alias("orders"),
            rules.round_money(F.sum("amount")).alias("spent"),
        )
    )
    total_orders = F.zeroifnull("total_orders") + F.col("orders")
    total_spent = rules.round_money(F.zeroifnull("total_spent") + F.col("spent"))
    group = rules.customer_group(total_spent)
    updates = {
        "total_orders": total_orders,
        "total_spent": total_spent,
        "average_ticket": rules.average_ticket(total_spent, total_orders),
        "customer_group": group,
        "payment_terms": rules.payment_terms(group),
        "credit_limit": rules.credit_limit(total_spent, total_orders),
    }
    if managers:
        slot = rules.manager_slot(PERSON_KEY)
        updates["account_manager"] = rules.account_manager(group, slot, managers)
    return _apply_updates(
        erp, events, order_summary_df, updates, new_orders=F.zeroifnull("orders")
    )


def recompute_loyalty(
    members: DataFrame, erp: DataFrame, events: DataFrame
) -> DataFrame:
    """Recompute balances for members who ordered or redeemed, using the updated ERP state.

    The total granted is the lesser of the points requested and the points available, regardless
    of redemption order, so no sort is needed. Tier and wallet balance derive from earned points.
    """
    earned_points_df = erp.select(
        PERSON_KEY, rules.earned_points("total_spent").alias("earned")
    )
    events = events.filter(has_type(*EVENT_TYPES["loyalty_customers"]))
    loyalty_summary_df = (
        deduplicate_events(
            events, EVENT_TYPES["loyalty_customers"], requested_points().alias("asked")
        )
        .groupBy(PERSON_KEY)
        .agg(F.sum("asked").alias("asked"))
        .join(
            prefilter_by_batch_keys(earned_points_df, events, [PERSON_KEY]),
            PERSON_KEY,
            "left",
        )
    )
    points = F.coalesce("earned", "points", F.lit(0))
    granted_points = F.least("asked", rules.clamp_non_negative("available_points"))
    redeemed_points = F.zeroifnull("redeemed_points") + granted_points
    updates = {
        "points": points,
        "redeemed_points": redeemed_points,
        "available_points": rules.clamp_non_negative(points - redeemed_points),
        "tier": rules.loyalty_tier(points),
        "wallet_balance": rules.wallet_balance(points),
    }
    return _apply_updates(members, events, loyalty_summary_df, updates)


def _apply_updates(
    state: DataFrame,
    events: DataFrame,
    summary_df: DataFrame,
    updates: Mapping[str, Column],
    **extra_columns: Column,
) -> DataFrame:
    """Apply `updates` to the state rows that have a match in `summary_df`.

    `summary_df` aggregates `events` per customer; customers with no events bypass the join. Update
    expressions can reference both `state` and `summary_df` columns. Updates to columns missing
    from `state` are ignored.
    """
    candidates_df, unaffected_df = split_by_batch_keys(state, events, [PERSON_KEY]) or (
        state,
        state.limit(0),
    )
    has_events = F.isnotnull("_touched")
    updated_columns = {
        name: F.when(has_events, value).otherwise(F.col(name))
        for name, value in updates.items()
        if name in state.columns
    }
    return (
        candidates_df.join(
            summary_df.withColumn("_touched", F.lit(True)), PERSON_KEY, "left"
        )
        .unionByName(unaffected_df, allowMissingColumns=True)
        .withColumns({**updated_columns, **extra_columns, "changed": has_events})
        .selectExpr(*quote_all(state.columns), *extra_columns, "changed")
    )
