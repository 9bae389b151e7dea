"""Loyalty balance calculations per redemption request and per day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.changes.events import (
    EVENT_ORDER,
    EVENT_TYPES,
    deduplicate_events,
    has_type,
    order_amount,
    requested_points,
)
from hubwright.functions import business_rules as rules
from hubwright.functions.columns import record
from hubwright.operators.ordering import add_running_total
from hubwright.operators.skew import lookup_join
from hubwright.sources.datasets import PERSON_KEY


def grant_redemptions(members: DataFrame, events: DataFrame) -> DataFrame:
    """Return the points granted and the resulting balance for each redemption request.

    Requests are applied in event order. Cumulative granted points equal cumulative requested
    points capped at the opening balance, so a running total avoids row-by-row processing.
    """
    event_types = ["LOYALTY_REDEEM"]
    requests = deduplicate_events(
        events, event_types, "event_time", requested_points().alias("requested")
    )
    running_totals = add_running_total(
        requests, [PERSON_KEY], EVENT_ORDER, "requested", "so_far"
    )
    cumulative_granted = F.least("so_far", "available")
    previously_granted = F.least(F.col("so_far") - F.col("requested"), "available")
    redemption_events = events.filter(has_type(*event_types))
    return lookup_join(
        running_totals,
        _get_opening_balances(members),
        [PERSON_KEY],
        census=redemption_events,
    ).select(
        "event_id",
        PERSON_KEY,
        "requested",
        (cumulative_granted - previously_granted).alias("granted"),
        (F.col("available") - cumulative_granted).alias("available_after"),
        (F.col("redeemed") + cumulative_granted).alias("redeemed_after"),
    )


def build_daily_ledger(
    members: DataFrame, erp_customers: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each member's closing balance for every day on which their orders or redemptions arrived.

    Events are pre-aggregated by day, so the fold takes at most one step per member and calendar day.
    """
    transactions = deduplicate_events(
        events,
        EVENT_TYPES["loyalty_customers"],
        F.to_date("received_at").alias("run_date"),
        requested_points().alias("asked"),
        order_amount().alias("spent"),
    )
    daily_totals = (
        transactions.groupBy(PERSON_KEY, "run_date")
        .agg(F.sum("asked").alias("asked"), F.sum("spent").alias("spent"))
        .groupBy(PERSON_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("run_date", "asked", "spent"))).alias(
                "days"
            )
        )
    )
    opening_balance = record(
        run_date=F.lit(None).cast("date"),
        granted=F.lit(0).cast("bigint"),
        redeemed_points="redeemed",
        total_spent=rules.round_money(F.zeroifnull("total_spent")),
        points=rules.earned_points("total_spent"),
        available_points="available",
    )
    closing_balances = F.aggregate(
        "days",
        F.array(opening_balance),
        lambda acc, day: F.array_append(
            acc, _compute_closing_balance(F.element_at(acc, -1), day)
        ),
    )
    return (
        daily_totals.join(_get_opening_balances(members), PERSON_KEY)
        .join(erp_customers.select(PERSON_KEY, "total_spent"), PERSON_KEY)
        .select(PERSON_KEY, F.inline(closing_balances))
        .filter("run_date IS NOT NULL")
        .withColumn("tier", rules.loyalty_tier("points"))
    )


def _get_opening_balances(members: DataFrame) -> DataFrame:
    return members.select(
        PERSON_KEY,
        rules.clamp_non_negative("available_points").alias("available"),
        F.zeroifnull("redeemed_points").cast("bigint").alias("redeemed"),
    )


def _compute_closing_balance(previous_balance: Column, day: Column) -> Column:
    """Compute a day's closing balance, granting redemptions before accruing points from its orders."""
    granted = F.least(previous_balance["available_points"], day["asked"])
    redeemed = previous_balance["redeemed_points"] + granted
    total_spent = rules.round_money(previous_balance["total_spent"] + day["spent"])
    points = rules.earned_points(total_spent)
    return record(
        run_date=day["run_date"],
        granted=granted,
        redeemed_points=redeemed,
        total_spent=total_spent,
        points=points,
        available_points=rules.clamp_non_negative(points - redeemed),
    )
