"""Helpers for filtering, deduplicating and aggregating change events.

Rows with the same `event_id` are duplicates. Events are ordered by `event_time` and then
`event_id`; arrival time does not affect the order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.business_rules import clamp_non_negative
from hubwright.functions.clock import utc_now
from hubwright.functions.columns import ColumnOrName, record
from hubwright.sources.datasets import PERSON_KEY

EVENT_ORDER = ("event_time", "event_id")

# The event types that update a customer's record in each dataset.
EVENT_TYPES = {
    "crm_customers": ("PHONE_CHANGED", "EMAIL_CHANGED", "ADDRESS_CHANGED"),
    "erp_customers": ("NEW_ORDER",),
    "ecommerce_customers": ("LOGIN",),
    "loyalty_customers": ("NEW_ORDER", "LOYALTY_REDEEM"),
}


def has_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def payload_field(event_type: str, field: str) -> Column:
    """Return a payload field for events of the given type, and null for all others."""
    return F.when(has_type(event_type), F.col(f"payload.{field}"))


def order_amount() -> Column:
    """Return the amount of a NEW_ORDER event, defaulting to zero."""
    return F.zeroifnull(payload_field("NEW_ORDER", "amount"))


def requested_points() -> Column:
    """Return the points requested by a LOYALTY_REDEEM event, clamped to at least zero."""
    return clamp_non_negative(payload_field("LOYALTY_REDEEM", "points"))


def mark_deduplicated(events: DataFrame) -> DataFrame:
    """Mark a stored batch as duplicate-free so that `deduplicate_events` can skip the shuffle."""
    return events.withMetadata("event_id", {"distinct": True})


def deduplicate_events(
    events: DataFrame, event_types: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Return the event id, customer key and `columns` of each distinct event of the given types."""
    selected_df = events.filter(has_type(*event_types)).select(
        "event_id", PERSON_KEY, *columns
    )
    return (
        selected_df
        if events.schema["event_id"].metadata.get("distinct")
        else selected_df.distinct()
    )


def last_value(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the last non-null value in event order."""
    sortable_struct = record(time="event_time", id="event_id", value=value)
    return F.max(F.when(F.isnotnull(value), sortable_struct))["value"]


def last_receipt_date(events: DataFrame) -> date:
    """Return the batch's run date: the latest `received_at` date, or today for an empty batch."""
    (run_date,) = events.agg(
        F.to_date(F.coalesce(F.max("received_at"), utc_now()))
    ).first()
    return run_date
