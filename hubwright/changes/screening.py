"""Validate change events to find those the daily run skips or only partially applies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.changes.apply import CONTACT_FIELDS
from hubwright.changes.events import EVENT_ORDER, EVENT_TYPES, has_type, payload_field
from hubwright.functions.columns import any_of, map_lookup
from hubwright.operators.grouping import union_all
from hubwright.operators.skew import lookup_join
from hubwright.sources.datasets import PERSON_KEY
from hubwright.sources.tables import Tables

# Payload fields required to fully apply each event type.
REQUIRED_FIELDS = {
    **CONTACT_FIELDS,
    "NEW_ORDER": ("order_id", "payment_id", "amount"),
    "LOYALTY_REDEEM": ("points",),
}

# Primary target dataset for each event type. Orders earn loyalty points only as a side effect.
DATASET_BY_EVENT_TYPE = {
    event_type: name
    for name, types in reversed(EVENT_TYPES.items())
    for event_type in types
}


def find_invalid_events(
    events: DataFrame, master: DataFrame, existing_ids: Tables
) -> DataFrame:
    """Return one row per invalid event with its first validation error, for the producer to review.

    `existing_ids` maps each customer dataset to the customers that have a record in it.
    """
    distinct_events = events.select(
        "event_id",
        "event_type",
        PERSON_KEY,
        "received_at",
        _payload_error_code().alias("problem"),
    ).distinct()
    is_sign_up = has_type("NEW_CUSTOMER")
    is_in_master = F.array_contains("datasets", "customer_master").eqNullSafe(True)
    error_code = (
        F.when(~has_type("NEW_CUSTOMER", *DATASET_BY_EVENT_TYPE), "UNKNOWN_TYPE")
        .when(F.isnull(PERSON_KEY), "NO_PERSON")
        .when(is_sign_up & is_in_master, "ALREADY_A_CUSTOMER")
        .when(
            is_sign_up & (F.col("event_id") != F.col("first_sign_up")),
            "REPEATED_SIGN_UP",
        )
        .when(~is_sign_up & ~is_in_master, "UNKNOWN_PERSON")
        .when(
            ~F.array_contains(
                "datasets", map_lookup("event_type", DATASET_BY_EVENT_TYPE)
            ),
            "NOT_HELD",
        )
        .otherwise(F.col("problem"))
    )
    person_lookup = _build_person_lookup(
        {"customer_master": master, **existing_ids}, events.filter(is_sign_up)
    )
    return (
        lookup_join(distinct_events, person_lookup, [PERSON_KEY], "left", census=events)
        .withColumn("problem", error_code)
        .filter("problem IS NOT NULL")
        .select(*distinct_events.columns)
    )


def _build_person_lookup(tables: Tables, sign_ups: DataFrame) -> DataFrame:
    """Return each person key with the tables that contain it and its earliest sign-up event id."""
    memberships = union_all(
        df.select(PERSON_KEY, F.lit(name).alias("dataset"))
        for name, df in tables.items()
    )
    sign_up_sort_keys = sign_ups.select(
        PERSON_KEY, F.struct(*EVENT_ORDER).alias("turn")
    )
    return (
        memberships.unionByName(sign_up_sort_keys, allowMissingColumns=True)
        .groupBy(PERSON_KEY)
        .agg(
            F.collect_set("dataset").alias("datasets"),
            F.min("turn")["event_id"].alias("first_sign_up"),
        )
    )


def _payload_error_code() -> Column:
    is_incomplete = any_of(
        has_type(event_type) & F.isnull(f"payload.{field}")
        for event_type, fields in REQUIRED_FIELDS.items()
        for field in fields
    )
    has_negative_points = payload_field("LOYALTY_REDEEM", "points") < 0
    return F.when(is_incomplete, "INCOMPLETE_PAYLOAD").when(
        has_negative_points, "NEGATIVE_POINTS"
    )
