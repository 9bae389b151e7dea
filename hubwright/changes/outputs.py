"""Derive the records each system publishes from a batch of change events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.changes.events import EVENT_TYPES, deduplicate_events, has_type
from hubwright.functions.columns import explode_records, record
from hubwright.operators.grouping import union_all
from hubwright.operators.narrowing import prefilter_by_batch_keys
from hubwright.operators.skew import lookup_join
from hubwright.sources.datasets import DATASETS, PERSON_KEY
from hubwright.sources.tables import Tables

NEW_ORDER_STATUS = "delivered"


def get_changed_keys(
    existing_ids: Tables, events: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """Return the keys to publish: 'U' for customers affected by events, 'I' for new customers.

    `existing_ids` maps each customer dataset to its customers and their system-specific ids.
    """

    def build_key_struct(dataset: str) -> Column:
        return record(dataset=F.lit(dataset), business_key=DATASETS[dataset].id_column)

    dataset_flags = (
        record(dataset=F.lit(name), applies=has_type(*EVENT_TYPES[name]))
        for name in existing_ids
    )
    affected_keys = (
        events.select(PERSON_KEY, explode_records(dataset_flags))
        .filter("applies")
        .distinct()
    )
    updates = union_all(
        df.select(
            PERSON_KEY,
            explode_records([build_key_struct(name)]),
            F.lit("U").alias("operation"),
        )
        for name, df in existing_ids.items()
    ).join(affected_keys, ["dataset", PERSON_KEY], "left_semi")
    inserts = new_customers.select(
        PERSON_KEY,
        explode_records(map(build_key_struct, existing_ids)),
        F.lit("I").alias("operation"),
    )
    return updates.unionByName(inserts)


def extract_new_orders(events: DataFrame, erp_ids: DataFrame) -> DataFrame:
    """Return new orders with their ERP customer id, which is null for customers not in the ERP.

    Raises ValueError if `erp_ids` has duplicate person keys, since the join would duplicate orders.
    """
    if duplicate := erp_ids.groupBy(PERSON_KEY).count().filter("count > 1").first():
        raise ValueError(
            f"The ERP holds {duplicate['count']} records of person {duplicate[PERSON_KEY]}"
        )
    orders = deduplicate_events(events, ["NEW_ORDER"], "payload.order_id", "event_time")
    id_lookup = prefilter_by_batch_keys(
        erp_ids.select(PERSON_KEY, "erp_customer_id"), orders, [PERSON_KEY]
    )
    return lookup_join(
        orders,
        id_lookup,
        [PERSON_KEY],
        "left",
        census=events.filter(has_type("NEW_ORDER")),
    ).select(
        "order_id",
        F.col("event_time").alias("order_purchase_timestamp"),
        F.lit(NEW_ORDER_STATUS).alias("order_status"),
        "erp_customer_id",
    )


def extract_new_payments(events: DataFrame) -> DataFrame:
    """Return one payment record per new order event."""
    fields = ("payload.payment_id", "payload.order_id", "payload.amount")
    return deduplicate_events(events, ["NEW_ORDER"], *fields).selectExpr(
        "payment_id", "order_id", "amount AS payment_value"
    )
