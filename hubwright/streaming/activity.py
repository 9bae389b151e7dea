"""Aggregate an event stream into latest contact details, last login and order totals per customer.

Spark's state store holds the seen event IDs and running aggregates. There is no watermark because
events and their duplicates can arrive arbitrarily late. Every aggregate is a count, sum or max, so
neither out-of-order events nor skewed customer keys are a problem.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.changes.events import (
    EVENT_ORDER,
    has_type,
    last_value,
    order_amount,
    payload_field,
)
from hubwright.functions.business_rules import round_money
from hubwright.sources.catalog import BATCH_COLUMN, Table
from hubwright.sources.datasets import PERSON_KEY
from hubwright.sources.files import Folder
from hubwright.sources.snapshots import Snapshot
from hubwright.streaming.runner import run_until_caught_up


def aggregate_activity(events_df: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate them per customer. Accepts streaming or batch input."""
    return (
        events_df.filter(F.isnotnull(PERSON_KEY))
        .select(
            *EVENT_ORDER,
            "event_type",
            PERSON_KEY,
            payload_field("PHONE_CHANGED", "phone").alias("phone"),
            payload_field("EMAIL_CHANGED", "email").alias("email"),
            order_amount().alias("amount"),
        )
        .dropDuplicates(["event_id"])
        .groupBy(PERSON_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.max(F.when(has_type("LOGIN"), F.col("event_time"))).alias("last_login"),
            last_value("phone").alias("phone"),
            last_value("email").alias("email"),
            F.count_if(has_type("NEW_ORDER")).alias("order_count"),
            round_money(F.sum("amount")).alias("order_amount"),
        )
    )


def upsert_activity(
    events_df: DataFrame,
    table: Table,
    checkpoint_path: str,
    state_partitions: int | None = None,
) -> None:
    """Upsert the activity aggregates of customers with new events.

    Each batch writes only the updated rows, so its cost does not grow with the customer base.
    Old batches are compacted into a snapshot, so the cost of `read_current_activity` does not grow
    with the number of batches.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch():
            # The state store only advances when a batch is evaluated, even one already written.
            updates_df.write.format("noop").mode("append").save()
        table.append_batch(updates_df, batch_id)

    if table.next_batch() and not Folder(table.spark, checkpoint_path).exists():
        raise ValueError(f"{table.quoted_name} was filled from another checkpoint")
    run_until_caught_up(
        aggregate_activity(events_df),
        checkpoint_path,
        upsert_batch,
        "update",
        state_partitions,
    )
    if table.exists():
        Snapshot(table, PERSON_KEY, BATCH_COLUMN).fold_if_due()


def read_current_activity(table: Table) -> DataFrame:
    """Return the latest activity aggregates for each customer."""
    return Snapshot(table, PERSON_KEY, BATCH_COLUMN).newest_rows().drop(BATCH_COLUMN)
