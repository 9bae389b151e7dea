"""Daily incremental run: apply change events to all systems and publish only changed records.

A run has two steps, each committing one state version. The first applies the events and records
their ids. The second writes the landing drops from that state and appends the control row.
Reruns skip completed steps, so no event is ever applied twice. New run dates are strictly
increasing, so a run never overwrites the drops of the initial load or of another run.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubwright.audit.shape import get_table_shapes
from hubwright.changes import apply, onboarding, outputs
from hubwright.changes.events import mark_deduplicated
from hubwright.changes.state import get_customer_state
from hubwright.functions.business_rules import Roster
from hubwright.functions.clock import utc_literal
from hubwright.functions.columns import explode_records, record
from hubwright.operators.grouping import union_all
from hubwright.operators.narrowing import is_worth_prefiltering, filter_by_batch_keys
from hubwright.session import run_in_parallel
from hubwright.sources.datasets import (
    CUSTOMER_DATASETS,
    DATASETS,
    PERSON_KEY,
    drop_lineage_columns,
)
from hubwright.sources.landing import publish_drops
from hubwright.sources.scratch import materialize
from hubwright.sources.state import VersionedState
from hubwright.sources.tables import Tables, create_local_dataframe, get_spark_session
from hubwright.vault.loader import stage
from hubwright.vault.model import CUSTOMER_SATELLITES

TRANSACTIONS = ("erp_orders", "erp_payments")
PUBLISHED = (*CUSTOMER_DATASETS, *TRANSACTIONS)

_APPLIED = "applied-"
_ONE_DAY = timedelta(days=1)
_EVENT_FILE = "_event_file"


def build_state_from_bronze(master: DataFrame, bronze: Tables) -> Tables:
    """Build the current state from Bronze, to bootstrap from systems that are already live."""
    customers = {
        satellite.table: get_customer_state(master, satellite, stage(satellite, bronze))
        for satellite in CUSTOMER_SATELLITES
    }
    return {
        "customer_master": master,
        **customers,
        **{name: bronze[name] for name in TRANSACTIONS},
    }


def seed_state(tables: Tables, state_root: str, as_of: date) -> None:
    """Seed the state with the customer master and the six datasets. No-op if already seeded.

    `as_of` is the date of the most recently published drops.
    """
    spark = get_spark_session(tables)
    initial_state = {
        name: drop_lineage_columns(tables[name])
        for name in ("customer_master", *PUBLISHED)
    }
    initial_state["applied_events"] = create_local_dataframe(
        spark, [], "event_id BIGINT"
    )
    initial_state["first_load"] = create_local_dataframe(
        spark, [(as_of,)], "load_date DATE"
    )
    VersionedState(spark, state_root).commit("seeded", replace=initial_state)


def read_unprocessed_events(
    spark: SparkSession, events_path: str, state_root: str
) -> DataFrame:
    """Read events from Parquet, pruning files that earlier runs have fully processed."""
    state = VersionedState(spark, state_root)
    events = spark.read.parquet(events_path)
    if state.has("event_files"):
        all_files = spark.read.format("binaryFile").load(
            events_path, recursiveFileLookup=True
        )
        unprocessed_files = all_files.select(_event_file()).subtract(
            state.read("event_files")
        )
        paths = [file.file_path for (file,) in unprocessed_files.collect()]
        events = events.filter(F.col("_metadata.file_path").isin(paths))
    return events.select("*", _event_file())


def publish_daily_increment(
    events: DataFrame,
    state_root: str,
    landing_root: str,
    run_date: date,
    managers: Roster | None = None,
    change_feed: bool = False,
) -> DataFrame:
    """Apply pending events received on or before `run_date`, and publish the changes.

    Returns the published and state row counts per dataset. Late-arriving events are picked up by
    the next run. Pass the output of `read_unprocessed_events` unchanged so that later runs skip
    the files this run fully processes. See `apply.apply_new_orders` for `managers`. Setting
    `change_feed` adds the operation type, source, batch id and publish time to each record.

    Raises ValueError before any write if a new run date is not after the previous one.
    """
    state = VersionedState(events.sparkSession, state_root)
    run_dates = _get_run_dates(state)
    last_date = (
        run_dates[-1] if run_dates else state.read("first_load").first().load_date
    )
    if run_date <= last_date and run_date not in run_dates:
        raise ValueError(
            f"Drops are published up to {last_date}; a new run cannot be for {run_date}"
        )
    _publish_pending(state, landing_root, change_feed)
    if run_date > last_date:
        _apply_events(state, events, run_date, managers)
        _publish_pending(state, landing_root, change_feed)
    counts = (
        record(
            dataset=F.lit(name), incremental_rows=f"{name}_published", state_rows=name
        )
        for name in PUBLISHED
    )
    return (
        state.read("control")
        .filter(F.col("run_date") == run_date)
        .select("*", explode_records(counts))
        .select(
            "dataset", "run_date", "next_run_date", "incremental_rows", "state_rows"
        )
    )


def build_customer_overview(state: VersionedState) -> DataFrame:
    """Return each customer's main attributes across systems and their published record count."""
    columns_by_dataset = {
        "crm_customers": ["phone", "email", "street", "city", "state"],
        "erp_customers": [
            "total_orders",
            "total_spent",
            "customer_group",
            "credit_limit",
        ],
        "ecommerce_customers": ["last_login"],
        "loyalty_customers": ["points", "redeemed_points", "available_points", "tier"],
    }
    customers = state.read("customer_master").select(PERSON_KEY, "global_customer_id")
    for name, columns in columns_by_dataset.items():
        customers = customers.join(
            state.read(name).select(PERSON_KEY, *columns), PERSON_KEY, "left"
        )
    casts = {
        name: F.col(name).cast("bigint")
        for name, dtype in customers.dtypes
        if dtype == "int"
    }
    if not state.has("published_customers"):
        return customers.withColumns(
            casts | {"published_rows": F.lit(0).cast("bigint")}
        )
    published_counts = state.read("published_customers").groupBy(PERSON_KEY).count()
    customers = customers.join(published_counts, PERSON_KEY, "left")
    return customers.withColumns(
        casts | {"published_rows": F.zeroifnull("count")}
    ).drop("count")


def _event_file() -> Column:
    fields = ("file_path", "file_size", "file_modification_time")
    return F.struct(*(f"_metadata.{field}" for field in fields)).alias(_EVENT_FILE)


def _get_run_dates(state: VersionedState) -> list[date]:
    applied_labels = (label for label in state.labels() if label.startswith(_APPLIED))
    return [
        date.fromisoformat(label.removeprefix(_APPLIED)) for label in applied_labels
    ]


def _get_pending_events(state: VersionedState, events: DataFrame) -> DataFrame:
    """Return deduplicated, unapplied events. The scan skips applied ids below the batch minimum."""
    (min_event_id,) = events.agg(F.min("event_id")).first()
    applied_ids = state.read("applied_events").filter(
        F.col("event_id") >= F.lit(min_event_id)
    )
    if is_worth_prefiltering(applied_ids):
        applied_ids = filter_by_batch_keys(applied_ids, events, ["event_id"])
    pending_events = events.join(applied_ids, "event_id", "left_anti").dropDuplicates(
        ["event_id"]
    )
    return mark_deduplicated(materialize(pending_events, "events"))


def _apply_events(
    state: VersionedState,
    input_events: DataFrame,
    run_date: date,
    managers: Roster | None,
) -> None:
    is_due = F.col("received_at") < utc_literal(run_date + _ONE_DAY)
    events = _get_pending_events(state, input_events.filter(is_due).drop(_EVENT_FILE))
    state_tables = state.read_all([*CUSTOMER_DATASETS, "customer_master"])
    updated_tables, new_customers, orders = run_in_parallel(
        state.spark,
        lambda: apply.apply_to_all_systems(state_tables, events, managers),
        lambda: onboarding.build_new_customers(
            events, state_tables["customer_master"], managers
        ),
        lambda: outputs.extract_new_orders(events, state_tables["erp_customers"]),
    )
    inserts = onboarding.build_system_records(new_customers)
    operation = F.when(F.col("changed"), "U")
    customers = {
        name: df.withColumn("_operation", operation)
        .drop("changed")
        .unionByName(
            inserts[name].withColumn("_operation", F.lit("I")), allowMissingColumns=True
        )
        for name, df in updated_tables.items()
    }
    # The ERP stores timestamps as strings with second precision.
    purchase_time = F.substring_index(
        F.col("order_purchase_timestamp").cast("string"), ".", 1
    )
    appends = {
        "customer_master": inserts["customer_master"],
        "erp_orders": orders.withColumn("order_purchase_timestamp", purchase_time),
        "erp_payments": outputs.extract_new_payments(events),
        "applied_events": events.select("event_id"),
    }
    if _EVENT_FILE in input_events.columns:
        files = input_events.groupBy(_EVENT_FILE).agg(F.every(is_due).alias("used_up"))
        appends["event_files"] = files.filter("used_up").select(_EVENT_FILE)
    state.commit(f"{_APPLIED}{run_date}", replace=customers, append=appends)


def _publish_pending(
    state: VersionedState, landing_root: str, change_feed: bool
) -> None:
    """Publish the latest run if its events are applied but its control row is missing."""
    if not state.labels()[-1].startswith(_APPLIED):
        return
    run_date = _get_run_dates(state)[-1]
    state_tables = state.read_all(PUBLISHED)
    changes = {
        name: state_tables[name].filter("_operation IS NOT NULL")
        for name in CUSTOMER_DATASETS
    }
    publish_log = union_all(
        df.select(
            PERSON_KEY, F.lit(name).alias("dataset"), F.lit(run_date).alias("run_date")
        )
        for name, df in changes.items()
    )
    for name in TRANSACTIONS:
        changes[name] = state.read_added(name).withColumn("_operation", F.lit("I"))
    if change_feed:
        changes = _to_change_feed(changes, run_date)
    drops = publish_drops(changes, landing_root, run_date)

    tables_to_count = state_tables | {
        f"{name}_published": df for name, df in drops.items()
    }
    control = (
        get_table_shapes(tables_to_count)
        .withColumns(
            {"run_date": F.lit(run_date), "next_run_date": F.lit(run_date + _ONE_DAY)}
        )
        .groupBy("run_date", "next_run_date")
        .pivot("dataset", list(tables_to_count))
        .sum("row_count")
    )
    state.commit(
        f"published-{run_date}",
        append={"control": control, "published_customers": publish_log},
    )


def _to_change_feed(changes: Tables, run_date: date) -> Tables:
    now = utc_literal(datetime.now(UTC).replace(tzinfo=None))
    return {
        name: df.withColumns(
            {
                "operation_type": F.col("_operation"),
                "record_source": F.lit(DATASETS[name].system),
                "batch_id": F.lit(f"daily-{run_date}"),
                "load_datetime": now,
            }
        )
        for name, df in changes.items()
    }
