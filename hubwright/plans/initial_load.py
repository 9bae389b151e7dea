"""Initial load: build each system's first landing snapshot from the source exports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hubwright.audit.shape import key_counts, get_table_shapes
from hubwright.customers import master, purchases, terms
from hubwright.customers.layouts import conform_to_schema
from hubwright.functions.business_rules import Roster
from hubwright.session import map_in_parallel, run_in_parallel
from hubwright.sources.csv_exports import read_csv_export
from hubwright.sources.datasets import (
    CUSTOMER_DATASETS,
    DATASETS,
    GRAIN_KEYS,
    PERSON_KEY,
    SOURCE_EXPORTS,
)
from hubwright.sources.files import Folder
from hubwright.sources.landing import publish_drops
from hubwright.sources.scratch import materialize
from hubwright.sources.tables import Tables, read_table
from hubwright.vault.model import SAT_PRODUCT
from hubwright.vault.satellites import versions

PASSTHROUGH_DATASETS = (
    "erp_orders",
    "erp_payments",
    "ecommerce_products",
    "ecommerce_sellers",
)


@dataclass(frozen=True)
class InitialLoad:
    """Input statistics and outputs of the initial load.

    `state` holds the customer master and the published records with their internal customer key.
    It is not published; `daily_increment.seed_state` persists it for the daily runs.
    """

    input_shapes: DataFrame
    key_counts: DataFrame
    state: Tables
    drops: Tables


def publish_initial_snapshot(
    spark: SparkSession,
    source_root: str,
    landing_root: str,
    load_date: date,
    export_root: str | None = None,
    managers: Roster | None = None,
) -> InitialLoad:
    """Write the `load_date` drops for all eight datasets, overwriting only that date's folders.

    The sources are customers, order lines, orders, payments, products and sellers. Each is read
    from the CSV export `<name>.csv` under `export_root` (default: `source_root`), falling back to
    `<source_root>/<name>.parquet` if the export does not exist.
    """
    export_folder = Folder(spark, export_root or source_root)

    def read_source(name: str) -> DataFrame:
        if not export_folder.exists(f"{name}.csv"):
            return read_table(spark, source_root, name)
        # Materialize because each source is read several times and CSV is slow to parse.
        df = read_csv_export(spark, f"{export_folder.path}/{name}.csv", keep_empty=True)
        return materialize(df, name)

    names = [*SOURCE_EXPORTS, *PASSTHROUGH_DATASETS]
    sources = dict(zip(names, map_in_parallel(spark, read_source, names)))
    profiles, shapes, counts = run_in_parallel(
        spark,
        lambda: materialize(_build_customer_profiles(sources, managers), "people"),
        lambda: materialize(get_table_shapes(sources), "shapes"),
        lambda: materialize(key_counts(sources, GRAIN_KEYS), "keys"),
    )
    tables = {
        name: conform_to_schema(_select_dataset_customers(profiles, name), name)
        for name in CUSTOMER_DATASETS
    }
    tables |= {name: sources[name] for name in PASSTHROUGH_DATASETS}
    return InitialLoad(
        input_shapes=shapes,
        key_counts=counts,
        state=tables
        | {"customer_master": conform_to_schema(profiles, "customer_master")},
        drops=publish_drops(tables, landing_root, load_date),
    )


def _build_customer_profiles(sources: Tables, managers: Roster | None) -> DataFrame:
    """Build one row per person with all four systems' columns that derive from the sources."""
    customers = sources["source_customers"]
    orders = sources["erp_orders"]
    products = versions(SAT_PRODUCT, sources, [purchases.CATEGORY])
    metrics = purchases.compute_purchase_metrics(
        customers, orders, sources["erp_payments"]
    )
    favorites = purchases.find_favorite_categories(
        customers, orders, sources["order_items"], products
    )
    profiles = (
        master.build_master_records(customers)
        .join(metrics, PERSON_KEY, "left")
        .join(favorites, PERSON_KEY, "left")
    )
    return terms.with_opening_balance(terms.with_erp_terms(profiles, managers=managers))


def _select_dataset_customers(profiles: DataFrame, dataset: str) -> DataFrame:
    system = DATASETS[dataset].system
    fraction = master.MEMBERSHIP_SHARES.get(system)
    return (
        profiles
        if fraction is None
        else profiles.filter(master.is_sampled(system, fraction))
    )
