"""Load the order lines export through landing and Bronze into the vault."""

from datetime import date

from hubwright.sources.catalog import Schema
from hubwright.sources.csv_exports import read_csv_export
from hubwright.sources.datasets import ORDER_ITEMS
from hubwright.sources.landing import has_drop, publish_drop
from hubwright.streaming.ingest import ingest_dataset
from hubwright.vault.loader import load_new_batches
from hubwright.vault.model import ORDER_LINE_OBJECTS


def load_order_lines(
    source_root: str,
    landing_root: str,
    load_date: date,
    bronze: Schema,
    vault: Schema,
    checkpoint_root: str | None = None,
) -> None:
    """Publish `<source_root>/order_items.csv` as the drop of `load_date`, and load what is new.

    The hubs gain the orders, products and sellers that only the lines mention, and the satellite a
    version for each new or changed line. A date is published once, so repeating it only completes
    a stopped load. The checkpoint is kept in the Bronze schema's folder unless a root is given.
    """
    spark = bronze.spark
    if not has_drop(spark, landing_root, ORDER_ITEMS, load_date):
        export_df = read_csv_export(spark, f"{source_root}/{ORDER_ITEMS.name}.csv")
        publish_drop(export_df, landing_root, ORDER_ITEMS, load_date)
    checkpoint_root = checkpoint_root or f"{bronze.folder}/_checkpoints"
    ingest_dataset(
        ORDER_ITEMS.system, ORDER_ITEMS.entity, landing_root, checkpoint_root, bronze
    )
    load_new_batches(bronze, vault, ORDER_LINE_OBJECTS)
