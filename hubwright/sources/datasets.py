"""Definitions of the datasets delivered by the source systems."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Dataset:
    """A source system feed, with its declared business key and monetary columns."""

    system: str
    entity: str
    key: tuple[str, ...]
    amounts: tuple[str, ...] = ()
    table: str | None = None

    @property
    def name(self) -> str:
        return self.table or f"{self.system}_{self.entity}"

    @property
    def id_column(self) -> str:
        return self.key[0]

    def folder(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.system}/{self.entity}"


DATASETS = {
    dataset.name: dataset
    for dataset in (
        Dataset("crm", "customers", ("crm_customer_id",)),
        Dataset("erp", "customers", ("erp_customer_id",)),
        Dataset("ecommerce", "customers", ("ecommerce_customer_id",)),
        Dataset("loyalty", "customers", ("loyalty_customer_id",)),
        Dataset("erp", "orders", ("order_id",)),
        Dataset(
            "erp",
            "payments",
            ("order_id", "payment_sequential"),
            amounts=("payment_value",),
        ),
        Dataset("ecommerce", "products", ("product_id",)),
        Dataset("ecommerce", "sellers", ("seller_id",)),
    )
}

# Order lines arrive as an export and are loaded through landing by a separate job.
ORDER_ITEMS = Dataset(
    "erp", "order_items", ("order_id", "order_item_id"), table="order_items"
)

# Metadata columns added by a change feed. They are never treated as record attributes.
FEED_COLUMNS = ("operation_type", "record_source", "batch_id", "load_datetime")

# Maps each customer dataset to its system's id prefix.
ID_PREFIXES = {
    "crm_customers": "CRM",
    "erp_customers": "ERP",
    "ecommerce_customers": "WEB",
    "loyalty_customers": "LOY",
}
CUSTOMER_DATASETS = tuple(ID_PREFIXES)

SOURCE_EXPORTS = ("source_customers", "order_items")
INTERNAL_TABLES = ("customer_master", "change_events")

# Identifies a person across all systems. It is internal and is never published.
PERSON_KEY = "customer_unique_id"

# Columns whose distinct counts show the grain of the initial load's sources.
GRAIN_KEYS = {
    "source_customers": ("customer_id", PERSON_KEY),
    "erp_orders": ("order_id", "customer_id"),
}


def find_dataset(system: str, entity: str) -> Dataset:
    """Look up a dataset by system and entity, ignoring case."""
    lookup_key = (system.strip().lower(), entity.strip().lower())
    datasets = (*DATASETS.values(), ORDER_ITEMS)
    for dataset in datasets:
        if (dataset.system, dataset.entity) == lookup_key:
            return dataset
    valid_names = ", ".join(
        f"{dataset.system}/{dataset.entity}" for dataset in datasets
    )
    raise ValueError(
        f"There is no dataset {system}/{entity}; choose one of {valid_names}"
    )


def source_columns(df: DataFrame) -> list[str]:
    """Return the source column names, excluding underscore-prefixed internal columns."""
    return [name for name in df.columns if not name.startswith("_")]


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith("_")))
