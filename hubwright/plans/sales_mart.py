"""Sales star schema from the vault: order line facts by customer, product, seller and date.

Every dimension has an unknown member, so each fact joins to exactly one row per dimension. Hash
keys are packed as binary for joins and stored as hex strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.hashing import hash_to_hex, pack_hashes, unpack_hashes
from hubwright.functions.parsing import amount, exact_time
from hubwright.operators.skew import lookup_join
from hubwright.plans.business_vault import golden_customers, identity_groups
from hubwright.session import map_in_parallel, run_in_parallel
from hubwright.sources.catalog import Schema
from hubwright.sources.scratch import materialize
from hubwright.sources.tables import create_local_dataframe
from hubwright.vault import model
from hubwright.vault.navigation import paid_totals
from hubwright.vault.satellites import get_latest_versions

FACT_TABLE = "fact_sales"
UNKNOWN = "unknown"

# Maps each dimension to its foreign key column in the fact table.
DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_seller": "seller_key",
    "dim_date": "date_key",
}
_HASHED_KEYS = ("customer_key", "product_key", "seller_key")


def build_sales_mart(vault: Schema, gold: Schema) -> None:
    """Rebuild the fact table and the four dimensions. Order lines must already be in the vault."""
    spark = vault.spark
    members = identity_groups(vault).select("customer_hk", "group_hk", "group_size")
    groups = materialize(pack_hashes(members, "customer_hk", "group_hk"), "groups")
    orders = materialize(_get_current_orders(vault, groups), "orders")
    dimensions = {
        "dim_customer": _customers(vault, groups),
        "dim_product": _get_current_attributes(vault, model.SAT_PRODUCT),
        "dim_seller": _get_current_attributes(vault, model.SAT_SELLER),
        "dim_date": _build_date_dimension(orders),
    }
    lines, _ = run_in_parallel(
        spark,
        lambda: materialize(_get_current_order_lines(vault), "lines"),
        lambda: map_in_parallel(
            spark,
            lambda name: _write_dimension(gold, name, dimensions[name]),
            dimensions,
        ),
    )
    gold.table(FACT_TABLE).overwrite(_build_sales_facts(orders, lines))


def read_sales(gold: Schema) -> DataFrame:
    """Read the fact table joined to all of its dimensions."""
    sales = facts = _pack_dimension_keys(
        pack_hashes(gold.table(FACT_TABLE).read(), "order_item_hk")
    )
    # Join the customer dimension last to keep its wide columns out of the other joins.
    for name, dimension in reversed(gold.read(DIMENSION_KEYS).items()):
        sales = lookup_join(
            sales, _pack_dimension_keys(dimension), [DIMENSION_KEYS[name]], census=facts
        )
    hex_keys = {
        key: F.when(F.col(key) == b"", UNKNOWN).otherwise(hash_to_hex(key))
        for key in _HASHED_KEYS
    }
    return unpack_hashes(sales, "order_item_hk").withColumns(hex_keys)


def _pack_dimension_keys(df: DataFrame) -> DataFrame:
    """Convert hashed dimension keys to binary. The unknown member's key becomes empty bytes."""
    keys = [key for key in _HASHED_KEYS if key in df.columns]
    return df.withColumns(
        {
            key: F.when(F.col(key) == UNKNOWN, b"").otherwise(F.unhex(key))
            for key in keys
        }
    )


def _read(vault: Schema, *objects: model.VaultObject) -> list[DataFrame]:
    tables = vault.read(obj.name for obj in objects)
    return [
        pack_hashes(
            tables[obj.name], *(owner.hash_key for owner in (obj, *obj.parents))
        )
        for obj in objects
    ]


def _get_current_orders(vault: Schema, groups: DataFrame) -> DataFrame:
    """Return every hub order with its current status, customer identity group and total paid."""
    hub, history, link = _read(
        vault, model.HUB_ORDER, model.SAT_ORDER, model.LINK_CUSTOMER_ORDER
    )
    purchase_date = F.to_date(exact_time("order_purchase_timestamp")).alias(
        "purchase_date"
    )
    details = get_latest_versions(history, "order_hk").select(
        "order_hk", "order_status", purchase_date
    )
    members = groups.select("customer_hk", "group_hk")
    order_groups = (
        lookup_join(link.select("order_hk", "customer_hk"), members, ["customer_hk"])
        .groupBy("order_hk")
        .agg(F.min("group_hk").alias("group_hk"))
    )
    payment_totals = paid_totals(
        *_read(vault, model.LINK_ORDER_PAYMENT, model.SAT_ORDER_PAYMENT)
    )
    orders = hub.select("order_hk", "order_bk")
    for df in (details, order_groups, payment_totals):
        orders = orders.join(df, "order_hk", "left")
    return orders


def _get_current_order_lines(vault: Schema) -> DataFrame:
    """Return all order lines with current amounts, plus product and seller keys found in hubs."""
    link, history = _read(vault, model.LINK_ORDER_ITEM, model.SAT_ORDER_ITEM)
    amounts = get_latest_versions(history, "order_item_hk").select(
        "order_item_hk",
        *(amount(name).alias(name) for name in ("price", "freight_value")),
    )
    lines = link.select("order_item_hk", "order_hk", "product_hk", "seller_hk")
    lines = lines.join(amounts, "order_item_hk", "left")
    for hub, key_alias in (
        (model.HUB_PRODUCT, "product"),
        (model.HUB_SELLER, "seller"),
    ):
        (hub_df,) = _read(vault, hub)
        keys = hub_df.select(hub.hash_key, F.col(hub.hash_key).alias(key_alias))
        lines = lookup_join(lines, keys, [hub.hash_key], "left", census=link).drop(
            hub.hash_key
        )
    return lines


def _build_sales_facts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one fact row per order line, plus one for each order that has no lines.

    An order's total paid is allocated to its rows pro rata by price, or evenly if none has a price.
    """
    weight = F.greatest("price", F.lit(0))
    totals = lines.groupBy("order_hk").agg(
        F.count("*").alias("line_count"), F.sum(weight).alias("order_weight")
    )
    orders = materialize(orders.join(totals, "order_hk", "left"), "orders")
    facts = lookup_join(lines, orders, ["order_hk"]).unionByName(
        orders.filter("line_count IS NULL"), allowMissingColumns=True
    )
    price_share = F.try_divide(weight.cast("double"), "order_weight")
    share = F.coalesce(price_share, 1 / F.col("line_count"), F.lit(1.0))
    return unpack_hashes(
        facts, "order_item_hk", "group_hk", "product", "seller"
    ).select(
        "order_bk",
        "order_item_hk",
        _dimension_key("group_hk").alias("customer_key"),
        _dimension_key("product").alias("product_key"),
        _dimension_key("seller").alias("seller_key"),
        _dimension_key("purchase_date").alias("date_key"),
        "order_status",
        "price",
        "freight_value",
        (F.col("paid_total") * share).alias("paid_share"),
    )


def _customers(vault: Schema, groups: DataFrame) -> DataFrame:
    """Build one row per identity group, including order-only groups with no golden record."""
    names = golden_customers(vault, groups).selectExpr(
        "group_hk", "name AS customer_name"
    )
    representatives = groups.filter("customer_hk = group_hk").select(
        "group_hk", "group_size"
    )
    return representatives.join(pack_hashes(names, "group_hk"), "group_hk", "left")


def _get_current_attributes(vault: Schema, satellite: model.Satellite) -> DataFrame:
    """Return the parent hub's keys with their latest satellite attributes."""
    hub, history = _read(vault, satellite.parent, satellite)
    key = satellite.hash_key
    attributes = get_latest_versions(history, key).drop(
        "load_datetime", "record_source", "hashdiff"
    )
    return hub.select(key, satellite.parent.business_key).join(attributes, key, "left")


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    date_parts = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "weekday": F.dayname,
    }
    dates = orders.select("purchase_date").dropna().distinct()
    return dates.withColumns(
        {name: func("purchase_date") for name, func in date_parts.items()}
    )


def _dimension_key(natural_key: str) -> Column:
    return F.coalesce(F.col(natural_key).cast("string"), F.lit(UNKNOWN))


def _write_dimension(gold: Schema, name: str, df: DataFrame) -> None:
    """Write a dimension plus its unknown member. The first column must be the natural key."""
    key = DIMENSION_KEYS[name]
    natural_key = df.columns[0]
    keyed_df = unpack_hashes(df, natural_key).select(
        _dimension_key(natural_key).alias(key), "*"
    )
    unknown_member = create_local_dataframe(gold.spark, [(UNKNOWN,)], f"{key} STRING")
    gold.table(name).overwrite(
        keyed_df.unionByName(unknown_member, allowMissingColumns=True)
    )
