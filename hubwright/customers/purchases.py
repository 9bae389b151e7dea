"""Per-customer order, payment and product category aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.business_rules import round_money
from hubwright.functions.hashing import identity_key, is_not_blank, normalized
from hubwright.functions.parsing import amount, exact_time
from hubwright.operators.grouping import get_first_row_per_key
from hubwright.operators.skew import lookup_join
from hubwright.sources.datasets import PERSON_KEY
from hubwright.vault.lineage import load_time
from hubwright.vault.model import SAT_PRODUCT
from hubwright.vault.satellites import get_latest_versions

CATEGORY = "product_category_name"


def aggregate_order_payments(payments: DataFrame) -> DataFrame:
    """Return the payment count and total payment amount for each order.

    A payment may be ingested more than once, so deduplicate it and keep its latest valid amount.
    """
    parsed_payments = payments.filter(is_not_blank("order_id")).select(
        _order_key(),
        normalized("payment_sequential").alias("payment_no"),
        normalized("payment_id").alias("payment_bk"),
        amount("payment_value").alias("amount"),
        load_time(payments).alias("delivered_at"),
    )
    timestamped_amount = F.when(
        F.isnotnull("amount"), F.struct("delivered_at", "amount")
    )
    return (
        parsed_payments.groupBy("order_bk", "payment_no", "payment_bk")
        .agg(F.max(timestamped_amount)["amount"].alias("amount"))
        .groupBy("order_bk")
        .agg(
            F.count("*").alias("payment_count"),
            round_money(F.sum("amount")).alias("order_value"),
        )
    )


def get_customer_orders(source_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer and order, with its earliest and latest purchase timestamps."""
    purchased_at = exact_time("order_purchase_timestamp")
    order_rows = orders.filter(
        F.isnotnull("customer_id") & is_not_blank("order_id")
    ).select(
        "customer_id",
        _order_key(),
        purchased_at.alias("first_purchase"),
        purchased_at.alias("last_purchase"),
    )
    deduped_orders = order_rows.groupBy("customer_id", "order_bk").agg(
        *_purchase_time_bounds()
    )
    customer_keys = (
        source_customers.filter(F.isnotnull(PERSON_KEY))
        .select("customer_id", PERSON_KEY)
        .distinct()
    )
    return (
        lookup_join(deduped_orders, customer_keys, ["customer_id"], census=order_rows)
        .groupBy(PERSON_KEY, "order_bk")
        .agg(*_purchase_time_bounds())
    )


def compute_purchase_metrics(
    source_customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute order count, first and last purchase, total spend and average order value per buyer.

    Orders with no valid payment amount are counted but excluded from the average.
    """
    orders_with_payments = lookup_join(
        get_customer_orders(source_customers, orders),
        aggregate_order_payments(payments),
        ["order_bk"],
        "left",
        census=orders.select(_order_key()),
    )
    total_spent = F.sum("order_value")
    return orders_with_payments.groupBy(PERSON_KEY).agg(
        F.count("*").alias("total_orders"),
        *_purchase_time_bounds(),
        round_money(total_spent).alias("total_spent"),
        F.try_divide(total_spent.cast("double"), F.count("order_value")).alias(
            "average_ticket"
        ),
    )


def find_favorite_categories(
    source_customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    product_history: DataFrame,
) -> DataFrame:
    """Return the category with the most order lines for each buyer.

    Uses each product's current category. Ties are broken by category name ascending, nulls last.
    """
    order_lines = items.filter(
        is_not_blank("order_id") & is_not_blank("product_id")
    ).select(
        _order_key(),
        identity_key(SAT_PRODUCT.context, "product_id").alias("product_hk"),
    )
    categories = get_latest_versions(product_history, "product_hk").select(
        "product_hk", F.col(CATEGORY).alias("preferred_category")
    )
    line_count = F.sum("line_count").alias("line_count")
    order_product_counts = order_lines.groupBy("order_bk", "product_hk").agg(
        F.count("*").alias("line_count")
    )
    order_category_counts = (
        lookup_join(
            order_product_counts, categories, ["product_hk"], census=order_lines
        )
        .groupBy("order_bk", "preferred_category")
        .agg(line_count)
    )
    customer_orders = get_customer_orders(source_customers, orders).select(
        PERSON_KEY, "order_bk"
    )
    category_counts = (
        lookup_join(
            customer_orders,
            order_category_counts,
            ["order_bk"],
            census=orders.select(_order_key()),
        )
        .groupBy(PERSON_KEY, "preferred_category")
        .agg(line_count)
        .withColumn(
            "place", F.struct(-F.col("line_count"), F.isnull("preferred_category"))
        )
    )
    return get_first_row_per_key(
        category_counts, [PERSON_KEY], ["place", "preferred_category"]
    ).drop("place")


def _order_key() -> Column:
    return normalized("order_id").alias("order_bk")


def _purchase_time_bounds() -> list[Column]:
    return [
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    ]
