"""Build customer records from sign-up events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.changes.events import EVENT_ORDER, has_type
from hubwright.customers.layouts import TABLE_SCHEMAS, conform_to_schema
from hubwright.customers.master import generate_customer_ids
from hubwright.customers.terms import with_erp_terms, with_opening_balance
from hubwright.functions.business_rules import Roster, round_money
from hubwright.functions.text import concat_ws_or_null
from hubwright.operators.grouping import get_first_row_per_key
from hubwright.operators.narrowing import prefilter_by_batch_keys
from hubwright.operators.ordering import number_rows
from hubwright.sources.datasets import PERSON_KEY

NEW_ID_DIGITS = 8

_NAMES = ("first_name", "middle_name", "last_name")
_SIGN_UP_FIELDS = (*_NAMES, "email", "phone", "street", "city", "state")


def build_new_customers(
    events: DataFrame, master: DataFrame, managers: Roster | None = None
) -> DataFrame:
    """Return one row per signed-up customer not yet in the master, with every system's columns.

    Duplicate sign-ups are dropped, keeping the earliest. Customer numbers continue the master's
    sequence in sign-up order.
    """
    sign_ups = events.filter(has_type("NEW_CUSTOMER") & F.isnotnull(PERSON_KEY)).select(
        PERSON_KEY, *EVENT_ORDER, *(f"payload.{field}" for field in _SIGN_UP_FIELDS)
    )
    existing_customers = prefilter_by_batch_keys(master, sign_ups, [PERSON_KEY])
    new_sign_ups = get_first_row_per_key(sign_ups, [PERSON_KEY], EVENT_ORDER).join(
        existing_customers, PERSON_KEY, "left_anti"
    )
    numbered_sign_ups = number_rows(
        new_sign_ups, EVENT_ORDER, "customer_no", start=master.count() + 1
    )
    full_name = concat_ws_or_null(" ", *_NAMES)
    sign_up_date = F.to_date("event_time")
    customers = numbered_sign_ups.withColumns(
        {
            **generate_customer_ids("customer_no", NEW_ID_DIGITS),
            "full_name": full_name,
            "display_name": full_name,
            "member_name": full_name,
            "customer_name": concat_ws_or_null(", ", "last_name", "first_name"),
            "email_address": F.col("email"),
            "phone_number": F.col("phone"),
            "created_at": sign_up_date,
            "account_created": sign_up_date,
            "last_login": F.col("event_time"),
            "join_date": sign_up_date,
            "status": F.lit("ACTIVE"),
            "active_member": F.lit(True),
            "total_orders": F.lit(0).cast("bigint"),
            "total_spent": round_money(F.lit(0)),
            "average_ticket": round_money(F.lit(0)),
            "wishlist_items": F.lit(0),
            "abandoned_carts": F.lit(0),
        }
    )
    return with_opening_balance(with_erp_terms(customers, managers=managers))


def build_system_records(customers: DataFrame) -> dict[str, DataFrame]:
    """Conform the output of `build_new_customers` to the master's and each system's schema."""
    return {table: conform_to_schema(customers, table) for table in TABLE_SCHEMAS}
