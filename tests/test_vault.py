"""Tests for loading and querying the vault. All customer data is synthetic."""

from datetime import datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hubwright.sources.catalog import Table
from hubwright.sources.scratch import new_scratch_schema
from hubwright.sources.tables import read_tables
from hubwright.vault import duckdb_sql, model, queries
from hubwright.vault.loader import (
    load_increment,
    load_object,
    load_objects,
    load_vault,
    load_in_dependency_order,
    sightings,
    stage,
)
from hubwright.vault.satellites import flag_redundant_versions
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    get_shuffle_schemas,
    collect_sorted_tuples,
)

CRM = "crm_customer_id STRING, city STRING, _ingested_at TIMESTAMP_NTZ"


def day(day_of_month: int) -> datetime:
    return datetime(2026, 7, day_of_month)


def hashed(*parts: str) -> str:
    return sha256("||".join(parts).upper().encode()).hexdigest()


@pytest.fixture(scope="module")
def journey(spark, frame):
    """Load one customer from three systems, with a city change on day 2 and no change on day 3."""
    cpf, email = "12345678900", "ana@mail.test"
    ts_field = "_ingested_at TIMESTAMP_NTZ"
    bronze = {
        "crm_customers": frame(
            f"crm_customer_id STRING, cpf STRING, email STRING, city STRING, {ts_field}",
            ("CRM-100", cpf, email, "Recife", day(27)),
            ("CRM-100", cpf, email, "Natal", day(28)),
            ("crm-100", cpf, email, " NATAL", day(29)),
        ),
        "erp_customers": frame(
            f"erp_customer_id STRING, cpf STRING, invoice_email STRING, {ts_field}",
            ("ERP-900", cpf, email, day(27)),
        ),
        "ecommerce_customers": frame(
            f"ecommerce_customer_id STRING, email_address STRING, {ts_field}",
            ("ECOM-300", email.upper(), day(28)),
        ),
        "erp_orders": frame(
            f"order_id STRING, erp_customer_id STRING, {ts_field}",
            ("ORDER-500", "ERP-900", day(28)),
        ),
    }
    vault_objects = [model.HUB_CUSTOMER, model.SAT_CUSTOMER_CRM]
    vault_objects += [model.SAME_AS_CUSTOMER, model.LINK_CUSTOMER_ORDER]
    vault = new_scratch_schema(spark, "vault")
    for _ in range(2):
        load_objects(vault_objects, bronze, vault)
    return vault.read(vault_object.name for vault_object in vault_objects)


def test_customer_hub_has_one_row_per_source_system(journey):
    assert collect_sorted_tuples(
        journey["hub_customer"], "customer_bk", "customer_hk", "record_source"
    ) == [
        ("CRM-100", hashed("CRM", "CRM-100"), "crm"),
        ("ECOM-300", hashed("ECOMMERCE", "ECOM-300"), "ecommerce"),
        ("ERP-900", hashed("ERP", "ERP-900"), "erp"),
    ]


def test_link_keys_are_hashes_of_uppercased_hub_keys(journey):
    assert collect_sorted_tuples(
        journey["link_customer_order"], "customer_order_hk"
    ) == [("d731bba02629a999b4b238d630b844219cf84dc38185f3fffb73a1469977ba02",)]


def test_same_as_link_has_one_row_per_pair_and_match_rule(journey):
    links_df = journey["same_as_link_customer"]
    assert collect_sorted_tuples(
        links_df, "match_rule", "record_source", "load_datetime"
    ) == [
        ("EXACT_CPF", "erp+crm", day(27)),
        ("EXACT_EMAIL", "crm+ecommerce", day(28)),
        ("EXACT_EMAIL", "erp+crm", day(27)),
        ("EXACT_EMAIL", "erp+ecommerce", day(28)),
    ]


def test_rejects_unknown_objects_and_missing_sources(frame, schema):
    with pytest.raises(ValueError, match="hub_customer, hub_order"):
        load_vault(schema, schema, ["hub_invoice"])
    with pytest.raises(ValueError, match="ecommerce_sellers.seller_id"):
        stage(model.HUB_SELLER, {"ecommerce_sellers": frame("name STRING")})


def test_new_objects_require_only_a_model_definition(frame, schema):
    store_source = model.KeySource("pos_stores", "store_no", "POS")
    hub = model.Hub("hub_store", "store_hk", "store_bk", (store_source,))
    satellite = model.Satellite("sat_store_pos", hub, "pos_stores")
    stores_df = frame("store_no INT, redundant BOOLEAN, `opens.at` INT", (7, True, 9))
    load_objects([satellite, hub], {"pos_stores": stores_df}, schema)
    hub_df, satellite_df = schema.read([hub.name, satellite.name]).values()
    joined_df = hub_df.join(satellite_df, "store_hk")
    assert collect_sorted_tuples(joined_df, "store_bk", "redundant", "`opens.at`") == [
        ("7", True, 9)
    ]


def test_parents_are_loaded_first(schema):
    load_order = []
    load_in_dependency_order(schema, reversed(model.RAW_VAULT), load_order.append)
    assert len(load_order) == 15
    for index, vault_object in enumerate(load_order):
        assert set(vault_object.parents) <= set(load_order[:index])


def test_order_item_link_uses_single_load_timestamp(spark, data_dir):
    link_df = queries.link_order_item(spark, data_dir)
    assert_matches_sql(
        link_df.drop("load_datetime"), data_dir, duckdb_sql.ORDER_ITEM_KEYS
    )
    assert link_df.select("load_datetime").dropna().distinct().count() == 1


def test_backfill_is_insert_only(frame, schema):
    rows = [("c", "Recife", day(1)), ("c", "Natal", day(3))]
    for batch in (rows, [*rows, ("c", "Natal", day(2))]):
        table = load_object(
            model.SAT_CUSTOMER_CRM, {"crm_customers": frame(CRM, *batch)}, schema
        )
    flagged_df = flag_redundant_versions(model.SAT_CUSTOMER_CRM, table.read())
    assert collect_sorted_tuples(flagged_df, "load_datetime", "redundant") == [
        (day(1), False),
        (day(2), False),
        (day(3), True),
    ]


@pytest.mark.parametrize(
    "item", [model.SAT_SELLER, model.SAT_ORDER_PAYMENT], ids=lambda item: item.name
)
def test_incremental_loads_with_replays_match_full_load(spark, odd_dir, schema, item):
    bronze = read_tables(spark, odd_dir, item.tables)
    source_df = sightings(item, bronze)
    is_early = F.dayofyear("load_datetime") < 208
    in_partial_batch = ~is_early & (F.col(item.hash_key) < "8")
    for batch_filter in (is_early, in_partial_batch, ~is_early, F.lit(False)):
        load_increment(item, source_df.filter(batch_filter), schema)
    assert_same_rows(schema.table(item.name).read(), stage(item, bronze))


def test_same_as_incremental_loads_are_order_independent(spark, odd_dir, schema):
    link = model.SAME_AS_CUSTOMER
    source_df = sightings(link, read_tables(spark, odd_dir, link.tables))
    for bucket in (1, 0, 0):
        load_increment(
            link,
            source_df.filter(F.pmod(F.hash(*source_df.columns), 2) == bucket),
            schema,
        )
    expected_sql = f"SELECT {link.hash_key} FROM ({duckdb_sql.SAME_AS_LINK_CUSTOMER})"
    assert_matches_sql(
        schema.table(link.name).read().select(link.hash_key), odd_dir, expected_sql
    )


def test_incremental_load_treats_null_in_new_column_as_unchanged(frame, schema):
    satellite = model.SAT_CUSTOMER_CRM
    initial_df = frame(CRM, ("a", None, day(1)), ("b", "Natal", day(1)))
    evolved_df = frame(
        f"{CRM}, vip BOOLEAN", ("a", None, day(2), None), ("b", "Natal", day(2), True)
    )
    for batch_df in (initial_df, evolved_df):
        load_increment(
            satellite, sightings(satellite, {satellite.table: batch_df}), schema
        )
    assert collect_sorted_tuples(
        schema.table(satellite.name).read(), "load_datetime", "city", "vip"
    ) == [
        (day(1), None, None),
        (day(1), "Natal", None),
        (day(2), "Natal", True),
    ]


def test_source_without_lineage_adds_versions_only_on_change(frame, schema):
    for city in ("Recife", "recife", "Natal", "Recife"):
        bronze = {
            "crm_customers": frame("crm_customer_id STRING, city STRING", ("c", city))
        }
        table = load_object(model.SAT_CUSTOMER_CRM, bronze, schema)
    cities = [
        city for _, city in collect_sorted_tuples(table.read(), "load_datetime", "city")
    ]
    assert cities == ["Recife", "Natal", "Recife"]


def test_hub_staging_prunes_columns_and_shuffles_once(spark, sample_dir):
    hub = model.HUB_PRODUCT
    plan = get_query_plan(stage(hub, read_tables(spark, sample_dir, hub.tables)))
    assert (
        "struct<product_id:string,_source_system:string,_ingested_at:timestamp_ntz>"
        in plan
    )
    assert "IsNotNull(product_id)" in plan and "partial_min" in plan
    assert plan.count(") Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
def test_hub_reload_does_not_shuffle_hash_keys(frame, schema, monkeypatch):
    hub, appended_dfs = model.HUB_CUSTOMER, []
    load_object(hub, {"crm_customers": frame(CRM, ("a", None, day(1)))}, schema)
    crm_df = frame(CRM, (" A", None, day(2)), ("b", None, day(2)))
    erp_df = crm_df.withColumnRenamed("crm_customer_id", "erp_customer_id")
    monkeypatch.setattr(
        Table, "append", lambda table, df, **options: appended_dfs.append(df)
    )
    load_object(hub, {"crm_customers": crm_df, "erp_customers": erp_df}, schema)
    (appended_df,) = appended_dfs
    assert [
        hub.hash_key in shuffle_schema
        for shuffle_schema in get_shuffle_schemas(appended_df)
    ] == [False, False]
    expected = [("CRM", "B"), ("ERP", "A"), ("ERP", "B")]
    assert (
        collect_sorted_tuples(appended_df, "business_key_context", "customer_bk")
        == expected
    )
