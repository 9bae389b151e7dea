"""End-to-end tests of the pipeline through the CLI."""

import json

import pytest

from hubwright.cli import main
from hubwright.plans.initial_load import PASSTHROUGH_DATASETS
from hubwright.sources.csv_exports import write_csv_export
from hubwright.sources.datasets import SOURCE_EXPORTS, drop_lineage_columns
from hubwright.sources.state import VersionedState
from hubwright.sources.tables import read_tables
from tests.comparing import assert_same_rows, collect_sorted_tuples


def test_end_to_end_from_csv_exports_to_golden_records(
    spark, sample_dir, tmp_path, capsys
):
    def run_cli(command: str) -> None:
        main(["--warehouse", str(tmp_path / "warehouse"), *command.split()], spark)

    for name, df in read_tables(
        spark, sample_dir, [*SOURCE_EXPORTS, *PASSTHROUGH_DATASETS]
    ).items():
        write_csv_export(drop_lineage_columns(df), str(tmp_path / f"{name}.csv"))
    (tmp_path / "managers.json").write_text(json.dumps({"Retail": ["first", "second"]}))
    landing_arg = f"--landing-root {tmp_path}/landing"
    checkpoint_arg = f"--checkpoint-root {tmp_path}/checkpoints"
    publish_args = f"{landing_arg} --managers {tmp_path}/managers.json"
    source_arg = f"--source-root {tmp_path}"
    events_arg = f"--events {sample_dir}/change_events.parquet"
    state_root = tmp_path / "state"

    run_cli(
        f"publish-initial {publish_args} --date 2026-07-21 {source_arg} --save-state {state_root}"
    )
    run_cli(f"ingest {landing_arg} {checkpoint_arg} --dataset CRM customers")
    assert [table.name for table in spark.catalog.listTables("bronze")] == [
        "crm_customers"
    ]
    run_cli(f"ingest {landing_arg} {checkpoint_arg}")
    master_path = state_root / "00000000-seeded/customer_master"
    run_cli(
        f"seed-state --customer-master {master_path} --state-root {tmp_path}/rebuilt --date 2026-07-21"
    )
    saved_state, rebuilt_state = (
        VersionedState(spark, str(tmp_path / name)) for name in ("state", "rebuilt")
    )
    assert_same_rows(
        rebuilt_state.read("erp_customers"), saved_state.read("erp_customers")
    )
    run_cli(
        f"publish-daily {publish_args} --date 2026-08-04 {events_arg} --state-root {state_root} --change-feed"
    )
    run_cli(f"list-old-state --state-root {state_root} --keep 1")
    assert f"{state_root}/00000000-seeded/crm_customers\n" in capsys.readouterr().out
    run_cli(f"refresh-vault {landing_arg} {checkpoint_arg} --buckets 2")
    identity_count = spark.table("silver.hub_customer").count()
    run_cli("compact-vault")
    assert "same_as_link_customer_evidence" in capsys.readouterr().out
    run_cli("load-vault --objects hub_customer sat_customer_erp")
    run_cli("build-marts --days 2999-01-01")
    run_cli("audit-vault")
    run_cli(
        f"load-order-lines {source_arg} {landing_arg} {checkpoint_arg} --date 2026-07-21"
    )
    run_cli("load-vault --objects link_order_item")
    run_cli("build-sales-mart")
    run_cli("check-quality --tables erp_payments")
    run_cli("discover-keys --tables loyalty_customers --max-columns 1 --recommend")
    run_cli(
        "decide-key --status CONFIRMED --table loyalty_customers --columns loyalty_customer_id"
    )
    run_cli("preview --tables erp_orders")

    assert spark.table("silver.hub_customer").count() == identity_count
    assert spark.table("marts.identity_groups").count() == identity_count
    assert (
        spark.table("marts.customer_point_in_time")
        .select("as_of_date")
        .distinct()
        .count()
        == 1
    )
    assert spark.table("marts.golden_customer").filter("order_count > 0").count() > 0
    order_lines_df = spark.table("gold.fact_sales").filter("order_item_hk IS NOT NULL")
    assert 0 < order_lines_df.count() <= spark.table("silver.link_order_item").count()
    assert spark.table("quality.erp_payments_quarantine").count() > 0
    erp_satellite_df = spark.table("silver.sat_customer_erp")
    assert set(
        collect_sorted_tuples(erp_satellite_df.groupBy("customer_hk").count(), "count")
    ) == {(1,), (2,)}
    assert set(collect_sorted_tuples(erp_satellite_df, "account_manager")) == {
        (None,),
        ("first",),
        ("second",),
    }
    reconciliation_df = spark.table("metadata.vault_reconciliation").filter(
        "satellite = 'sat_customer_erp'"
    )
    totals = (
        reconciliation_df.groupBy()
        .sum("bronze_rows", "stored_rows", "conflicting_rows")
        .first()
    )
    assert totals == (
        spark.table("bronze.erp_customers").count(),
        erp_satellite_df.count(),
        0,
    )
    assert collect_sorted_tuples(
        spark.table("metadata.business_key_decisions"), "decision"
    ) == [("CONFIRMED",)]
    assert "RULE_RECOMMENDED" in capsys.readouterr().out


def test_rejects_unknown_vault_object_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["load-vault", "--objects", "hub_invoice"])
    assert "hub_customer" in capsys.readouterr().err
