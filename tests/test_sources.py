"""Tests for tables, versioned state, CSV exports, landing drops and the shared folder."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hubwright.functions.hashing import hash_key
from hubwright.session import map_in_parallel
from hubwright.sources.catalog import Schema
from hubwright.sources.csv_exports import read_csv_export, write_csv_export
from hubwright.sources.datasets import DATASETS
from hubwright.sources.files import Folder
from hubwright.sources.landing import write_drop
from hubwright.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from hubwright.sources.state import VersionedState
from tests.comparing import get_query_plan, collect_sorted_tuples
from tests.odd_tables import TEXTS


def test_insert_only_merge_keeps_existing_rows_and_matches_null_keys(frame, schema):
    table = schema.table("things")
    table.insert_new(frame("key INT, v STRING", (1, "old"), (None, "old")), ["key"])
    table.insert_new(
        frame("key INT, v STRING", (1, "new"), (None, "new"), (2, "new")), ["key"]
    )
    assert collect_sorted_tuples(table.read()) == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
    ]


def test_append_matches_columns_by_name_and_evolves_schema(frame, schema):
    table = schema.table("things")
    table.append(frame("a INT, `b.c` STRING", (1, "x")))
    table.append(frame("d DATE, A INT", (date(2026, 7, 1), 2)))
    assert table.read().columns == ["a", "b.c", "d"]
    assert collect_sorted_tuples(table.read()) == [
        (1, "x", None),
        (2, None, date(2026, 7, 1)),
    ]


def test_uncommitted_files_from_killed_job_are_not_published(frame, schema):
    table = schema.table("things")
    table.append(frame("key INT", (1,)))
    table_dir = Path(table.folder.path)
    task_output_dir = table_dir / "_temporary/0/task_202607210000_0001_m_000000"
    task_output_dir.mkdir(parents=True)
    for index, file in enumerate(table_dir.glob("*.parquet")):
        shutil.copy(file, task_output_dir / f"left-over-{index}.parquet")
    table.append(frame("key INT", (2,)))
    assert collect_sorted_tuples(table.read()) == [(1,), (2,)]


def test_append_batch_is_idempotent(frame, schema):
    table = schema.table("things")
    assert table.last_batch() == -1
    for value, batch_id in ((1, 0), (2, 0), (3, 1)):
        table.append_batch(frame("v INT", (value,)), batch_id)
    assert collect_sorted_tuples(table.read()) == [(1, 0), (3, 1)]
    assert (table.last_batch(), table.next_batch()) == (1, 2)


def test_partition_overwrite_preserves_other_partitions(frame, schema):
    table = schema.table("things")
    table.overwrite_partitions(
        frame("day INT, v STRING", (1, "old"), (2, "old")), "day"
    )
    table.overwrite_partitions(
        frame("day INT, v STRING", (2, "new"), (3, "new")), "day"
    )
    assert collect_sorted_tuples(table.read(), "day", "v") == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_failed_overwrite_leaves_table_unchanged(spark, frame, schema):
    table = schema.table("things")
    table.overwrite(frame("v INT", (1,)))
    table.overwrite(frame("v INT", (2,)))
    with pytest.raises(PySparkException, match="stopped"):
        table.overwrite(
            spark.range(1).select(F.raise_error("stopped").cast("int").alias("v"))
        )
    assert collect_sorted_tuples(table.read()) == [(2,)]


def test_tables_are_recovered_after_catalog_loss(spark, frame, schema):
    schema.table("things").append_batch(frame("a INT", (1,)), 0)
    schema.table("things").append_batch(frame("a INT, b INT", (2, 3)), 1)
    table = Schema(spark, f"{schema.name}_later", schema.location).table("things")
    assert table.last_batch() == 1
    assert collect_sorted_tuples(table.read()) == [(1, None, 0), (2, 3, 1)]


def test_schema_accepts_catalog_qualified_name(spark, frame):
    Schema(spark, "spark_catalog.select").table("from").append(frame("v INT", (1,)))
    assert collect_sorted_tuples(spark.table("`select`.`from`")) == [(1,)]
    with pytest.raises(ValueError, match="catalog.schema"):
        Schema(spark, "a.b.c")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key", [["hk"], ["hk", "id"]])
def test_merge_into_bucketed_table_shuffles_only_incoming_rows(spark, schema, key):
    table = Schema(spark, schema.name, schema.location, buckets=4).table("things")
    table.insert_new(spark.range(50).select(hash_key("id").alias("hk"), "id"), key)
    new_rows_df = table.unseen(
        spark.range(80).select(hash_key("id").alias("hk"), "id"), key
    )
    assert get_query_plan(new_rows_df).count(") Exchange") == 1
    assert new_rows_df.count() == 30


def test_state_append_matches_columns_by_name_and_is_idempotent(spark, frame, tmp_path):
    state = VersionedState(spark, str(tmp_path))
    state.commit(
        "first", replace={"payments": frame("id INT, value STRING", (1, "1,5"))}
    )
    for _ in range(2):
        state.commit(
            "second", append={"payments": frame("note STRING, value INT", ("new", 2))}
        )
    assert state.labels() == ["first", "second"]
    assert collect_sorted_tuples(state.read("payments")) == [
        (None, "2", "new"),
        (1, "1,5", None),
    ]
    assert collect_sorted_tuples(state.read_added("payments")) == [(None, "2", "new")]


def test_failed_commit_leaves_previous_state_readable(spark, frame, tmp_path):
    state = VersionedState(spark, str(tmp_path))
    state.commit("first", replace={"a": frame("v INT", (1,))})
    failing_df = spark.range(1).select(F.raise_error("stopped").cast("int").alias("v"))
    with pytest.raises(PySparkException, match="stopped"):
        state.commit("second", replace={"a": frame("v INT", (2,)), "b": failing_df})
    assert state.labels() == ["first"]
    assert collect_sorted_tuples(state.read("a")) == [(1,)]


@pytest.mark.parametrize("keep_empty", [False, True])
def test_csv_round_trip_is_lossless(spark, frame, tmp_path, keep_empty):
    values = [
        *TEXTS,
        None,
        "id",
        '"',
        '""',
        "\\",
        "null",
        "\ufeffmark",
        " \n",
        "nul\0byte",
    ]
    df = frame(
        "id STRING, city STRING", *((a, b) for a in values for b in ("city", a, None))
    )
    write_csv_export(df.repartition(3), str(tmp_path / "export"))
    actual_df = read_csv_export(spark, str(tmp_path / "export"), keep_empty)
    assert actual_df.dtypes == df.dtypes
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        df if keep_empty else df.replace("", None)
    )


def test_write_drop_overwrites_only_its_date_and_excludes_internal_columns(
    spark, frame, tmp_path
):
    for order_id, day in (("kept", 1), ("replaced", 2), ("final", 2)):
        df = frame(
            "order_id STRING, customer_unique_id STRING, _note INT", (order_id, "p", 0)
        )
        write_drop(df, str(tmp_path), DATASETS["erp_orders"], date(2026, 7, day))
    written_df = spark.read.parquet(
        str(tmp_path / "erp/orders/2026/07"), recursiveFileLookup=True
    )
    assert collect_sorted_tuples(written_df) == [("final",), ("kept",)]


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_all_parallel_jobs_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(spark, lambda n: results.append(6 // n), [0, 1, 2, 3])
    assert sorted(results) == [2, 3, 6]


def test_parallel_job_is_skipped_when_dependency_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(
            spark, lambda n: results.append(6 // n), [0, 1, 2, 3], lambda n: [n - 2]
        )
    assert results == [6, 2]


def test_table_stays_readable_when_overwrite_is_interrupted_between_renames(
    spark, schema, monkeypatch
):
    def set_aside_then_fail(folder: Folder, name: str) -> None:
        original_set_aside(folder, name)
        if name == table.name:
            raise InterruptedError

    table = schema.table("mart")
    original_set_aside = Folder.set_aside
    table.overwrite(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "set_aside", set_aside_then_fail)
        table.overwrite(spark.range(2))
    assert not table.folder.exists()
    assert table.read().count() == 2


def test_csv_export_is_splittable_when_multi_line_is_disabled(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    write_csv_export(spark.range(2000).coalesce(1), str(tmp_path / "export"))
    df = read_csv_export(spark, str(tmp_path / "export"), multi_line=False)
    assert (
        df.count() == 2000 and df.select(F.spark_partition_id()).distinct().count() > 5
    )
