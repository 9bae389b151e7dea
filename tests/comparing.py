"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

FLOAT_DECIMALS = 9


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(data_dir: str | Path, sql: str) -> list[dict]:
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_schemas(df: DataFrame) -> list[dict[str, str]]:
    """Return the column names and types of each planned shuffle, last shuffle first."""

    def walk(node) -> Iterable[dict[str, str]]:
        if node.nodeName() == "Exchange":
            yield {
                field.name(): field.dataType().typeName()
                for field in node.schema().fields()
            }
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan()))


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    assert_same_records(collect_records(df), run_sql(data_dir, sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_records(collect_records(actual), collect_records(expected))


def assert_same_records(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    actual_counts = _count_records(actual)
    expected_counts = _count_records(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} of {len(actual)} rows are surplus, such as {list(unexpected)[:2]}; "
        f"{missing.total()} of {len(expected)} are missing, such as {list(missing)[:2]}"
    )


def _count_records(rows: Iterable[dict]) -> Counter:
    return Counter(
        tuple((name, _normalize_value(row[name])) for name in sorted(row))
        for row in rows
    )


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, FLOAT_DECIMALS)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value
