"""Compare every query that has reference SQL against DuckDB, on realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hubwright.audit import duckdb_sql as audit_sql
from hubwright.audit import queries as audit
from hubwright.changes import duckdb_sql as changes_sql
from hubwright.changes import queries as changes
from hubwright.customers import duckdb_sql as customers_sql
from hubwright.customers import queries as customers
from hubwright.identity import duckdb_sql as identity_sql
from hubwright.identity import queries as identity
from hubwright.keys import duckdb_sql as keys_sql
from hubwright.keys import queries as keys
from hubwright.operators import skew
from hubwright.plans import duckdb_sql as plans_sql
from hubwright.plans import queries as plans
from hubwright.vault import duckdb_sql as vault_sql
from hubwright.vault import queries as vault
from tests.comparing import assert_same_records, run_sql, collect_records

PACKAGES = (
    (audit, audit_sql),
    (changes, changes_sql),
    (customers, customers_sql),
    (identity, identity_sql),
    (keys, keys_sql),
    (plans, plans_sql),
    (vault, vault_sql),
)

# Each query's reference SQL is the constant with the same name in uppercase.
CASES = {
    name: (query_fn, getattr(sql_module, name.upper()))
    for query_module, sql_module in PACKAGES
    for name, query_fn in vars(query_module).items()
    if getattr(query_fn, "__module__", "") == query_module.__name__
    and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="class")
def results(request, spark):
    """Futures for the class's selected cases. Queries run concurrently since the tables are tiny."""

    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_records(CASES[name][0](spark, data_dir))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def expected(request, name, tables):
    return run_sql(request.getfixturevalue(tables), CASES[name][1])


@pytest.fixture(scope="class")
def every_repeated_key_is_hot():
    skew_overrides = {
        "CENSUS_MIN_BYTES": 0,
        "CENSUS_FRACTION": 1.0,
        "ROWS_PER_SALT": 1,
        "TILE_SIDE": 2,
    }
    with pytest.MonkeyPatch.context() as patch:
        for name, value in skew_overrides.items():
            patch.setattr(skew, name, value)
        yield


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", CASES)
class TestQueries:
    def test_result_matches_sql(self, results, expected, name, tables):
        assert_same_records(results[name, tables].result(), expected)
