"""Check each plan against the Python reference model and equivalent SQL on edge cases, empty tables and sample data."""

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from quayside.operators import skew
from quayside.plans.catalogue import discover_plans, load_sql_statements
from tests.awkward import TABLE_COLUMNS
from tests.model import bounds, jobs, records, reports, typed
from tests.support import assert_same_rows, load_tables, collect_rows, arrow_to_tuples

PLANS = discover_plans()
STATEMENTS = load_sql_statements()
EXPECTED = {**vars(jobs), **vars(records), **vars(reports), **vars(typed)}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


@pytest.fixture(scope="session")
def results(request, spark, data_dir):
    """Return a (columns, rows) future per selected plan. Plans run concurrently, as one alone leaves most cores idle."""

    def run_plan(name):
        result_df = PLANS[name](spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_plan"
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_plan, name) for name in PLANS if name in selected}


@pytest.mark.parametrize("name", PLANS)
def test_plan(results, data_dir, name):
    (columns, rows), tables = results[name].result(), load_tables(data_dir)
    if name in EXPECTED:
        assert_same_rows(rows, EXPECTED[name](tables))
    else:
        getattr(bounds, name)(tables, rows)
    if name in STATEMENTS:
        sql_result = run_sql(STATEMENTS[name], data_dir)
        assert sql_result.column_names == columns
        assert_same_rows(rows, arrow_to_tuples(sql_result))


@pytest.mark.parametrize("name", ["ingest_large_files", "reload_changed_files"])
def test_plan_matches_model_when_lookup_is_too_large_to_broadcast(
    spark, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        PLANS[name](spark, awkward_dir), EXPECTED[name](load_tables(awkward_dir))
    )
