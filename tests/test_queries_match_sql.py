"""Check that every query with a SQL equivalent matches the DuckDB result.

The sample tables exercise the small-table code paths, and `odd_tables` is forced through the large-table paths.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql
from tillmark.plans.catalog import all_queries
from tillmark.runtime import session_settings


def _collect_sql_statements() -> dict[str, str]:
    statements = {}
    for name, query in all_queries().items():
        if importlib.util.find_spec(module := f"{query.__module__}_sql"):
            statements[name] = getattr(
                importlib.import_module(module), name.upper(), None
            )
    return {name: sql for name, sql in statements.items() if sql}


QUERIES = all_queries()
STATEMENTS = _collect_sql_statements()

# These queries return rows even for empty input, or pass an empty table through a checkpoint, a sink or a stream.
EMPTY_TABLE_QUERIES = [
    "audiences_from_csv",
    "bgnbd_loglik",
    "cleaning_audit",
    "customer_scorecard",
    "distinct_counts",
    "exact_quantiles",
    "forecast_total",
    "frequency_calibration",
    "incremental_customer_totals",
    "infer_csv_types",
    "outlier_limits",
    "predicted_cltv",
    "profile_numeric",
    "repeat_churn_rate",
    "rfm_monthly_snapshots",
    "segment_history",
    "stream_rfm_segments",
]


@pytest.fixture(scope="module")
def empty_tables(odd_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("invoice_lines", "channel_customers", "channel_csv_lines"):
        pq.write_table(
            pq.read_schema(f"{odd_tables}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, odd_tables, empty_tables):
    """Run the selected comparisons concurrently, since a single query on small tables uses few cores."""

    def compare(tables: str, name: str) -> None:
        session = spark.newSession()
        folder = {"sample": sample_tables, "odd": odd_tables, "empty": empty_tables}[
            tables
        ]
        with session_settings(session, LARGE_TABLE_SETTINGS if tables == "odd" else {}):
            assert_matches_sql(
                QUERIES[name](session, folder),
                folder,
                STATEMENTS[name],
                may_be_empty=tables == "empty",
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "name"),
    [*product(["sample", "odd"], STATEMENTS), *product(["empty"], EMPTY_TABLE_QUERIES)],
)
def test_query_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "other",
    [
        "SELECT 1 AS n, 2.0001::DOUBLE AS x",
        "SELECT 1 AS n, NULL::DOUBLE AS x",
        "SELECT 1::BIGINT AS n, 2::DOUBLE AS x",
        "SELECT 1 AS n, 2::DOUBLE AS x FROM range(2)",
    ],
)
def test_assert_matches_sql_detects_mismatches(spark, tmp_path, other):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS n, 2D AS x"), tmp_path, other)
