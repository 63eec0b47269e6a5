"""Helpers for building small inputs and comparing results."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tillmark.runtime import SMALL_TABLE_ROWS_KEY
from tillmark.sources.schemas import INVOICE_LINE_SCHEMA
from tillmark.sources.stored_table import StoredTable
from tillmark.sources.tables import create_literal_table

LARGE_TABLE_SETTINGS = {
    SMALL_TABLE_ROWS_KEY: "10",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def line(
    invoice,
    customer_id,
    invoiced_at,
    quantity=1,
    price=1.0,
    description="mug",
    country="Velmark",
    loaded=None,
) -> tuple:
    """Build an invoice line tuple with defaults for omitted fields. Timestamps may be ISO 8601 strings."""
    invoiced_at, loaded = (
        datetime.fromisoformat(value) if isinstance(value, str) else value
        for value in (invoiced_at, loaded)
    )
    return (
        invoice,
        "S1",
        description,
        quantity,
        invoiced_at,
        price,
        customer_id,
        country,
        loaded or invoiced_at,
    )


def ledger(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of invoice lines from ``line`` tuples."""
    return create_literal_table(spark, lines, INVOICE_LINE_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = actual_row == expected_row or all(
            _close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} differs from {expected_row}"


def open_duckdb_views(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(
    df: DataFrame, folder: str | Path, sql: str, *, may_be_empty: bool = False
) -> None:
    """Assert that the column names, types and rows of ``df`` match the result of ``sql`` on the folder's tables."""
    result = open_duckdb_views(folder).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
    ]
    assert df.dtypes == list(zip(result.columns, expected_types, strict=True))
    expected = result.fetchall()
    assert expected or may_be_empty, "an empty result proves nothing"
    assert_same_rows(collect_sorted_rows(df), expected)


def read_csv_folder(folder: str | Path) -> pd.DataFrame:
    """Read the part files of a CSV export in order, with all columns as strings."""
    part_files = sorted(Path(folder).glob("part-*.csv"))
    return pd.concat(
        [pd.read_csv(path, dtype=str, keep_default_na=False) for path in part_files],
        ignore_index=True,
    )


@contextmanager
def checkpointed(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that records the row count of each checkpoint created within the block."""
    df_class, row_counts = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_count(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    with patch.object(df_class, "checkpoint", checkpoint_and_count):
        yield row_counts


def count_shuffled_rows(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run a job and count the rows shuffled to compute its checkpoints and final result."""
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        result_df = job()
    result_df.collect()
    dfs = [result_df, *(call.args[0] for call in checkpoint_spy.call_args_list)]
    return sum(
        _count_exchange_rows(df._jdf.queryExecution().executedPlan()) for df in dfs
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


class Stop(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_after_write(number: int) -> Iterator[None]:
    """Raise ``Stop`` as soon as ``number`` new versions have been written to stored tables."""
    original_write = StoredTable._write
    write_counter = itertools.count(1)

    def write_then_stop(table, rows, version, kind):
        is_new = not table.has(version)
        original_write(table, rows, version, kind)
        if is_new and next(write_counter) >= number:
            raise Stop

    with patch.object(StoredTable, "_write", write_then_stop):
        yield


def _count_exchange_rows(plan) -> int:
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan":
        return _count_exchange_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return _count_exchange_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    return records_written + sum(
        _count_exchange_rows(children.apply(i)) for i in range(children.size())
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(
        (value is not None, value) if not isinstance(value, float) else (True, 0)
        for value in row
    )
    return non_float_key, tuple(
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    )


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
