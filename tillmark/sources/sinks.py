"""Writers for CSV exports and Parquet tables.

Each task writes its own part file, and a rerun overwrites the previous output. A hidden marker file next to
each output directory identifies it as managed by this module. To prevent data loss from a mistyped path,
writes fail if the directory is non-empty and has no marker, or has a marker but contains unexpected files.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import quoted
from tillmark.operators.ranking import number_rows
from tillmark.sources.folders import exists, list_folder, touch, write_file

# Escape quotes by doubling them, as spreadsheets expect. Preserve whitespace and microsecond precision.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "_started",
    "_committed",
    ".spark-staging",
)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream actions do not recompute ``df``."""
    _build_writer(df, path, partition_by, "static").parquet(path)
    return _read_written_table(df, path)


def write_table_and_count(df: DataFrame, path: str) -> int:
    """Write a Parquet table and return the row count."""
    observation = Observation()
    _build_writer(
        df.observe(observation, F.expr("count(1) AS rows")), path, (), "static"
    ).parquet(path)
    return observation.get["rows"]


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet partitions present in ``df`` (dynamic partition overwrite)."""
    _build_writer(df, path, partition_by, "dynamic").parquet(path)


def overwrite_partition(
    df: DataFrame, path: str, partition_col: str, partition_date: date
) -> None:
    """Overwrite a single date partition of a Parquet table, even if ``df`` is empty."""
    _claim_output_path(df.sparkSession, path, [partition_col])
    df.drop(partition_col).write.mode("overwrite").parquet(
        f"{path}/{partition_col}={partition_date.isoformat()}"
    )


def write_csv(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> int:
    """Write a directory of CSV files with headers and return the row count."""
    observation = Observation()
    observed_df = df.observe(observation, F.expr("count(1) AS rows"))
    _build_writer(observed_df, path, partition_by, "static").options(**CSV_DIALECT).csv(
        path
    )
    return observation.get["rows"]


def write_header_only(
    spark: SparkSession, directory: str, column_names: Sequence[str]
) -> None:
    """Write a header-only CSV file for an empty partition, which Spark would otherwise omit."""
    write_file(
        spark, f"{directory}/part-00000.csv", f"{','.join(column_names)}\n".encode()
    )


def write_keyed_csv(df: DataFrame, path: str, key: str = "customer_id") -> int:
    """Write CSV with the key as the first column."""
    return write_csv(
        df.select(key, *(quoted(name) for name in df.columns if name != key)), path
    )


def write_numbered_csv(df: DataFrame, path: str, key: str = "customer_id") -> DataFrame:
    """Write CSV with a leading zero-based ``row_no``, assigned by ascending key, and return the numbered rows."""
    numbered_df = number_rows(df, [key], "row_no", start=0).select(
        "row_no", *map(quoted, df.columns)
    )
    write_csv(numbered_df, path)
    return numbered_df


def _build_writer(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    _claim_output_path(df.sparkSession, path, partition_by)
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_by)
    )


def _claim_output_path(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    parent, sep, dir_name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent}{sep}.{dir_name}.tillmark"
    has_marker = exists(spark, marker_path)
    allowed_prefixes = (
        (*_OUTPUT_PREFIXES, *(f"{name}=" for name in partition_by))
        if has_marker
        else ()
    )
    if unexpected_entries := [
        name
        for name in list_folder(spark, path)
        if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is not the output of an earlier run"
        )
    if not has_marker:
        touch(spark, marker_path)


def _read_written_table(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )
