"""Helpers for reading Parquet tables and creating small DataFrames from Python values."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_table_path(directory: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or a directory of them."""
    return f"{str(directory).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column is detected rather than read as null."""
    return spark.read.parquet(get_table_path(directory, name))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
