"""Read ledger workbooks into typed DataFrames, decoding files in parallel."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillmark.functions.columns import as_whole_number
from tillmark.quality import TypeFamily, require_columns
from tillmark.runtime import spread
from tillmark.sources import xlsx
from tillmark.sources.folders import list_input_files
from tillmark.sources.schemas import LEDGER_HEADERS, LEDGER_LINE_SCHEMA

# Ledgers have one sheet per trading year, such as "Year 2009-2010".
YEAR_SHEETS = re.compile("Year .*")

_FILE_PATTERN = "*.[xX][lL][sS][xX]"
_NAME_AND_CONTENT = ("input_file_name() AS file_name", "content")
# Excel serial dates (days since 1899-12-30) for 1904-01-01 and the minimum and maximum supported dates.
_DAY_OF_1904 = 1_462
_FIRST_DAY = -693_593
_LAST_DAY = 2_958_465


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Decoded workbook contents. ``rows`` holds the data rows plus one status row per file, with a null ``sheet``."""

    rows: DataFrame

    @property
    def lines(self) -> DataFrame:
        """The non-empty data rows, with ``file_id``, ``sheet``, ``row_no`` and the schema columns."""
        return self.rows.where("sheet IS NOT NULL").drop("file_name", "problem")

    @property
    def files(self) -> DataFrame:
        """One row per file, with ``file_id``, ``file_name`` and ``problem`` (null if parsing succeeded)."""
        return self.rows.where("sheet IS NULL").select(
            "file_id", "file_name", "problem"
        )

    @property
    def unreadable(self) -> DataFrame:
        """The files that failed to parse and produced no data rows."""
        return self.files.where("problem IS NOT NULL")


def read_workbook_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the xlsx files in a directory as ``file_id`` (a hash of the name), ``file_name`` and ``content``."""
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter=_FILE_PATTERN
    ).selectExpr(*_NAME_AND_CONTENT)
    # Spark lists zero-byte files but returns no rows for them, which would hide a failed upload.
    empty_files = list_input_files(files).join(
        files.select("file_name"), "file_name", "left_anti"
    )
    return _with_file_id(files.union(empty_files.withColumn("content", F.lit(b""))))


def stream_workbook_files(
    spark: SparkSession, directory: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream new files with the same schema as ``read_workbook_files``. Spark's file source skips zero-byte files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.options(
        pathGlobFilter=_FILE_PATTERN, maxFilesPerTrigger=files_per_batch
    )
    return _with_file_id(
        reader.load(directory, "binaryFile", schema).selectExpr(*_NAME_AND_CONTENT)
    )


def decode_workbooks(
    files: DataFrame,
    sheet: str | re.Pattern = YEAR_SHEETS,
    *,
    schema: StructType = LEDGER_LINE_SCHEMA,
    headers: Mapping[str, str] = LEDGER_HEADERS,
) -> DecodedWorkbooks:
    """Decode the sheets matching ``sheet``, an exact name or a regex, from every file.

    Row 1 holds the headers, in any order; ``headers`` maps column names to headers where they differ.
    Missing headers, blank or error cells, and values that cannot be cast to the column's type produce null.
    Decoding is lazy; materialize the result's ``rows`` before using more than one of its properties.
    """
    require_columns(
        files,
        {
            "file_id": TypeFamily.NUMBER,
            "file_name": TypeFamily.TEXT,
            "content": TypeFamily.BYTES,
        },
    )
    unpack = partial(
        xlsx.unpack_files,
        sheet_pattern=re.escape(sheet) if isinstance(sheet, str) else sheet.pattern,
        headers=[headers.get(name, name) for name in schema.names],
    )
    raw_df = spread(files.select("file_id", "file_name", "content")).mapInArrow(
        unpack, from_arrow_schema(xlsx.RAW_ROW_SCHEMA)
    )
    typed_cols = [
        _cast_cell(index, field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return DecodedWorkbooks(
        raw_df.select("file_id", "file_name", "problem", "sheet", "row_no", *typed_cols)
    )


def _with_file_id(files: DataFrame) -> DataFrame:
    return files.selectExpr("xxhash64(file_name) AS file_id", "file_name", "content")


def _cast_cell(index: int, data_type: DataType) -> Column:
    text, number, iso_date = (
        f"if(substr(kinds, {index + 1}, 1) = '{cell_type}', cells[{index}], NULL)"
        for cell_type in (xlsx.TEXT, xlsx.NUMBER, xlsx.ISO_DATE)
    )
    value = f"nanvl(try_cast({number} AS double), NULL)"
    match data_type:
        case StringType():
            integer_text = f"if({value} = rint({value}), string(try_cast({number} AS decimal(38, 0))), NULL)"
            return F.expr(f"coalesce({text}, {integer_text}, cells[{index}])")
        case LongType():
            return as_whole_number(F.expr(number))
        case DoubleType():
            return F.expr(value)
        case TimestampNTZType():
            serial_date = f"({value} + if(from_1904, {_DAY_OF_1904}, 0))"
            timestamp = f"TIMESTAMP_NTZ '1899-12-30' + INTERVAL '1' SECOND * floor({serial_date} * 86400 + 0.5D)"
            in_range = (
                f"{serial_date} >= {_FIRST_DAY} AND {serial_date} < {_LAST_DAY + 1}"
            )
            return F.expr(
                f"if({in_range}, {timestamp}, try_cast({iso_date} AS timestamp_ntz))"
            )
    raise TypeError(
        f"cells can be read as string, bigint, double or timestamp_ntz, not {data_type}"
    )
