"""CSV readers: a standard reader for trusted files, and a line-level parser that flags every malformed record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from tillmark.functions.columns import quoted
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import number_rows
from tillmark.quality import TypeFamily, require_columns
from tillmark.runtime import pin_partitions
from tillmark.sources.schemas import EXPORT_RECORD_SCHEMA
from tillmark.sources.sinks import CSV_DIALECT
from tillmark.sources.tables import create_literal_table

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking, so matching stays linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"
_LINE_BITS = 33

# Widen Spark's inferred types to keep the schema stable across exports. Dates remain strings.
_INFERRED_TYPES = {
    "integer": "bigint",
    "long": "bigint",
    "decimal": "double",
    "double": "double",
    "boolean": "boolean",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with headers. Without a schema, columns are inferred as bigint, double, boolean or string.

    Empty fields are null, quoted or not. ``multi_line`` allows line breaks inside quoted fields, but
    prevents Spark from splitting a file across tasks.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=multi_line)
    if schema is None:
        inferred = reader.csv(path, inferSchema=True).schema
        schema = ", ".join(
            f"{quoted(f.name)} {_INFERRED_TYPES.get(f.dataType.typeName(), 'string')}"
            for f in inferred
        )
    return reader.csv(path, schema=schema)


def read_csv_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the CSV files in a directory as ``line_id``, ``file_name``, ``line_no`` and ``raw_line``.

    ``line_no`` starts at 1 in each file; ``line_id`` increases monotonically within and across files.
    Large files are read in splits. A first pass counts the lines per split, so the text is never copied.
    """
    text_df = spark.read.text(directory, pathGlobFilter="*.[cC][sS][vV]*").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value AS raw_line",
    )
    lines = pin_partitions(text_df)
    sizes = lines.groupBy("file_name", "split").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("size")
    splits = number_rows(
        sizes.withColumn("earlier", line_offset),
        ["file_name", "split"],
        "split_no",
        start=0,
    )
    return lookup_join(
        lines, splits, ["file_name", "split"], row_key=["position"]
    ).selectExpr(
        f"shiftleft(split_no, {_LINE_BITS}) + position - first + 1 AS line_id",
        "file_name",
        "earlier + position - first + 1 AS line_no",
        "raw_line",
    )


def parse_records(
    lines: DataFrame, schema: StructType = EXPORT_RECORD_SCHEMA
) -> DataFrame:
    """Parse each non-empty, non-header line, adding ``status`` and the columns of ``schema``.

    The status is ``bad_shape`` for invalid quoting or a wrong field count, ``bad_number`` if a numeric
    column contains anything but a plain decimal, and otherwise ``ok``. Only ``ok`` rows are populated:
    empty fields are null, and strings are not trimmed. Spark's CSV reader would silently repair malformed lines.
    """
    bad_number_conditions = [
        f"fields[{i}] != '' AND NOT (fields[{i}] RLIKE r'{_DECIMAL_PATTERN}' AND {_cast_field_sql(i, field)} IS NOT NULL)"
        for i, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    ]
    status_sql = f"""
        CASE WHEN fields IS NULL THEN '{BAD_SHAPE}'
             WHEN {" OR ".join(bad_number_conditions) or "false"} THEN '{BAD_NUMBER}'
             ELSE '{OK}' END"""
    value_exprs = [
        f"if(status = '{OK}' AND fields[{i}] != '', {_cast_field_sql(i, field)}, NULL) AS {quoted(field.name)}"
        for i, field in enumerate(schema)
    ]
    status_df = _split_fields(lines, len(schema)).withColumn(
        "status", F.expr(status_sql)
    )
    return status_df.selectExpr("*", *value_exprs).drop("fields")


def infer_types(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Count each column's empty, integer, decimal and text values in well-formed lines, and infer its type.

    Any text value makes a column ``string``. It is ``bigint`` only if every value is an integer, else ``double``.
    """
    fields_df = _split_fields(lines, len(column_names)).selectExpr(
        "posexplode(fields) AS (position, field)"
    )
    kind_sql = f"""
        CASE WHEN field = '' THEN 'empty'
             WHEN field RLIKE r'{_INTEGER_PATTERN}' THEN 'whole'
             WHEN field RLIKE r'{_DECIMAL_PATTERN}' THEN 'decimal'
             ELSE 'text' END"""
    counts_df = (
        fields_df.selectExpr("position + 1 AS column_no", f"{kind_sql} AS kind")
        .groupBy("column_no")
        .agg(
            *(
                F.expr(f"count_if(kind = '{k}') AS {k}_count")
                for k in ("empty", "whole", "decimal", "text")
            )
        )
    )
    columns_df = create_literal_table(
        lines.sparkSession,
        enumerate(column_names, start=1),
        "column_no int, column_name string",
    )
    type_sql = """
        CASE WHEN text_count > 0 THEN 'string'
             WHEN whole_count > 0 AND empty_count + decimal_count = 0 THEN 'bigint'
             ELSE 'double' END"""
    return (
        columns_df.join(counts_df, "column_no", "left")
        .na.fill(0)
        .withColumn("inferred_type", F.expr(type_sql))
    )


def _cast_field_sql(index: int, field: StructField) -> str:
    return f"try_cast(fields[{index}] AS {field.dataType.simpleString()})"


def _split_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Split data lines into an unquoted ``fields`` array, null unless there are exactly ``num_fields`` valid fields."""
    require_columns(lines, {"line_no": TypeFamily.NUMBER, "raw_line": TypeFamily.TEXT})
    is_well_formed = rf"raw_line RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z'"
    unquote_sql = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    fields_sql = f"transform(regexp_extract_all(raw_line || ',', r'({_FIELD_PATTERN}),'), f -> {unquote_sql})"
    records = lines.filter("line_no != 1 AND raw_line != ''")
    return records.withColumn(
        "fields", F.expr(f"if({is_well_formed}, {fields_sql}, NULL)")
    )
