"""Input schema validation and centralized reporting of data quality issues."""

import logging
from collections.abc import Mapping
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

log = logging.getLogger("tillmark")


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


class DataQualityError(ValueError):
    """Raised when a data quality issue is unrecoverable or occurs in strict mode."""


class TypeFamily(Enum):
    """Families of interchangeable Spark data types."""

    TEXT = (StringType,)
    NUMBER = (NumericType,)
    TIME = (TimestampNTZType, TimestampType, DateType)
    TIME_OR_TEXT = (TimestampNTZType, TimestampType, DateType, StringType)
    NUMBER_OR_TEXT = (NumericType, StringType)
    BYTES = (BinaryType,)


def require_columns(df: DataFrame, required: Mapping[str, TypeFamily]) -> None:
    """Validate the schema, raising a single ``SchemaError`` that lists every missing column and type mismatch."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name, type_family in required.items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif not isinstance(actual_types[name], type_family.value):
            expected_type = type_family.name.lower().replace("_", " ")
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, expected {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))


def report_quality_issue(message: str, *, strict: bool = False) -> None:
    """Log a data quality issue as a warning, or raise ``DataQualityError`` if ``strict``."""
    if strict:
        raise DataQualityError(message)
    log.warning(message)
