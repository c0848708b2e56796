"""Parse numbers and timestamps from dirty strings. Malformed values become null and never raise.

Each parser validates with a regex before casting. A plain cast is too permissive ('NaN' and '3d'
parse as numbers, '2023' as a timestamp) and throws an exception for every value it rejects.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

DECIMAL_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
ISO_DATE = r"\d{4}-\d\d-\d\d"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_int(text: Column, width: DataType = INT) -> Column:
    """Parse an optionally signed integer, truncating decimals (' -4.7' is -4). Null on overflow."""
    is_valid = text.rlike(r"\A\s*+[+-]?+\d++(?:\.\d*+)?+\s*+\z")
    return when(is_valid, substring_index(text, ".", 1).try_cast(width))


def to_double(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent; '12,50' and '$3' become null."""
    return when(text.rlike(rf"\A\s*+{DECIMAL_NUMBER}\s*+\z"), text.try_cast(DOUBLE))


def to_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time as TIMESTAMP_NTZ, discarding any time zone suffix.

    Years are limited to four digits, which keeps tables with one row per day under 3.7 million rows.
    """
    return when(text.rlike(rf"\A\s*+{ISO_DATE}"), text.try_cast(TIMESTAMP))


def to_date(text: Column) -> Column:
    """Parse an ISO date or timestamp as a date. An invalid time component also yields null."""
    return to_timestamp(text).cast(DATE)


def parse_column(df: DataFrame, name: str, target_type: DataType) -> Column:
    """Convert column `name` to `target_type` from either a string or an inferred type."""
    source_type = df.schema[name].dataType
    column = named(name)
    if source_type == target_type:
        return column
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return column.try_cast(target_type)
    text = column if source_type == TEXT else column.cast(TEXT)
    if isinstance(target_type, IntegralType):
        return to_int(text, target_type)
    parser = {DOUBLE: to_double, TIMESTAMP: to_timestamp, DATE: to_date}.get(
        target_type
    )
    return parser(text) if parser else text.try_cast(target_type)


def convert_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Convert the given columns to their target types, leaving other columns unchanged."""
    return df.withColumns(
        {name: parse_column(df, name, dtype) for name, dtype in target_types.items()}
    )
