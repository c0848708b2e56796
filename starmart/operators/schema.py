"""Enforce a declared schema or infer column types from the data."""

import re
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, concat, lit, raise_error, when
from pyspark.sql.types import BooleanType, DataType, LongType, StructField, StructType

from starmart.functions.parsing import (
    DATE,
    DECIMAL_NUMBER,
    DOUBLE,
    INT,
    ISO_DATE,
    TEXT,
    TIMESTAMP,
    named,
    parse_column,
)

# Value formats are bit flags, so a single aggregate can collect all formats in a column.
_INT, _LONG, _WIDE_INT, _FRACTION, _DATE, _TIME, _BOOLEAN, _OTHER = (
    1 << n for n in range(8)
)

# A column gets the first type that covers all its formats. Integers wider than 64 bits are
# most likely IDs, which would lose precision as doubles, so they remain strings.
_TYPES = (
    (_INT, INT),
    (_INT | _LONG, LongType()),
    (_INT | _LONG | _WIDE_INT, TEXT),
    (_INT | _LONG | _WIDE_INT | _FRACTION, DOUBLE),
    (_DATE, DATE),
    (_DATE | _TIME, TIMESTAMP),
    (_BOOLEAN, BooleanType()),
)
_EXACT_TYPES = (*_TYPES[:2], (_FRACTION, DOUBLE), (_DATE, DATE), (_TIME, TIMESTAMP))

_ISO_TIME = rf"{ISO_DATE}(?:[ T]\d\d:\d\d\S*)?"
_BOOLEANS = ("true", "false", "True", "False", "TRUE", "FALSE")
_COULD_BE_TYPED = re.compile(
    "|".join([DECIMAL_NUMBER, _ISO_TIME, *_BOOLEANS]), re.ASCII
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its declared schema."""


def conform_to_schema(
    df: DataFrame, schema: StructType, required: Sequence[str] | None = None
) -> DataFrame:
    """Return `df` with exactly the columns, column order and types of `schema`.

    Unparseable values become null. A missing column raises `MissingColumnsError` if it is
    `required` (default: all), and is added as null otherwise.
    """
    present = set(df.columns)
    missing = [
        c for c in (schema.names if required is None else required) if c not in present
    ]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")

    def conform_column(field: StructField) -> Column:
        if field.name in present:
            return parse_column(df, field.name, field.dataType)
        return lit(None).cast(field.dataType)

    return df.select(*(conform_column(field).alias(field.name) for field in schema))


def with_declared_types(text: DataFrame, schema: StructType) -> DataFrame:
    """Strictly cast string columns to their declared types, keeping extra columns at the end.

    Missing columns raise immediately. Invalid values raise at execution instead of becoming null.
    """
    if missing := [name for name in schema.names if name not in text.columns]:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")

    def cast_or_raise(field: StructField) -> Column:
        value = named(field.name)
        message = f"{field.name} is not {field.dataType.simpleString()}: "
        cast_error = when(value.isNotNull(), raise_error(concat(lit(message), value)))
        return coalesce(value.try_cast(field.dataType), cast_error).alias(field.name)

    extra_cols = (named(name) for name in text.columns if name not in schema.names)
    return text.select(*map(cast_or_raise, schema), *extra_cols)


def detect_value_formats(
    text: Column, sample_values: Iterable[str | None], verbatim: bool = False
) -> Column:
    """Aggregate the value formats found in a column into a bitmask.

    Skips the aggregation if any of `sample_values` can only be a string.
    """
    if not all(map(_COULD_BE_TYPED.fullmatch, filter(None, sample_values))):
        return lit(_OTHER)
    return bit_or((_detect_exact_format if verbatim else _detect_format)(text))


def with_inferred_types(
    text: DataFrame, format_masks: Sequence[int], verbatim: Collection[str] = ()
) -> DataFrame:
    """Cast each string column to the narrowest lossless type, based on `detect_value_formats`.

    Spark's CSV inference is not lossless: it infers '12,50' as a number and then reads it as
    null, and it parses timestamps in the session time zone. The `verbatim` columns are cast
    only if every value round-trips to the same string, so the IDs '007' and '7' stay distinct.
    """

    def cast_column(name: str, format_mask: int) -> Column:
        data_type = _find_narrowest_type(
            format_mask, _EXACT_TYPES if name in verbatim else _TYPES
        )
        return named(name).cast(data_type).alias(name)

    return text.select(*map(cast_column, text.columns, format_masks))


def _detect_format(text: Column) -> Column:
    integer_format = (
        when(text.try_cast(INT).isNotNull(), _INT)
        .when(text.try_cast("bigint").isNotNull(), _LONG)
        .otherwise(_WIDE_INT)
    )
    has_fraction = text.contains(".") | text.contains("e") | text.contains("E")
    is_number = text.rlike(rf"\A{DECIMAL_NUMBER}\z")
    is_datetime = text.rlike(rf"\A{_ISO_TIME}\z") & text.try_cast(TIMESTAMP).isNotNull()
    return (
        when(text.isNull(), 0)
        .when(is_number, when(has_fraction, _FRACTION).otherwise(integer_format))
        .when(is_datetime, when(text.contains(":"), _TIME).otherwise(_DATE))
        .when(text.isin(*_BOOLEANS), _BOOLEAN)
        .otherwise(_OTHER)
    )


def _detect_exact_format(text: Column) -> Column:
    """Like `_detect_format`, but only match strings that round-trip through a cast unchanged."""
    format_flag = when(text.isNull(), 0)
    for pattern, flag, data_type in (
        (r"-?+\d++", _INT, INT),
        (r"-?+\d++", _LONG, LongType()),
        (DECIMAL_NUMBER, _FRACTION, DOUBLE),
        (ISO_DATE, _DATE, DATE),
        (_ISO_TIME, _TIME, TIMESTAMP),
    ):
        round_trips = text.try_cast(data_type).cast(TEXT) == text
        format_flag = format_flag.when(
            text.rlike(rf"\A{pattern}\z") & round_trips, flag
        )
    return format_flag.otherwise(_OTHER)


def _find_narrowest_type(
    format_mask: int, candidates: Sequence[tuple[int, DataType]]
) -> DataType:
    if not format_mask:
        return TEXT
    return next(
        (
            data_type
            for type_mask, data_type in candidates
            if not format_mask & ~type_mask
        ),
        TEXT,
    )
