"""Physical measurements and null-safe aggregates for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lit, when

from starmart.functions.text import concat_sorted


def grams_to_kg(grams: Column) -> Column:
    """Convert grams to kilograms."""
    return grams / 1000


def box_volume(length: Column, height: Column, width: Column) -> Column:
    """Compute the volume as a double to avoid 32-bit integer overflow."""
    return length.cast("double") * height * width


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def sum_columns(*names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the original column name."""
    return [total(name).alias(name) for name in names]


def concat_distinct(value: Column | str, separator: str = ", ") -> Column:
    """Aggregate sorted distinct non-null values into a string. Use on low-cardinality columns."""
    return concat_sorted(collect_set(value), separator)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
