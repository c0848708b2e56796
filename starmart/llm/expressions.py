"""Array expressions for operators that run entirely in the JVM."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    lit,
    log2,
    sequence,
    size,
    split,
    substring,
    transform,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once; Spark would recompute it per array element."""
    return transform(array(value), func)[0]


def split_characters(text: Column) -> Column:
    """Split a text into code points. Unlike repeated substring calls, this takes linear time."""
    return split(text, "")


def build_number_lookup(numbers: Iterable[float]) -> Callable[[Column], Column]:
    """Return a function that looks up a number by index, rounded to four decimal places.

    The numbers are sent as one literal of fixed-width digits; an array would need one JVM call
    per element.
    """
    digits = [str(round(number * 1e4)) for number in numbers]
    width = max(map(len, digits))
    table = lit("".join(entry.zfill(width) for entry in digits).encode())
    return (
        lambda i: substring(table, i * width + 1, width).cast("string").cast("long")
        / 1e4
    )


def array_cumulative_sum(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Adding the array to itself, shifted by 1, 2, 4 and so on, takes O(n log n) time; appending one
    sum at a time would copy the array n times.
    """

    def add_shifted(sums: Column, power: Column) -> Column:
        zeros = array_repeat(lit(0).cast("long"), F.pow(lit(2), power).cast("int"))
        shifted = F.slice(concat(zeros, sums), 1, size(sums))
        return zip_with(sums, shifted, lambda x, y: x + y)

    def scan(values: Column) -> Column:
        powers = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(powers, values, add_shifted)

    return let(numbers.cast("array<long>"), scan)
