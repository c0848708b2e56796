"""Skew-tolerant window calculations over groups of any size.

A Spark window processes each group in a single task, which does not scale to skewed keys (such
as a seller with a third of all sales) or global rankings. Those rows are instead range-partitioned
into evenly sized slices, so a large group spans several. Windows run within each slice, and
per-slice summaries carry totals and adjacent values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    named_struct,
    spark_partition_id,
    struct,
    when,
)

from starmart.functions.measures import zero_if_null, total
from starmart.operators.rows import union_by_name
from starmart.operators.skew import build_skewed_key_predicate
from starmart.sources.scratch import materialize

_SLICE, _ROW = "_slice", "_slice_row"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_ROW_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation, split into a within-slice step and a cross-slice step."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the group's cumulative sum through the current row, treating nulls as 0."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
        summary=total(value),
        across=lambda sums, window: F.sum(sums).over(window.rowsBetween(_FIRST, -1)),
        merge=_add,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Compute the sum over the whole group, treating nulls as 0."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, _LAST)),
        summary=total(value),
        across=lambda sums, window: F.sum(sums).over(window.rowsBetween(_FIRST, _LAST))
        - sums,
        merge=_add,
    )


def lag_value(value: Column | str) -> WindowMeasure:
    """Get the previous row's value, or null for the first row of a group."""
    return _offset_measure(value, lag, max_by)


def lead_value(value: Column | str) -> WindowMeasure:
    """Get the next row's value, or null for the last row of a group."""
    return _offset_measure(value, lead, min_by)


def last_non_null(value: Column | str) -> WindowMeasure:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        within=lambda window: last(value, True).over(window.rowsBetween(_FIRST, 0)),
        summary=max_by(value, when(isnotnull(value), col(_ROW))),
        across=lambda summary, window: last(summary, True).over(
            window.rowsBetween(_FIRST, -1)
        ),
        merge=coalesce,
    )


def _add(own: Column, carried: Column) -> Column:
    return zero_if_null(own) + zero_if_null(carried)


def _offset_measure(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = named_struct(lit("value"), value)
    return WindowMeasure(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=boundary_agg(wrapped, _ROW),
        across=lambda summary, window: offset_fn(summary).over(window),
        merge=lambda own, carried: coalesce(own, carried)["value"],
    )


@dataclass(frozen=True)
class _WholeGroups:
    """Groups that each fit in a single task and can use a standard Spark window."""

    rows: DataFrame
    window: WindowSpec

    def measured(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        no_carry = lit(None)
        columns = {
            n: m.merge(m.within(self.window), no_carry) for n, m in measures.items()
        }
        return self.rows.withColumns(columns)


@dataclass(frozen=True)
class _SlicedGroups:
    """Sorted slices, and the keys of the groups that may span several of them."""

    rows: DataFrame
    keys: Sequence[str]
    cut_groups: DataFrame

    def measured(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        partition_cols = [_SLICE, *self.keys]
        window = Window.partitionBy(*partition_cols).orderBy(_ROW)
        partial_results = self.rows.withColumns(
            {n: m.within(window) for n, m in measures.items()}
        )
        joined = _join_per_slice(
            partial_results, self._carries(measures), partition_cols, "left"
        )
        merged = {n: m.merge(col(n), col("_other")[n]) for n, m in measures.items()}
        return joined.withColumns(merged).drop("_other")

    def _carries(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """Compute carry-over values for groups that span slices (at most two rows per slice)."""
        spanning_rows = self.rows
        if self.keys:
            spanning_rows = _join_per_slice(
                spanning_rows, self.cut_groups, self.keys, "left_semi"
            )
        summaries = spanning_rows.groupBy(_SLICE, *self.keys).agg(
            *(measure.summary.alias(name) for name, measure in measures.items())
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return summaries.withColumns(
            {n: m.across(col(n), window) for n, m in measures.items()}
        )


class OrderedGroups:
    """Rows in a fixed order within their groups, as returned by `sort_within_groups`."""

    def __init__(self, parts: Iterable[_WholeGroups | _SlicedGroups]):
        self._parts = list(parts)

    def with_columns(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        return OrderedGroups(
            replace(part, rows=part.measured(measures)) for part in self._parts
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows without re-sorting."""
        return OrderedGroups(
            replace(part, rows=part.rows.where(condition)) for part in self._parts
        )

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame, including any added columns."""
        return union_by_name(part.rows.drop(_SLICE, _ROW) for part in self._parts)


def sort_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sized_by: DataFrame | None = None,
) -> OrderedGroups:
    """Sort by `order_by` within each group of `keys`, or globally if `keys` is empty.

    Null keys form one group. Tied rows stay in one slice, so end `order_by` with a tiebreaker.

    Slicing costs a materialization and a second shuffle. To slice only the skewed groups, pass
    `sized_by`: a table that is cheap to read and has roughly the same group sizes as `df`, such
    as its source. `sized_by` does not affect results.
    """

    def slice_groups(rows: DataFrame) -> _SlicedGroups:
        slices = _slice(rows, [*keys, *order_by])
        # A group that spans slices is the first group of some slice.
        return _SlicedGroups(slices, keys, slices.where(col(_ROW) == 0).select(*keys))

    if sized_by is None or not keys:
        return OrderedGroups([slice_groups(df)])
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_skewed = build_skewed_key_predicate(sized_by, keys)
    if is_skewed is None:
        return OrderedGroups([_WholeGroups(df, window)])
    return OrderedGroups(
        [_WholeGroups(df.where(~is_skewed), window), slice_groups(df.where(is_skewed))]
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows 1 to N by `order_by`, with a single shuffle and no single-task sort."""
    sliced = _slice(df, order_by)
    preceding = Window.orderBy(_SLICE).rowsBetween(_FIRST, -1)
    sizes = sliced.groupBy(_SLICE).count()
    offsets = sizes.select(
        _SLICE, zero_if_null(F.sum("count").over(preceding)).alias("offset")
    )
    row_number = col("_other.offset") + col(_ROW) + 1
    numbered = _join_per_slice(sliced, offsets, [_SLICE], "inner").withColumn(
        output_col, row_number
    )
    return numbered.drop(_SLICE, _ROW, "_other")


def _slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df`, adding each row's slice id and position within the slice.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    position = monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = partitioned.withColumns({_SLICE: spark_partition_id(), _ROW: position})
    return materialize(sliced, "slices")


def _join_per_slice(
    df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join `small_df` (at most two rows per shuffle partition) as struct `_other`."""
    other = broadcast(small_df.select(struct(*small_df.columns).alias("_other")))
    return df.join(
        other, [col(name).eqNullSafe(col("_other")[name]) for name in on], how
    )
