"""Read and write UTF-8 RFC 4180 CSV with headers, doubled-quote escaping and multiline fields.

Spark's built-in reader uses a single task for such a file, because a split boundary could fall
inside a quoted field. This module reads files of any size as lines, in parallel, with one grammar:

- A record ends at an unquoted LF or CRLF. Empty lines are skipped; whitespace-only lines are kept.
- A quote opens a quoted field only as the field's first character. Other stray quotes are literal.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starmart.operators.schema import (
    detect_value_formats,
    with_declared_types,
    with_inferred_types,
)
from starmart.sources.files import FileEntry, list_folder, read_bytes, read_lines
from starmart.sources.parquet import overwrite_table
from starmart.sources.scratch import materialize

SUFFIX = ".csv"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# Strict patterns that reject stray quotes.
FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"

_LENIENT_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'
_UNCLOSED_QUOTE_LINE = rf'\A(?:{_LENIENT_FIELD},)*+"{_QUOTED_TEXT}\z'
_QUOTED_FIELD = rf'"({_QUOTED_TEXT})"([^,]*+)'
_HEADER = re.compile(rf"\ufeff?+(?:\r?\n)*+({_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+)\n")
_HEADER_BYTES = (1 << 12, 1 << 20)
_SAMPLE_LINES = 2_000

_SPLIT_KEY = ["file", "offset"]
# Parser states: outside or inside a quoted field.
_QUOTE_STATES = _OUTSIDE, _INSIDE = 0, 1


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    verbatim: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header. Empty fields become null.

    With a `schema`, columns are matched by name and undeclared columns remain strings. Otherwise,
    an extra pass infers the narrowest type that fits all values of each column. Columns listed in
    `verbatim` are only cast to a type that preserves their original string representation.

    Empty column names become `_c<position>`, and duplicate names get their position appended.
    Short records are padded with nulls. Data is never dropped silently: a value that does not fit
    its declared type, a value beyond the last column or an unclosed quote raises an error.
    """
    files = _list_data_files(spark, path)
    headers = {_read_header(spark, file) for file in files}
    column_names, *mismatched_headers = {
        _parse_column_names(header) for header in headers
    }
    if mismatched_headers:
        raise ValueError(
            f"the files of {path} have different headers: {sorted(headers)[:2]}"
        )

    lines = read_lines(spark, files)
    columns_to_infer = column_names if schema is None else ()
    profile = _profile_lines(lines, headers, len(files), columns_to_infer, verbatim)
    if profile is None:
        lines = _merge_multiline_records(lines)
        profile = _profile_lines(lines, headers, len(files), columns_to_infer, verbatim)

    records = _drop_headers(lines, headers, profile.header_repeats)
    fields = records.select(_split_fields(col("record")).alias("fields"))
    fields = fields.withColumn(
        "fields", _validate_field_count(col("fields"), len(column_names), path)
    )
    untyped = fields.select(
        *(_unquote(get("fields", i)).alias(c) for i, c in enumerate(column_names))
    )
    if schema is None:
        return with_inferred_types(untyped, profile.spellings, verbatim)
    return with_declared_types(untyped, schema)


def write_csv(df: DataFrame, folder: str, header: bool = True, **options: str) -> None:
    """Write CSV files compatible with `read_csv` to a new folder, preserving whitespace.

    Extra `options` are passed to Spark's writer. Compressed files must be decompressed to be read.
    """
    df.write.options(
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **options,
    ).csv(folder)


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing CR from a line, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _list_data_files(spark: SparkSession, path: str) -> list[FileEntry]:
    entries = [
        entry
        for entry in list_folder(spark, path)
        if entry.size and not entry.is_folder
    ]
    if len(entries) == 1 and path.endswith(entries[0].name):
        return entries
    if visible_files := [entry for entry in entries if not entry.is_hidden]:
        return visible_files
    raise ValueError(f"{path} has no header line")


def _read_header(spark: SparkSession, file: FileEntry) -> str:
    for size in _HEADER_BYTES:
        head = read_bytes(spark, file.path, size).decode(errors="replace")
        if header_match := _HEADER.match(head + "\n" * (file.size <= size)):
            header = header_match[1].removesuffix("\r")
            if "\r" not in re.sub(f'"{_QUOTED_TEXT}"', "", header):
                return header
    raise ValueError(f"{file.path} has no header line that ends in LF or CRLF")


def _parse_column_names(header: str) -> tuple[str, ...]:
    def unquote_field(field: str) -> str:
        match = re.fullmatch(_QUOTED_FIELD, field)
        return match[1].replace('""', '"') + match[2] if match else field

    fields = re.findall(f",({_LENIENT_FIELD})", f",{header}")
    names = [
        unquote_field(field) or f"_c{position}" for position, field in enumerate(fields)
    ]
    while max((counts := Counter(map(str.lower, names))).values()) > 1:
        names = [
            f"{name}{i}" if counts[name.lower()] > 1 else name
            for i, name in enumerate(names)
        ]
    return tuple(names)


class _CsvProfile(NamedTuple):
    """The number of data records identical to the header, and each column's value formats."""

    header_repeats: int
    spellings: list[int]


def _profile_lines(
    lines: DataFrame,
    headers: set[str],
    file_count: int,
    column_names: Sequence[str],
    verbatim: Collection[str],
) -> _CsvProfile | None:
    """Profile lines in one pass, treating each as a record. Return None if a field spans lines."""
    record = strip_carriage_return(col("value"))
    parsed = lines.select(
        record.isin(*headers).alias("like_header"),
        (_next_quote_state(col("value"), _OUTSIDE) == _INSIDE).alias("is_open"),
        _split_fields(record).alias("fields"),
    )
    value_columns = {
        f"value{i}": _unquote(get("fields", i)) for i in range(len(column_names))
    }
    parsed = parsed.withColumns(value_columns).drop("fields")
    sample_rows = [row for row in parsed.head(_SAMPLE_LINES) if not row.like_header]
    if any(row.is_open for row in sample_rows):
        return None

    format_aggs = (
        detect_value_formats(
            col(column), (row[column] for row in sample_rows), name in verbatim
        )
        for column, name in zip(value_columns, column_names)
    )
    stats = parsed.groupBy("like_header").agg(
        F.count("*"), bool_or("is_open"), *format_aggs
    )
    header_repeats, format_masks = 0, [0] * len(column_names)
    for matches_header, count, has_unclosed_quote, *group_masks in stats.collect():
        if has_unclosed_quote:
            return None
        if matches_header:
            header_repeats = count = count - file_count
        if count > 0:
            format_masks = [a | b for a, b in zip(format_masks, group_masks)]
    return _CsvProfile(header_repeats, format_masks)


def _drop_headers(
    lines: DataFrame, headers: set[str], header_repeats: int
) -> DataFrame:
    """Drop empty lines and each file's header, returning the rest in a `record` column."""
    record = strip_carriage_return(col("value")).alias("record")
    data_records = lines.where(~record.isin("", *headers)).select(record)
    # Without line numbers, the filter also drops data records equal to the header. Restore them.
    restored_records = lines.sparkSession.range(header_repeats).select(
        lit(min(headers))
    )
    return data_records.union(restored_records) if header_repeats > 0 else data_records


def _next_quote_state(line: Column, state: int) -> Column:
    prefixed_line = concat(lit('"'), line) if state == _INSIDE else line
    has_unclosed_quote = prefixed_line.rlike(_UNCLOSED_QUOTE_LINE).cast("int")
    return when(line.contains('"'), has_unclosed_quote).otherwise(state)


def _merge_multiline_records(raw_lines: DataFrame) -> DataFrame:
    """Merge the lines of multiline records, returning one `value` per record.

    A split's initial quote state is unknown, so both states are evaluated. The results, one small
    row per split, are then composed in order to resolve the actual state. The two cases usually
    converge at the first quoted field, and a line that is a full record in both is never shuffled.
    """
    lines = overwrite_table(_track_quote_states(raw_lines), None, "lines")
    file_window = Window.partitionBy("file").orderBy("offset")
    splits = (
        lines.where("ends_batch")
        .groupBy(*_SPLIT_KEY)
        .agg(*(max_by(name, "position").alias(name) for name in ("states", "records")))
        .withColumn("end", _compose_transitions(col("states"), file_window, _OUTSIDE))
        .withColumn("start", lag("end", 1, _OUTSIDE).over(file_window))
        .withColumn("own", col("records")[col("start")])
    )
    unclosed_at_eof = isnull(lead("offset").over(file_window)) & (col("end") == _INSIDE)
    error = raise_error(concat("file", lit(" ends inside a quoted field")))
    record_offset = when(unclosed_at_eof, error).otherwise(
        F.sum("own").over(file_window) - col("own")
    )
    # Materialize because both branches below reuse it, and to give Spark an accurate size estimate.
    splits = materialize(
        splits.select(*_SPLIT_KEY, "start", record_offset.alias("earlier")), "splits"
    )
    resolved_lines = lines.where("NOT is_record").join(splits, _SPLIT_KEY)

    start_state = col("start")
    is_complete = (col("before")[start_state] == _OUTSIDE) & (
        col("states")[start_state] == _OUTSIDE
    )
    sorted_lines = sort_array(collect_list(struct("offset", "position", "value")))
    merged_records = (
        resolved_lines.where(~is_complete)
        .groupBy("file", col("earlier") + col("records")[start_state])
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    resolved_records = (
        resolved_lines.where(is_complete)
        .select("value")
        .union(merged_records.select("value"))
    )
    return (
        lines.where("is_record")
        .select("value")
        .union(materialize(resolved_records, "records"))
    )


def _track_quote_states(raw_lines: DataFrame) -> DataFrame:
    """Add each line's quote state before and after it, and a running count of records started.

    These are computed for both possible initial states of the split. A task reads its lines in
    order, so it can track state without the shuffle that a window function would need.
    """

    def apply_transitions(transitions: np.ndarray, start_state: int) -> np.ndarray:
        toggle_count = np.cumsum(transitions[:, _OUTSIDE] > transitions[:, _INSIDE])
        is_reset = transitions[:, _OUTSIDE] == transitions[:, _INSIDE]
        last_reset = np.maximum.accumulate(
            is_reset * np.arange(1, len(transitions) + 1)
        )
        return (
            np.append(start_state, transitions[:, _OUTSIDE] + toggle_count)[last_reset]
            + toggle_count
        ) % 2

    def slice_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_ends = np.union1d(
                *(pc.run_end_encode(batch[name]).run_ends for name in _SPLIT_KEY)
            )
            yield from (
                batch[start:end] for start, end in pairwise([0, *split_ends.tolist()])
            )

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_by_split = {}
        for batch in slice_by_split(batches):
            split_key = tuple(batch[name][0].as_py() for name in _SPLIT_KEY)
            start_states, prior_counts = state_by_split.get(
                split_key, (_QUOTE_STATES, 0)
            )
            transitions = batch["step"].flatten().to_numpy().reshape(-1, 2)
            states_after = np.column_stack(
                [apply_transitions(transitions, state) for state in start_states]
            )
            states_before = np.vstack([start_states, states_after[:-1]])
            record_counts = prior_counts + np.cumsum(states_before == _OUTSIDE, axis=0)
            state_by_split = {split_key: (states_after[-1], record_counts[-1])}

            list_offsets = np.arange(0, states_after.size + 1, 2, np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(list_offsets, x.ravel())
                for x in (states_before, states_after, record_counts)
            )
            is_record = np.all(
                (states_before == _OUTSIDE) & (states_after == _OUTSIDE), axis=1
            )
            ends_batch = np.arange(len(batch)) == len(batch) - 1
            yield pa.record_batch(
                [*batch.columns[:-1], *list_arrays, is_record, ends_batch], column_names
            )

    lines = raw_lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("position"),
        "value",
        array(
            *(_next_quote_state(col("value"), state) for state in _QUOTE_STATES)
        ).alias("step"),
    )
    schema = StructType.fromDDL(
        "file string, offset long, position long, value string, before array<long>,"
        " states array<long>, records array<long>, is_record boolean, ends_batch boolean"
    )
    column_names = schema.names
    return lines.mapInArrow(annotate_batches, schema)


def _compose_transitions(
    transition: Column, window: WindowSpec, start_state: int
) -> Column:
    """Return the state after the transitions in `window`, each an array indexed by current state.

    A transition keeps the state, toggles it or resets it to a constant, so only the toggles since
    the last reset matter.
    """
    toggle_count = count_if(transition[_OUTSIDE] > transition[_INSIDE]).over(window)
    reset_value = when(
        transition[_OUTSIDE] == transition[_INSIDE], transition[_OUTSIDE] + toggle_count
    )
    return (
        (
            coalesce(last(reset_value, True).over(window), lit(start_state))
            + toggle_count
        )
        % 2
    ).cast("int")


def _split_fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_LENIENT_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _validate_field_count(fields: Column, column_count: int, path: str) -> Column:
    extra_values = array_join(F.slice(fields, column_count + 1, F.size(fields)), "")
    message = lit(f"{path} has more than {column_count} fields in: ")
    error = raise_error(concat(message, left(array_join(fields, ","), lit(200))))
    return when(
        (F.size(fields) > column_count) & (extra_values != ""), error
    ).otherwise(fields)


def _unquote(field: Column) -> Column:
    quoted_text, trailing_text = (
        regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
