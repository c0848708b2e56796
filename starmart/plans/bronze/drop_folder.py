"""Validate a drop folder of additional geolocation files with schema drift and bad records.

The input is the `raw_csv_lines` table, with one row per line of each file. Work is distributed
by line, so neither large nor small files need special handling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    concat,
    count_if,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from starmart.catalog import job
from starmart.functions.parsing import DOUBLE, INT, convert_columns
from starmart.functions.text import concat_sorted
from starmart.operators.joins import lookup_join
from starmart.sources.csv import FIELD, RECORD, SUFFIX, strip_carriage_return
from starmart.sources.parquet import overwrite_table, read_table
from starmart.sources.scratch import materialize

# Maps each required CSV header to its output column name.
EXPECTED_COLUMNS = {
    "geolocation_zip_code_prefix": "zip_prefix",
    "geolocation_lat": "latitude",
    "geolocation_lng": "longitude",
    "geolocation_city": "city",
    "geolocation_state": "state",
}
_NUMERIC_COLUMN_TYPES = {"zip_prefix": INT, "latitude": DOUBLE, "longitude": DOUBLE}


@job
def audit_dropped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is accepted, along with its missing and extra columns."""
    is_header = col("line_no") == 1
    files = (
        _read_file_lines(spark, data_dir)
        .groupBy("file_name")
        .agg(
            F.max(when(is_header, col("line"))).alias("header"),
            count_if(_is_record()).alias("record_count"),
        )
        .withColumns(
            {"selected": _is_selected_file(), "names": _parse_header(col("header"))}
        )
    )
    expected = lit(list(EXPECTED_COLUMNS))
    stem = left("file_name", length("file_name") - len(SUFFIX))
    return files.select(
        "file_name",
        "selected",
        when(col("selected"), stem).alias("table_name"),
        concat_sorted(_missing_columns(col("names")), ",").alias("missing_columns"),
        concat_sorted(array_except("names", expected), ",").alias("extra_columns"),
        "record_count",
        (col("selected") & (size(_missing_columns(col("names"))) == 0)).alias(
            "accepted"
        ),
    )


@job
def load_dropped_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse accepted files, writing valid records to `points` and invalid ones to `quarantine`.

    Returns every record with its `status`: 'malformed' for bad quoting or a wrong field count,
    'bad_value' for an unparseable number, otherwise 'ok'. Only 'ok' records have parsed values.
    """
    parsed = materialize(_parse_records(_read_file_lines(spark, data_dir)), "records")
    lineage_cols = ["file_name", "line_no"]
    value_cols = list(EXPECTED_COLUMNS.values())
    is_valid = col("status") == "ok"
    points = overwrite_table(
        parsed.where(is_valid).select(*lineage_cols, *value_cols), out_dir, "points"
    )
    rejects = parsed.where(~is_valid).select(*lineage_cols, "line_text", "status")
    quarantine = overwrite_table(rejects, out_dir, "quarantine")
    return (
        points.withColumn("status", lit("ok"))
        .unionByName(quarantine, allowMissingColumns=True)
        .select(*lineage_cols, "status", *value_cols)
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse and validate records with a strict regex, as Spark's CSV parser accepts bad quoting."""
    line = col("line")
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD}),"))
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(RECORD), quoted_fields
    )
    raw_records = (
        lookup_join(
            lines.where(_is_record()), _get_file_layouts(lines), "file_name", "inner"
        )
        .withColumn("fields", fields)
        .withColumns(
            {c: _unquote_field(get("fields", c)) for c in EXPECTED_COLUMNS.values()}
        )
    )
    non_null_count = size(array_compact(array(*_NUMERIC_COLUMN_TYPES)))
    status = (
        when(~size("fields").eqNullSafe(col("field_count")), "malformed")
        .when(non_null_count < col("filled_as_text"), "bad_value")
        .otherwise("ok")
    )
    return (
        convert_columns(
            raw_records.withColumn("filled_as_text", non_null_count),
            _NUMERIC_COLUMN_TYPES,
        )
        .withColumn("status", status)
        .withColumn("line_text", when(col("status") != "ok", col("line_text")))
        .select(
            "file_name", "line_no", "line_text", "status", *EXPECTED_COLUMNS.values()
        )
    )


def _get_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each accepted file's `field_count` and the zero-based index of each expected column."""
    header_names = col("names")
    return (
        lines.where((col("line_no") == 1) & _is_selected_file())
        .select("file_name", _parse_header(col("line")).alias("names"))
        .where(size(_missing_columns(header_names)) == 0)
        .select(
            "file_name",
            size(header_names).alias("field_count"),
            *(
                (array_position(header_names, header) - 1).cast("int").alias(column)
                for header, column in EXPECTED_COLUMNS.items()
            ),
        )
    )


def _read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "raw_csv_lines")
    return lines.withColumn("line", strip_carriage_return(col("line_text")))


def _is_record() -> Column:
    return (col("line_no") > 1) & (col("line") != "")


def _is_selected_file() -> Column:
    return ~col("file_name").contains("/") & col("file_name").endswith(SUFFIX)


def _parse_header(header: Column) -> Column:
    text = regexp_replace(header, r"\A\uFEFF", "")
    return when(text != "", split(text, ",")).otherwise(array())


def _missing_columns(header_names: Column) -> Column:
    return array_except(lit(list(EXPECTED_COLUMNS)), header_names)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
