"""Tests for CSV parsing and lossless round trips. All malformed files are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from starmart.operators.quality import profile_column_types
from starmart.operators.schema import MissingColumnsError
from starmart.sources.csv import read_csv, write_csv
from tests.compare import assert_tables_equal, parquet_scans, rows
from tests.marketplace import COMMENTS, format_csv

TEXTS = [
    *filter(None, COMMENTS),
    "\n",
    '"\n"',
    "a\n\nb",
    "#1",
    "lone\rreturn",
    " ",
    "x\n" * 900,
]


@pytest.fixture
def read(spark, tmp_path):
    """Return a function that writes text to a file and reads it back as CSV."""

    def write_and_read(content: str, name: str = "file.csv", **options):
        (tmp_path / name).write_bytes(content.encode())
        return read_csv(spark, str(tmp_path / name), **options)

    return write_and_read


def test_infers_narrowest_type_that_fits_all_column_values(read):
    columns = {
        "zip": ("int", "01310", "-7"),
        "large": ("bigint", "1", "3000000000"),
        "card": ("string", "1", "1" * 25),
        "price": ("double", "1", "2.5e1"),
        "comma": ("string", "1.5", "12,50"),
        "day": ("date", "2024-02-29", None),
        "time": ("timestamp", "2024-03-10", "2024-03-10T02:30:00.5"),
        "impossible": ("string", "2024-01-01 10:00:00", "2023-02-29 10:00:00"),
        "mixed": ("string", "2024-01-01", "7"),
        "flag": ("boolean", "true", "FALSE"),
        "no.values": ("string", None, None),
    }
    _, *records = zip(*columns.values())
    profile_df = profile_column_types(read(format_csv([list(columns), *records])))
    assert set(rows(profile_df)) == {
        (name, position, data_type, sum(map(bool, values)))
        for position, (name, (data_type, *values)) in enumerate(
            columns.items(), start=1
        )
    }


def test_type_inference_scans_all_rows(read):
    df = read("a,b,c\n" + "1,1,1\n" * 5_000 + "n/a,1.5,1\n")
    assert df.dtypes == [("a", "string"), ("b", "double"), ("c", "int")]


@pytest.mark.usefixtures("daylight_saving")
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_parsing_is_independent_of_bom_line_endings_and_time_zone(read, newline):
    df = read(f"\ufeffzip,at{newline}01310,2024-03-10 02:30:00")
    assert df.first().asDict() == {"zip": 1310, "at": datetime(2024, 3, 10, 2, 30)}


def test_round_trip_preserves_values(spark, tmp_path):
    numbers = [float("nan"), float("-inf"), 1e-300, None]
    records = [
        (text, n, datetime(2024, 1, 1, 0, 0, 0, 7)) for text in TEXTS for n in numbers
    ]
    df = spark.createDataFrame(records, "text string, number double, at timestamp_ntz")
    write_csv(df, str(tmp_path / "parts"))
    assert_tables_equal(read_csv(spark, str(tmp_path / "parts"), df.schema), df)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_reads_multiline_fields_across_split_boundaries(read, configure, newline):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    rng = random.Random(4)
    records = [(n, rng.choice(TEXTS), rng.choice([None, *TEXTS])) for n in range(120)]
    df = read(format_csv([("n", "title", "text"), *records], newline))
    assert not any(path.endswith(".csv") for path in df.inputFiles())
    assert rows(df) == records


def test_multiline_csv_is_staged_with_zstd_compression(read):
    df = read(format_csv([("n", "text"), (1, "two\nlines"), (2, "one line")]))
    footers = [pq.read_metadata(path) for path in df.inputFiles() if "/lines" in path]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert rows(df) == [(1, "two\nlines"), (2, "one line")]


@pytest.mark.parametrize("split_bytes", ["3000", "1m"])
@pytest.mark.parametrize("breaks", ["", "\r", "\r\n\u2028\x85\ufeff"])
def test_round_trip_preserves_random_text(read, configure, breaks, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng, alphabet = random.Random(6), "a ,\"'\\\t#é\0" + breaks

    def generate_text() -> str | None:
        return "".join(rng.choices(alphabet, k=rng.randrange(5))) or None

    records = [
        (generate_text(), generate_text(), generate_text()) for _ in range(1_000)
    ]
    assert Counter(rows(read(format_csv([("a", "b", "c"), *records])))) == Counter(
        records
    )


@pytest.mark.parametrize("split_bytes", ["2000", "1m"])
@pytest.mark.parametrize("newline, width", [("\n", 1), ("\n", 12), ("\r\n", 12)])
def test_malformed_csv_matches_stdlib_across_splits(
    read, configure, newline, width, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    tokens = [*'a "\0', '""', newline, newline, *[","] * (width > 1)]
    body = "".join(random.Random(width).choices(tokens, k=6_000)) + "a"
    # Close any unterminated quoted field. An appended line is a separate record only if none is open.
    body += (
        ""
        if list(csv.reader(io.StringIO(f"{body}\nend", newline="")))[-1] == ["end"]
        else '"'
    )
    parsed = filter(None, csv.reader(io.StringIO(body, newline="")))
    expected = [
        tuple(field or None for field in [*row, *[""] * width][:width])
        for row in parsed
    ]
    header = ",".join("abcdefghijkl"[:width])
    assert Counter(rows(read(header + newline + body))) == Counter(expected)


@pytest.mark.parametrize("last", ["", '600,5" disk\n601,"two\nlines"\n'])
def test_large_file_is_read_in_parallel_despite_unescaped_quotes(read, configure, last):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [(n, 'a "b", c') for n in range(600)]
    df = read(format_csv([("n", "text"), *records]) + last)
    assert (
        max(size for _, size in df.groupBy(spark_partition_id()).count().collect())
        < 500
    )
    assert rows(df)[:600] == records


def test_detects_multiline_field_in_later_batch_and_preserves_types(read, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1001"})
    df = read("n,text\n" + '1,"a, b"\n' * 3_001 + '2,"two\nlines, and, commas"\n3,c\n')
    assert df.dtypes == [("n", "int"), ("text", "string")]
    assert rows(df) == [(1, "a, b")] * 3_001 + [
        (2, "two\nlines, and, commas"),
        (3, "c"),
    ]


def test_reassembles_only_ambiguous_lines(spark, read):
    df = read('n,text\n1,"two\nlines"\n' + '2,"a, b"\n3,c\n' * 500)
    reassembled_df = spark.read.parquet(
        *(path for path in df.inputFiles() if "/records-" in path)
    )
    assert df.count() == 1_001 and reassembled_df.count() < 5


def test_resolves_split_boundaries_in_a_single_scan(spark, read):
    with parquet_scans(spark) as scans:
        df = read("n,text\n" + '1,"two\nlines"\n' * 2 + "\n2,\n")
    assert (
        sum(count for columns, count in scans.items() if "ends_batch" in columns) == 1
    )
    assert rows(df) == [(1, "two\nlines"), (1, "two\nlines"), (2, None)]


def test_type_inference_includes_records_matching_header(read):
    assert rows(read("a,7\n1,2\na,7\n")) == [("1", 2), ("a", 7)]


def test_unescaped_quotes_do_not_merge_records(read):
    df = read('a,b,c\n1,5" disk\n5" x,"two\nlines",3" y\n3,3" disk\n')
    expected = [
        ("1", '5" disk', None),
        ("3", '3" disk', None),
        ('5" x', "two\nlines", '3" y'),
    ]
    assert rows(df) == expected


def test_keeps_whitespace_records_and_records_matching_header(read):
    assert rows(read("\n\r\na\nx\n \n\na\r\n")) == [(" ",), ("a",), ("x",)]


@pytest.mark.parametrize(
    "header, names",
    [
        (",a,A,b", ["_c0", "a1", "A2", "b"]),
        ('a,a,a1,"b,""c"', ["a0", "a11", "a12", 'b,"c']),
    ],
)
def test_blank_and_duplicate_column_names_are_made_unique(read, header, names):
    df = read(f'{header}\n1,2,3,"two\nlines"\n')
    assert df.columns == names and rows(df) == [(1, 2, 3, "two\nlines")]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,"two\nlines"\n')
    (tmp_path / "2.csv").write_text("b,a\nx,2\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "content, error",
    [
        ("a,b\n1,2,3\n", "more than 2 fields"),
        ('a\n"1\n2\n', "ends inside"),
        ("a\r1\r", "CRLF"),
    ],
)
def test_raises_when_input_cannot_be_fully_parsed(read, content, error):
    with pytest.raises(Exception, match=error):
        read(content).collect()


@pytest.mark.parametrize("name", ["_hidden 100%.csv", "sales [1] {2}*.csv"])
def test_files_with_special_characters_in_name_are_read_in_place(spark, read, name):
    df = read("n\n1\n", name)
    assert rows(df) == [(1,)]
    assert spark.conf.get("spark.checkpoint.dir") not in df.inputFiles()[0]


def test_explicit_schema_matches_columns_by_name_without_data_loss(read):
    schema = StructType.fromDDL("a int, b string")
    assert rows(read("b,extra,a\n007,01,5\n", schema=schema)) == [(5, "007", "01")]
    for invalid_value in ("n/a", "12.5"):
        with pytest.raises(Exception, match=f"a is not int: {invalid_value}"):
            read(f"b,a\n007,{invalid_value}\n", schema=schema).collect()
    with pytest.raises(MissingColumnsError, match="a"):
        read("b\n1\n", "short.csv", schema=schema)


def test_verbatim_columns_infer_only_types_that_preserve_formatting(read):
    content = (
        "a,b,c,d,e\n7,007,1,1e2,2024-01-01 10:00:00\n-8,7,2.5,3.5,2024-01-01T10:00:00\n"
    )
    df = read(content, verbatim=list("abcde"))
    assert [data_type for _, data_type in df.dtypes] == ["int", *["string"] * 4]


def test_accepts_header_only_file_and_rejects_empty_file(read):
    assert read("a,b\n").dtypes == [("a", "string"), ("b", "string")]
    with pytest.raises(ValueError, match="no header"):
        read("", "nothing.csv")
