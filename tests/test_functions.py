"""Tests for column expressions, run with ANSI mode on and off in a time zone that observes DST."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from starmart.functions import dates, geo, measures, parsing, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request, configure, daylight_saving):
    """Return a function that evaluates an expression and maps each input value to its result."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        result_rows = df.select(expression(col("value"))).collect()
        return {value: result for value, (result,) in zip(values, result_rows)}

    return evaluate_expression


def test_parses_integers(evaluate):
    valid = {" 01310\t": 1310, "+7": 7, "-4.7": -4, "5.": 5, "-2147483648": -(2**31)}
    invalid = ["2147483648", "1e2", "1,5", "1.2.3", "4.x", "1 2", "٣", "abc", "", None]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.to_int, expected) == expected


def test_parses_doubles(evaluate):
    valid = {" 12.50\n": 12.5, "-.5": -0.5, "+3.": 3.0, "1E-2": 0.01}
    expected = valid | dict.fromkeys(
        ["12,50", "$3", "NaN", "3d", "0x10", "1e", ".", "", None]
    )
    assert evaluate(parsing.to_double, expected) == expected


def test_parses_timestamps_as_wall_clock_times(evaluate):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-02-29T23:59\t": datetime(2024, 2, 29, 23, 59),
        "2024-01-01": datetime(2024, 1, 1),
        "2024-01-01 10:00:00.1234569": datetime(2024, 1, 1, 10, 0, 0, 123456),
        "2024-01-01 23:00:00-08:00": datetime(2024, 1, 1, 23),
        "2024-01-01T23:00:00Z": datetime(2024, 1, 1, 23),
    }
    invalid = [
        "2023-02-29",
        "2024-01-01 25:00",
        "01/02/2024",
        "2024/01/02",
        "now",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parsing.to_timestamp, expected) == expected
    assert evaluate(parsing.to_date, expected) == {
        k: v and v.date() for k, v in expected.items()
    }


def test_convert_columns_is_consistent_across_source_types(spark):
    source_df = spark.sql(
        "SELECT '4.7' AS text, 4.7D AS number, 3000000000L AS wide, DATE'2024-01-02' AS `the.day`"
    )
    target_types = dict.fromkeys(["text", "number", "wide"], parsing.INT)
    converted_df = parsing.convert_columns(
        source_df, target_types | {"the.day": parsing.TIMESTAMP}
    )
    assert tuple(converted_df.first()) == (4, 4, None, datetime(2024, 1, 2))


def test_city_name_capitalises_only_space_delimited_words(evaluate):
    expected = {
        "sÃo joão d'oeste mogi-guaçu": "São João D'oeste Mogi-guaçu",
        " a  b": " A  B",
    }
    assert evaluate(text.city_name, expected) == expected


def test_replace_values_requires_exact_match(evaluate):
    expected = {"old": "new", "Old": "Old", "old ": "old ", "new": "newer", None: None}
    assert (
        evaluate(
            lambda v: text.replace_values(v, {"old": "new", "new": "newer"}), expected
        )
        == expected
    )


def test_spelling_key_ignores_case_accents_unicode_form_and_spacing(evaluate):
    spellings = ["São José", "SA\u0303O JOSE\u0301", " sao - jose-"]
    assert set(evaluate(text.spelling_key, spellings).values()) == {"sao jose"}


def test_round_coordinate_rounds_half_away_from_zero(evaluate):
    expected = {-23.5455: -23.546, 0.5005: 0.501, 1.0004: 1.0, None: None}
    assert evaluate(geo.round_coordinate, expected, "double") == expected


def test_distance_wraps_around_the_antimeridian(spark):
    points = spark.sql(
        "SELECT 0D AS lat, 179.5D AS east, -179.5D AS west, 181D AS beyond"
    )
    start = geo.location("lat", "east")
    distances = (
        geo.distance_km(start, geo.location("lat", end)) for end in points.columns[1:]
    )
    one_degree_km = pytest.approx(math.radians(geo.EARTH_RADIUS_KM))
    assert tuple(points.select(*distances).first()) == (0, one_degree_km, None)


def test_volume_does_not_overflow(evaluate):
    expected = {10: 1e3, 70_000: 343e12, None: None}
    assert (
        evaluate(lambda side: measures.box_volume(side, side, side), expected, "int")
        == expected
    )


def test_clamp_preserves_null(evaluate):
    expected = {-5.0: 0.0, 0.5: 0.5, 9.0: 1.0, None: None}
    assert (
        evaluate(lambda value: measures.clamp(value, 0, 1), expected, "double")
        == expected
    )


def test_date_arithmetic_ignores_dst_gap(evaluate):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    start = dates.timestamp_ntz_literal("2024-03-09 23:30")

    def build_date_fields(ts):
        day_diffs = dates.days_between(start, ts), dates.elapsed_days(start, ts)
        return struct(
            dates.truncate_to_hour(ts),
            dates.truncate_to_month(ts),
            dates.month_label(ts),
            *day_diffs,
        )

    assert evaluate(build_date_fields, [dst_gap_time, None], "timestamp_ntz") == {
        dst_gap_time: (datetime(2024, 3, 10, 2), date(2024, 3, 1), "2024-03", 1, 0.125),
        None: (None, None, "unknown", None, None),
    }


def test_calendar_attributes(evaluate):
    expected = {
        date(2024, 1, 6): (2024, 1, 6, 1, 7, "Saturday", True),
        date(2024, 1, 7): (2024, 1, 7, 1, 1, "Sunday", True),
        date(2024, 12, 31): (2024, 12, 31, 4, 3, "Tuesday", False),
        None: (None, None, None, None, None, None, False),
    }

    def build_attributes(date_col):
        return struct(*dates.calendar_attributes(date_col).values())

    assert evaluate(build_attributes, expected, "date") == expected
