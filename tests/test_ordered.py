"""Tests that operators splitting groups across tasks match simple per-group implementations."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, last, lead, lit

from starmart.operators import ordered
from starmart.operators.changes import diff_tables, build_scd2_history
from starmart.operators.joins import as_of_join
from starmart.operators.quantiles import exact_medians, with_quantile_scores
from starmart.operators.timeline import fill_missing_dates, with_trailing_sums
from tests.compare import assert_tables_equal, rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "key string, time int, value int"


def make_skewed_rows(count: int = 400) -> list[tuple]:
    """Generate rows where half share a hot key, with some null keys and long runs of null values."""
    rng = random.Random(count)
    keys = ["hot"] * 10 + [None] * 3 + list("abcdefg")
    return [
        (
            rng.choice(keys),
            time,
            None if 100 < time < 250 else rng.choice([None, -3, 0, 1, 1, 8]),
        )
        for time in rng.sample(range(count), count)
    ]


@pytest.mark.parametrize(
    "keys, slice_all", [(["key"], False), (["key"], True), ([], True)]
)
@pytest.mark.parametrize("count", [0, 3, 400])
def test_ordered_operators_match_native_window_functions(spark, keys, slice_all, count):
    df = spark.createDataFrame(make_skewed_rows(count), SCHEMA)
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("time")
    expected = df.withColumns(
        {
            "so_far": coalesce(F.sum("value").over(ordered_window), lit(0)),
            "overall": coalesce(F.sum("value").over(group_window), lit(0)),
            "before": F.lag("value").over(ordered_window),
            "after": lead("value").over(ordered_window),
            "known": last("value", True).over(ordered_window),
        }
    )
    actual = ordered.sort_within_groups(
        df, keys, ["time"], None if slice_all else df
    ).with_columns(
        so_far=ordered.running_sum("value"),
        overall=ordered.group_sum("value"),
        before=ordered.lag_value("value"),
        after=ordered.lead_value("value"),
        known=ordered.last_non_null("value"),
    )
    assert_tables_equal(actual.rows(), expected)


def test_lag_and_lead_skip_slices_emptied_by_filter(spark):
    filtered = ordered.sort_within_groups(spark.range(400), [], ["id"]).where(
        col("id").isin(1, 398)
    )
    actual = filtered.with_columns(
        before=ordered.lag_value("id"), after=ordered.lead_value("id")
    )
    assert rows(actual.rows()) == [(1, None, 398), (398, 1, None)]


def test_rows_are_numbered_without_gaps(spark):
    df = spark.createDataFrame(make_skewed_rows(), SCHEMA)
    numbered_df = ordered.number_rows(df, [desc("time")], "number").select(
        "number", "time"
    )
    assert rows(numbered_df) == [(n, 400 - n) for n in range(1, 401)]


def test_medians_are_exact(spark):
    groups = defaultdict(list)
    for key, _, value in make_skewed_rows():
        if value is not None:
            groups[key].append(value)
    medians = exact_medians(
        spark.createDataFrame(make_skewed_rows(), SCHEMA), ["key"], "value"
    )
    assert set(rows(medians)) == {
        (k, len(v), statistics.median(v)) for k, v in groups.items()
    }


def test_equal_values_get_equal_quantile_scores(spark):
    values = [1] * 13 + [2, 3, 3, 4, 50, 60, 70]
    df = spark.createDataFrame([(value,) for value in values], "value int")
    scored_df = with_quantile_scores(df, {"score": col("value")}, levels=5)
    assert rows(scored_df) == [
        (value, 1 + 5 * values.index(value) // 20) for value in values
    ]


def test_as_of_join_matches_latest_version_at_or_before_event(spark):
    events = [(key, time // 3) for key, time, _ in make_skewed_rows()] + [
        ("hot", None),
        ("new", 5),
    ]
    versions = [
        (key, time, f"{key}{time}")
        for key in ("hot", "a", None)
        for time in (20, 21, 90)
    ]

    def get_version_as_of(key, ts):
        candidates = [
            v[1:]
            for v in versions
            if key and v[0] == key and ts is not None and v[1] <= ts
        ]
        return max(candidates, default=(None, None))

    null_ts_version = ("hot", None, "never valid")
    joined_df = as_of_join(
        spark.createDataFrame(events, "key string, at int"),
        spark.createDataFrame(
            [*versions, null_ts_version], "key string, since int, name string"
        ),
        ["key"],
        "at",
        "since",
    )
    expected = [(*event, *get_version_as_of(*event)) for event in events]
    assert_tables_equal(joined_df, spark.createDataFrame(expected, joined_df.schema))


def test_trailing_sums_include_window_start_and_exclude_end(spark):
    start = datetime(2024, 3, 1)
    lookback = timedelta(days=5)
    events = [
        (
            key,
            n,
            start + timedelta(n // 10),
            start + timedelta(n // 10 + lag) if lag else None,
        )
        for key, n, lag in make_skewed_rows()
    ]
    df = spark.createDataFrame(
        events, "key string, n int, at timestamp_ntz, done timestamp_ntz"
    )
    actual = with_trailing_sums(
        df, ["key"], col("at"), col("done"), lookback, {"total": col("n")}, keep=["n"]
    )
    assert rows(actual) == sorted(
        (
            n,
            sum(
                m
                for k, m, _, done_ts in events
                if k == key and done_ts and ts - lookback <= done_ts < ts
            ),
        )
        for key, n, ts, _ in events
    )


def test_scd2_creates_new_version_when_value_reverts(spark):
    records = [
        ("c", time, "away" if 150 <= time < 160 else "home") for time in range(300)
    ]
    df = spark.createDataFrame(
        [*records, ("c", 155, "tied")], "key string, time int, city string"
    )
    assert rows(build_scd2_history(df, ["key"], "time")) == [
        ("c", 1, "home", 0, 150, False),
        ("c", 2, "away", 150, 160, False),
        ("c", 3, "home", 160, None, True),
    ]


def test_diff_distinguishes_null_values_from_missing_rows(spark):
    old = spark.createDataFrame(
        [(1, None), (2, None), (3, None)], "id int, city string"
    )
    new = spark.createDataFrame([(2, None), (3, "x"), (4, None)], "id int, city string")
    assert rows(diff_tables(old, new, ["id"])) == [
        (1, "delete", None, None),
        (3, "update", None, "x"),
        (4, "insert", None, None),
    ]


def test_fill_missing_dates_covers_every_key_and_date(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    sales = [("a", days[0], 5), (None, days[2], 7)]
    df = spark.createDataFrame(sales, "k string, day date, n long")
    expected = [("a", days[0], 5), ("a", days[1], 0), ("a", days[2], 0)]
    expected += [(None, days[0], 0), (None, days[1], 0), (None, days[2], 7)]
    assert rows(fill_missing_dates(df, ["k"], "day")) == expected
