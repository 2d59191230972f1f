"""Tests for time series and dimension operators, using small inputs and hand-computed results."""

import datetime

from pyspark.sql.functions import col

from tablestats.operators.forecasting.decomposition import decompose
from tablestats.operators.series import TimeSeriesSpec
from tablestats.operators.star import flatten_bridge_dimension
from tests.helpers import assert_rows_equal, create_df

TIMELINE = TimeSeriesSpec(["k"], "day")


def day(number: int, month: int = 1, year: int = 2024) -> datetime.date:
    return datetime.date(year, month, number)


def series(spark, values_by_date: dict, value_column: str = "x", key: str | None = "a"):
    """Build a single time series from values keyed by date, or by day number in January 2024."""
    rows = [
        (key, day(date) if isinstance(date, int) else date, value)
        for date, value in values_by_date.items()
    ]
    return create_df(spark, rows, f"k string, day date, {value_column} double")


def in_order(df, *columns):
    return [tuple(row) for row in df.orderBy("day").select(*columns).collect()]


def test_complete_adds_missing_periods(spark):
    df = series(spark, {day(1, 10, 2023): 1.0, day(1, 4): None}, key=None)
    expected_quarters = [
        (None, day(1, 10, 2023), 1, 4, 1.0),
        (None, day(1), 2, 1, None),
        (None, day(1, 4), 3, 2, None),
    ]
    assert_rows_equal(TIMELINE.complete(df, "quarter"), expected_quarters)
    assert in_order(TIMELINE.complete(df), "t", "season") == list(
        enumerate([10, 11, 12, 1, 2, 3, 4], 1)
    )
    weekly_df = TIMELINE.complete(series(spark, {1: 1.0, 15: 2.0}), "week")
    assert in_order(weekly_df, "day", "x") == [
        (day(1), 1.0),
        (day(8), None),
        (day(15), 2.0),
    ]


def test_fill_gaps_handles_leading_interior_and_trailing_nulls(spark):
    df = series(
        spark, {1: None, 2: 10.0, 3: None, 6: 18.0, 7: None, 8: None, 9: 0.0, 10: None}
    )
    filled_df = TIMELINE.fill_gaps(df, "x", max_gap=1)
    assert in_order(
        filled_df, "forward_fill", "backward_fill", "limited_fill", "interpolated"
    ) == [
        (None, 10, None, None),
        (10, 10, 10, 10),
        (10, 18, 10, 12),
        (18, 18, 18, 18),
        (18, 0, None, 12),
        (18, 0, None, 6),
        (0, 0, 0, 0),
        (0, None, 0, None),
    ]


def test_join_as_of_matches_dates_that_forward_fill_misses(spark):
    left_df = series(spark, {1: 1.0, 2: 1.0, 4: 1.0, 6: 1.0})
    right_df = series(spark, {2: 20, 3: 30, 4: None, 7: 70}, "r")
    assert in_order(
        TIMELINE.join_as_of(left_df, right_df, "r"),
        "r",
        "r_carried",
        "r_as_of",
        "r_date",
    ) == [
        (None, None, None, None),
        (20, 20, 20, day(2)),
        (None, 20, 30, day(3)),
        (None, 20, 30, day(3)),
    ]


def test_trim_keeps_interior_gaps_and_drops_all_null_series(spark):
    df = series(spark, {1: None, 2: 1.0, 3: None, 4: 0.0, 5: None}).union(
        series(spark, {1: None}, key="b")
    )
    trimmed_df = TIMELINE.trim(df, col("x").isNotNull())
    assert_rows_equal(
        trimmed_df, [("a", day(2), 1.0), ("a", day(3), None), ("a", day(4), 0.0)]
    )


def test_period_rank_counts_observed_periods_and_weeks_start_on_monday(spark):
    df = series(spark, dict.fromkeys([day(31, 12, 2023), 1, 7, 8, day(4, 3)]))
    ranks = [
        TIMELINE.period_rank("week"),
        TIMELINE.period_rank("month", from_end=True),
        TIMELINE.period_rank(),
    ]
    ranked_df = df.select(
        "day", *(rank.alias(name) for rank, name in zip(ranks, "wmr"))
    )
    assert in_order(ranked_df, *"wmr") == [
        (1, 3, 1),
        (2, 2, 2),
        (2, 2, 3),
        (3, 2, 4),
        (4, 1, 5),
    ]


def test_periodicity_uses_median_gap_between_distinct_dates(spark):
    days_by_key = {
        "daily": [1, 2, 2, 3, 20],
        "weekly": [1, 2, 4],
        "monthly": [1, 9],
        "once": [5, 5],
    }
    rows = [(key, day(n)) for key, days in days_by_key.items() for n in days] + [
        (None, day(1)),
        (None, day(3, 4)),
    ]
    assert_rows_equal(
        TIMELINE.periodicity(create_df(spark, rows, "k string, day date")),
        [
            ("daily", 4, day(1), day(20), 1.0, "daily"),
            ("weekly", 3, day(1), day(4), 1.5, "weekly"),
            ("monthly", 2, day(1), day(9), 8.0, "monthly"),
            ("once", 1, day(5), day(5), None, None),
            (None, 2, day(1), day(3, 4), 93.0, "yearly"),
        ],
    )


def test_growth_compounds_from_first_to_last_value(spark):
    df = series(spark, {9: 8.0, 1: 2.0, 2: 32.0}).union(
        series(spark, {1: 5.0}, key="single")
    )
    expected = [
        ("a", 3, 14.0, 8.0, 2.0, 8.0, 1.0),
        ("single", 1, 5.0, 5.0, 5.0, 5.0, None),
    ]
    assert_rows_equal(TIMELINE.growth(df, "x"), expected)


def test_additive_decomposition_with_an_even_period(spark):
    df = series(spark, {1: 2.0, 2: 8.0, 3: 6.0, 4: 16.0, 5: 10.0})
    components_df = decompose(df, TIMELINE, "x", unit="day", period=2).select(
        "day", "trend", "seasonal", "remainder"
    )
    trend = [None, 6, 9, 12, None]
    seasonal = [-3, 3, -3, 3, -3]
    remainder = [None, -1, 0, 1, None]
    assert_rows_equal(
        components_df, zip(map(day, range(1, 6)), trend, seasonal, remainder)
    )


def test_multiplicative_decomposition_with_an_odd_period_and_a_gap(spark):
    df = series(spark, {1: 1.0, 2: 2.0, 3: 3.0, 4: 1.0, 5: 2.0, 7: 1.0})
    components_df = decompose(df, TIMELINE, "x", True, "day", 3).select(
        "day", "trend", "seasonal", "remainder"
    )
    trend = [None, 2, 2, 2, None, None, None]
    seasonal = [0.5, 1, 1.5, 0.5, 1, 1.5, 0.5]
    assert_rows_equal(
        components_df,
        zip(map(day, range(1, 8)), trend, seasonal, [None, 1, 1, 1, None, None, None]),
    )
    too_short_df = decompose(
        df.where(col("day") < day(5)), TIMELINE, "x", True, "day", 3
    )
    assert in_order(too_short_df, "trend", "seasonal") == [
        (None, None),
        (2, None),
        (2, None),
        (None, None),
    ]


def test_flatten_bridge_dimension_picks_lowest_matching_attribute_key(spark):
    entities_df = create_df(
        spark, [(1, "one"), (2, "two"), (3, "three")], "id int, name string"
    )
    bridge_df = create_df(
        spark,
        [(1, 9), (1, 7), (1, 7), (1, 5), (1, None), (2, 5), (4, 7), (None, 7)],
        "id int, tag int",
    )
    tags_df = create_df(spark, [(7, "seven"), (9, "nine")], "tag int, label string")
    dimension_df = flatten_bridge_dimension(
        entities_df, "id", bridge_df, tags_df, "tag"
    )
    assert_rows_equal(
        dimension_df.select("id", "name", "tag", "label"), [(1, "one", 7, "seven")]
    )
