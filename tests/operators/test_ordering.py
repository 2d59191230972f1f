import datetime
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_first, expr, rank

from tablestats.operators.ordering import (
    GroupOrdering,
    SortKey,
    descending,
    group_sum,
    with_row_numbers_by_group_order,
    position,
    previous_value,
    running_sum,
    with_lags,
)
from tablestats.operators.ranking import (
    RowPositions,
    get_extreme_rows,
    first_rows,
    with_rank,
    slice_rows,
    top_n_with_ties,
)
from tests.helpers import assert_rows_equal, create_df

SORTED_VALUES_BY_TYPE = {
    "long": [-(2**63), -1, 0, 2**63 - 1],
    "double": [float("-inf"), -1.5, 0.0, 2.5, float("inf"), float("nan")],
    "decimal(5,2)": [Decimal("-1.50"), Decimal("0.00"), Decimal("3.25")],
    "boolean": [False, True],
    "string": ["", "a", "a\0", "ab", "B", "é", "￮", "\U0001f6b2"],
    "date": [datetime.date(1500, 1, 1), datetime.date(2020, 2, 29)],
    "timestamp": [
        datetime.datetime(2020, 1, 1, microsecond=micros, tzinfo=datetime.UTC)
        for micros in (1, 2, 3)
    ],
    "timestamp_ntz": [
        datetime.datetime(2012, 3, 11, hour, 30, microsecond=1) for hour in (1, 2, 3)
    ],
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data with a hot key, a large null-key group and many small groups. Some values are null."""
    rng = random.Random(1)
    group_keys = ["hot"] * 300 + [None] * 150 + [f"g{i % 50}" for i in range(150)]
    rows = [
        (key, i, rng.choice([None, -5, 1, 7]))
        for i, key in zip(rng.sample(range(600), 600), group_keys)
    ]
    return create_df(spark, rows, "g string, i int, x int")


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_columns_match_native_window_functions(skewed, tiny_ranges, by):
    ordering = GroupOrdering(skewed, ["i"], by)
    window = Window.partitionBy(*by).orderBy("i")
    assert ordering.is_split
    result = ordering.add(
        a=position(), b=running_sum("x"), c=previous_value("x"), d=group_sum("x")
    )
    window_columns = [
        function.over(window) for function in (F.row_number(), F.sum("x"), F.lag("x"))
    ]
    assert_rows_equal(
        result,
        skewed.select("*", *window_columns, F.sum("x").over(Window.partitionBy(*by))),
    )


def test_positions_are_stable_after_repartitioning(skewed, tiny_ranges):
    ordering = GroupOrdering(skewed, ["i"], ["g"])
    assert_rows_equal(
        ordering.add(skewed.repartition(5), p=position()), ordering.add(p=position())
    )


def test_hot_key_is_split_across_many_ranges(spark, tiny_ranges):
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS g", "id")
    range_counts_df = (
        GroupOrdering(df, ["id"], ["g"]).with_range(df).groupBy("g", "_range").count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] < 60_000 / 16
    assert range_counts_df.where("g >= 0").count() == 1000


@pytest.mark.parametrize("kind", SORTED_VALUES_BY_TYPE)
def test_every_type_sorts_in_descending_order_across_ranges(spark, tiny_ranges, kind):
    df = create_df(
        spark,
        zip(itertools.cycle([*SORTED_VALUES_BY_TYPE[kind], None]), range(300)),
        f"x {kind}, i int",
    )
    sort_key = SortKey("x", descending=True, nulls_first=len(kind) % 2 == 0)
    expected = [
        (row.i, row_number)
        for row_number, row in enumerate(
            df.orderBy(sort_key.sort_order(), "i").select("i").collect(), 1
        )
    ]
    assert_rows_equal(
        GroupOrdering(df, [sort_key, "i"]).add(position=position()).drop("x"), expected
    )
    assert_rows_equal(first_rows(df, [sort_key, "i"], 200).drop("x"), expected[:200])


@pytest.mark.parametrize("by", [[], ["g"]])
def test_lags_cross_block_boundaries(skewed, tiny_ranges, by):
    window = Window.partitionBy(*by).orderBy("i")
    expected = skewed.select("*", *(F.lag("x", lag).over(window) for lag in (1, 7, 40)))
    assert_rows_equal(with_lags(skewed, "x", [1, 7, 40], ["i"], by), expected)


def test_global_row_numbers_for_multiple_group_orders(skewed, tiny_ranges):
    result = with_row_numbers_by_group_order(
        skewed,
        [descending("i")],
        ["g"],
        up=["g"],
        down=[descending("g", nulls_first=True)],
    )
    windows = [
        Window.orderBy(group_order, desc("i"))
        for group_order in (asc_nulls_last("g"), desc_nulls_first("g"))
    ]
    assert_rows_equal(
        result, skewed.select("*", *(F.row_number().over(window) for window in windows))
    )


def test_ordering_an_empty_table(skewed):
    assert (
        GroupOrdering(skewed.limit(0), ["i"]).add(position=position()).collect() == []
    )
    assert (
        with_row_numbers_by_group_order(
            skewed.limit(0), ["i"], ["g"], position=["g"]
        ).collect()
        == []
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_ranks_keep_ties(skewed, by):
    df = skewed.dropna(subset=["x"]).withColumn("x", expr("x + i % 90"))
    expected = df.withColumn(
        "rank", rank().over(Window.partitionBy(*by).orderBy(desc("x")))
    )
    assert_rows_equal(with_rank(df, "x", by), expected)
    assert_rows_equal(top_n_with_ties(df, "x", 4, by), expected.where("rank <= 4"))


def test_get_extreme_rows_returns_all_rows_with_minimum_value(skewed):
    assert_rows_equal(
        get_extreme_rows(skewed, "x", largest=False), skewed.where("x = -5")
    )


def test_slice_rows_deduplicates_overlapping_positions(spark):
    positions = [9, (2, 4), (3, 5), 4, 99]
    sliced_df = slice_rows(
        spark.range(1, 11),
        ["id"],
        {"in": RowPositions(positions), "out": RowPositions(positions, exclude=True)},
    )
    expected = {"in": [2, 3, 4, 5, 9], "out": [1, 6, 7, 8, 10]}
    assert_rows_equal(
        sliced_df,
        [
            (pos, pos, name, slice_pos)
            for name in expected
            for slice_pos, pos in enumerate(expected[name], 1)
        ],
    )
