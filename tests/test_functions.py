import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, sqrt

from tablestats.functions import (
    aggregates,
    arithmetic,
    dates,
    significance,
    tails,
    text,
)
from tablestats.operators.normality import with_normal_log_tails
from tests.helpers import assert_rows_equal, create_df


def values(spark, inputs, dtype, expr):
    return (
        create_df(spark, [(value,) for value in inputs], f"x {dtype}")
        .select(expr)
        .toArrow()[0]
        .to_pylist()
    )


@pytest.mark.parametrize("count", [9, 200])
def test_tail_probabilities_match_closed_forms(count):
    x = np.geomspace(1e-3, 1e3, count)
    assert tails.t_two_sided(x, 1) == pytest.approx(
        2 / np.pi * np.arctan(1 / x), rel=1e-11
    )
    assert tails.chi_square_upper(x, 1) == pytest.approx(
        [math.erfc(math.sqrt(v / 2)) for v in x], rel=1e-11, abs=0
    )
    assert tails.chi_square_upper(x, 4) == pytest.approx(
        np.exp(-x / 2) * (1 + x / 2), rel=1e-11, abs=0
    )
    for dof in (3, 700, 19_999, 20_001, 1e12):
        assert tails.f_upper(x / 2, 2, dof) == pytest.approx(
            np.exp(-dof / 2 * np.log1p(x / dof)), rel=1e-9, abs=0
        )


@pytest.mark.parametrize("statistic", [0.5, 1.0, 1.02, 1.5, 4.0])
def test_f_tail_matches_binomial_sum(statistic):
    a, b = 150, 40
    x = a / (a + b * statistic)
    expected = sum(
        math.comb(a + b - 1, j) * x**j * (1 - x) ** (a + b - 1 - j)
        for j in range(a, a + b)
    )
    assert tails.f_upper(statistic, 2 * b, 2 * a) == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_t_critical_values_match_reference_tables():
    assert tails.t_critical(0.95, [1, 10, 1e12]) == pytest.approx(
        [12.7062047, 2.2281389, 1.9599640]
    )
    assert tails.t_critical(0.99, [5, 30]) == pytest.approx([4.0321430, 2.7499957])


def test_normal_log_tails_are_numerically_stable_for_extreme_outliers(spark):
    z_scores = [*np.linspace(-36, 36, 145).tolist(), 1e4, -1e4]
    log_tails_df = with_normal_log_tails(
        create_df(spark, zip(z_scores), "z double"), "z"
    )
    *grid_rows, high, low = log_tails_df.collect()
    expected = [
        (z, *(math.log(math.erfc(sign * z / math.sqrt(2)) / 2) for sign in (-1, 1)))
        for z in z_scores[:-2]
    ]
    assert_rows_equal(grid_rows, expected, rel=1e-12, abs_tol=1e-15)
    assert (
        high.log_above
        == low.log_below
        == pytest.approx(-5e7 - math.log(1e4 * math.sqrt(2 * math.pi)), rel=1e-14)
    )
    assert high.log_below == low.log_above == 0


def test_undefined_p_values_are_null(spark):
    df = create_df(
        spark,
        [(0.0, 5), (math.inf, 5), (None, 5), (1.0, 0), (1.0, None)],
        "t double, df int",
    )
    assert [
        row[0] for row in df.select(significance.t_p_value("t", "df")).collect()
    ] == [1, 0, None, None, None]


@pytest.mark.parametrize("divisor", [10, -7])
def test_floor_divmod_matches_python_divmod(spark, divisor):
    numbers = [-(2**60) - 3, -21, -3, 0, 7, 1530]
    pairs = values(
        spark, [*numbers, None], "long", array(*arithmetic.floor_divmod("x", divisor))
    )
    assert pairs == [
        *(list(divmod(number, divisor)) for number in numbers),
        [None, None],
    ]


def test_undefined_arithmetic_is_null(spark):
    assert values(spark, [-1.0, 4.0], "double", arithmetic.safe_sqrt("x")) == [None, 2]
    assert values(spark, [0, 2], "int", arithmetic.safe_divide(lit(1), "x")) == [
        None,
        0.5,
    ]
    assert values(
        spark, [math.nan, -math.inf, 1.0], "double", arithmetic.finite_or_null("x")
    ) == [None, None, 1]
    assert values(
        spark, [2.0, 2.1], "double", arithmetic.is_close(sqrt("x") ** 2, 2)
    ) == [True, False]


def test_means_skip_nulls_and_strict_aggregates_propagate_nulls(spark):
    df = create_df(spark, [(2.0, 1), (8.0, 3), (None, 9)], "x double, w int")
    result_df = df.agg(
        aggregates.weighted_mean("x", "w"),
        aggregates.geometric_mean("x"),
        aggregates.aggregate_strict(F.max, "x"),
        aggregates.aggregate_strict(F.max, "w"),
    )
    assert_rows_equal(result_df, [(6.5, 4.0, None, 9)])


def test_two_digit_years_pivot_at_69(spark):
    parsed = values(
        spark,
        ["1/2/69", "12/31/68", "2/30/01", "1/2/2001", ""],
        "string",
        dates.parse_short_year_date("x"),
    )
    assert parsed == [
        datetime.date(1969, 1, 2),
        datetime.date(2068, 12, 31),
        None,
        None,
        None,
    ]


def test_timestamp_parsing_ignores_session_timezone_dst(spark):
    dst_gap_inputs = ["3/11/2012 02:30:00"]
    assert values(spark, dst_gap_inputs, "string", dates.wall_clock("x")) == [
        datetime.datetime(2012, 3, 11, 2, 30)
    ]
    expected_utc = datetime.datetime(2012, 3, 11, 7, 30, tzinfo=datetime.UTC)
    assert values(
        spark,
        dst_gap_inputs,
        "string",
        dates.instant("x", datetime.timedelta(hours=-5)),
    ) == [expected_utc]


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("MS SubClass", "ms_sub_class"),
        ("MSZoning", "ms_zoning"),
        ("BsmtFinSF1", "bsmt_fin_sf_1"),
        ("poolQC", "pool_qc"),
        ("Gr.Liv.Area", "gr_liv_area"),
        ("SALE_PRICE", "sale_price"),
        ("Año Máximo", "ano_maximo"),
    ],
)
def test_snake_case_normalizes_headers_and_is_idempotent(header, name):
    assert text.snake_case(header) == name == text.snake_case(name)
