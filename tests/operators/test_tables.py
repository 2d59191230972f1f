"""Tests for column selection, cleaning, reshaping and descriptive statistics on small DataFrames."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import dayofmonth, expr
from pyspark.sql.types import StringType

from tablestats.operators import columns
from tablestats.operators.cleaning import (
    Category,
    CleaningRecipe,
    category_levels,
    clean,
    with_codes,
)
from tablestats.operators.correlation import correlation_matrix
from tablestats.operators.describe import (
    describe,
    dispersion,
    frequency_table,
    most_frequent,
)
from tablestats.operators.histograms import histogram, kernel_density
from tablestats.operators.inference import fit_line, one_way_anova
from tablestats.operators.profile import (
    approximate_cardinality,
    profile_column_quality,
    summarize_columns,
)
from tablestats.operators.quantiles import Distribution, remove_outliers
from tablestats.operators.series import TimeSeriesSpec
from tests import brute_force
from tests.helpers import assert_rows_equal, create_df, from_pandas, to_pandas


def numbers(spark, *values):
    return create_df(spark, enumerate(values), "i int, x double")


def test_selectors_preserve_order_and_deduplicate_columns(spark):
    df = create_df(spark, [], "a int, `b.c` string, ab int, d double")
    assert columns.select_columns(
        df, "d", columns.span(3, "a"), columns.everything()
    ).columns == ["d", "ab", "b.c", "a"]
    assert columns.drop_columns(df, columns.containing("."), 4).columns == ["a", "ab"]
    for invalid_selector in ("z", 0, 5, columns.span("a", "z")):
        with pytest.raises(columns.UnknownColumnError):
            columns.select_columns(df, invalid_selector)


def test_renaming_rejects_collisions_and_names_empty_headers():
    assert columns.apply_naming_rule(["", "LotArea"]) == ["column_1", "lot_area"]
    with pytest.raises(ValueError, match="Lot Area"):
        columns.apply_naming_rule(["LotArea", "Lot Area"])


def test_casting_by_type_converts_invalid_values_to_null(spark):
    df = create_df(spark, [("1.5", "x", 3)], "a string, b string, c int")
    assert_rows_equal(
        columns.cast_columns(
            df, {columns.of_type(StringType): "double", "c": "string"}
        ),
        [(1.5, None, "3")],
    )


def test_recipe_encodes_explicit_levels_in_order_and_numeric_levels_by_value(spark):
    df = create_df(
        spark,
        [("high", 100), ("HIGH", 20), (None, None), ("low", 20)],
        "grade string, kind int",
    )
    recipe = CleaningRecipe(
        {
            "grade": Category(["none", "low", "high"], ordered=True, fill="none"),
            "kind": Category(),
        }
    )
    encoded_df = with_codes(
        clean(df, recipe), ["grade", "kind"], category_levels(df, recipe)
    )
    assert_rows_equal(
        encoded_df,
        [
            ("high", 100, 3, 2),
            ("none", 20, 1, 1),
            ("none", None, 1, None),
            ("low", 20, 2, 1),
        ],
    )
    with pytest.raises(columns.UnknownColumnError, match="kind"):
        clean(df.drop("kind"), recipe)


def test_mode_breaks_ties_by_first_occurrence(spark):
    df = numbers(spark, None, None, None, 9, 4, 4, 9)
    assert_rows_equal(most_frequent(df, "x", "i"), [(9.0, 2)])
    assert_rows_equal(
        frequency_table(df, "x"), [(None, 3, 3 / 7), (4.0, 2, 2 / 7), (9.0, 2, 2 / 7)]
    )


def test_quantiles_of_many_distinct_values_are_exact(spark, tiny_ranges):
    values = np.random.default_rng(0).standard_cauchy(999).round(2)
    probabilities = [0, 0.1, 0.5, 0.999, 1]
    result = Distribution(numbers(spark, *values, None), "x").quantiles(probabilities)
    assert_rows_equal(
        result, [(float(p), 999, np.quantile(values, p)) for p in probabilities]
    )


def test_boxplot_uses_tukey_hinges_and_inclusive_fences(spark):
    df = numbers(spark, -9, 2, 3, 5, 6, 12, None)
    assert_rows_equal(
        Distribution(df, "x").boxplot(), [(6, 2.0, 2.0, 4.0, 6.0, 12.0, 1, 100 / 6)]
    )
    assert_rows_equal(remove_outliers(df, "x"), df.where("i > 0"))
    assert remove_outliers(numbers(spark, None, None), "x").count() == 2


def test_shape_statistics_are_undefined_for_constant_and_single_row_groups(spark):
    df = create_df(
        spark,
        [("same", 0.1)] * 3 + [("one", 5.0), ("none", None)],
        "g string, x double",
    )
    summary_df = describe(df, "x", ["g"]).select(
        "g", "n", "sd", "mad", "skew", "kurtosis"
    )
    assert_rows_equal(
        summary_df,
        [("same", 3, 0.0, 0.0, None, None), ("one", 1, None, 0.0, None, None)],
    )
    for result in (
        dispersion(df, "x", ["g"]),
        histogram(df, "x", 3, ["g"]),
        kernel_density(df, "x", ["g"]),
    ):
        assert result.collect() == []
    assert_rows_equal(
        one_way_anova(df, "x", "g").drop("ss_between"), [(4, 2, 0.0, None, None)]
    )


def test_dispersion_includes_values_exactly_one_standard_deviation_from_mean(spark):
    assert (
        dispersion(numbers(spark, 0.1, 0.2, 0.3), "x")
        .where("k = 1")
        .first()
        .share_within
        == 1
    )


def test_histogram_bins_are_right_closed(spark):
    bins_df = histogram(numbers(spark, 0, 1, 1, 2.5, 4), "x", 4).select(
        "bin", "upper_bound", "frequency"
    )
    assert_rows_equal(bins_df, [(1, 1.0, 3), (2, 2.0, 0), (3, 3.0, 1), (4, 4.0, 1)])


@pytest.mark.parametrize("values", [[1, *[5] * 9, 7], [*np.linspace(0, 1, 50), 1e6]])
def test_kernel_density_with_zero_iqr_or_an_extreme_outlier(spark, values):
    _, _, expected = brute_force.kernel_density(np.array(values, float), 64, adjust=2)
    result = to_pandas(
        kernel_density(numbers(spark, *values), "x", points=64, adjust=2)
    ).sort_values("point")
    assert np.abs(result.density - expected).max() <= 2e-4 * expected.max()


def test_correlation_is_null_when_a_column_is_constant_on_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "a": [9.7] * 7 + [0.1] * 93,
            "b": 1e9 + rng.normal(size=100),
            "c": rng.normal(size=100),
        }
    )
    pdf.loc[:6, "b"], pdf["d"] = np.nan, np.nan
    correlations = {
        row[:2]: row[2:]
        for row in correlation_matrix(from_pandas(spark, pdf), list(pdf)).collect()
    }
    assert (
        correlations["a", "b"] == (93, None)
        and correlations["d", "a"] == (0, None)
        and correlations["a", "a"] == (100, 1)
    )
    assert correlations["b", "c"] == pytest.approx(
        (93, (pdf.b - 1e9).corr(pdf.c)), rel=1e-5
    )


def test_fit_line_handles_constant_variables(spark):
    rows = (
        [("flat", x, 2.0) for x in (1, 2, 3)]
        + [("upright", 1, y) for y in (1, 2, 3)]
        + [("empty", None, 1)]
    )
    result = fit_line(
        create_df(spark, rows, "g string, x double, y double"), "y", "x", ["g"]
    )
    assert_rows_equal(
        result,
        [
            ("flat", 3, 2.0, 0.0, 0.0, None, None),
            ("upright", 3, *[None] * 5),
            ("empty", 0, *[None] * 5),
        ],
    )


def test_profiles_of_an_empty_table_still_list_its_columns(spark):
    df = create_df(spark, [], "x int, `the name` string")
    assert_rows_equal(
        profile_column_quality(df),
        [(name, 0, 0, None, 0, None, None, "constant") for name in df.columns],
    )
    assert_rows_equal(
        approximate_cardinality(df), [(name, 0, 0, True, False) for name in df.columns]
    )
    assert_rows_equal(
        summarize_columns(df).groupBy("column_name").count(),
        [("x", 7), ("the name", 1)],
    )


def test_merging_series_fills_only_missing_dates(spark):
    def create_series(value_column, points):
        return create_df(
            spark,
            [(1, datetime.date(2020, 1, day), value) for day, value in points],
            f"k int, day date, {value_column} double",
        )

    merged_df = TimeSeriesSpec(["k"], "day").merge(
        create_series("x", [(1, 1), (2, None)]),
        create_series("y", [(2, 2), (3, 2)]),
        fill=0,
    )
    assert_rows_equal(
        merged_df.select(dayofmonth("day"), expr("x + y")),
        [(1, 1.0), (2, None), (3, 2.0)],
    )
