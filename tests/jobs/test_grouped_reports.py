"""Test jobs that compare groups or factor levels against NumPy and pandas reference results."""

import numpy as np
import pandas as pd

from tablestats.operators.histograms import histogram_with_breaks
from tablestats.plans.bikes import patterns
from tablestats.plans.exams.scores import (
    MODULE_SCORE_COLUMNS,
    score_histogram_by_gender,
)
from tablestats.plans.houses.learning import price_spline_by_neighborhood
from tablestats.plans.houses.models import house_price_interactions
from tests.brute_force import ReferenceFit, design, smoothing_spline
from tests.helpers import assert_rows_equal, create_df, load


def to_nullable_tuples(pdf: pd.DataFrame):
    return pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)


def test_interactions_match_dummy_variable_products(spark, data_dir):
    houses = load(data_dir, "houses").dropna(subset=["grlivarea", "bldgtype"])
    houses = houses.query("saleprice > 0 and centralair in ('Y', 'N')")
    x = design(
        houses, ["grlivarea", "centralair", "bldgtype"], ["centralair", "bldgtype"]
    )
    for building_type in sorted(set(houses.bldgtype))[1:]:
        x[f"grlivarea:bldgtype={building_type}"] = (
            x.grlivarea * x[f"bldgtype={building_type}"]
        )
        x[f"centralair:bldgtype=Y:{building_type}"] = (
            x["centralair=Y"] * x[f"bldgtype={building_type}"]
        )
    result = house_price_interactions(spark, data_dir)
    aliased_terms = [row.term for row in result.where("aliased").collect()]
    x = x.loc[:, x.any()]
    fit = ReferenceFit(x.drop(columns=aliased_terms), np.log(houses.saleprice))
    assert fit.k == ReferenceFit(x, fit.y).k and not fit.singular
    estimates = result.where("NOT aliased").select("term", "estimate", "std_error")
    assert_rows_equal(estimates, zip(fit.names, fit.beta, fit.errors()), rel=1e-6)


def test_fits_one_spline_per_neighborhood(spark, sample_dir):
    expected = []
    for _, houses in (
        load(sample_dir, "houses")
        .dropna(subset="grlivarea")
        .groupby("neighborhood", dropna=False)
    ):
        train = houses.dropna(subset="saleprice")
        if train.grlivarea.nunique() > 5:
            spline = smoothing_spline(
                train.grlivarea.to_numpy(float), train.saleprice.to_numpy(float), 5
            )
            expected += zip(houses.id, spline(houses.grlivarea))
    assert_rows_equal(
        price_spline_by_neighborhood(spark, sample_dir).select("id", "fitted"),
        expected,
        rel=1e-5,
    )


def test_correlations_per_system(spark, data_dir):
    columns = ["temp", "atemp", "hum", "windspeed", "casual", "registered"]
    expected_pdfs = []
    for system, days in load(data_dir, "bike_days").groupby("system_id", dropna=False):
        non_null = days[columns].notna().astype(int)
        pairs = pd.DataFrame(
            {
                "n": (non_null.T @ non_null).unstack(),
                "r": days[columns].corr().unstack(),
            }
        )
        expected_pdfs.append(pairs.reset_index().assign(system=system))
    result = patterns.bike_weather_correlations(spark, data_dir)
    assert_rows_equal(
        result.select(*result.columns[1:], "system_id"),
        to_nullable_tuples(pd.concat(expected_pdfs)),
    )


def test_weekly_decomposition(spark, sample_dir):
    expected_pdfs = []
    for system, days in load(sample_dir, "bike_days").groupby("system_id"):
        rentals = (
            days.set_index(pd.to_datetime(days.dteday)).cnt.sort_index().asfreq("D")
        )
        trend = rentals.rolling(7, center=True).mean()
        weekday_effects = (
            (rentals / trend)
            .groupby(rentals.index.weekday)
            .mean()
            .reindex(range(7))
            .to_numpy()
        )
        seasonal = (weekday_effects / weekday_effects.mean())[rentals.index.weekday]
        components = {
            "trend": trend,
            "seasonal": seasonal,
            "remainder": rentals / trend / seasonal,
        }
        expected_pdfs.append(
            pd.DataFrame({"system": system, "day": rentals.index.date, **components})
        )
    assert_rows_equal(
        patterns.bike_weekly_decomposition(spark, sample_dir).drop("rentals"),
        to_nullable_tuples(pd.concat(expected_pdfs)),
    )


def test_histograms_use_same_bins_across_groups(spark, sample_dir):
    exam_results = load(sample_dir, "exam_results")
    expected = []
    for module in MODULE_SCORE_COLUMNS:
        for gender in "FM":
            scores = exam_results[module][exam_results.estu_genero == gender].dropna()
            counts = np.histogram(-scores, range(-200, 10, 10))[0][::-1].tolist()
            expected += [
                (module, gender, i + 1, count, count / len(scores) / 10)
                for i, count in enumerate(counts)
            ]
    result = score_histogram_by_gender(spark, sample_dir)
    assert_rows_equal(
        result.select("module", "gender", "bin", "frequency", "density"), expected
    )


def test_out_of_range_values_use_open_ended_bins(spark):
    df = create_df(spark, zip([-0.0, 1, 1.5, 3, 9, None, float("nan")]), "x double")
    expected = [
        (1, 0.0, 1.0, 2, 0.4),
        (2, 1.0, 3.0, 2, 0.2),
        (3, 3.0, 4.0, 0, 0.0),
        (4, 4.0, None, 1, None),
    ]
    assert_rows_equal(histogram_with_breaks(df, "x", [0, 1, 3, 4]).drop("n"), expected)
