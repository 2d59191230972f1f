import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tablestats.operators.learning import smoothing
from tablestats.operators.learning.boosting import BoostedTrees, TrainingSet
from tablestats.operators.learning.smoothing import SmoothingSpline, local_smooth
from tablestats.operators.learning.splitting import stratified_folds, stratified_split
from tablestats.operators.learning.trees import TreeLimits
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    create_df,
    from_pandas,
    to_pandas,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def disc(spark):
    """Points with noisy labels for lying inside a disc. No single feature separates the classes."""
    rng = np.random.default_rng(0)
    x, y, noise = rng.normal(size=(3, 3000))
    columns = {
        "x": x,
        "y": y,
        "same": 1,
        "inside": x**2 + y**2 + 0.3 * noise < 1.4,
        "fold": np.arange(3000) % 3 + 1,
    }
    return from_pandas(spark, pd.DataFrame(columns).assign(id=np.arange(3000)))


def test_stratified_split_rounds_up_exactly_and_depends_only_on_seed_and_ids(spark):
    labels = ["a"] * 25 + ["b"] * 26 + ["c"] + ["d"] * 175 + [None]
    df = create_df(spark, enumerate(labels), "id long, label string")
    split_df = stratified_split(df, "label", "id", 0.16)
    assert_rows_equal(
        split_df.where("split = 'train'").groupBy("label").count(),
        [("a", 4), ("b", 5), ("c", 1), ("d", 28)],
    )
    assert_rows_equal(
        stratified_split(df.repartition(5), "label", "id", 0.16), split_df
    )
    assert to_sorted_tuples(
        stratified_split(df, "label", "id", 0.16, seed=2)
    ) != to_sorted_tuples(split_df)


def test_stratified_folds_are_balanced_within_each_class(spark, tiny_ranges):
    folds_df = stratified_folds(
        spark.range(203).selectExpr("id", "id < 10 AS label"), "label", "id", 5
    )
    expected = [(True, fold, 2) for fold in range(1, 6)] + [
        (False, fold, 38 + (fold <= 3)) for fold in range(1, 6)
    ]
    assert_rows_equal(folds_df.groupBy("label", "fold").count(), expected)


def test_boosting_learns_circular_boundary_and_round_trips_through_table(spark, disc):
    train_df = disc.where("fold < 3")
    model = TrainingSet(train_df, col("inside"), ["y", "same", "x"], "id").fit(
        depth=2, rounds=40
    )
    restored_model = BoostedTrees.from_table(model.to_table(spark))
    scored_pdf = to_pandas(
        disc.where("fold = 3").withColumns(
            {"score": model.score(), "again": restored_model.score()}
        )
    )
    assert (
        brute_force.roc_area(scored_pdf.inside, scored_pdf.score) > 0.97
        and (scored_pdf.score == scored_pdf.again).all()
    )

    train_pdf = to_pandas(train_df)
    weights = np.ones(len(train_pdf))
    for tree in model.trees:
        misclassified = (
            tree.votes(train_pdf[["y", "same", "x"]].to_numpy().T)
            != train_pdf.inside.to_numpy()
        )
        assert tree.error == pytest.approx(weights[misclassified].sum() / weights.sum())
        weights[misclassified] *= np.exp(tree.weight)


def test_held_out_fold_does_not_leak_into_training(spark, disc):
    replacement_fold_df = disc.where("id < 90").selectExpr(
        "9 * x", "-y", "7", "NOT inside", "2", "id"
    )
    modified_df = disc.where("fold != 2").union(replacement_fold_df)

    def train_trees(df, held_out_fold):
        training_set = TrainingSet(
            df, col("inside"), ["x", "y"], "id", "fold", max_rows=900
        )
        return to_sorted_tuples(
            BoostedTrees(
                ["x", "y"], *training_set._train([(3, held_out_fold)], 5)
            ).to_table(spark)
        )

    assert train_trees(modified_df, 2) == train_trees(
        disc.repartition(5), 2
    ) and train_trees(modified_df, 1) != train_trees(disc, 1)


def test_models_are_fitted_on_a_bounded_sample_and_validated_on_all_rows(disc):
    training_set = TrainingSet(
        disc,
        col("inside"),
        ["x", "y"],
        "id",
        "fold",
        max_rows=300,
        limits=TreeLimits(8, 0.05),
    )
    assert_rows_equal(
        training_set.sample().groupBy("fold").count(), [(1, 100), (2, 100), (3, 100)]
    )
    fold_metrics = []
    for fold, trees in enumerate(training_set._train([(2, 1), (2, 2), (2, 3)], 6), 1):
        assert (
            len(
                {
                    threshold
                    for tree in trees
                    for threshold in tree.thresholds[tree.features == 1]
                }
            )
            <= 7
        )
        fold_pdf = to_pandas(
            disc.where(f"fold = {fold}").withColumn(
                "score", BoostedTrees(["x", "y"], trees).score()
            )
        )
        is_correct = (fold_pdf.score > 0.5) == fold_pdf.inside
        fold_metrics.append(
            [
                brute_force.roc_area(fold_pdf.inside, fold_pdf.score),
                *is_correct.groupby(~fold_pdf.inside).mean(),
            ]
        )
    assert_rows_equal(
        training_set.cross_validate([2], 6).scores.where("rounds = 6"),
        [(2, 6, *np.mean(fold_metrics, axis=0))],
    )


def test_scoring_avoids_python_udfs_and_returns_null_for_missing_features(spark, disc):
    model = TrainingSet(disc, col("inside"), ["x", "y"], "id").fit(depth=5, rounds=300)
    scored_df = (
        spark.range(3)
        .selectExpr("array(0, NULL, double('nan'))[id] AS x", "0 AS y")
        .select(model.score())
    )
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert [row[0] is not None and row[0] > 0.5 for row in scored_df.collect()] == [
        True,
        False,
        False,
    ]


def test_boosting_stops_early_on_a_perfect_tree_and_reuses_it_for_later_rounds(spark):
    df = spark.range(40).selectExpr(
        "id", "id % 2 AS x", "id % 2 = 1 AS odd", "id % 5 + 1 AS fold"
    )
    training_set = TrainingSet(df, col("odd"), ["x"], "id", "fold")
    assert len(training_set.fit(2, 9).trees) == 1
    assert_rows_equal(
        training_set.cross_validate([2], 3).scores,
        [(2, rounds, 1.0, 1.0, 1.0) for rounds in (1, 2, 3)],
    )


def test_spline_extrapolates_linearly_with_exact_or_rounded_knots(spark, monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.permutation(np.arange(300.0))
    y = 10 + np.sin(x / 30) + 0.1 * rng.normal(size=300)
    train_df = from_pandas(spark, pd.DataFrame({"x": x, "y": y}))
    test_x = np.array([-20, 0, 100.5, 299, 320])
    expected = list(zip(test_x, brute_force.smoothing_spline(x, y, 8)(test_x)))
    test_df = create_df(
        spark, [(value, None) for value in [*test_x, None]], "x double, y double"
    )
    assert_rows_equal(
        SmoothingSpline(train_df, "x", "y").predict(test_df, 8).select("x", "fitted"),
        expected,
        rel=1e-6,
    )
    monkeypatch.setattr(smoothing, "MAX_KNOTS", 40)
    with pytest.raises(ValueError, match="300 distinct values"):
        SmoothingSpline(train_df, "x", "y")
    expected_rounded = zip(
        test_x, brute_force.smoothing_spline(8 * np.rint(x / 8), y, 8)(test_x)
    )
    assert_rows_equal(
        SmoothingSpline(train_df, "x", "y", resolution=8)
        .predict(test_df, 8)
        .select("x", "fitted"),
        expected_rounded,
        rel=1e-6,
    )
    for too_small_df in (train_df.where("x < 8"), train_df.limit(0)):
        assert (
            SmoothingSpline(too_small_df, "x", "y").predict(test_df, 8).collect() == []
        )


def test_grouped_splines_match_reference_with_thousands_of_knots(spark):
    rng = np.random.default_rng(0)
    group_pdfs = []
    expected = []
    for group, num_knots in [("large", 2000), (None, 60), ("too small", 30)]:
        x = np.cumsum(rng.uniform(0.5, 1.5, num_knots))
        y = 10 + np.sin(x / 9) + rng.normal(size=num_knots)
        group_pdfs.append(pd.DataFrame({"g": group, "x": x, "y": y}))
        expected += (
            zip([group] * num_knots, x, brute_force.smoothing_spline(x, y, 30)(x))
            if num_knots > 30
            else []
        )
    df = from_pandas(spark, pd.concat(group_pdfs))
    fitted_df = SmoothingSpline(df, "x", "y", ["g"]).predict(df, 30)
    assert_rows_equal(fitted_df.select("g", "x", "fitted"), expected, rel=1e-6)


def test_spline_treats_near_duplicate_knots_as_one(spark):
    x = np.repeat(np.arange(40.0), 2)
    y = np.cos(x / 5) + np.random.default_rng(0).normal(size=80)
    df = from_pandas(spark, pd.DataFrame({"x": x + np.tile([0, 1e-12], 40), "y": y}))
    fitted = (
        to_pandas(SmoothingSpline(df, "x", "y").predict(df, 9)).sort_values("x").fitted
    )
    assert list(fitted) == pytest.approx(
        brute_force.smoothing_spline(x, y, 9)(x), abs=1e-6
    )


def test_local_smooth_of_range_partitioned_groups_shuffles_only_partial_sums(
    spark, tiny_ranges
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"g": rng.integers(2, size=900), "a": np.maximum(rng.normal(size=900), -0.4)}
    )
    pdf["b"] = np.sin(3 * pdf.a) + rng.normal(size=900)
    result = local_smooth(from_pandas(spark, pdf), "a", "b", ["g"], span=0.6, points=9)
    expected = {
        g: brute_force.local_smooth(group.a.to_numpy(), group.b.to_numpy(), 0.6, 9)
        for g, group in pdf.groupby("g")
    }
    assert_rows_equal(
        result, [(g, *point) for g, points in expected.items() for point in points]
    )
    plan_after_explode = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Generate inline")[0]
    )
    assert plan_after_explode.rindex("partial_sum") > plan_after_explode.rindex(
        "Exchange"
    )


@pytest.mark.parametrize("x", [[1, 1, 2, 2, 3, 9], [*range(100), 1e6]])
def test_local_smooth_with_few_values_or_an_extreme_outlier(spark, x):
    x = np.array(x, float)
    y = np.sqrt(x) + np.cos(x)
    result = local_smooth(
        from_pandas(spark, pd.DataFrame({"a": x, "b": y})), "a", "b", points=7
    )
    assert_rows_equal(result, brute_force.local_smooth(x, y, points=7), rel=1e-4)
