import math

import pytest

from tablestats.operators.learning.boosting import BoostedTrees
from tablestats.plans.houses import learning
from tablestats.plans.trips import riders
from tablestats.sources.store import Store
from tests.brute_force import roc_area
from tests.helpers import load, run_sql, to_pandas, write_tables


def quota(rows: int) -> int:
    return -(-16 * rows // 100)


def test_stratified_split_has_exact_class_sizes_and_no_order_bias(spark, data_dir):
    trips = load(data_dir, "trips").dropna(subset=["subsc_type"])
    result = to_pandas(riders.stratified_split(spark, data_dir))
    assert sorted(zip(result.seq_id, result.subsc_type)) == sorted(
        zip(trips.seq_id, trips.subsc_type)
    )
    for _, rows in result.groupby("subsc_type"):
        assert (rows.split == "train").sum() == quota(len(rows))
        assert set(zip(rows.class_rows, rows.class_train_rows)) == {
            (len(rows), quota(len(rows)))
        }
    assert roc_area(result.split == "train", result.seq_id) == pytest.approx(
        0.5, abs=0.02
    )


def test_rider_classifier_meets_duration_baseline_on_test_set(
    spark, data_dir, tmp_path
):
    valid_trips = run_sql(
        data_dir,
        r"""SELECT seq_id, duration FROM trips
        WHERE subsc_type IN ('Casual', 'Registered') AND duration >= 0 AND strt_statn + end_statn IS NOT NULL
            AND regexp_full_match(start_date, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d')
            AND try_strptime(start_date, '%m/%d/%Y %H:%M:%S') IS NOT NULL""",
    ).to_pandas()
    scored = to_pandas(riders.rider_type_boosting(spark, data_dir, str(tmp_path)))
    assert sorted(scored.seq_id) == sorted(valid_trips.seq_id)
    assert (
        scored.score.between(0, 1).all()
        and ((scored.predicted == "Casual") == (scored.score > 0.5)).all()
    )
    assert all(
        (rows.split == "train").sum() == quota(len(rows))
        for _, rows in scored.groupby("subsc_type")
    )

    test_set = scored.merge(valid_trips).query("split == 'test'")
    auc = roc_area(test_set.subsc_type == "Casual", test_set.score)
    assert auc >= roc_area(test_set.subsc_type == "Casual", test_set.duration)
    store = Store(spark, str(tmp_path))
    assert store.read("test_metrics").first().roc_area == pytest.approx(auc)
    rounds = store.read("model").collect()
    assert len(rounds) == 50 and all(len(row.features) == 7 for row in rounds)
    assert all(
        row.weight == pytest.approx(math.log((1 - row.error) / row.error) / 2)
        for row in rounds
    )


def test_tuning_selects_and_saves_model_with_best_validation_auc(
    spark, sample_dir, tmp_path
):
    houses = (
        load(sample_dir, "houses")
        .dropna(subset=learning.CENTRAL_AIR_FEATURES)
        .query("centralair in ('N', 'Y')")
    )
    cv_results = to_pandas(
        learning.boosted_classifier_tuning(spark, sample_dir, str(tmp_path))
    )
    assert sorted(zip(cv_results.max_depth, cv_results.rounds)) == [
        (d, r) for d in (3, 5) for r in range(1, 501)
    ]
    assert set(cv_results.train_rows) == {
        sum(map(quota, houses.centralair.value_counts()))
    }
    assert (
        cv_results[["roc_area", "sensitivity", "specificity"]]
        .stack(future_stack=True)
        .between(0, 1)
        .all()
    )
    ranked = cv_results.sort_values(
        ["roc_area", "max_depth", "rounds"], ascending=[False, True, True]
    )
    assert ranked.chosen.tolist() == [True] + [False] * 999
    baseline_auc = max(
        abs(roc_area(houses.centralair == "N", houses[name]) - 0.5) + 0.5
        for name in learning.CENTRAL_AIR_FEATURES
    )
    assert ranked.roc_area.iloc[0] >= baseline_auc - 0.05

    store = Store(spark, str(tmp_path))
    model = BoostedTrees.from_table(store.read("model"))
    assert len(model.trees) == ranked.rounds.iloc[0]
    scored = to_pandas(store.read("houses").withColumn("score", model.score()))
    assert (
        len(scored) == len(houses)
        and (scored.fold.notna() == (scored.split == "train")).all()
    )
    test_set = scored[scored.split == "test"]
    assert roc_area(test_set.centralair == "N", test_set.score) >= baseline_auc - 0.1


def test_tuning_requires_five_training_rows_per_class(spark, tmp_path):
    rows = [
        {"id": i, "centralair": "N" if i < 25 else "Y"}
        | dict.fromkeys(learning.CENTRAL_AIR_FEATURES, i)
        for i in range(99)
    ]
    assert (
        learning.boosted_classifier_tuning(
            spark, write_tables(tmp_path, houses=rows), rounds=3
        ).collect()
        == []
    )
