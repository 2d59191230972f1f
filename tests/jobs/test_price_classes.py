import numpy as np

from tablestats.operators.learning.classifier import TableClassifier
from tablestats.plans.houses.learning import house_price_class_scoring
from tablestats.sources.store import Store
from tests.brute_force import roc_area
from tests.helpers import assert_rows_equal, load, to_pandas, write_tables


def test_holdout_auc_exceeds_best_single_feature(spark, sample_dir, tmp_path):
    scores = to_pandas(
        house_price_class_scoring(spark, sample_dir, str(tmp_path))
    ).set_index("id")
    houses = load(sample_dir, "houses").set_index("id")
    assert (
        sorted(scores.index) == sorted(houses.index)
        and scores.score.between(0, 1).all()
    )
    scores = scores.loc[houses.index]
    is_train = houses.saleprice.notna() & (houses.yrsold <= 2008)
    is_high_price = houses.saleprice > houses.saleprice[is_train].median()
    is_holdout = ~is_train & houses.saleprice.notna()
    assert (scores.split == "train").equals(is_train) and (
        scores.price_class == "high"
    ).equals(is_high_price)

    numeric_features = (
        houses[is_holdout].select_dtypes("number").drop(columns=["saleprice", "yrsold"])
    )
    feature_aucs = [
        roc_area(is_high_price[values.dropna().index], values.dropna())
        for _, values in numeric_features.items()
    ]
    model_auc = roc_area(is_high_price[is_holdout], scores.score[is_holdout])
    assert model_auc > 0.5 + np.abs(np.subtract(feature_aucs, 0.5)).max()
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("metrics").select("roc_area"), [(model_auc,)]
    )


def test_categories_are_unordered_and_holdout_is_excluded_from_training(
    spark, tmp_path
):
    prices = {"a": 9, "b": 1, "c": 9, "B": 1, None: 9, "d": 1}
    rows = [(2008, fence, price) for fence, price in prices.items()] * 5
    rows += [(2009, "b", 9)] * 40 + [(None, "unseen", None)]
    houses = [
        dict(zip(["id", "yrsold", "fence", "saleprice"], (i, *row)))
        for i, row in enumerate(rows)
    ]
    store = Store(spark, str(tmp_path / "out"))
    scores_df = house_price_class_scoring(
        spark, write_tables(tmp_path, houses=houses), store.folder, depth=1
    )
    assert_rows_equal(
        scores_df.select("id", "score"),
        [(i, 1.0 * (prices.get(row[1]) == 9)) for i, row in enumerate(rows)],
    )
    assert len(TableClassifier.load(store).features) == 78


def test_single_class_returns_no_scores(spark, tmp_path):
    houses = [{"id": i, "yrsold": 2007, "saleprice": 5} for i in range(4)]
    assert (
        house_price_class_scoring(
            spark, write_tables(tmp_path, houses=houses)
        ).collect()
        == []
    )
