import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablestats.llm.jobs import language_report
from tablestats.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    train,
)
from tests.helpers import create_df, load, to_pandas
from tests.llm.corpus import collect_sorted_by_id, documents, prose

FAST_TRAINING_CONFIG = TrainingConfig(steps=60)
LATIN_TO_GREEK = str.maketrans("abefgiklmnorstuvz", "αβεφγικλμνορστυωζ")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(prose(seed), "latin") for seed in range(300)]
    rows += [(prose(seed).translate(LATIN_TO_GREEK), "greek") for seed in (1, 2)]
    return create_df(
        spark,
        [*rows, (None, "none"), ("123", "digits"), (prose(0), None)],
        "text string, lang string",
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = load(sample_dir, "documents").sort_values("doc_id", ignore_index=True)
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id]
    )
    docs.assign(lang=docs.lang.mask(held_out, "leaked")).to_parquet(
        tmp_path / "documents.parquet"
    )
    report = to_pandas(language_report(spark, str(tmp_path))).sort_values(
        "doc_id", ignore_index=True
    )
    assert list(report.held_out) == list(held_out) and report.score.between(0, 1).all()
    assert (report.lang_pred == docs.lang)[held_out].mean() >= 0.98
    assert set(report.lang_pred) <= {*docs.lang, "und"}


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, labelled):
    model = fit_language_model(labelled, replace(FAST_TRAINING_CONFIG, sample_rows=10))
    mostly_greek = prose(7, 20_000) + prose(8, 20_000).translate(LATIN_TO_GREEK)
    rows = collect_sorted_by_id(
        identify_languages(
            documents(spark, [None, "", "12 + 3 😀", prose(9, 3), mostly_greek]), model
        )
    )
    assert model.languages == ["greek", "latin"]
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "latin", "greek"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and 0.55 < rows[4].score < 0.7


def test_model_is_independent_of_row_order_and_partitioning(labelled):
    model, repartitioned_model = (
        fit_language_model(df, FAST_TRAINING_CONFIG)
        for df in (labelled, labelled.repartition(5, F.hash("text")))
    )
    assert all(
        np.array_equal(a, b)
        for a, b in zip(model.parameters, repartitioned_model.parameters)
    )


@pytest.mark.parametrize(
    "known, expected", [("false", ("und", 0.0)), ("lang = 'greek'", ("greek", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, labelled, known, expected):
    model = fit_language_model(labelled.where(known))
    assert identify_languages(documents(spark, ["abc"]), model, keep=[]).collect() == [
        expected
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = train(
        [b"ab", b"cd", b"ef"],
        ["x", "y", "z"],
        TrainingConfig(steps=1, filters_per_width=3),
    )
    model = replace(
        model, kernels=[kernel.astype(np.float64) for kernel in model.kernels]
    )
    codes = rng.integers(257, size=(12, 5))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(model.probabilities(codes)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(model.parameters, model.gradients(codes, labels)):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-8, parameter.shape)
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3, abs=1e-14
        )
