"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import re

import numpy as np
import pytest

from tablestats.llm.jobs import personal_data_report
from tablestats.llm.pii.detector import BASE_KINDS, PiiDetector, mask_pii
from tablestats.llm.pii.model import estimate_reliabilities, fit_classifier
from tests.helpers import load
from tests.llm.corpus import (
    assert_base_spans,
    collect_sorted_by_id,
    documents,
    prose,
    generate_fuzz_strings,
    write_corpus,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    fragments = [*"@.+-_ (0é😀\n", "a@b.c", "x.y", "10.0.", "255", "256", "1.2.3.4"]
    fragments += ["4111 1111 1111 1111", "+49 30 1234"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "00000000000000000000001.2.3.4",
        "9" * 30 + ".1.1.1",
        *generate_fuzz_strings(fragments, 1500),
    ]
    texts += list(load(sample_dir, "documents").text)
    rows = collect_sorted_by_id(
        personal_data_report(spark, write_corpus(tmp_path, texts))
    )
    for row, text in zip(rows, texts, strict=True):
        assert_base_spans(row, reference_pii_spans(text), BASE_KINDS)
    assert all(sum(row[f"n_{kind}"] for row in rows) > 50 for kind in BASE_KINDS)


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark):
    long_runs = [
        "a" * 200_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "+1" + "(" * 200_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é a@b.co" * 10_000]
    assert [
        row.text for row in collect_sorted_by_id(mask_pii(documents(spark, texts)))
    ] == [*long_runs, "[EMAIL]", "é [EMAIL]" * 10_000]


MASKING_CASES = {
    "Ask Dr. Quill Fenwick today.": "Ask Dr. [NAME] today.",
    "signed by Maria Fenwick.": "signed by [NAME].",
    "She lives at 12 Quill Street now.": "She lives at [ADDRESS] now.",
    "call me on (212) 555-0147.": "call me on [LOCAL_PHONE].",
    "SSN: 123-45-6789": "SSN: [SSN]",
    "pay to GB82 WEST 1234 5698 7654 32.": "pay to [IBAN].",
    "mail quill [at] example [dot] org": "mail [SPELLED_EMAIL]",
    "😀 a@example.org\ufeff and 192.0.2.1\ufeff": "😀 [EMAIL]\ufeff and [IP]\ufeff",
    "from 192.0.2.1 4111111111111111 on": "from [IP] [CARD_AMONG_NUMBERS] on",
    "to root@192.0.2.1.": "to [EMAIL].",
}
TEXTS_WITHOUT_PII = [
    None,
    "",
    prose(0),
    "This work is licensed under the GNU General Public License, version 3.",
    "Blue Quill went to the Mark Fenwick University on 12 May Day.",
    "order 123-456-7890, part 000-12-3456 and 1999 2000 2001",
]


def test_masks_predicted_spans_and_preserves_text_without_pii(spark):
    masked_df = mask_pii(documents(spark, [*MASKING_CASES, *TEXTS_WITHOUT_PII]))
    assert [row.text for row in collect_sorted_by_id(masked_df)] == [
        *MASKING_CASES.values(),
        *TEXTS_WITHOUT_PII,
    ]


def test_fitting_on_hard_negatives_does_not_invert_predictions(spark):
    detector = PiiDetector.fit(documents(spark, TEXTS_WITHOUT_PII[3:] * 3000))
    masked_df = mask_pii(
        documents(spark, [*TEXTS_WITHOUT_PII, "Dear Maria Fenwick"]), detector
    )
    assert [row.text for row in collect_sorted_by_id(masked_df)] == [
        *TEXTS_WITHOUT_PII,
        "Dear [NAME]",
    ]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = np.where(rng.random(60_000) < 0.3, 1, -1)
    is_correct = rng.random((len(true_labels), 4)) < accuracy
    votes = np.where(is_correct, true_labels[:, None], -true_labels[:, None]) * (
        rng.random(is_correct.shape) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prevalence, estimated_accuracy, _ = estimate_reliabilities(
        np.ones((len(counts), 1)), patterns, counts
    )
    assert [*prevalence, *estimated_accuracy] == pytest.approx(
        [0.3, *accuracy], abs=0.015
    )


def test_classifier_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(200, 3))
    weights = np.array([2.0, -1.0, 0.0])
    fitted_weights = fit_classifier(
        features,
        1 / (1 + np.exp(-features @ weights)),
        np.full(200, 1e9),
        np.full(3, -8.0),
    )
    assert fitted_weights == pytest.approx(weights, abs=1e-4)
