"""Tests for secret scanning. All credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablestats.llm.jobs import secret_report
from tablestats.llm.secrets import BASE_KINDS, SecretScanner, window_entropies
from tests.helpers import load
from tests.llm.corpus import (
    assert_base_spans,
    collect_sorted_by_id,
    generate_fuzz_strings,
    write_corpus,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def kinds(texts, scanner=SecretScanner()):
    return [[span[1] for span in spans] for spans in scanner.scan(pa.array(texts))]


def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    fragments = [
        *" =:\"'😀\n",
        "Token=",
        "api_KEY: ",
        "ſecret=",
        "passwd",
        "AKIA",
        "ZZZZ9999",
        "0badc0de0badc0de",
        "xy",
    ]
    texts = [
        None,
        "",
        "f" * 300_000,
        *generate_fuzz_strings(fragments, 1500),
        *load(sample_dir, "documents").text,
    ]
    rows = collect_sorted_by_id(secret_report(spark, write_corpus(tmp_path, texts)))
    for row, text in zip(rows, texts, strict=True):
        assert_base_spans(row, reference_secret_spans(text), BASE_KINDS)
    assert all(sum(row[f"n_{kind}"] for row in rows) > 10 for kind in BASE_KINDS)


def test_prose_has_no_high_entropy_spans(sample_dir):
    texts = [
        text
        for text in load(sample_dir, "documents").text
        if "token" not in text.lower()
    ]
    assert not any(kinds(texts))


@pytest.mark.parametrize("window", [2, 7, 20])
def test_sliding_window_entropy_matches_brute_force(window):
    codes = np.random.default_rng(0).integers(6, size=300)
    window_counts = [
        Counter(codes[start : start + window]).values()
        for start in range(len(codes) - window + 1)
    ]
    expected = [
        -sum(count / window * math.log2(count / window) for count in counts)
        for counts in window_counts
    ]
    assert window_entropies(codes, window) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_for_each_alphabet(alphabet):
    rng = random.Random(0)
    kinds_per_text = kinds(
        [f"é key {''.join(rng.choices(alphabet, k=40))}." for _ in range(500)]
    )
    assert sum(len(span_kinds) == 1 for span_kinds in kinds_per_text) >= 490


def test_sliding_window_detects_key_in_low_entropy_string():
    text = "é " + "w" * 500 + "q7Zp3Kx9Lm2Vb8Nc4Rt6" + "w" * 500
    [spans] = SecretScanner().scan(pa.array([text]))
    assert spans == [(2, "entropy_base64", 1022, False, pytest.approx(math.log2(20)))]


def test_allow_list_suppresses_only_entropy_spans():
    false_positives = [
        "3f2b8c1e-9a47-4d06-b5e3-7c19d0a8f624",
        "AbstractSingletonProxyFactoryBean2/usr/lib",
        "the-quick-brown-fox-jumps-over",
        "sha256-q7Zp3Kx9Lm2Vb8Nc4Rt6Yh1",
        "EXAMPLEq7Zp3Kx9Lm2Vb8Nc4Rt6",
    ]
    assert all(kinds(false_positives, SecretScanner(allow_list=()))) and not any(
        kinds(false_positives)
    )
    assert kinds(["password = changeme123"]) == [["assign"]]
