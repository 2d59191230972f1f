import math
import re

import pytest

from tablestats.llm.jobs import license_report
from tablestats.llm.licenses.index import LicenseIndex, find_licenses
from tablestats.llm.licenses.templates import TEMPLATES, LicenseTemplate
from tests.helpers import load
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    prose,
    generate_fuzz_strings,
    write_corpus,
)

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_license_scan(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for start in range(len(words))
        for name, label in LICENSE_LABELS.items()
        if name.startswith(words[start])
        and words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_finds_all_occurrences_of_license_family_names(spark, sample_dir, tmp_path):
    fragments = [
        "GNU General ",
        "public-",
        "License",
        "license\n",
        "Apache ",
        "MIT_",
        "MİT ",
        "cc ",
        "BY",
        *" é2",
    ]
    texts = [
        None,
        "",
        "cc by " * 20_000,
        *generate_fuzz_strings(fragments, 800),
        *load(sample_dir, "documents").text,
    ]
    for row, text in zip(
        collect_sorted_by_id(license_report(spark, write_corpus(tmp_path, texts))),
        texts,
        strict=True,
    ):
        assert row[1:6] == reference_license_scan(text)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == 1 if row.n_base else (row.score >= 0.7) == bool(row.labels)


def test_each_template_matches_its_own_text(spark):
    docs = documents(
        spark,
        [
            f"{prose(0, 7)} {template.wording.upper()}. {prose(1)}"
            for template in TEMPLATES
        ],
    )
    for row, template in zip(collect_sorted_by_id(find_licenses(docs)), TEMPLATES):
        assert (7, template.label, template.base, 1.0) in map(
            tuple, row.licenses.matches
        )


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark, tmp_path):
    # The license text is intentionally modified in these cases.
    notice = next(
        template.wording
        for template in TEMPLATES
        if "free of charge" in template.wording
    )
    reworded = notice.replace("any person", "each and every person").replace(
        "associated ", ""
    )
    shuffled = "free of charge without restriction " + " ".join(sorted(notice.split()))
    texts = [
        reworded,
        notice.replace("free of charge", "for a charge"),
        shuffled,
        *map(prose, range(20)),
    ]
    rows = collect_sorted_by_id(license_report(spark, write_corpus(tmp_path, texts)))
    assert [row.labels for row in rows] == ["mit"] + [""] * 22
    assert 0.7 < rows[0].score < 1 and rows[0].n_base == 0


def test_idf_weights_use_document_frequency(spark):
    docs = documents(spark, ["Quill terms terms", "terms", None])
    idf = LicenseIndex.fit(docs, [LicenseTemplate("q", "quill terms apply")]).idf
    assert idf == pytest.approx(
        {
            "quill": 1 + math.log(2),
            "terms": 1 + math.log(4 / 3),
            "apply": 1 + math.log(4),
        }
    )
