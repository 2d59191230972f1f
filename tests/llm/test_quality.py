from tablestats.llm.jobs import quality_report
from tablestats.llm.quality import QualityRule, drop_low_quality
from tablestats.plans import get_equivalent_sql
from tests.helpers import assert_matches_sql
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    prose,
    generate_fuzz_strings,
    words,
    write_corpus,
)


def test_report_matches_equivalent_sql(spark, sample_dir):
    assert_matches_sql(
        quality_report(spark, sample_dir),
        sample_dir,
        get_equivalent_sql(quality_report),
    )


def test_report_matches_equivalent_sql_on_edge_cases(spark, tmp_path):
    fragments = [
        "a ",
        "b ",
        "a b ",
        "The ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "é😀",
        "#",
        "- ",
        "...",
        "…",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a b c",
        "a a a a",
        "x" * 300_000,
        prose(1, 500) * 200,
        *generate_fuzz_strings(fragments, 300, 80),
    ]
    data_dir = write_corpus(
        tmp_path, texts, ids=[None, None, *(i // 2 for i in range(len(texts) - 2))]
    )
    assert_matches_sql(
        quality_report(spark, data_dir), data_dir, get_equivalent_sql(quality_report)
    )


def test_counts_match_hand_computed_values(spark, tmp_path):
    [row] = quality_report(
        spark, write_corpus(tmp_path, ["a b c\n\n#é* d\n\na b c\n a b c"])
    ).collect()
    assert row[1:8] == (11, 13, 2, 1, 9, True, False)


def test_each_rule_rejects_violating_text(spark, tmp_path):
    lines = [prose(seed, 10) for seed in range(8)]
    cases = {
        "": prose(0, 50),
        "too_short": prose(0, 49),
        "repeated_words": f"{prose(0, 30)} {prose(0, 30)}",
        "word_length": " ".join(
            word if len(word) < 5 else word * 4 for word in words(0, 60)
        ),
        "symbols": prose(0) + " ###" * 3,
        "few_letters": " ".join(
            f"{word} {1000000 + i}" for i, word in enumerate(words(0, 60))
        ),
        "few_stop_words": " ".join(word for word in words(0, 90) if len(word) > 4),
        "repeated_lines": prose(0) + "\nMenu" * 5,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}… " for line in lines),
    }
    rows = collect_sorted_by_id(
        quality_report(spark, write_corpus(tmp_path, list(cases.values())))
    )
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (rule_name, not rule_name) for rule_name in cases
    ]


def test_custom_rules_replace_defaults(spark):
    docs = documents(spark, ["oui non", "oui oui", None])
    rules = [QualityRule("polite", "n_stop_words", per="n_words", at_least=1)]
    assert [row.text for row in drop_low_quality(docs, rules, ["oui"]).collect()] == [
        "oui oui"
    ]
    assert drop_low_quality(docs, []).count() == 3
