import re

import pytest
from pyspark.sql.functions import expr, lit

from tablestats.llm import jobs
from tablestats.llm.__main__ import main
from tablestats.llm.language import fit_language_model, identify_languages
from tablestats.llm.licenses.index import find_licenses
from tablestats.llm.pii.detector import find_pii
from tablestats.llm.secrets import find_secrets
from tablestats.llm.tokenization.codec import encode_texts
from tablestats.llm.tokenization.vocabulary import read_vocabulary
from tablestats.sources.store import Store
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import get_physical_plan, write_corpus

EXPECTED_SCHEMAS = {
    jobs.personal_data_report: "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    jobs.quality_report: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "base_failed:boolean,kept:boolean,failed_rules:string",
    jobs.near_duplicate_report: "n_shingles:bigint,component_id:bigint,kept:boolean",
    jobs.language_report: "held_out:boolean,lang_pred:string,score:double",
    jobs.benchmark_leaks: "item_id:bigint,edits:int,first_word:int,end_word:int",
    jobs.license_report: "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
    "labels:string,score:double",
    jobs.shard_manifest: "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    jobs.secret_report: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    jobs.token_report: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
}

ROW_WISE_TRANSFORMS = {
    "pii": find_pii,
    "licenses": find_licenses,
    "secrets": find_secrets,
    "score": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "ids": lambda docs: encode_texts(docs, read_vocabulary()),
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_expected_schema(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path, []))
    assert (
        result.schema.simpleString() == f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[job]}>"
    )
    assert result.collect() == []


@pytest.mark.parametrize(
    "job", [jobs.personal_data_report, jobs.quality_report, jobs.license_report]
)
def test_native_jobs_avoid_python_udfs_and_shuffles(spark, sample_dir, job):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Exchange",
        get_physical_plan(job(spark, sample_dir)),
    )


@pytest.mark.parametrize("added", ROW_WISE_TRANSFORMS)
def test_transform_preserves_extra_columns_and_replaces_conflicting_column(
    spark, added
):
    rows = [
        (None, None, None),
        (1, b"same", "en"),
        (1, b"same", "en"),
        (2, b"not UTF-8: \xff\xfe", None),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text binary, lang string").withColumn(
        "text", expr("string(text)")
    )
    extra_cols = ["a.b c", "column_0", "label", "word", "pattern", "count", "x"]
    result = ROW_WISE_TRANSFORMS[added](
        docs.select(
            "*", *(lit(name).alias(name) for name in [*extra_cols, added.upper()])
        )
    )
    assert [name.lower() for name in result.columns].count(added) == 1
    assert dict(result.dtypes)[added] != "string"
    passthrough_rows = [
        (row.doc_id, *(row[name] for name in extra_cols))
        for row in result.drop("text").collect()
    ]
    assert_rows_equal(passthrough_rows, [(row[0], *extra_cols) for row in rows])


def test_cli_runs_job(spark, tmp_path):
    main(
        [
            "quality_report",
            "--input",
            write_corpus(tmp_path, ["two words"]),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(
        Store(spark, str(tmp_path / "out")).read("result").select("n_words", "kept"),
        [(2, False)],
    )
