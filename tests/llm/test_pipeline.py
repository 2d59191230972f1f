import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tablestats.llm.tables import read_corpus_table
from tablestats.llm.tokenization.codec import decode_ids
from tablestats.llm.tokenization.vocabulary import read_vocabulary
from tablestats.sources.store import Store
from tests.helpers import assert_rows_equal
from tests.llm.corpus import prose, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic.
    benchmark_item = prose(50, 25)
    pii_text = f"{prose(3)} jo@example.org"
    masked_text = f"{prose(3)} [EMAIL]"
    rows = [
        (0, None),
        (1, "too short"),
        (2, prose(1)),
        (2, prose(1)),
        (3, f"{prose(1)} more"),
        (None, prose(1)),
    ]
    rows += [
        (4, f"{prose(2)} {benchmark_item}"),
        (5, pii_text),
        (None, prose(4, 50_000)),
    ]
    ids, texts = zip(*rows)
    data_dir = write_corpus(tmp_path, texts, ids, [benchmark_item])
    output_dir = str(tmp_path / "out")

    tokens_df = corpus_pipeline.run(spark, data_dir, output_dir)
    expected_ids_by_stage = {
        "quality_rules": [2, 2, 3, 4, 5, None, None],
        "near_duplicates": [2, 4, 5, None],
    }
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = Store(spark, output_dir).read(name)
        assert stage_df.dtypes == read_corpus_table(spark, data_dir, "documents").dtypes
        assert_rows_equal(
            stage_df.select("doc_id"),
            zip(expected_ids_by_stage.get(name, [2, 5, None])),
        )
        assert stage_df.where("n_chars != length(text)").isEmpty()
    decoded_df = decode_ids(tokens_df, read_vocabulary(), keep=["doc_id"])
    assert_rows_equal(decoded_df, [(2, prose(1)), (5, masked_text), rows[-1]])


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_extra_columns_in_isolation(
    spark, tmp_path, name, stage
):
    data_dir = write_corpus(
        tmp_path, [None, "", prose(0), prose(0)], [None, 1, 2, 2], [None, prose(9, 20)]
    )
    extra_cols = dict.fromkeys(
        ["row", "node", "text_hash", "chosen", "count", "digest", "ids", "pii"],
        lit("extra"),
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(extra_cols)
    result = stage(spark, docs, data_dir)
    expected_ids = {"quality_rules": [2, 2], "near_duplicates": [None, 1, 2]}.get(
        name, [None, 1, 2, 2]
    )
    assert_rows_equal(result.select("doc_id"), zip(expected_ids))
    assert name == "tokenization" or result.exceptAll(docs).isEmpty()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
