"""Test decontamination using synthetic benchmark items and deliberately corrupted copies."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tablestats.llm.decontamination.distance import find_closest_passage
from tablestats.llm.decontamination.embedding import WalkHash
from tablestats.llm.decontamination.index import ItemIndex, MatchTolerance
from tablestats.llm.decontamination.leaks import drop_contaminated, find_leaks
from tablestats.llm.jobs import benchmark_leaks
from tests.helpers import assert_rows_equal, create_df, load
from tests.llm.corpus import documents, prose, words


def reference_edit_distance(item, text, anywhere=True):
    """Compute edit distance by dynamic programming: to the closest passage if `anywhere`, else to the whole text."""
    text, offsets = np.array(text), np.arange(len(text) + 1)
    row = offsets * (not anywhere)
    for word in item:
        without_insertions = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != word))
        )
        row = np.minimum.accumulate(without_insertions - offsets) + offsets
    return row.min() if anywhere else row[-1]


def apply_random_edits(item, n_edits, rng):
    edited = list(item)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([[], ["noise"], ["noise", edited[pos]]])
    return edited


def test_bit_vector_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        item = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randint(0, 99))
        edits, start, end = find_closest_passage(item, text)
        assert (
            edits
            == reference_edit_distance(item, text)
            == reference_edit_distance(item, text[start:end], anywhere=False)
        )


def test_embedding_maps_shift_to_small_hamming_distance():
    original = np.arange(1, 201)
    embeddings = WalkHash.draw(200, walks=50).embed(
        np.array([original, np.roll(original, 1), original + 200])
    )
    shifted_distance, unrelated_distance = (
        np.median((embeddings[..., 0] != embeddings[..., i]).mean(axis=0))
        for i in (1, 2)
    )
    assert shifted_distance < 0.05 and unrelated_distance > 0.95


def test_recall_against_brute_force_at_max_edit_distance():
    rng = random.Random(0)
    items = [
        words(seed, length)
        for seed, length in enumerate([4, 5, 8, 15, 16, 24, 31, 40, 59, 63, 104, 200])
    ]
    copies = [
        apply_random_edits(item, len(item) // 4 + extra, rng)
        for item in items
        for extra in [0] * 25 + [1, 2] * 3
    ]
    texts = [
        words(100 + i, i % 3 * 9) + copy + words(900 + i, i % 2 * 9)
        for i, copy in enumerate(copies)
    ]
    matches = ItemIndex([" ".join(item) for item in items], MatchTolerance()).search(
        pa.array(map(" ".join, texts))
    )
    matches = {
        (text, item): match[0]
        for text, leaks in enumerate(matches)
        for item, match in leaks.items()
    }
    distances = {
        (t, i): reference_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]]) // 4
    }
    assert matches.items() <= expected.items()
    assert len(expected) >= 300 and len(matches) >= 0.99 * len(expected)


def test_multipart_items_use_whole_item_edit_distance():
    rng = random.Random(0)
    for length in (256, 700, 1500):
        item = words(length, length)
        copies = [
            apply_random_edits(item, length * percent // 100, rng)
            for percent in (0, 10, 25, 25, 25, 30, 40)
        ]
        copies += [
            item[length // 4 :],
            item[: -(length // 4)],
            item[length // 4 + 1 :],
            item[: length // 2],
        ]
        texts = [
            ["before"] * (i % 3 * 200) + copy + ["after"] * (i % 2 * 200)
            for i, copy in enumerate(copies)
        ]
        matches = ItemIndex([" ".join(item)], MatchTolerance()).search(
            pa.array(map(" ".join, texts))
        )
        distances = [reference_edit_distance(item, text) for text in texts]
        expected = [[edits] if edits <= length // 4 else [] for edits in distances]
        assert [[match[0] for match in leaks.values()] for leaks in matches] == expected


def test_very_long_item_is_matched_with_exact_offsets():
    item = words(0, 20_000)
    text = " ".join(words(1, 80) + item[:9_000] + item[9_500:])
    assert ItemIndex([" ".join(item)], MatchTolerance()).search(pa.array([text])) == [
        {0: (500, 80, 19_580)}
    ]


def test_reports_all_verbatim_items_in_sample(spark, sample_dir):
    def load_normalized_texts(table, id_column):
        rows = load(sample_dir, table)
        return {
            i: f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "
            for i, text in zip(rows[id_column], rows.text)
        }

    docs = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    leaks = benchmark_leaks(spark, sample_dir).collect()
    verbatim = {
        (doc, item) for doc in docs for item in items if items[item] in docs[doc]
    }
    assert verbatim and verbatim == {
        (row.doc_id, row.item_id) for row in leaks if row.edits == 0
    }
    for row in leaks:
        passage = docs[row.doc_id].split()[row.first_word : row.end_word]
        assert (
            reference_edit_distance(items[row.item_id].split(), passage, anywhere=False)
            == row.edits
        )


@pytest.mark.parametrize("block_weight", [10**6, 1500])
def test_find_leaks_handles_edge_case_items_and_documents(spark, caplog, block_weight):
    item = words(0, 20)
    items = [(1, " ".join(item))] * 2 + [
        (None, "天地玄黄宇宙"),
        (3, None),
        (4, ""),
        (5, "the"),
        (6, "!!! ?"),
    ]
    texts = [
        None,
        "",
        "“" + ",\n".join(item).upper() + "”",
        " ".join(item[:10]),
        " ".join(item[10:]),
        "曰天地玄黄宇宙",
    ]
    texts += [f"{prose(1, 100_000)} {' '.join(item[3:])}", f"{' '.join(item)} " * 300]
    docs_df = documents(spark, texts)
    benchmark_df = create_df(spark, items, "item_id bigint, text string")
    expected = [
        (2, 1, 0, 0, 20),
        (5, None, 0, 1, 7),
        (6, 1, 3, 100_000, 100_017),
        (7, 1, 0, 0, 20),
    ]
    assert_rows_equal(
        find_leaks(docs_df, benchmark_df, block_weight=block_weight), expected
    )
    assert (
        sum(
            record.args[0]
            for record in caplog.records
            if "not searching" in record.message
        )
        == 4
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (1, prose(0), "a"),
        (1, prose(1), "b"),
        (None, prose(0), "c"),
        (None, None, "d"),
        (None, None, "d"),
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, digest string")
    benchmark_df = create_df(spark, [(1, prose(0, 30))], "item_id bigint, text string")
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df), [rows[1], *rows[3:]])
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df.limit(0)), rows)
