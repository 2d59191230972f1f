import random

import numpy as np
import pyarrow as pa
import pytest

from tablestats.llm.jobs import near_duplicate_report
from tablestats.llm.near_duplicates import tiles
from tablestats.llm.near_duplicates.classes import near_duplicate_classes
from tablestats.llm.near_duplicates.components import connected_components
from tablestats.llm.near_duplicates.sketches import (
    SimilarityConfig,
    compress_min_hashes,
    estimate_jaccard,
    sketch_texts,
)
from tablestats.plans import get_equivalent_sql
from tablestats.session import materialize
from tests.helpers import assert_matches_sql, assert_rows_equal, create_df, settings
from tests.llm.corpus import documents, prose, words


def brute_force_near_duplicates(texts):
    """Return (index, shingle count, lowest index in its connected component) for each text."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
            if tokens
            else set()
        )
        for tokens in tokenized
    ]
    component_ids = list(range(len(shingle_sets)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and component_ids[i] != component_ids[j]
                and 100 * len(left & right) >= 75 * len(left | right)
            ):
                low, high = sorted((component_ids[i], component_ids[j]))
                component_ids = [
                    low if component_id == high else component_id
                    for component_id in component_ids
                ]
    return [
        (i, len(shingles), component_ids[i]) for i, shingles in enumerate(shingle_sets)
    ]


def mutate_words(original, num_changes, rng):
    mutated = list(original)
    for index in rng.sample(range(len(mutated)), num_changes):
        mutated[index] = f"changed{rng.randrange(10**9)}"
    return " ".join(mutated)


def test_report_matches_equivalent_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_report(spark, sample_dir),
        sample_dir,
        get_equivalent_sql(near_duplicate_report),
    )


def test_clusters_match_brute_force_on_adversarial_corpus(spark, monkeypatch):
    rng, chain_words = random.Random(0), words(1, 600)
    texts = [
        None,
        "",
        " \n",
        None,
        "Few words",
        "few\tWORDS ",
        "few words more",
        "É",
        "é",
        "a " * 6,
        "a " * 90,
        "a a",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 480, 12)]
    # Pairs exactly at the Jaccard threshold and just below it.
    texts += [
        prose(seed, count) for seed in range(100, 130) for count in (84, 64 - seed % 2)
    ]
    # Variants of a text not in the corpus (most pairs are below the threshold), and texts with a long shared prefix.
    texts += [mutate_words(words(2, 120), rng.randint(2, 3), rng) for _ in range(150)]
    texts += [
        f"{prose(3, 70)} {prose(seed, rng.randint(8, 40))}" for seed in range(200, 350)
    ]
    texts += [prose(4)] * 200 + [
        mutate_words(words(5, 30_000), 100, rng) for _ in range(2)
    ]
    rng.shuffle(texts)

    verify_calls, original_verify = [], tiles.verify
    monkeypatch.setattr(
        tiles, "verify", lambda *args: verify_calls.append(1) or original_verify(*args)
    )
    monkeypatch.setattr("tablestats.llm.groups.BROADCAST_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        clusters_df = near_duplicate_classes(
            documents(spark, texts), block_shingles=30_000
        )
        assert_rows_equal(
            clusters_df.select("doc_id", "n_shingles", "component_id"),
            brute_force_near_duplicates(texts),
        )
    assert len(verify_calls) == 2, "the leaders alone should not settle this corpus"


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (8, f"{a} more"),
        (7, b),
        (3, b),
        (None, c),
        (None, None),
    ]
    clusters_df = near_duplicate_classes(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    expected = [
        (None, 7, False),
        (7, 7, True),
        (7, 7, True),
        (8, 7, False),
        (7, 3, False),
        (3, 3, True),
    ]
    assert_rows_equal(
        clusters_df.select("doc_id", "component_id", "chosen"),
        expected + [(None, None, True)] * 2,
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), materialize
    )
    assert_rows_equal(
        components_df,
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in [*range(101, 400), 999]],
    )


def test_registers_encode_leading_zeros_and_mantissa():
    min_hashes = np.array([0b1_0000000011 << 53, 0b1_1000000000_1 << 40, 0], np.uint64)
    assert compress_min_hashes(min_hashes).tolist() == [
        0 << 10 | 3,
        12 << 10 | 512,
        63 << 10,
    ]


@pytest.mark.parametrize("shingles", [4, 40, 400, 4000])
def test_jaccard_estimates_are_unbiased_and_lsh_bands_collide_at_threshold(shingles):
    estimates = []
    band_width = SimilarityConfig().band_registers
    for seed in range(50):
        tokens = [f"{seed}-{i}" for i in range(shingles + 4)]
        pair = pa.array(
            [
                " ".join(tokens).encode(),
                " ".join(tokens[: 3 * shingles // 4 + 4]).encode(),
            ]
        )
        sizes, _, sketches = sketch_texts(pair, 5)
        left, right = (np.frombuffer(sketch, "<u2") for sketch in sketches)
        estimates += list(
            estimate_jaccard(left, sizes[0], right[None], np.array(sizes[1:]))
        )
        assert (
            (left == right)[: len(left) // band_width * band_width]
            .reshape(-1, band_width)
            .all(axis=1)
            .any()
        )
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.012)
        and np.std(estimates) < 0.036
    )


def test_jaccard_estimate_corrects_for_random_collisions():
    texts = pa.array(
        [" ".join(f"{seed}-{i}" for i in range(12)).encode() for seed in range(400)]
    )
    sizes, _, sketches = sketch_texts(texts, 5)
    registers, sizes = np.frombuffer(b"".join(sketches), "<u2").reshape(
        400, -1
    ), np.array(sizes)
    raw = np.mean([np.mean(registers[:200] == sketch) for sketch in registers[200:]])
    corrected = np.mean(
        [
            estimate_jaccard(sketch, 8, registers[:200], sizes[:200])
            for sketch in registers[200:]
        ]
    )
    assert abs(corrected) < raw / 5
