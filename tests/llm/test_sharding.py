import bisect
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablestats.llm.jobs import shard_manifest
from tablestats.llm.sharding.packing import best_fit_decreasing, load, pack_into_bins
from tablestats.llm.sharding.shards import assign_shards, write_shards
from tablestats.llm.sharding.tree import SearchTree
from tests import helpers
from tests.llm.corpus import prose, write_corpus


def reference_bin_packing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def test_search_tree_pop_matches_sorted_list():
    rng = random.Random(0)
    tree = SearchTree()
    keys = [(number,) for number in range(5000)]
    for key in keys:
        tree.insert(key)
    for _ in range(6000):
        search_key = (rng.randrange(5100),)
        index = bisect.bisect_left(keys, search_key)
        assert tree.pop_at_least(search_key) == (
            keys.pop(index) if index < len(keys) else None
        )


@pytest.mark.parametrize("largest", [3, 40, 130])
def test_histogram_packing_matches_per_item_packing(largest):
    sizes = random.Random(largest).choices(range(1, largest + 1), k=300)
    assert best_fit_decreasing(Counter(sizes), 100) == [
        Counter(bin_items) for bin_items in reference_bin_packing(sizes, 100)
    ]


def test_fixed_bin_count_limits_skew_to_largest_item_size():
    rng = random.Random(0)
    for _ in range(300):
        sizes = rng.choices(
            range(rng.randint(1, 50), rng.randint(51, 99)), k=rng.randint(1, 120)
        )
        bins = pack_into_bins(Counter(sizes), 8)
        assert len(bins) == 8 and sum(bins, Counter()) == Counter(sizes)
        assert max(map(load, bins)) - min(map(load, bins)) <= max(sizes)
    assert sorted(map(load, pack_into_bins({1000: 1, 10: 70}, 8))) == [100] * 7 + [1000]


def test_manifest_is_complete_balanced_and_colocates_duplicates(spark, sample_dir):
    manifest = helpers.to_pandas(shard_manifest(spark, sample_dir)).merge(
        helpers.load(sample_dir, "documents"), "outer"
    )
    encoded = [text.encode() for text in manifest.text]
    assert list(zip(manifest["size"], manifest.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded
    ]
    assert manifest.groupby("text").shard.nunique().max() == 1
    assert set(manifest.law) == {"bytes"} and manifest.grown_shard.isna().all()
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() < 1.001 * shard_sizes.min()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest.groupby("shard").slot
    )


def test_hot_key_gets_dedicated_shard(spark, tmp_path, tiny_ranges):
    texts = (
        [prose(0)] * 200
        + [None, None, ""]
        + [prose(seed, seed % 90) for seed in range(1, 400)]
    )
    data_dir = write_corpus(
        tmp_path, texts, ids=[None] * 100 + [1] * 100 + list(range(402))
    )
    manifest = helpers.to_pandas(shard_manifest(spark, data_dir))
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert (
        len(manifest) == len(texts)
        and shard_sizes[0] == 200 * (len(texts[0]) + 1)
        and shard_sizes[1:].max() < 1.01 * shard_sizes.min()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest.groupby("shard").slot
    )


def test_capacity_based_shards_match_best_fit_and_are_written_in_slot_order(
    spark, tmp_path, tiny_ranges
):
    sizes = random.Random(0).choices([1, 1, 1, 1, 2, 5], k=2500) + [700, 1300]
    items_df = helpers.create_df(
        spark,
        [(i, size, "old") for i, size in enumerate(sizes)],
        "row int, size int, shard string",
    )
    write_shards(
        assign_shards(items_df, "size", "row", "row", capacity=1000),
        str(tmp_path / "out"),
    )
    for shard, expected in enumerate(reference_bin_packing(sizes, 1000)):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sorted(row["size"] for row in rows) == sorted(expected)
        assert [row["slot"] for row in rows] == list(range(len(expected)))
    with pytest.raises(ValueError, match="either"):
        assign_shards(items_df, "size", "row", "row", shards=2, capacity=5)
