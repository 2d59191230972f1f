"""Compare each bucket's members with its probes, in tiles of bounded size.

Every shingle set belongs to one block. A tile holds the sets from a pair of blocks that need to be compared, each only
once regardless of how many buckets they share. Pairs are formed only within a tile, which emits at most one edge per
set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tablestats.llm.batches import sizes_to_offsets
from tablestats.llm.near_duplicates.sketches import (
    REGISTERS,
    SimilarityConfig,
    estimate_jaccard,
    shingle_set,
)

_TILE_COLUMNS = ["tile", "node", "component", "probe"]


def cells(members: DataFrame) -> DataFrame:
    """Aggregate rows of `bucket`, `block`, `node`, `component` and `probe` into one row per bucket and block."""
    return members.groupBy("bucket", "block").agg(
        collect_list(when(col("probe"), struct("node", "component", "probe"))).alias(
            "probes"
        ),
        collect_list(struct("node", "component", lit(False).alias("probe"))).alias(
            "targets"
        ),
    )


def assign_tiles(bucket_cells: DataFrame) -> DataFrame:
    """Assign the output of `cells` to tiles so that each probe shares a tile with every member of its bucket."""
    probe_cells = bucket_cells.where("size(probes) > 0").select(
        "bucket", col("block").alias("probe_block"), "probes"
    )
    cell_pairs = probe_cells.join(bucket_cells.drop("probes"), "bucket")
    tile_id = xxhash64(
        least("block", "probe_block"), greatest("block", "probe_block")
    ).alias("tile")
    tile_members = cell_pairs.select(tile_id, inline(concat("probes", "targets")))
    return tile_members.groupBy("tile", "node", "component").agg(
        F.max("probe").alias("probe")
    )


def filter_candidates(
    tiles: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep rows whose estimated similarity to a set in another component justifies fetching texts for verification."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        registers = np.frombuffer(
            b"".join(tile["registers"].to_pylist()), "<u2"
        ).reshape(-1, REGISTERS)
        sizes = tile["n_shingles"].to_numpy()
        components = tile["component"].to_numpy()
        is_candidate = np.zeros(len(sizes), bool)
        for probe_idx in np.flatnonzero(tile["probe"].to_numpy()):
            estimates = estimate_jaccard(
                registers[probe_idx], sizes[probe_idx], registers, sizes
            )
            is_match = (estimates >= similarity.least_estimate) & (
                components != components[probe_idx]
            )
            is_candidate |= is_match
            is_candidate[probe_idx] |= is_match.any()
        return tile.select(_TILE_COLUMNS).filter(is_candidate)

    tiles_with_sketches = tiles.join(
        sketches.select("node", "n_shingles", "registers"), "node"
    )
    return tiles_with_sketches.groupBy("tile").applyInArrow(
        filter_tile, "tile bigint, node bigint, component bigint, probe boolean"
    )


def verify(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Check exact Jaccard similarity and link each `component` to the lowest one connected to it within the tile."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            shingle_set(text, similarity.shingle_words)
            for text in tile["text"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = sizes_to_offsets(sizes)
        shingle_ids = (
            pa.array(np.concatenate(shingle_sets))
            .dictionary_encode()
            .indices.to_numpy()
        )
        components = tile["component"].to_numpy()
        labels = components.copy()
        for probe_idx in np.flatnonzero(tile["probe"].to_numpy()):
            if (labels == labels[probe_idx]).all():
                break
            in_probe = np.zeros(len(shingle_ids), bool)
            in_probe[shingle_ids[offsets[probe_idx] : offsets[probe_idx + 1]]] = True
            intersections = np.add.reduceat(
                in_probe[shingle_ids], offsets[:-1], dtype=np.int64
            )
            matched_labels = labels[
                100 * intersections
                >= similarity.percent * (sizes + sizes[probe_idx] - intersections)
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return pa.table({"node": components, "component": labels}).filter(
            labels != components
        )

    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(find_spanning_edges, "node bigint, component bigint")
    )
