"""Link similar shingle sets that share an LSH band, avoiding all-pairs comparisons in large buckets.

Large buckets are caused by duplicates of one text and by unrelated texts that share a passage. Three steps handle both
cases without losing any link:

1. Compare every member with two probes from its bucket. Duplicates link to the most central member, and texts that
   consist mostly of the shared passage link to the smallest.
2. If the other members still span multiple components, use an exact bound to prune those that share too few shingles
   with any other component.
3. Compare each remaining member outside the bucket's largest component with all members of the bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tablestats.llm.batches import map_column
from tablestats.llm.groups import salted_join, salt_bitmask, with_group_aggregates
from tablestats.llm.near_duplicates import tiles
from tablestats.llm.near_duplicates.components import connected_components
from tablestats.llm.near_duplicates.sketches import (
    REGISTER_BYTES,
    REGISTERS,
    SimilarityConfig,
    shingle_set,
)

BLOCK_SHINGLES = 400_000

# Fixed overhead added to each set's shingle count when sizing blocks, so the number of sets per block is also bounded.
_SET_WEIGHT = 1_000


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the bucket's minimum set size as `smallest`."""
    aggregates = {
        "low": F.min("component"),
        "high": F.max("component"),
        "smallest": F.min("n_shingles"),
    }
    return with_group_aggregates(
        members, "bucket", "node", "low < high", **aggregates
    ).drop("low", "high")


def _select_leader_probes(nodes: DataFrame) -> DataFrame:
    """Return all bucket members, flagging each bucket's smallest set and most central set (its `hub`) as probes."""
    members = nodes.select(
        "node", "n_shingles", "centrality", explode("buckets").alias("bucket")
    )
    leader_aggregates = {
        "hub": F.max(struct("centrality", "node")),
        "least": F.min(struct("n_shingles", "node")),
    }
    members_with_leaders = with_group_aggregates(
        members, "bucket", "node", **leader_aggregates
    )
    return members_with_leaders.selectExpr(
        "bucket", "node", "n_shingles", "hub", "node IN (hub.node, least.node) AS probe"
    )


def _select_minority_probes(unresolved: DataFrame) -> DataFrame:
    """Flag every member outside its bucket's largest component (the bucket's `hub`) as a probe."""
    component_sizes = unresolved.groupBy("bucket", "component").agg(
        count("*").alias("members"), salt_bitmask("node")
    )
    hub = F.max(struct("members", col("component").alias("node"))).alias("hub")
    hubs = component_sizes.groupBy("bucket").agg(hub, bit_or("salts").alias("salts"))
    return salted_join(unresolved, hubs, "bucket", "node").withColumn(
        "probe", col("component") != col("hub.node")
    )


@dataclass(frozen=True)
class Linker:
    """LSH similarity search over distinct shingle sets, each with a `node` ID, `n_shingles` and `registers`."""

    sets: DataFrame
    fetch_texts: Callable[[DataFrame], DataFrame]
    """Returns the `node` and `text` columns for the nodes in a DataFrame."""
    store: Callable[[DataFrame], DataFrame]
    similarity: SimilarityConfig
    block_shingles: int = BLOCK_SHINGLES

    def components(self) -> DataFrame:
        """Return each `node` with its component's minimum ID as `component`, omitting the minimum node itself."""
        nodes = self.store(self._shared_buckets())
        texts = self.store(self.fetch_texts(nodes))
        members = self.store(_select_leader_probes(nodes))
        labels = connected_components(
            self._links(members.withColumn("component", col("node")), texts), self.store
        )

        non_probes = members.where("NOT probe").join(labels, "node", "left")
        non_probes = non_probes.selectExpr(
            "bucket", "node", "n_shingles", "nvl(component, node) AS component"
        )
        unresolved = self.store(_get_unresolved_members(non_probes))
        if unresolved.isEmpty():
            return labels
        unresolved = self.store(
            _get_unresolved_members(self._within_reach(unresolved, texts))
        )
        if unresolved.isEmpty():
            return labels
        return connected_components(
            labels.union(self._links(_select_minority_probes(unresolved), texts)),
            self.store,
        )

    def _shared_buckets(self) -> DataFrame:
        """Return each set that shares a band, with its shared `buckets` and the sum of their sizes as `centrality`."""
        band_bytes = self.similarity.band_registers * REGISTER_BYTES
        band = explode(
            sequence(lit(0), lit(REGISTERS // self.similarity.band_registers - 1))
        )
        bucket = xxhash64(
            "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket")
        bucketed_sets = self.sets.withColumn("band", band).select(
            "node", "n_shingles", bucket
        )
        collisions = with_group_aggregates(
            bucketed_sets, "bucket", "node", "members > 1", members=count("*")
        )
        return collisions.groupBy("node", "n_shingles").agg(
            collect_list("bucket").alias("buckets"),
            F.sum("members").alias("centrality"),
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each set to a `block`.

        Sets with the same top-ranked hub are mostly compared with each other, so they share a block if they fit.
        Otherwise they are hash-partitioned across several blocks. Probes then get separate blocks, because a set is
        replicated once per block that contains probes.
        """
        nodes = members.groupBy("node", "n_shingles", "component").agg(
            F.max("hub")["node"].alias("home"),
            F.max("probe").alias("probing"),
            collect_list(struct("bucket", "probe")).alias("memberships"),
        )
        load = (col("n_shingles") + _SET_WEIGHT) / self.block_shingles
        load_aggregates = {
            "load": F.sum(load),
            "probe_load": F.sum(load * col("probing").cast("int")),
        }
        partition_key = expr(
            "struct(probing, pmod(hash(node), ceil(IF(probing, probe_load, load - probe_load))))"
        )
        block = xxhash64("home", when(col("load") > 1, partition_key)).alias("block")
        nodes_with_load = with_group_aggregates(
            self.store(nodes), "home", "node", **load_aggregates
        )
        return nodes_with_load.select("node", "component", block, inline("memberships"))

    def _links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        candidates = tiles.assign_tiles(
            self.store(tiles.cells(self._in_blocks(members)))
        )
        return tiles.verify(
            tiles.filter_candidates(candidates, self.sets, self.similarity),
            texts,
            self.similarity,
        )

    def _within_reach(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep the members whose Jaccard upper bound still allows a link to another component.

        The intersection is limited to the `crossing` shingles of the member's component: those that also occur in
        another component.
        """
        shingle_words = self.similarity.shingle_words
        threshold_percent = self.similarity.percent

        def compute_shingle_sets(batch: pa.Array) -> list:
            return [
                [
                    shingle_set(text, shingle_words).view("int64")
                    for text in batch.to_pylist()
                ]
            ]

        unresolved_texts = (
            unresolved.select("node", "component").distinct().join(texts, "node")
        )
        shingle_sets = map_column(
            unresolved_texts,
            col("text"),
            compute_shingle_sets,
            "shingles array<bigint>",
            keep=["component"],
        )
        component_shingles = self.store(
            shingle_sets.select(
                "component", explode("shingles").alias("shingle")
            ).distinct()
        )
        shingle_counts = component_shingles.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("component").alias("component")
        )
        exclusive_shingles = shingle_counts.where("holders = 1").select(
            "component", lit(-1)
        )
        count_deltas = component_shingles.select(
            "component", lit(1).alias("shingles")
        ).union(exclusive_shingles)
        shared_counts = count_deltas.groupBy("component").agg(
            F.sum("shingles").alias("crossing")
        )
        shared_counts = self.store(
            shared_counts.join(
                unresolved.groupBy("component").agg(salt_bitmask("node")), "component"
            )
        )
        max_intersection = least("crossing", "n_shingles")
        min_union = col("n_shingles") + greatest(
            col("smallest") - max_intersection, lit(0)
        )
        members_with_counts = salted_join(
            unresolved, shared_counts, "component", "node"
        )
        return members_with_counts.where(
            100 * max_intersection >= threshold_percent * min_union
        ).drop("crossing", "smallest")
