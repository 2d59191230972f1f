"""Cluster near-duplicate documents and keep one document per cluster.

Texts are read twice: once to sketch every document, and once to fetch those that share an LSH band. Documents with
identical shingle sets are collapsed into one node up front, so exact duplicates add no further cost. Edges and
components are never collected to the driver.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from tablestats.functions import as_column
from tablestats.llm.batches import map_column
from tablestats.llm.expressions import null_to_empty
from tablestats.llm.groups import (
    filter_by_keys,
    salted_join,
    salt_bitmask,
    with_group_aggregates,
)
from tablestats.llm.near_duplicates.linking import BLOCK_SHINGLES, Linker
from tablestats.llm.near_duplicates.sketches import SimilarityConfig, sketch_texts
from tablestats.operators.joins import join_summary
from tablestats.session import materialize, scratch_tables

_IDENTITY_COLUMNS = ["doc_id", "text_hash"]


def _identity_columns(key: str, text: str) -> list[Column]:
    """Return a composite key of ID and text hash that distinguishes documents with duplicate or null IDs."""
    return [as_column(key), xxhash64(as_column(text))]


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns `doc_id` (the row's `key`), `text_hash`, `n_shingles`, `component_id` and `chosen` for each row.

    `component_id` is the smallest ID in the connected component. Null IDs sort last, and ties are broken by
    `text_hash`; `chosen` flags the first document of each cluster in that order, along with its exact duplicates. A
    text that is null or has no words has no shingles and forms its own cluster. Other columns are ignored. Each task
    compares about twice `block_shingles` shingles at a time.
    """
    keyed_docs = docs.select(
        *_identity_columns(key, text), null_to_empty(text).cast("binary")
    ).toDF(*_IDENTITY_COLUMNS, "text")
    sketch_fn = partial(sketch_texts, shingle_words=similarity.shingle_words)
    schema = "n_shingles bigint, fingerprint binary, registers binary"
    sort_keys = [isnull("doc_id"), *_IDENTITY_COLUMNS]

    with scratch_tables(docs.sparkSession) as store:
        sketches = map_column(
            keyed_docs, col("text"), sketch_fn, schema, keep=_IDENTITY_COLUMNS
        )
        doc_nodes = store(sketches.withColumn("node", monotonically_increasing_id()))
        non_empty_docs = doc_nodes.where("n_shingles > 0")
        first_doc = F.min(struct(*sort_keys, "node", "n_shingles", "registers")).alias(
            "first"
        )
        distinct_sets = non_empty_docs.groupBy("fingerprint").agg(
            first_doc, salt_bitmask("node")
        )
        fields = [
            f"first.{name}"
            for name in (*_IDENTITY_COLUMNS, "node", "n_shingles", "registers")
        ]
        distinct_sets = store(distinct_sets.select("fingerprint", "salts", *fields))

        def fetch_texts(nodes: DataFrame) -> DataFrame:
            node_keys = store(
                distinct_sets.join(nodes, "node", "semi").select(
                    "node", *_IDENTITY_COLUMNS
                )
            )
            matched_docs = filter_by_keys(
                keyed_docs,
                [*map(col, _IDENTITY_COLUMNS)],
                node_keys.drop("node"),
                "semi",
            )
            return (
                join_summary(matched_docs, node_keys, _IDENTITY_COLUMNS)
                .select("node", "text")
                .dropDuplicates(["node"])
            )

        labels = Linker(
            distinct_sets, fetch_texts, store, similarity, block_shingles
        ).components()
        labeled_sets = distinct_sets.join(labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        canonical_lookup = with_group_aggregates(
            labeled_sets, "component", "node", head=F.min(struct(*sort_keys))
        )
        clustered_docs = salted_join(
            non_empty_docs,
            canonical_lookup.select("fingerprint", "salts", "head"),
            "fingerprint",
            "node",
        ).selectExpr(
            *_IDENTITY_COLUMNS,
            "n_shingles",
            "head.doc_id AS component_id",
            "doc_id <=> head.doc_id AND text_hash = head.text_hash AS chosen",
        )
        empty_docs = doc_nodes.where("n_shingles = 0").select(
            *_IDENTITY_COLUMNS, "n_shingles", "doc_id", lit(True)
        )
        return materialize(clustered_docs.union(empty_docs))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID, unchanged, from each cluster found by `near_duplicate_classes`.

    Among rows with the same ID and text, keep the one whose JSON representation sorts first.
    """
    clusters = near_duplicate_classes(docs, similarity, key, text)
    duplicate_keys = materialize(
        clusters.groupBy(*_IDENTITY_COLUMNS, "chosen")
        .count()
        .where("NOT chosen OR count > 1")
    )
    key_columns = _identity_columns(key, text)
    unique_docs = filter_by_keys(
        docs, key_columns, duplicate_keys.select(*_IDENTITY_COLUMNS), "anti"
    )
    tied_keys = duplicate_keys.where("chosen").select(*_IDENTITY_COLUMNS)
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = (
        filter_by_keys(docs, key_columns, tied_keys, "semi")
        .select(*key_columns, struct("*"))
        .toDF(*_IDENTITY_COLUMNS, "row")
    )
    deduplicated_rows = tied_rows.groupBy(*_IDENTITY_COLUMNS).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated_rows.select("row.*"))
