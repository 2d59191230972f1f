"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, inline, least

from tablestats.llm.groups import with_group_aggregates


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = expr(
        "array(struct(node AS center, component AS other), struct(component AS center, node AS other))"
    )
    return edges.select(inline(both_directions))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbor has exactly one edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("center")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return node_stats.where("lowest < center AND degree > 1").count() == 0


def connected_components(
    edge_list: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute connected components from a two-column edge list of numeric node IDs.

    Returns each `node` with the minimum ID of its component as `component`. The minimum node itself is omitted.

    The number of iterations is logarithmic in the component size, the edge count never grows, and no step collects a
    node's adjacency list. `store` truncates the lineage after each iteration.
    """
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("component"),
    )
    edges = store(oriented_edges.where("node != component").distinct())
    while not _is_star_forest(edges):
        large_star = with_group_aggregates(
            _symmetrize_edges(edges),
            "center",
            "other",
            lowest=F.min(least("center", "other")),
        )
        large_star = large_star.where("other > center").selectExpr(
            "other AS center", "lowest AS other"
        )
        small_star = with_group_aggregates(
            large_star, "center", "other", lowest=F.min("other")
        )
        edges = store(
            small_star.selectExpr(
                "IF(other = lowest, center, other) AS node", "lowest AS component"
            ).distinct()
        )
    return edges
