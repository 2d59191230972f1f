"""Joins between detail rows and lookup tables or group summaries.

These joins use no broadcast hints. Spark broadcasts a side if its measured size is small enough; otherwise it
shuffles, and adaptive query execution splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide

from tablestats.functions import as_column, quoted


def join_summary(
    detail: DataFrame, summary: DataFrame, by: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join each group's summary row to its detail rows, using null-safe equality on the join keys.

    Without keys, the summary must have at most one row and becomes a scalar subquery. `how` is `inner` or `left`.
    """
    if not by:
        joined = detail.withColumn("_summary", summary.select(struct("*")).scalar())
        if how == "inner":
            joined = joined.where("_summary IS NOT NULL")
        return joined.select("*", "_summary.*").drop("_summary")
    aliases = {key: f"_key{i}" for i, key in enumerate(by)}
    join_condition = expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return detail.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_share(
    counts: DataFrame, value: str, by: Sequence[str] = (), output_col: str = "share"
) -> DataFrame:
    """Add each row's share of its group's total, or null if the total is 0."""
    totals = counts.groupBy(*by).agg(F.sum(value).alias("_total"))
    return (
        join_summary(counts, totals, by)
        .withColumn(output_col, try_divide(value, "_total"))
        .drop("_total")
    )


def lookup(
    facts: DataFrame, foreign_key: str, dimension: DataFrame, key: str, prefix: str = ""
) -> DataFrame:
    """Left-join a dimension table, prefixing its columns to support role-playing dimensions."""
    renamed = dimension.toDF(
        *("_lookup" if name == key else prefix + name for name in dimension.columns)
    )
    return facts.join(renamed, as_column(foreign_key) == col("_lookup"), "left").drop(
        "_lookup"
    )
