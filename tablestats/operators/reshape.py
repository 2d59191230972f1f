"""Reshape DataFrames between wide and long formats and add missing key combinations."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, try_to_date, when

from tablestats.functions import as_column, quoted
from tablestats.sources.tables import literal_table


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    label: str = "column_name",
    value: str = "value",
    as_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and column, holding the column name and its value cast to `as_type`."""
    cast_exprs = [
        f"try_cast({quoted(name)} AS {as_type}) AS {quoted(name)}" for name in columns
    ]
    return df.selectExpr(*map(quoted, keep), *cast_exprs).unpivot(
        list(map(quoted, keep)), None, label, value
    )


def pivot_levels(
    df: DataFrame, keys: Sequence[str], label: str, value: str, levels: Sequence[str]
) -> DataFrame:
    """Pivot in a single aggregation, creating a column for each of `levels` even if it is absent from the data.

    Rows with other labels are ignored. The input must have at most one row per combination of `keys` and `label`.
    """
    agg_exprs = [
        F.max(when(as_column(label) == level, as_column(value))).alias(level)
        for level in levels
    ]
    return df.where(as_column(label).isin(*levels)).groupBy(*keys).agg(*agg_exprs)


def transpose_panel(
    panel_df: DataFrame,
    entity_col: str,
    entities: Sequence[str],
    by: Sequence[str] = (),
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Transpose a panel of entity rows and date columns to one row per `date` and one column per entity.

    Columns whose names do not parse as dates are ignored, and non-numeric values become null.
    """
    date_cols = [
        name for name in panel_df.columns if name != entity_col and name not in by
    ]
    long_df = unpivot_columns(panel_df, date_cols, [*by, entity_col], label="date")
    parsed_df = long_df.withColumn("date", try_to_date("date", date_format)).where(
        "date IS NOT NULL"
    )
    return pivot_levels(parsed_df, [*by, "date"], entity_col, "value", entities)


def union_with_labels(label: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates, and prepend a `label` column naming each row's source."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label), "*") for name, df in dfs_by_name.items()),
    )


def explode_matching_labels(
    df: DataFrame, label: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in the `label` column.

    Equivalent to a union of one filtered copy per condition, but evaluates the input only once.
    """
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    matched_df = df.where(reduce(operator.or_, conditions.values()))
    return matched_df.select(explode(labels).alias(label), "*").where(
        as_column(label).isNotNull()
    )


def with_overall_scope(
    df: DataFrame, key: str, scope: str, keep_null: bool = False
) -> DataFrame:
    """Emit each row twice: once with `scope` "all" and a null key, and once with the given scope and original key.

    Grouping by scope and key then computes overall and per-group aggregates in a single pass.
    """
    scoped_df = explode_matching_labels(
        df,
        "scope",
        {"all": lit(True), scope: lit(keep_null) | as_column(key).isNotNull()},
    )
    return scoped_df.withColumn(key, when(col("scope") == scope, as_column(key)))


def add_missing_keys(
    df: DataFrame,
    keys: Sequence[str],
    key_values: Iterable[Sequence],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add a row for each of `key_values` missing from `df`, with 0 in `count_cols` and null in other columns."""
    required_keys_df = literal_table(
        df.sparkSession, key_values, df.select(*keys).schema.toNullable().toDDL()
    )
    grouped = df.unionByName(required_keys_df, allowMissingColumns=True).groupBy(*keys)
    return grouped.agg(
        *(F.max(name).alias(name) for name in df.drop(*keys).columns)
    ).fillna(0, list(count_cols))


def expand_grid(df: DataFrame, /, **levels: Sequence) -> DataFrame:
    """Return the Cartesian product of the input rows and the given lists of levels."""
    for name, values in levels.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df
