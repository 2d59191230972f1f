"""Column profiling for wide tables. The number of Spark jobs does not grow with the number of columns."""

import itertools
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    trim,
    try_divide,
    when,
)

from tablestats.functions import quoted
from tablestats.functions.aggregates import sum_where, varies, weighted_mean
from tablestats.operators.columns import numeric_columns
from tablestats.operators.quantiles import Distribution, quantile
from tablestats.session import checkpoint
from tablestats.sources.tables import literal_rows, literal_table

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def _get_column_metadata(df: DataFrame) -> DataFrame:
    numeric_cols = numeric_columns(df)
    rows = [(name, data_type, name in numeric_cols) for name, data_type in df.dtypes]
    return literal_table(
        df.sparkSession, rows, "column_name string, data_type string, numeric boolean"
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count the `rows` for each `value` in each column, with values cast to strings.

    An extra null entry with a count of 0 ensures that every column appears in the result. Columns of the same type
    are counted together, so only distinct values are cast.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)
    counts_df = _get_column_metadata(df).selectExpr(
        "column_name", "string(NULL) AS value", "0L AS rows"
    )
    for names in columns_by_type.values():
        type_counts_df = (
            df.selectExpr(f"posexplode(array({', '.join(map(quoted, names))}))")
            .groupBy("pos", "col")
            .count()
        )
        name = get(literal_rows(zip(names), "name string")["name"], "pos")
        counts_df = counts_df.union(
            type_counts_df.select(name, col("col").cast("string"), "count")
        )
    return counts_df


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return summary statistics with one `result` per `column_name`, `statistic` and `level`.

    Every column gets a null count. Numeric columns also get an exact six-number summary, and others a count per level.
    """
    metadata_df = broadcast(_get_column_metadata(df))
    counts_df = checkpoint(_value_counts(df).join(metadata_df, "column_name"))
    grouped_counts = counts_df.where("value IS NULL OR NOT numeric").groupBy(
        "column_name",
        expr("IF(value IS NULL, 'nulls', 'count') AS statistic"),
        expr("value AS level"),
        "data_type",
    )
    distribution = Distribution(
        counts_df.where("numeric"),
        col("value").try_cast("double"),
        ["column_name"],
        "rows",
    )
    statistics = {
        "min": F.min("value"),
        "q1": quantile(0.25),
        "median": quantile(0.5),
        "mean": weighted_mean("value", "frequency"),
        "q3": quantile(0.75),
        "max": F.max("value"),
    }
    summaries_df = (
        _get_column_metadata(df)
        .where("numeric")
        .join(distribution.summarize(**statistics), "column_name", "left")
    )
    numeric_stats_df = summaries_df.unpivot(
        ["column_name", "data_type"], list(statistics), "statistic", "result"
    )
    return grouped_counts.agg(expr("double(sum(rows)) AS result")).unionByName(
        numeric_stats_df, allowMissingColumns=True
    )


def profile_column_quality(
    df: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]] | None = None,
    dominance_threshold: float = 0.95,
    id_like_threshold: float = 0.95,
) -> DataFrame:
    """Return exact null, blank and distinct counts per column, with a `flag` for constant, dominated or ID-like columns.

    `parsers` maps a column to a function that returns null for unparseable strings, which are counted in `unparsed`.
    Each distinct string is parsed once.
    """
    name, value = col("column_name"), col("value")
    parsers = parsers or {}
    parse_failed = lit(False)
    for column, parse in parsers.items():
        parse_failed |= (name == column) & parse(value).isNull()
    metrics_df = (
        _value_counts(df)
        .groupBy("column_name")
        .agg(
            sum_where(value.isNull(), "rows").alias("nulls"),
            sum_where(trim(value) == "", "rows").alias("blanks"),
            when(
                name.isin(list(parsers)),
                sum_where(value.isNotNull() & parse_failed, "rows"),
            ).alias("unparsed"),
            count(value).alias("distinct_values"),
            sum_where(value.isNotNull(), "rows").alias("filled"),
            F.max(when(value.isNotNull(), col("rows"))).alias("top"),
        )
    )
    flag = (
        when(col("distinct_values") <= 1, "constant")
        .when(col("top_share") >= dominance_threshold, "dominated")
        .when(try_divide("distinct_values", "filled") >= id_like_threshold, "id_like")
        .otherwise("ok")
    )
    shares = {
        "null_share": expr("try_divide(nulls, nulls + filled)"),
        "top_share": try_divide("top", "filled"),
    }
    return metrics_df.withColumns(shares).withColumn("flag", flag).drop("filled", "top")


def approximate_cardinality(df: DataFrame, id_like_threshold: float = 0.9) -> DataFrame:
    """Detect constant and ID-like columns with one fixed-size HyperLogLog sketch per column; `is_constant` is exact."""

    def build_estimate_sql(name: str) -> str:
        # Hash the values first because the sketch ignores empty strings.
        sketch = (
            f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS})"
        )
        return f"struct(count({name}) AS non_null, hll_sketch_estimate({sketch}) AS estimate) AS {name}"

    unpivoted_df = df.selectExpr(
        *map(build_estimate_sql, map(quoted, df.columns))
    ).unpivot([], None, "column_name", "seen")
    estimates_df = checkpoint(
        unpivoted_df.selectExpr(
            "column_name",
            "seen.non_null",
            "least(seen.estimate, seen.non_null) AS distinct_estimate",
        )
    )
    # Distinct values can collide in a sketch, so rescan the few columns that appear constant.
    candidate_cols = [
        row.column_name for row in estimates_df.where("distinct_estimate = 1").collect()
    ]
    varying_flags = (
        df.agg(*map(varies, candidate_cols)).first() if candidate_cols else ()
    )
    is_false_positive = col("column_name").isin(
        list(itertools.compress(candidate_cols, varying_flags))
    )
    is_id_like = coalesce(
        try_divide("distinct_estimate", "non_null") >= id_like_threshold, lit(False)
    )
    return estimates_df.withColumns(
        {
            "is_constant": (col("distinct_estimate") <= 1) & ~is_false_positive,
            "id_like": is_id_like,
        }
    )
