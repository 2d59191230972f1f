"""Stratified splits with exact sizes. Results depend on the seed and row IDs, never on partitioning."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tablestats.operators.joins import join_summary
from tablestats.operators.ordering import with_row_number
from tablestats.session import materialize, get_parallelism

BUCKETS_PER_TASK = 16


def _draw(row_id: str, seed: int, salt: str) -> Column:
    return xxhash64(lit(f"{salt} {seed}"), row_id)


def stratified_split(
    df: DataFrame, label: str, row_id: str, train_fraction: float, seed: int = 1
) -> DataFrame:
    """Add `split`: "train" for exactly `train_fraction` of each class, rounded up, and "test" for the rest.

    Also adds `class_rows` and `class_train_rows`, and drops rows with a null label. The rows with the lowest
    hashes form the training set. Hashes are uniform, so counts per hash bucket locate each class's cutoff, and
    only the bucket containing it is sorted.
    """
    if not 0 < train_fraction <= 1:
        raise ValueError(
            f"the training share must lie in (0, 1], not at {train_fraction}"
        )
    numerator, denominator = Fraction(str(train_fraction)).as_integer_ratio()
    bucket_bits = (BUCKETS_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    row_hash = _draw(row_id, seed, "split")
    bucketed_df = df.where(col(label).isNotNull()).withColumns(
        {"_draw": row_hash, "_bucket": shiftright(row_hash, 64 - bucket_bits)}
    )

    class_window = Window.partitionBy(label)
    bucket_keys = [label, "_bucket"]
    cutoff_buckets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(count("*").alias("_rows"))
        .withColumn("_through", F.sum("_rows").over(class_window.orderBy("_bucket")))
        .withColumn("class_rows", F.sum("_rows").over(class_window))
        .selectExpr(
            "*",
            f"(CAST(class_rows AS decimal(19, 0)) * {numerator} + {denominator - 1}) DIV {denominator} AS class_train_rows",
            "class_train_rows - _through + _rows AS _wanted",
        )
        .where("_wanted BETWEEN 1 AND _rows")
    )
    sort_key = struct("_draw", row_id)
    cutoffs_df = (
        join_summary(
            bucketed_df.select(*bucket_keys, "_draw", row_id),
            cutoff_buckets_df,
            bucket_keys,
        )
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(*bucket_keys).orderBy("_draw", row_id)
            ),
        )
        .where("_place = _wanted")
        .select(label, "class_rows", "class_train_rows", sort_key.alias("_last"))
    )
    split = when(sort_key <= col("_last"), "train").otherwise("test").alias("split")
    return join_summary(bucketed_df, materialize(cutoffs_df), [label]).select(
        *df.columns, split, "class_rows", "class_train_rows"
    )


def stratified_folds(
    df: DataFrame, label: str, row_id: str, num_folds: int, seed: int = 1
) -> DataFrame:
    """Add a randomly assigned, 1-based `fold`. Within each class, fold sizes differ by at most one."""
    numbered_df = with_row_number(
        df.withColumn("_draw", _draw(row_id, seed, "fold")),
        ["_draw", row_id],
        [label],
        "_place",
    )
    return numbered_df.select(
        *df.columns, ((col("_place") - 1) % num_folds + 1).cast("int").alias("fold")
    )
