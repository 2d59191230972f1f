"""Assign rows to shards and write them to Parquet.

Executors aggregate group sizes into a histogram. Only that histogram is collected and packed on the driver, which
determines how many groups of each size go to each shard. Executors then rank the groups within each size and assign
shards by rank, so the result is one global best-fit-decreasing packing rather than a union of partial packings.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from tablestats.functions import ColumnOrName, as_column
from tablestats.llm.groups import salted_join, salt_bitmask
from tablestats.llm.sharding.packing import best_fit_decreasing, pack_into_bins
from tablestats.operators.ordering import GroupOrdering, position
from tablestats.session import materialize, scratch_tables

# Sizes are rounded up to this many significant bits before packing. This is exact below 64 KiB and within 0.004%
# above, and it limits histogram growth to 32,768 entries per additional bit of the largest size.
SIZE_BITS = 16

_RANKS_PER_KEY = 1024


def _size_class(size: Column) -> Column:
    shift = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", size - 1, shift) + 1, shift
    )


def _build_shard_lookup(spark: SparkSession, bins: list[Counter]) -> DataFrame:
    """Build a lookup table mapping each `size_class` and rank range (`after`, `through`] to a `shard`.

    Each row is replicated for every rank bucket (`stretch`) it overlaps, to avoid join skew on common sizes.
    """
    offsets = Counter()
    columns = {"size_class": [], "after": [], "through": [], "shard": []}
    for shard, items in enumerate(bins):
        for size, count in items.items():
            for column, value in zip(
                columns.values(), (size, offsets[size], offsets[size] + count, shard)
            ):
                column.append(value)
            offsets[size] += count
    lookup_df = spark.createDataFrame(
        pa.table(columns, pa.schema([(name, pa.int64()) for name in columns]))
    )
    rank_buckets = expr(
        f"sequence((after + 1) DIV {_RANKS_PER_KEY}, through DIV {_RANKS_PER_KEY})"
    )
    return lookup_df.withColumn("stretch", explode(rank_buckets))


def assign_shards(
    df: DataFrame,
    size: ColumnOrName,
    group: ColumnOrName,
    order_by: ColumnOrName,
    shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot` (the row's position within its shard), both zero-based and contiguous.

    Rows with the same `group` value go to the same shard. Pass `capacity` to use as few shards of that size as best
    fit allows, or `shards` for a fixed number of nearly equal shards; trailing shards stay empty if there are too few
    groups. A group that exceeds the capacity gets its own shard. Large groups are packed first, so the distribution of
    row sizes varies across shards. Within a shard, groups are ordered pseudo-randomly and their rows by `order_by`,
    with ties and duplicate rows in adjacent slots.

    Null keys form a regular group, and sizes that are null or below 1 count as 1. Rows are shuffled twice, so pass
    only the required columns.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or a positive capacity"
        )
    spark = df.sparkSession
    items_df = df.select(
        struct(*map(as_column, df.drop("shard", "slot").columns)).alias("row"),
        greatest(as_column(size).cast("long"), lit(1)).alias("size"),
        coalesce(unhex(md5(as_column(group).cast("string"))), lit(b"")).alias("group"),
        as_column(order_by).alias("order"),
        monotonically_increasing_id().alias("serial"),
    )
    with scratch_tables(spark) as store:
        items_df = store(items_df)
        groups_df = store(
            items_df.groupBy("group").agg(
                _size_class(F.sum("size")).alias("size_class"), salt_bitmask("serial")
            )
        )
        histogram = dict(groups_df.groupBy("size_class").count().collect())
        bins = (
            pack_into_bins(histogram, shards)
            if shards
            else best_fit_decreasing(histogram, capacity)
        )

        ranked_df = GroupOrdering(groups_df, ["group"], by=["size_class"]).add(
            rank=position()
        )
        ranked_df = ranked_df.withColumn("stretch", expr(f"rank DIV {_RANKS_PER_KEY}"))
        mapping_df = ranked_df.join(
            _build_shard_lookup(spark, bins), ["size_class", "stretch"]
        )
        mapping_df = mapping_df.where("rank > after AND rank <= through").select(
            "group", "salts", col("shard").cast("int")
        )
        sharded_df = materialize(salted_join(items_df, mapping_df, "group", "serial"))
    numbered_df = GroupOrdering(
        sharded_df, ["group", "order", "serial"], by=["shard"]
    ).add(position=position())
    return numbered_df.select("row.*", "shard", (col("position") - 1).alias("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by `shard` to `output_dir`, which must not already exist.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
