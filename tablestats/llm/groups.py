"""Skew-resistant joins for data in which a single key accounts for a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tablestats.session import unique_name

# One salt per bit of a long. Adaptive query execution splits any salted partition that is still too large.
NUM_SALTS = 64

# The broadcast threshold in rows, which amounts to at most about 50 MB of keys.
BROADCAST_KEYS = 500_000


def _salt(salt_by: str) -> Column:
    return pmod(xxhash64(salt_by), NUM_SALTS).cast("int")


def salt_bitmask(salt_by: str) -> Column:
    """Aggregate the salts that a group's `salt_by` values hash to into the bitmask required by `salted_join`."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(salt_by))
    ).alias("salts")


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join `rows` to `groups` on a salted key.

    Each group row is replicated once per salt in use, so only large groups are replicated many times.
    """
    used_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    salted_groups = groups.withColumn("salt", explode(used_salts)).drop("salts")
    return (
        rows.withColumn("salt", _salt(salt_by))
        .join(salted_groups, [key, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`. `rows` is read twice.

    Unlike a window function, this does not shuffle a whole group to one partition: it uses map-side aggregation
    followed by a salted join.
    """
    groups = rows.groupBy(key).agg(
        salt_bitmask(salt_by),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return salted_join(rows, groups.where(having), key, salt_by)


def filter_by_keys(
    rows: DataFrame, key: Sequence[Column], keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep (`semi`) or drop (`anti`) the rows whose `key` appears in `keys_df`, using null-safe equality.

    `keys_df` should have a few narrow columns and be cheap to count. If it is small, it is broadcast to avoid shuffling
    wide rows. Otherwise Spark chooses the join strategy, and can split skewed partitions for these join types.
    """
    keys_df = keys_df.toDF(*(unique_name("key") for _ in key))
    join_conditions = [
        value.eqNullSafe(col(name)) for value, name in zip(key, keys_df.columns)
    ]
    return rows.join(
        broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df,
        join_conditions,
        how,
    )
