"""Incremental Parquet tables that apply named batches exactly once.

Each batch is a single Spark write to a new directory, so its rows and its commit marker become visible
atomically. Concurrent writers to the same table are not supported.
"""

from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tablestats.sources.store import (
    SUCCESS_MARKER,
    children,
    exists,
    writer_with_success_marker,
)
from tablestats.sources.tables import literal_table

# Number of recent batches tracked to detect replays. Older writes are not opened when a table is initialized.
REMEMBERED_BATCHES = 100

_PARTITION_COLUMN = "part"
_INDEX = "_index"


def _parse_write_number(write: str) -> int:
    return int(write.partition("_")[0])


class AppendTable:
    """An append-only table written in batches.

    `partition` splits the rows into directories that can be read independently. Its values must be
    low-cardinality and path-safe, such as a date or a hash bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.partition = (
            lit("0")
            if partition is None
            else coalesce(partition.cast("string"), lit("none"))
        )
        self._writes = max(map(_parse_write_number, children(spark, folder)), default=0)
        self._latest = deque(
            sorted(islice(self._newest_first(), REMEMBERED_BATCHES)), REMEMBERED_BATCHES
        )

    def _newest_first(self) -> Iterator[str]:
        """Iterate over committed write directories, newest first, starting at the latest known to this instance."""
        writes = (
            write
            for write in reversed(children(self.spark, self.folder))
            if _parse_write_number(write) <= self._writes
        )
        return (
            write
            for write in writes
            if exists(self.spark, f"{self.folder}/{write}/{SUCCESS_MARKER}")
        )

    def _parts(self, write: str) -> list[str]:
        names = children(self.spark, f"{self.folder}/{write}")
        return [
            name.removeprefix(f"{_PARTITION_COLUMN}=")
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _path(self, write: str, partition: str) -> str:
        return f"{self.folder}/{write}/{_PARTITION_COLUMN}={partition}"

    def _all_folders(self) -> list[str]:
        return [
            self._path(write, partition)
            for write in self._newest_first()
            for partition in self._parts(write)
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*paths)

    @property
    def batches(self) -> list[str]:
        """IDs of the most recent batches, oldest first."""
        return [write.partition("_")[2] for write in self._latest]

    def read(self) -> DataFrame:
        return self._read(self._all_folders())

    def last_batch(self) -> dict[str, DataFrame]:
        """Return the rows written by the latest batch, keyed by partition."""
        writes = list(self._latest)[-1:]
        return {
            partition: self._read([self._path(write, partition)])
            for write in writes
            for partition in self._parts(write)
        }

    def _write(self, write: str, df: DataFrame) -> None:
        typed_df = df.to(self.schema).withColumn(_PARTITION_COLUMN, self.partition)
        writer_with_success_marker(
            typed_df.hint("rebalance", _PARTITION_COLUMN)
        ).partitionBy(_PARTITION_COLUMN).parquet(f"{self.folder}/{write}")

    def apply(self, batch_id: str | int, df: DataFrame) -> None:
        """Apply a batch, skipping it if `batch_id` matches a recently applied batch."""
        if str(batch_id) in self.batches:
            return
        self._writes += 1
        write = f"{self._writes:09d}_{batch_id}"
        self._write(write, df)
        self._latest.append(write)


class MergeTable(AppendTable):
    """A table that upserts batches by key. Each batch reads and rewrites only the affected partitions.

    `combine` maps each non-key column to the aggregate that merges existing and incoming values.
    `partition` must depend only on the keys and never change. Each batch is evaluated twice, so materialize
    expensive inputs first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]],
        partition: Column | None = None,
    ):
        super().__init__(spark, folder, schema, partition)
        self.keys = keys
        self.combine = [
            aggregate(name).alias(name) for name, aggregate in combine.items()
        ]
        # Map each partition to its latest write. This index is saved periodically; stop at the newest snapshot.
        self._holders: dict[str, str] = {}
        for write in self._newest_first():
            index_path = f"{folder}/{write}/{_INDEX}/holders"
            if exists(spark, f"{index_path}/{SUCCESS_MARKER}"):
                self._holders = (
                    dict(spark.read.parquet(index_path).collect()) | self._holders
                )
                break
            self._holders = dict.fromkeys(self._parts(write), write) | self._holders

    def partitions_of(self, df: DataFrame) -> set[str]:
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def _live_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        selected_partitions = (
            self._holders.keys()
            if partitions is None
            else self._holders.keys() & partitions
        )
        return [
            self._path(self._holders[partition], partition)
            for partition in sorted(selected_partitions)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table if `partitions` is None."""
        return self._read(self._live_folders(partitions))

    def superseded(self) -> list[str]:
        """List partition directories superseded by later batches, for a retention job to delete."""
        return sorted(set(self._all_folders()).difference(self._live_folders()))

    def _write(self, write: str, df: DataFrame) -> None:
        existing_df = self.read(self.partitions_of(df))
        super()._write(
            write, existing_df.unionByName(df).groupBy(*self.keys).agg(*self.combine)
        )
        self._holders |= dict.fromkeys(self._parts(write), write)
        if self._writes % REMEMBERED_BATCHES == 0:
            index_df = literal_table(
                self.spark, self._holders.items(), "part string, write string"
            )
            writer_with_success_marker(index_df).parquet(
                f"{self.folder}/{write}/{_INDEX}/holders"
            )
