"""Versioned result tables with atomic replacement.

Each write creates a new version directory, which becomes current once Spark writes the success marker. A failed
write leaves the previous version in place. Old versions are never deleted; see `Store.superseded`.
"""

import re
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tablestats.session import run_concurrently, new_scratch_path, resolve_hadoop_path

SUCCESS_MARKER = "_SUCCESS"
_VERSION = re.compile(r"v\d{6}")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory on any Hadoop file system, or an empty list if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the success marker even if the cluster config disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class Store:
    """Stores a job's tables under `base_path`, which defaults to a new path in the session's scratch directory."""

    def __init__(self, spark: SparkSession, base_path: str | None = None):
        self.spark = spark
        file_system, hadoop_path = resolve_hadoop_path(
            spark, base_path or new_scratch_path(spark, "results")
        )
        # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
        self.folder = file_system.makeQualified(hadoop_path).toString()

    def _versions(self, name: str) -> list[str]:
        table_path = f"{self.folder}/{name}"
        return [
            f"{table_path}/{child}"
            for child in children(self.spark, table_path)
            if _VERSION.fullmatch(child)
        ]

    def next_version(self, name: str) -> str:
        """Return an unused path for the table's next version."""
        versions = self._versions(name)
        return (
            f"{self.folder}/{name}/v{int(versions[-1][-6:]) + 1 if versions else 1:06d}"
        )

    def current_version(self, name: str) -> str:
        for version_path in reversed(self._versions(name)):
            if exists(self.spark, f"{version_path}/{SUCCESS_MARKER}"):
                return version_path
        raise FileNotFoundError(f"no complete table {name} in {self.folder}")

    def superseded(self, name: str) -> list[str]:
        """List version paths older than the current one, for a retention job to delete once they have no readers."""
        current_path = self.current_version(name)
        return [
            version_path
            for version_path in self._versions(name)
            if version_path < current_path
        ]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_version(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a new version of the table and return a DataFrame that reads it back."""
        version_path = self.next_version(name)
        writer_with_success_marker(df).parquet(version_path)
        return self.spark.read.schema(df.schema).parquet(version_path)

    def replace_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace independent tables concurrently and return the written tables by name."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs))
