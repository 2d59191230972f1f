"""A star schema stored as typed catalog tables, with key constraints validated by query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablestats.functions import quoted
from tablestats.operators.constraints import ForeignKey, NotNull, Constraint, Unique
from tablestats.session import run_concurrently
from tablestats.sources.store import Store, make_dir


class ConstraintError(ValueError):
    """Raised when a loaded mart violates its constraints."""


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: str
    primary_key: str
    required: Sequence[str] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    """Maps each foreign key column to the parent table that uses it as its primary key."""

    def rules(self) -> list[Constraint]:
        return [
            Unique(f"{self.name}_primary_key", self.name, [self.primary_key]),
            NotNull(
                f"{self.name}_required",
                self.name,
                [self.primary_key, *self.references, *self.required],
            ),
            *(
                ForeignKey(f"{self.name}_{key}", self.name, key, parent, key)
                for key, parent in self.references.items()
            ),
        ]


class Mart:
    """A catalog schema whose tables are backed by files in a `Store`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        tables: Sequence[TableSpec],
        folder: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.tables = tables
        self.store = Store(spark, folder)

    def _identifier(self, table_name: str) -> str:
        return f"{quoted(self.name)}.{quoted(table_name)}"

    def recreate(self) -> "Mart":
        """Recreate every table empty so that a rerun cannot duplicate rows.

        The tables are external and get a new location each time, so existing data files are preserved.
        """
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} LOCATION {{at}}",
            at=self.store.folder,
        )
        catalog = self.spark.catalog
        for table in self.tables:
            name = self._identifier(table.name)
            location = self.store.next_version(table.name)
            if catalog.tableExists(name):
                if catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{name} is no table of an earlier run, and dropping it would delete its files"
                    )
                self.spark.sql(f"DROP TABLE {name}")
            make_dir(self.spark, location)
            self.spark.sql(
                f"CREATE TABLE {name} ({table.columns}) USING parquet LOCATION {{at}}",
                at=location,
            )
        return self

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._identifier(name))

    def _append(self, name: str, df: DataFrame) -> None:
        df.select(*self.table(name).columns).write.insertInto(self._identifier(name))

    def append(self, **dfs_by_table: DataFrame) -> None:
        """Append to the named tables concurrently. Columns are matched by name and cast to the table's types."""
        run_concurrently(
            self.spark,
            [partial(self._append, name, df) for name, df in dfs_by_table.items()],
        )

    def validate(self) -> None:
        """Raise `ConstraintError` if a primary key, not-null or foreign key constraint is violated."""
        dfs_by_table = {table.name: self.table(table.name) for table in self.tables}
        constraints = [
            constraint for table in self.tables for constraint in table.rules()
        ]
        violations = (
            constraint.offenders(dfs_by_table).select(
                lit(constraint.name).alias("rule")
            )
            for constraint in constraints
        )
        violation_counts = (
            reduce(DataFrame.union, violations).groupBy("rule").count().collect()
        )
        if violation_counts:
            raise ConstraintError(
                f"mart {self.name} breaks its rules: {dict(sorted(violation_counts))}"
            )
