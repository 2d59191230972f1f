"""Unique, not-null and foreign key constraints, validated by query because Parquet does not enforce them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tablestats.functions import quoted
from tablestats.operators.joins import join_summary
from tablestats.sources.tables import literal_table


def _any_null(columns: Sequence[str]) -> str:
    return " OR ".join(f"{quoted(name)} IS NULL" for name in columns)


@dataclass(frozen=True)
class NotNull:
    """A constraint violated by rows with a null in any of the columns."""

    name: str
    table: str
    columns: Sequence[str]

    def offenders(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return tables[self.table].where(_any_null(self.columns))


@dataclass(frozen=True)
class Unique:
    """A constraint violated by every row with a duplicate key. As in SQL, nulls are treated as distinct."""

    name: str
    table: str
    columns: Sequence[str]

    def offenders(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        non_null_df = tables[self.table].where(f"NOT ({_any_null(self.columns)})")
        duplicates_df = (
            non_null_df.groupBy(*self.columns)
            .agg(count("*").alias("group_size"))
            .where("group_size > 1")
        )
        return join_summary(non_null_df, duplicates_df, self.columns)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint violated by non-null values with no matching key in the parent table."""

    name: str
    table: str
    column: str
    parent: str
    parent_key: str

    def offenders(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        parent_keys_df = tables[self.parent].select(
            col(self.parent_key).alias(self.column)
        )
        return (
            tables[self.table]
            .where(col(self.column).isNotNull())
            .join(parent_keys_df, self.column, "left_anti")
        )


Constraint = NotNull | Unique | ForeignKey


def violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Constraint]
) -> DataFrame:
    """Return one row per constraint and violating record.

    `row_id` is the value of the first column and `record` is the full row as JSON. For unique constraints,
    `group_size` is the number of rows that share the duplicate key.
    """

    def build_report(rule: Constraint) -> DataFrame:
        columns = [quoted(name) for name in tables[rule.table].columns]
        return rule.offenders(tables).select(
            lit(rule.name).alias("rule"),
            expr(f"{columns[0]} AS row_id"),
            lit(rule.table).alias("table_name"),
            expr(
                "group_size"
                if isinstance(rule, Unique)
                else "bigint(NULL) AS group_size"
            ),
            expr(f"to_json(struct({', '.join(columns)})) AS record"),
        )

    return reduce(DataFrame.union, map(build_report, rules))


def violation_counts(
    violations_df: DataFrame, rules: Sequence[Constraint]
) -> DataFrame:
    """Count the `violations` of each constraint, reporting 0 for those that pass."""
    rules_df = literal_table(
        violations_df.sparkSession,
        [(rule.name, 0) for rule in rules],
        "rule string, violations bigint",
    )
    return (
        rules_df.union(violations_df.select("rule", lit(1)))
        .groupBy("rule")
        .agg(F.sum("violations").alias("violations"))
    )
