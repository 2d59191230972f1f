"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablestats.sources.tables import SCHEMAS


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _to_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence | dict]) -> None:
    """Write rows to one Parquet file using an input table's schema. Columns missing from a dict row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(output_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    for table_name, rows in tables.items():
        write_rows(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples. Float columns come last in the sort key to limit the effect of rounding error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [
        tuple(
            value.tolist() if isinstance(value, np.generic | np.ndarray) else value
            for value in row
        )
        for row in result
    ]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = sorted(
        range(len(rows[0]) if rows else 0), key=lambda i: i in float_indices
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_match(actual, expected, rel: float, abs_tol: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, rel, abs_tol) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=abs_tol)
    return actual == expected


def assert_rows_equal(
    actual, expected, rel: float = 1e-8, abs_tol: float = 1e-10
) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance. NaN never compares equal."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert _values_match(
            row, expected_row, rel, abs_tol
        ), f"\n     got {row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    def normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition(", tz=")[0])
            for field in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert expected.num_rows
    assert normalize_schema(actual) == normalize_schema(expected)
    assert_rows_equal(actual, expected)
