"""Select, rename, derive and cast the columns of wide tables."""

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, NumericType, StructType

from tablestats.functions import as_column, quoted
from tablestats.functions.text import snake_case

Selector = str | int | Callable[[StructType], list[str]]
"""A column name, a 1-based position, or a function that selects column names from a schema."""


class UnknownColumnError(ValueError):
    """Raised when a selector or recipe references a column that does not exist."""


def require_columns(available: Sequence[str], required: Sequence[str]) -> None:
    missing = [name for name in dict.fromkeys(required) if name not in available]
    if missing:
        raise UnknownColumnError(
            f"unknown columns {missing}; the table has {list(available)}"
        )


def _index(schema: StructType, column: str | int) -> int:
    if isinstance(column, str):
        require_columns(schema.names, [column])
        return schema.names.index(column)
    if not 1 <= column <= len(schema):
        raise UnknownColumnError(
            f"no column at position {column}; the table has {len(schema)}"
        )
    return column - 1


def span(first: str | int, last: str | int) -> Selector:
    """Select the columns from `first` to `last`, inclusive."""

    def select_range(schema: StructType) -> list[str]:
        start = _index(schema, first)
        stop = _index(schema, last)
        return (
            schema.names[start : stop + 1]
            if start <= stop
            else schema.names[stop : start + 1][::-1]
        )

    return select_range


def matching(pattern: str) -> Selector:
    return lambda schema: [name for name in schema.names if re.search(pattern, name)]


def starting_with(prefix: str) -> Selector:
    return matching(rf"\A{re.escape(prefix)}")


def ending_with(suffix: str) -> Selector:
    return matching(rf"{re.escape(suffix)}\Z")


def containing(substring: str) -> Selector:
    return matching(re.escape(substring))


def of_type(dtype: type[DataType]) -> Selector:
    return lambda schema: [
        field.name for field in schema if isinstance(field.dataType, dtype)
    ]


def everything() -> Selector:
    """Select all columns, or the remaining columns when used after other selectors."""
    return of_type(DataType)


def resolve_columns(df: DataFrame, *selectors: Selector) -> list[str]:
    """Resolve selectors to column names in selector order, keeping only the first occurrence of each."""
    schema, selected = df.schema, []
    for selector in selectors:
        selected += (
            selector(schema)
            if callable(selector)
            else [schema.names[_index(schema, selector)]]
        )
    return list(dict.fromkeys(selected))


def numeric_columns(df: DataFrame) -> list[str]:
    return resolve_columns(df, of_type(NumericType))


def select_columns(df: DataFrame, *selectors: Selector) -> DataFrame:
    return df.selectExpr(*map(quoted, resolve_columns(df, *selectors)))


def drop_columns(df: DataFrame, *selectors: Selector) -> DataFrame:
    return df.drop(*resolve_columns(df, *selectors))


def apply_naming_rule(
    names: Sequence[str], rule: Callable[[str], str] = snake_case
) -> list[str]:
    """Apply a naming rule. Empty results become `column_<position>`, and name collisions raise ValueError."""
    new_names = [
        rule(name) or f"column_{position}" for position, name in enumerate(names, 1)
    ]
    name_counts = Counter(new_names)
    collisions = [
        (old, new) for old, new in zip(names, new_names) if name_counts[new] > 1
    ]
    if collisions:
        raise ValueError(f"columns would share a name: {collisions}")
    return new_names


def rename_columns(df: DataFrame, rule: Callable[[str], str] = snake_case) -> DataFrame:
    return df.toDF(*apply_naming_rule(df.columns, rule))


def derive_columns(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns sequentially, so that later expressions can reference earlier ones."""
    for name, column in columns.items():
        df = df.withColumn(name, column)
    return df


def cast_columns(df: DataFrame, dtypes: Mapping[Selector, str]) -> DataFrame:
    """Cast the selected columns. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: as_column(name).try_cast(dtype)
            for selector, dtype in dtypes.items()
            for name in resolve_columns(df, selector)
        }
    )
