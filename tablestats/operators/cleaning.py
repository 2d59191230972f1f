"""Declarative, single-pass cleaning of categorical, date and required columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from tablestats.functions import as_column
from tablestats.functions.dates import date_from_parts
from tablestats.operators.columns import numeric_columns, require_columns
from tablestats.operators.joins import lookup
from tablestats.operators.ordering import with_row_number
from tablestats.operators.reshape import unpivot_columns
from tablestats.sources.tables import literal_table


@dataclass(frozen=True)
class Category:
    """A nominal or ordinal column."""

    levels: Sequence[str | int] | None = None
    """The allowed values, in order; other values become null. Defaults to the sorted observed values."""
    ordered: bool = False
    fill: str | None = None
    """The level used to fill nulls."""


@dataclass(frozen=True)
class CleaningRecipe:
    categories: Mapping[str, Category] = field(default_factory=dict)
    dates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    """Maps each output date column to its source columns: year, and optionally month and day."""
    required: Sequence[str] = ()
    """Rows with a null in any of these columns after cleaning are dropped."""

    def check(self, df: DataFrame) -> None:
        date_parts = [name for parts in self.dates.values() for name in parts]
        require_columns(df.columns, [*self.categories, *date_parts, *self.required])


def exclude_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true. Unlike a negated filter, this keeps rows where it is null."""
    return df.where(condition.isNull() | ~condition)


def clean(df: DataFrame, recipe: CleaningRecipe) -> DataFrame:
    """Apply a cleaning recipe. Declared levels are stored in column metadata, which is preserved in Parquet."""
    recipe.check(df)
    columns = {
        name: date_from_parts(*parts).alias(name)
        for name, parts in recipe.dates.items()
    }
    for name, category in recipe.categories.items():
        value = as_column(name)
        metadata = {"ordered": category.ordered}
        if category.levels is not None:
            value, metadata["levels"] = when(value.isin(*category.levels), value), list(
                category.levels
            )
        if category.fill is not None:
            value = coalesce(value, lit(category.fill))
        columns[name] = value.alias(name, metadata=metadata)
    cleaned_df = df.select(
        *(columns.get(name, name) for name in dict.fromkeys([*df.columns, *columns]))
    )
    return cleaned_df.dropna(subset=list(recipe.required))


def category_levels(df: DataFrame, recipe: CleaningRecipe) -> DataFrame:
    """Return one row per category level, with `column_name`, `level` as a string, and its 1-based position `code`."""
    recipe.check(df)
    declared_levels = [
        (name, str(level), code)
        for name, category in recipe.categories.items()
        for code, level in enumerate(category.levels or (), 1)
    ]
    levels_df = literal_table(
        df.sparkSession, declared_levels, "column_name string, level string, code int"
    )
    to_infer = {
        name: category
        for name, category in recipe.categories.items()
        if category.levels is None
    }
    if not to_infer:
        return levels_df
    fill_values = {
        name: category.fill
        for name, category in to_infer.items()
        if category.fill is not None
    }
    observed_df = unpivot_columns(
        df.fillna(fill_values) if fill_values else df,
        list(to_infer),
        value="level",
        as_type="string",
    )
    sort_key = when(
        col("column_name").isin(numeric_columns(df.select(*to_infer))),
        col("level").try_cast("double"),
    )
    inferred_df = with_row_number(
        observed_df.dropna().distinct().withColumn("number", sort_key),
        ["number", "level"],
        ["column_name"],
    )
    return levels_df.union(
        inferred_df.selectExpr("column_name", "level", "int(position)")
    )


def with_codes(
    df: DataFrame, columns: Sequence[str], levels_df: DataFrame
) -> DataFrame:
    """Add `<column>_code` for each cleaned categorical column from its metadata, falling back to `category_levels`."""
    for name in columns:
        declared_levels = df.schema[name].metadata.get("levels")
        if declared_levels is not None:
            df = df.withColumn(
                f"{name}_code",
                array_position(lit(declared_levels), as_column(name)).cast("int"),
            )
        else:
            level = col("level").try_cast(df.schema[name].dataType).alias("level")
            codes_df = levels_df.where(col("column_name") == name).select(level, "code")
            df = lookup(df, name, codes_df, "level", prefix=f"{name}_")
    return df
