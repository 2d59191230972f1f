"""Ingestion of source files into typed tables. Each job also stores the input it could not parse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructField, StructType

from tablestats.operators.columns import apply_naming_rule, require_columns
from tablestats.sources.delimited import (
    Dialect,
    infer_schema,
    ingest_delimited,
    read_delimited,
    read_header,
    find_schema_conflicts,
)
from tablestats.sources.store import Store
from tablestats.sources.tables import literal_table
from tablestats.sources.workbooks import read_workbooks


def load_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    dialect: Dialect,
    output: str | None = None,
    check_types: bool = False,
) -> DataFrame:
    """Load delimited files into the typed table `rows` and return it.

    `malformed` holds rejected records, `unconverted` the values that failed to cast and became null, and `load_report`
    the three row counts. With `check_types`, `type_conflicts` lists columns whose inferred type doesn't fit the schema.
    """
    tables = ingest_delimited(spark, path, schema, dialect)._asdict()
    row_counts = [
        df.agg(count("*")).scalar().alias(name) for name, df in tables.items()
    ]
    tables["load_report"] = spark.range(0, 1, 1, 1).select(*row_counts)
    if check_types:
        conflicts = find_schema_conflicts(infer_schema(spark, path, dialect), schema)
        conflicts_schema = "column_name string, inferred string, declared string"
        tables["type_conflicts"] = literal_table(spark, conflicts, conflicts_schema)
    return Store(spark, output).replace_all(**tables)["rows"]


def load_with_normalized_header(
    spark: SparkSession,
    path: str,
    partial_schema: str,
    dialect: Dialect,
    output: str | None = None,
) -> DataFrame:
    """Read delimited files with headers normalized to lower snake case, and store the mapping in `column_names`.

    `partial_schema` declares types by normalized name; other columns stay strings. Name collisions are rejected.
    """
    header = read_header(spark, path, dialect)
    names = apply_naming_rule(header)
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(partial_schema)
    }
    require_columns(names, list(declared_types))
    Store(spark, output).replace(
        "column_names",
        literal_table(spark, zip(header, names), "header string, name string"),
    )
    fields = [
        StructField(old, declared_types.get(new, StringType()))
        for old, new in zip(header, names)
    ]
    return read_delimited(spark, path, StructType(fields), dialect).toDF(*names)


def load_workbooks(
    spark: SparkSession,
    path: str,
    schema: str,
    output: str | None = None,
    sheet: int | str = 0,
    from_file: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Load one sheet per workbook into the typed table `rows`, recording `unreadable` files and `unconverted` cells.

    `from_file` adds columns derived from the `file` column, such as an id embedded in the file name.
    """
    result = read_workbooks(spark, path, schema, sheet)
    rows = result.rows.withColumns(dict(from_file or {}))
    return Store(spark, output).replace_all(**result._replace(rows=rows)._asdict())[
        "rows"
    ]
