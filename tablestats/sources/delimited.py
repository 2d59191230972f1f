"""Read and write comma, semicolon, tab or space delimited text, with configurable encoding and decimal mark."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    date_format,
    lit,
    posexplode,
    raise_error,
    replace,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablestats.functions import as_column
from tablestats.functions.dates import parse_short_year_date
from tablestats.session import materialize
from tablestats.sources.store import writer_with_success_marker

_CORRUPT_RECORD_COLUMN = "_malformed"


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited files. Each file has a header, and embedded quotes are escaped by doubling."""

    separator: str = ","
    decimal_mark: str = "."
    null_text: str = "NA"
    encoding: str = "UTF-8"
    multiline: bool = False
    """Whether quoted fields may contain line breaks. Enabling this makes files non-splittable."""
    short_years_from: int | None = None
    """Start year of the 100-year window for `M/d/yy` dates. If None, dates use ISO format."""

    def options(self) -> dict:
        return {
            "sep": self.separator,
            "nullValue": self.null_text,
            "encoding": self.encoding,
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


class IngestResult(NamedTuple):
    rows: DataFrame
    """Well-formed records cast to the schema. Values that fail to cast are null."""
    malformed: DataFrame
    """`file` and `record` for each record with too few or too many fields."""
    unconverted: DataFrame
    """`file`, `column_name` and `text` for each value that fails to cast to its column's type."""


def _build_csv_reader(spark: SparkSession, dialect: Dialect) -> DataFrameReader:
    """Build a reader that fails if a file's header does not match the schema (case-insensitive)."""
    return spark.read.options(
        **dialect.options(), multiLine=dialect.multiline, enforceSchema=False
    )


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _cast_field(field: StructField, dialect: Dialect) -> Column:
    raw_value = as_column(field.name)
    if isinstance(field.dataType, DateType) and dialect.short_years_from is not None:
        return parse_short_year_date(raw_value, dialect.short_years_from)
    if isinstance(field.dataType, FractionalType) and dialect.decimal_mark != ".":
        # A period may be a thousands separator in this dialect, so it must not be parsed as the decimal mark.
        raw_value = when(
            ~raw_value.contains("."),
            replace(raw_value, lit(dialect.decimal_mark), lit(".")),
        )
    return raw_value.try_cast(field.dataType)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read files with a declared schema, failing on bad records or values. Use `ingest_delimited` to quarantine them."""

    def cast_or_raise(field: StructField) -> Column:
        raw_value = as_column(field.name)
        file_name = col("_metadata.file_name")
        error_message = concat(
            file_name,
            lit(f": {field.name} is no {field.dataType.simpleString()}: "),
            raw_value,
        )
        return coalesce(
            _cast_field(field, dialect),
            when(trim(raw_value) != "", raise_error(error_message)),
        )

    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = (
        _build_csv_reader(spark, dialect)
        .schema(_to_string_schema(schema))
        .csv(path, mode="FAILFAST")
    )
    return raw_df.select(*(cast_or_raise(field).alias(field.name) for field in schema))


def ingest_delimited(
    spark: SparkSession, path: str, schema: str, dialect: Dialect = Dialect()
) -> IngestResult:
    """Parse files once and return the typed rows, malformed records and cast failures separately."""
    fields = StructType.fromDDL(schema)
    reader = _build_csv_reader(spark, dialect).schema(
        _to_string_schema(fields).add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    raw_df = reader.csv(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    typed_cols = [_cast_field(field, dialect).alias(field.name) for field in fields]
    converted = raw_df.select(
        "*",
        struct(*typed_cols).alias("_row"),
        col("_metadata.file_name").alias("_file"),
    )
    failure_cols = [
        when(col("_row")[name].isNull(), as_column(name)).alias(name)
        for name in fields.names
    ]
    parsed = materialize(
        converted.select(
            "_file",
            _CORRUPT_RECORD_COLUMN,
            "_row",
            struct(*failure_cols).alias("_failed"),
        )
    )
    well_formed = parsed.where(col(_CORRUPT_RECORD_COLUMN).isNull())
    cast_failures = (
        well_formed.selectExpr("_file", "_failed.*")
        .dropna(thresh=2)
        .unpivot("_file", None, "column_name", "text")
    )
    return IngestResult(
        rows=well_formed.select("_row.*"),
        malformed=parsed.selectExpr(
            "_file AS file", f"{_CORRUPT_RECORD_COLUMN} AS record"
        ).where("record IS NOT NULL"),
        unconverted=cast_failures.dropna().withColumnRenamed("_file", "file"),
    )


def read_header(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> list[str]:
    """Return the raw header, including duplicate and empty column names."""
    header_row = (
        _build_csv_reader(spark, dialect)
        .options(header=False, nullValue="")
        .csv(path)
        .first()
    )
    return [name or "" for name in header_row or ()]


def infer_schema(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> StructType:
    """Infer the narrowest type that all values in each column can be cast to. All-null columns are typed as void."""
    decimal_mark = re.escape(dialect.decimal_mark)
    iso_date = r"\d{4}-\d\d-\d\d"
    patterns = {
        LongType(): r"[+-]?\d{1,18}",
        DoubleType(): rf"[+-]?(\d+({decimal_mark}\d*)?|{decimal_mark}\d+)([eE][+-]?\d+)?",
        DateType(): (
            iso_date if dialect.short_years_from is None else r"\d\d?/\d\d?/\d\d"
        ),
        TimestampNTZType(): rf"{iso_date}[ T]\d\d:\d\d:\d\d(\.\d+)?",
        BooleanType(): "(?i:true|false)",
    }
    raw_df = _build_csv_reader(spark, dialect).csv(path)
    cells = raw_df.select(posexplode(array(*map(as_column, raw_df.columns)))).where(
        "col IS NOT NULL"
    )

    def can_cast_all(data_type: DataType) -> Column:
        # Check the regex first to avoid the cost of an internal Spark exception for every failed cast.
        is_castable = _cast_field(StructField("col", data_type), dialect).isNotNull()
        return bool_and(
            when(
                col("col").rlike(rf"\A{patterns[data_type]}\z"), is_castable
            ).otherwise(False)
        )

    narrowest_type_index = coalesce(
        *(
            when(can_cast_all(data_type), index)
            for index, data_type in enumerate(patterns)
        ),
        lit(len(patterns)),
    )
    type_index_by_pos = dict(cells.groupBy("pos").agg(narrowest_type_index).collect())
    types = [*patterns, StringType(), NullType()]
    return StructType(
        [
            StructField(name, types[type_index_by_pos.get(pos, -1)])
            for pos, name in enumerate(raw_df.columns)
        ]
    )


def find_schema_conflicts(
    inferred: StructType, declared: str
) -> list[tuple[str, str | None, str | None]]:
    """Return (name, inferred type, declared type) for columns that are incompatible or missing from either schema."""
    inferred_types = {field.name.lower(): field.dataType for field in inferred}
    declared_types = {
        field.name.lower(): field.dataType for field in StructType.fromDDL(declared)
    }

    def is_compatible(name: str) -> bool:
        if name not in inferred_types or name not in declared_types:
            return False
        is_numeric_cast = inferred_types[name] == LongType() and isinstance(
            declared_types[name], NumericType
        )
        return (
            is_numeric_cast
            or inferred_types[name] in (declared_types[name], NullType())
            or declared_types[name] == StringType()
        )

    return [
        (
            name,
            *(
                types[name].simpleString() if name in types else None
                for types in (inferred_types, declared_types)
            ),
        )
        for name in {**declared_types, **inferred_types}
        if not is_compatible(name)
    ]


def write_delimited(df: DataFrame, path: str, dialect: Dialect = Dialect()) -> None:
    """Write one file per partition to a new directory, in a format compatible with `read_delimited`.

    Characters unsupported by the encoding are written as `?`, and Spark's parser drops NUL characters
    adjacent to a quote or a line break.
    """

    def format_field(field: StructField) -> Column:
        value = as_column(field.name)
        if (
            isinstance(field.dataType, DateType)
            and dialect.short_years_from is not None
        ):
            return date_format(value, "M/d/yy")
        if isinstance(field.dataType, FractionalType):
            return replace(value.cast("string"), lit("."), lit(dialect.decimal_mark))
        return value

    formatted = df.select(
        *(format_field(field).alias(field.name) for field in df.schema)
    )
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    format_options = {
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": f"{timestamp_format}XXX",
    }
    writer_with_success_marker(formatted).options(
        **dialect.options(), **format_options, quoteAll=dialect.multiline
    ).csv(path)
