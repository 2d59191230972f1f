"""Read one sheet from each of many `.xlsx` workbooks into a single typed DataFrame.

Python workers parse the files into cell strings, which Spark then casts to the declared types.
"""

import io
import itertools
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    floor,
    get,
    inline,
    lit,
    struct,
    timestamp_add,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablestats.session import checkpoint, get_parallelism

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
)
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "from_1904": pa.bool_(),
        "cells": pa.list_(pa.string()),
        "strays": pa.list_(pa.struct({"index": pa.int32(), "text": pa.string()})),
        "error": pa.string(),
    }
)


class WorkbookIngestResult(NamedTuple):
    rows: DataFrame
    """`file` and the declared columns, for each row below the header."""
    unreadable: DataFrame
    """`file` and `error`, for each file that is not a valid workbook or is missing the sheet."""
    unconverted: DataFrame
    """`file`, `column_name` and `text` for each cell that fails to cast, contains an error such as `#N/A`, or
    is outside the declared columns. Extra columns are named by position, such as `column_27`."""


def _extract_text(element: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    return "".join(
        run.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for run in element.iterfind(path)
    )


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str], num_columns: int
) -> tuple[list, list]:
    """Return the declared columns' raw values, and (index, text) pairs for error cells and cells in extra columns."""
    cells = [None] * num_columns
    rejected_cells = []
    index = -1
    for cell in row.iterfind("{*}c"):
        index = _column_index(cell.attrib["r"]) if "r" in cell.attrib else index + 1
        cell_type = cell.get("t")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.iterfind("{*}is")))
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        if index < num_columns and cell_type != "e":
            cells[index] = value
        elif value:
            rejected_cells.append((index, value))
    return cells, rejected_cells


def _resolve_sheet_path(
    archive: zipfile.ZipFile, workbook: ElementTree.Element, sheet: int | str
) -> str:
    sheets = workbook.findall("{*}sheets/{*}sheet")
    entry = (
        sheets[sheet]
        if isinstance(sheet, int)
        else {element.get("name"): element for element in sheets}[sheet]
    )
    relationship_id = [
        value for name, value in entry.attrib.items() if name.endswith("}id")
    ][0]
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = {rel.get("Id"): rel.attrib["Target"] for rel in relationships}[
        relationship_id
    ]
    return posixpath.normpath(posixpath.join("/xl", target))[1:]


def _iter_sheet_records(
    file_name: str, content: bytes, sheet: int | str, num_columns: int
) -> Iterator[dict]:
    """Parse the sheet's XML incrementally and yield non-empty rows as records matching `_SHEET_ROW_SCHEMA`."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in workbook.iterfind("{*}workbookPr")
        )
        shared_strings = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared_strings = [
                _extract_text(item)
                for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            ]
        with archive.open(_resolve_sheet_path(archive, workbook, sheet)) as sheet_xml:
            for _, element in ElementTree.iterparse(sheet_xml):
                if element.tag.endswith("}row"):
                    cells, rejected_cells = _parse_row_cells(
                        element, shared_strings, num_columns
                    )
                    element.clear()
                    if rejected_cells or any(cell is not None for cell in cells):
                        yield {
                            "file": file_name,
                            "from_1904": from_1904,
                            "cells": cells,
                            "strays": rejected_cells,
                        }


def _cast_cell(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        number = text.try_cast("decimal(38,10)")
        return when(number == floor(number), number.try_cast(data_type))
    if not isinstance(data_type, (DateType, TimestampNTZType)):
        return text.try_cast(data_type)
    # Excel serial dates count days from 1904 or 1900. The 1900 system includes a nonexistent 29 February (day 60).
    serial = text.try_cast("double")
    days = serial + when(col("from_1904"), 1462).when(serial < 60, 1).otherwise(0)
    elapsed_ms = F.round(days * 86_400_000).try_cast("long")
    timestamp = timestamp_add(
        "millisecond", elapsed_ms, expr("TIMESTAMP_NTZ '1899-12-30'")
    )
    return when(serial.isNull(), text.try_cast(data_type)).when(
        days.between(0, 2_958_466), timestamp.cast(data_type)
    )


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: str,
    sheet: int | str = 0,
    header_rows: int = 1,
) -> WorkbookIngestResult:
    """Read a sheet, by name or zero-based index, from every file under `path`. Columns are matched by position."""
    fields = StructType.fromDDL(schema)
    num_columns = len(fields)

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file"].to_pylist(), batch["content"]):
                records = itertools.islice(
                    _iter_sheet_records(file_name, content.as_py(), sheet, num_columns),
                    header_rows,
                    None,
                )
                # Buffer the entire sheet before yielding, so a truncated file produces no partial data.
                try:
                    sheet_batches = [
                        pa.RecordBatch.from_pylist(rows, _SHEET_ROW_SCHEMA)
                        for rows in itertools.batched(records, 10_000)
                    ]
                except _CORRUPT_WORKBOOK_ERRORS as error:
                    sheet_batches = [
                        pa.RecordBatch.from_pylist(
                            [{"file": file_name, "error": repr(error)}],
                            _SHEET_ROW_SCHEMA,
                        )
                    ]
                yield from sheet_batches

    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("substring_index(path, '/', -1) AS file", "content")
    )
    # Coalesce, since Spark would otherwise launch a task for every few dozen files, however small they are.
    parsed_df = checkpoint(
        files_df.coalesce(2 * get_parallelism(spark)).mapInArrow(
            parse_workbooks, from_arrow_schema(_SHEET_ROW_SCHEMA)
        )
    )
    typed_columns = [
        _cast_cell(col("cells")[i], field.dataType).alias(field.name)
        for i, field in enumerate(fields)
    ]
    cast_failures = [
        struct(
            lit(i).alias("index"), when(column.isNull(), col("cells")[i]).alias("text")
        )
        for i, column in enumerate(typed_columns)
    ]
    unconverted_df = parsed_df.select(
        "file", inline(concat(array(*cast_failures), "strays"))
    ).where("trim(text) != ''")
    column_name = coalesce(
        get(lit(fields.names), "index"), expr("'column_' || (index + 1)")
    )
    return WorkbookIngestResult(
        rows=parsed_df.where("error IS NULL").select("file", *typed_columns),
        unreadable=parsed_df.where("error IS NOT NULL").select("file", "error"),
        unconverted=unconverted_df.select(
            "file", column_name.alias("column_name"), "text"
        ),
    )
