"""Helpers for applying NumPy and Arrow functions to a column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablestats.functions import as_column

CHUNK_SIZE = 2**21


def lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and the string offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_column(
    df: DataFrame,
    column: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append the columns in `schema` to the `keep` columns (all by default), replacing any with the same name.

    `func` receives `column` in chunks of consecutive rows and returns one sequence per new column. Each chunk has
    about `CHUNK_SIZE` bytes or elements and at least one full row. Only `column` and the kept columns are sent to
    Python workers.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = (
        (df if keep is None else df.select(*map(as_column, keep)))
        .drop(*added_schema.names)
        .schema
    )
    output_schema = StructType([*passthrough_schema, *added_schema])
    added_types = to_arrow_schema(added_schema).types
    output_names = output_schema.names

    def to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = sizes_to_offsets(lengths(batch.column(0)))[:-1] // CHUNK_SIZE
            for start, end in pairwise(
                [*np.unique(chunk_ids, return_index=True)[1], batch.num_rows]
            ):
                values, *passthrough = batch.slice(start, end - start).columns
                yield pa.record_batch(
                    [*passthrough, *map(to_arrow_array, func(values), added_types)],
                    output_names,
                )

    input_df = df.select(column, *map(as_column, passthrough_schema.names))
    return input_df.toDF(
        *(f"column_{index}" for index in range(len(passthrough_schema) + 1))
    ).mapInArrow(process_batches, output_schema)
