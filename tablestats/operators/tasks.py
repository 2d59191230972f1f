"""Apply NumPy functions to array-valued rows, such as model moments, row blocks or monthly series."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Maximum number of partial sums that a task combines for one key.
FAN_IN = 256

# A row can hold an entire block of a series, so a row limit alone does not bound Python worker memory.
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2**21

PARTIAL_SUMS_SCHEMA = "_part bigint, _sums array<array<double>>"

_SUM_PARTIALS_SQL = """reduce(slice(_all, 2, size(_all)), _all[0],
    (total, part) -> zip_with(total, part, (a, b) -> zip_with(a, b, (x, y) -> x + y)))"""


def unpack(cell: pa.Scalar):
    """Convert an Arrow scalar: numeric arrays to NumPy arrays, structs to dicts, struct arrays to record batches."""
    if not cell.is_valid:
        return None
    if isinstance(cell, pa.StructScalar):
        return {name: unpack(field) for name, field in cell.items()}
    if not isinstance(cell, pa.ListScalar):
        return cell.as_py()
    values = cell.values
    if pa.types.is_struct(values.type):
        return pa.RecordBatch.from_struct_array(values)
    if pa.types.is_list(values.type):
        return [unpack(element) for element in values]
    return (
        values.to_numpy(zero_copy_only=False)
        if pa.types.is_primitive(values.type)
        else values.to_pylist()
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit if unset. It stays set because Spark only reads it at query execution."""
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def _split_batch(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    """Split a batch evenly into chunks of at most `max_rows` rows and about `MAX_BATCH_BYTES` (minimum one row)."""
    num_chunks = max(
        1, -(-batch.num_rows // max_rows), round(batch.nbytes / MAX_BATCH_BYTES)
    )
    rows_per_chunk = max(1, -(-batch.num_rows // num_chunks))
    return (
        batch.slice(start, rows_per_chunk)
        for start in range(0, batch.num_rows, rows_per_chunk)
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[list[tuple]], Iterable[Iterable[tuple]]],
    input_cols: Sequence[str],
    schema: str,
    keep: Sequence[str] = (),
    chunk_rows: int = 256,
) -> DataFrame:
    """Apply `func` to `input_cols` in chunks of up to `chunk_rows` rows, or fewer if the rows are large.

    For each input row, `func` returns zero or more tuples matching `schema`, with NaN treated as null. The
    input row's `keep` columns are passed through to each output row.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(result_schema).types
    input_cols, keep, output_cols = (
        list(input_cols),
        list(keep),
        [*keep, *result_schema.names],
    )

    def process_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        results = [
            list(rows)
            for rows in func(
                list(zip(*(map(unpack, chunk[name]) for name in input_cols)))
            )
        ]
        source_indices = np.repeat(
            np.arange(chunk.num_rows), [len(rows) for rows in results]
        )
        if len(source_indices):
            columns = zip(*(row for rows in results for row in rows), strict=True)
            arrays = [
                pa.array(values, dtype, from_pandas=True)
                for values, dtype in zip(columns, arrow_types)
            ]
            yield pa.record_batch(
                [*(chunk[name].take(source_indices) for name in keep), *arrays],
                output_cols,
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, chunk_rows):
                yield from process_chunk(chunk)

    _configure_arrow_batch_size(df.sparkSession)
    source_df = df.select(*dict.fromkeys([*keep, *input_cols]))
    return source_df.mapInArrow(
        process_batches,
        StructType([*(source_df.schema[name] for name in keep), *result_schema]),
    )


def map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to the `input_cols` of one row at a time. See `map_chunks` for the output format."""
    return map_chunks(
        df, lambda rows: (func(*row) for row in rows), input_cols, schema, keep
    )


def sum_partials(
    partials_df: DataFrame, keys: Sequence[str], num_parts: int
) -> DataFrame:
    """Combine each key's partial sums. Rows follow `PARTIAL_SUMS_SCHEMA`, with `0 <= _part < num_parts`.

    Uses tree aggregation so that a key with many parts is still distributed across tasks.
    """
    while num_parts > 1:
        grouped = partials_df.groupBy(*keys, expr(f"_part DIV {FAN_IN}").alias("_part"))
        partials_df = grouped.agg(collect_list("_sums").alias("_all")).withColumn(
            "_sums", expr(_SUM_PARTIALS_SQL)
        )
        num_parts = -(-num_parts // FAN_IN)
    return partials_df.select(*keys, "_sums")
