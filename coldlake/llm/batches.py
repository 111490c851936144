"""Apply Python functions to size-bounded blocks of Arrow batches, passing other columns through.

Spark sends 64 MB batches by default, and each task holds several off-heap copies of a batch.
These functions therefore lower the session's batch size unless it is explicitly configured.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldlake.functions.text import column

_BLOCK_BYTES = 2 * 1024 * 1024
_BLOCK_ROWS = 4096
_VARIABLE_LENGTH_TYPES = (bytes, str, np.ndarray)
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * _BLOCK_BYTES


def map_blocks(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Sequence[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Add the columns in ``output_ddl``, computed by ``func`` from one Arrow array per input.

    The first input must be binary or an array. It determines the block size: a few megabytes, or
    one row if that is larger. Output columns replace columns of the same name. Does not shuffle.
    """
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = [
        name for name in df.columns if name.lower() not in added_schema.names
    ]
    input_df = _with_positional_columns(
        df.select(*map(column, passthrough_cols), *input_cols)
    )
    schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *added_schema.fields]
    )
    num_passthrough = len(passthrough_cols)
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch, batch.column(num_passthrough)):
                results = func(*block.columns[num_passthrough:])
                yield pa.RecordBatch.from_arrays(
                    [*block.columns[:num_passthrough], *results], names
                )
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def map_values(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., tuple],
    output_ddl: str,
) -> DataFrame:
    """Like ``map_blocks``, but ``func`` maps one row's inputs to a tuple of output values."""
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def apply_per_row(*arrays: pa.Array) -> list[pa.Array]:
        results = map(func, *(array.to_pylist() for array in arrays))
        return _to_record_batch(list(results), schema).columns

    return map_blocks(df, input_cols, apply_per_row, output_ddl)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Map each partition's rows, in order, to any number of rows with schema ``output_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for result in func(_iter_rows(batches)):
            buffer.append(result)
            size += sum(
                len(value)
                for value in result
                if isinstance(value, _VARIABLE_LENGTH_TYPES)
            )
            if size >= _BLOCK_BYTES or len(buffer) >= _BLOCK_ROWS:
                yield _to_record_batch(buffer, schema)
                buffer, size = [], 0
        if buffer:
            yield _to_record_batch(buffer, schema)

    return _with_positional_columns(df).mapInArrow(process_batches, output_ddl)


def _with_positional_columns(df: DataFrame) -> DataFrame:
    """Rename columns by position, since Arrow functions do not support dots in column names."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.toDF(*(f"_{index}" for index in range(len(df.columns))))


def _split_batch(batch: pa.RecordBatch, payload: pa.Array) -> Iterator[pa.RecordBatch]:
    if pa.types.is_list(payload.type):
        sizes = (
            pc.list_value_length(payload).fill_null(0).to_numpy().astype(np.int64) * 4
        )
    else:
        sizes = pc.binary_length(payload).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // _BLOCK_BYTES, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def _iter_rows(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 512
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(array.to_pylist() for array in batch.slice(start, chunk_size).columns)
            )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = zip(zip(*rows), schema.types, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(*pair) for pair in typed_columns], schema=schema
    )
