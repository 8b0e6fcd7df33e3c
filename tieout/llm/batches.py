"""Apply Python functions to Arrow batches in small slices to limit task memory usage."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.shipping import ship_library

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size, unless a limit is already set.

    Batches are held off-heap, once in the executor and again in its Python worker.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 3 // 4)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's batch slices. It must yield columns in `schema` order."""
    prepare_python_tasks(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in iter_slices(batch)
        ):
            yield pa.record_batch(list(columns), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Like `map_partitions`, but call `func` once per slice."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def iter_slices(batch: Rows) -> Iterator[Rows]:
    """Yield consecutive slices of `batch`, each at most SLICE_BYTES unless it is a single row."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        midpoint = len(batch) // 2
        yield from iter_slices(batch.slice(0, midpoint))
        yield from iter_slices(batch.slice(midpoint))
    elif len(batch):
        yield batch


def rows_to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Buffer a stream of rows into columnar batches of about SLICE_BYTES."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(map(sys.getsizeof, row))
        if buffer_bytes >= SLICE_BYTES:
            yield list(map(list, zip(*buffer)))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield list(map(list, zip(*buffer)))


def arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def lists_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `values` into `row_count` lists by their `row_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across the equal-length `columns`."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def distinct_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, value) pairs. Both must be in the range [0, 2**31)."""
    pairs = np.sort(row_indices.astype(np.int64) << 32 | values)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs.astype(np.int32)
