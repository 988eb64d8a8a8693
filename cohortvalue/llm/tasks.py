"""Run Python functions in Spark tasks on size-bounded batches, regardless of the incoming Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortvalue.llm.kernels.arrays import bounded_slices

BATCH_BYTES = 2**20
BATCH_ROWS = 1024


def make_batch_udf(
    kernel: Callable[..., Sequence], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes one list per column.

    The first column must be non-null binary. Each call gets about ``batch_bytes`` of it, or a single oversized value.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).to_numpy() + 1
        results = [
            pa.array(
                kernel(*(column[batch_slice].to_pylist() for column in columns)),
                arrow_type,
            )
            for batch_slice in bounded_slices(sizes, batch_bytes)
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    return arrow_udf(run, spark_type).asNondeterministic()


def make_row_udf(kernel: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a row-at-a-time function. See ``make_batch_udf``."""
    return make_batch_udf(lambda *columns: list(map(kernel, *columns)), return_type)


def map_records(
    df: DataFrame, kernel: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each partition, streaming input and output rows as tuples."""
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batch_by_size(
            kernel(_iter_records(batches)), _estimate_record_bytes, BATCH_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(process_partition, spark_type)


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group items into batches, yielding each as soon as its total size reaches or exceeds ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int = BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most ``batch_size`` rows."""
    for batch in batches:
        yield from (
            batch.slice(offset, batch_size)
            for offset in range(0, len(batch), batch_size)
        )


def read_distributed_batches(
    files: Iterable[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Read files from ``frames.distribute_to_executors`` in a task, ``batch_size`` rows at a time, in a fixed order."""
    for name in files:
        with pq.ParquetFile(SparkFiles.get(name)) as file:
            yield from file.iter_batches(batch_size, use_threads=False)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _estimate_record_bytes(record: tuple) -> int:
    return sum(len(field) for field in record if isinstance(field, bytes)) + 32 * len(
        record
    )
