"""Apply Python functions to the rows of each partition in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskspark.session import ship_package

_ROW_BATCH_SIZE = 256
_VALUE_BATCH_SIZE = 65_536


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator. Input and output rows are plain tuples."""
    arrow_schema = _ddl_to_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(func(_iter_tuples(batches)), _ROW_BATCH_SIZE):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Call ``func`` with each row's values, producing one output row per input row."""
    return map_partitions(df, lambda rows: (func(*row) for row in rows), schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Map each row to zero or more rows. For each output column, ``func`` returns an array or a scalar to repeat."""
    arrow_schema = _ddl_to_arrow_schema(df, schema)

    def build_record_batch(results: list) -> pa.RecordBatch:
        columns = (np.concatenate(chunks) for chunks in zip(*results))
        return pa.record_batch(
            [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema)
            ],
            arrow_schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in _iter_tuples(batches):
            buffer.append(np.broadcast_arrays(*func(*row)))
            buffer_size += len(buffer[-1][0]) + 1
            if buffer_size >= _VALUE_BATCH_SIZE:
                yield build_record_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield build_record_batch(buffer)

    return df.mapInArrow(process_partition, schema)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into a single array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def _ddl_to_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    ship_package(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                )
            )
