"""``mapInArrow`` helpers for running vectorized code on bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20
# Small enough for the arrays derived from one slice of text to fit in the CPU cache.
SLICE_BYTES = 1 << 18

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_OUTPUT_BATCH_ROWS = 2048


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map slices of whole rows, each about ``slice_bytes`` of ``text``, to ``schema`` columns using ``transform``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // slice_bytes
            )
            for offset, n_rows in zip(
                *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
            ):
                yield transform(batch.slice(offset, n_rows))

    return _map_columns(df, process_batches, schema)


def map_rows(
    df: DataFrame, transform: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``transform`` over the rows of ``df``. Intended for large rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield from _as_columns(
                result for row in _as_rows([batch]) for result in transform(row)
            )

    return _map_columns(df, process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group's rows through ``transform`` sorted by ``order``. ``applyInArrow`` does not guarantee order."""
    get_key = itemgetter(*keys)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, rows in groupby(_as_rows(batches), get_key):
            yield from _as_columns(iter(transform(rows)))

    return _map_columns(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_batches,
        schema,
    )


def _map_columns(df: DataFrame, process_batches: Callable, schema: str) -> DataFrame:
    # Spark's default batch size assumes small rows. Override it unless the user has set it explicitly.
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in process_batches(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _as_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        yield from (
            dict(zip(names, values)) for values in zip(*map(_as_values, batch.columns))
        )


def _as_values(column: pa.Array) -> Sequence:
    """Convert an Arrow column to Python values, using NumPy arrays for list columns with no null elements."""
    is_dense_list = pa.types.is_list(column.type) and not column.values.null_count
    return (
        column.to_numpy(zero_copy_only=False) if is_dense_list else column.to_pylist()
    )


def _as_columns(rows: Iterator[tuple]) -> Iterator[list]:
    while batch_rows := list(islice(rows, _OUTPUT_BATCH_ROWS)):
        yield list(zip(*batch_rows))
