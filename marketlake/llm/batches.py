"""Helpers for running vectorised Python kernels over size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.functions.sql import identifier

# Kernels need working memory of about twenty times their input size.
MAX_CHUNK_BYTES = 3 << 20

# Takes one Arrow array per input column and returns the output columns by name.
Kernel = Callable[..., dict]


def map_chunks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to all columns of ``df``, chunk by chunk. The kernel may return any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                yield pa.RecordBatch.from_pydict(kernel(*chunk.columns), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def with_computed_columns(
    df: DataFrame, kernel: Kernel, schema: str, *input_exprs: str
) -> DataFrame:
    """Add the columns computed by a kernel, replacing any of the same name.

    The kernel must return one row per input row. Only ``input_exprs`` are sent to Python.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), names=list(input_exprs))
        outputs = [
            pa.RecordBatch.from_pydict(kernel(*chunk.columns), arrow_schema)
            for chunk in _split_batch(batch)
        ]
        return pa.concat_batches(outputs).to_struct_array()

    result_col = arrow_udf(apply_kernel, output_schema)(*map(expr, input_exprs))
    passthrough_cols = [
        identifier(name)
        for name in df.columns
        if name.lower() not in output_schema.names
    ]
    # Filters are not pushed down through a generator, so they never evaluate the kernel a second time.
    return df.select(*passthrough_cols, inline(array(result_col)))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows <= 1 or batch.nbytes <= MAX_CHUNK_BYTES:
        yield batch
    else:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated integers of the half-open ranges and the range index of each."""
    offsets = lengths_to_offsets(np.maximum(stops - starts, 0))
    range_ids = offsets_to_segment_ids(offsets)
    return np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids], range_ids


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flattened(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
