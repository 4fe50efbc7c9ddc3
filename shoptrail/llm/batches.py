"""Feed Spark rows to the kernels in small batches, so that task memory scales only with the longest text."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from shoptrail.llm.kernels.arrays import find_run_bounds

BATCH_BYTES = 1 << 19


def text_or_empty(column: str = "text") -> Column:
    """Sanitize text for the kernels: null becomes an empty string and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def slice_by_bytes(column: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split a string or binary column into slices of about ``batch_bytes``. Individual values are never split."""
    # After freeing a block this large, glibc reuses memory for the kernels' temporary arrays instead of calling mmap.
    np.empty(30 << 20, np.uint8)
    sizes = pc.binary_length(column).to_numpy().astype(np.int64)
    bounds = find_run_bounds((np.cumsum(sizes) - sizes) // batch_bytes).tolist()
    return [slice(start, end) for start, end in zip(bounds, bounds[1:], strict=False)]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``batch_bytes`` of data in ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], batch_bytes):
            yield batch[row_slice]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans a batch boundary. Group sizes must be bounded."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_group_start := find_run_bounds(
            *(buffer[key].to_numpy() for key in keys)
        )[-2]:
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer is not None:
        yield buffer


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a kernel to the ``text`` column as an Arrow UDF. The kernel must return one value per row."""

    @arrow_udf(result_type)
    def kernel_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return kernel_udf(text_or_empty())


class _PickleWithCode:
    """A wrapper that unpickles to the wrapped value, even where the value's class is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleWithCode(model))
