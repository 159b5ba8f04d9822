"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from casework.operators.lineage import new_checkpoint_path
from casework.session import set_conf_if_unset
from casework.sources.files import HadoopFiles

Batches = Iterator[pa.RecordBatch]

# Per-word arrays use many times more memory than the source text.
SLICE_BYTES = 2 * 1024 * 1024
# The JVM and Python hold several off-heap copies of each batch.
BATCH_BYTES = 5 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size if none is set."""
    set_conf_if_unset(spark, BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was imported from an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_checkpoint_path(spark, _PACKAGE_DIR.name)}.zip"
    HadoopFiles(spark).write_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on the workers."""

    def run_with_system_pool(batches: Batches) -> Batches:
        # Workers are reused across tasks. Sharing one allocator lets Arrow and NumPy reuse each
        # other's freed memory, and lets all of it be released when the task ends.
        pool = pa.system_memory_pool()
        pa.set_memory_pool(pool)
        yield from func(batches)
        pool.release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(wraps(func)(run_with_system_pool), schema)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``slice_bytes``. Texts are never split, so a slice may be larger."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    bounds = find_run_bounds((np.cumsum(sizes) - sizes) // slice_bytes)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def split_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Split each batch by applying ``text_slices`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], slice_bytes)
    )


def iter_sorted_groups(
    batches: Batches, keys: Sequence[str], max_bytes: int | None = None
) -> Batches:
    """Yield one batch per group of consecutive rows with equal numeric keys.

    A group that exceeds ``max_bytes`` is yielded in chunks. For many small groups this is much
    cheaper than ``applyInArrow``.
    """
    buffer: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(find_run_bounds(*key_columns).tolist()):
            key = [column[start] for column in key_columns]
            is_full = max_bytes and sum(chunk.nbytes for chunk in buffer) >= max_bytes
            if buffer and (key != current_key or is_full):
                yield pa.concat_batches(buffer) if buffer[1:] else buffer[0]
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column with one row per pair of consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by ``to_binary`` into its values and offsets."""
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(column) + 1, 4 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack a matrix into a binary column with one value per matrix row."""
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_from_binary(column: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Unpack a non-empty column created by ``matrix_to_binary`` into a matrix."""
    return from_binary(column, dtype)[0].reshape(len(column), -1)
