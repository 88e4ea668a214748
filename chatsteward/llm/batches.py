"""Helpers for running NumPy code over Arrow batches on executors, in slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.sources.folders import OwnFolder
from chatsteward.sources.scratch import get_shared_dir

# Intermediate arrays take roughly 20x the memory of the input text.
SLICE_BYTES = 1 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    _distribute_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    _distribute_package(spark.sparkContext)
    return F.arrow_udf(apply, return_type)


def sliced_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF, slicing each batch so the first argument is about `SLICE_BYTES` per call."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*(array[rows] for array in arrays)) for rows in slices(arrays[0])]
        )

    return batch_udf(spark, apply, return_type)


def slices(values: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices covering about `n_bytes` of string or binary `values` each, without splitting any value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // n_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def chunk_slices(n_rows: int, chunk_size: int) -> Iterator[slice]:
    """Return consecutive slices of `chunk_size` rows, with a minimum size of one."""
    chunk_size = max(chunk_size, 1)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def from_binary(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert string or binary values to a flat numeric array and offsets into it. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def to_binary(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets. Inverse of `from_binary`."""
    offsets_buffer = pa.array(offsets * flat_values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(flat_values)]
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@cache
def _distribute_package(context: SparkContext) -> None:
    """Zip this package and ship it to executors when running from a source directory local to the driver."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    spark = SparkSession.active()
    staging_dir = OwnFolder(spark, get_shared_dir(spark), "library")
    archive_name = f"{Path(staging_dir.path).name}.zip"
    staging_dir.create(archive_name, zip_buffer.getvalue())
    staging_dir.remove_at_exit()
    context.addPyFile(staging_dir.address(archive_name))
