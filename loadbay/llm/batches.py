"""Helpers for vectorized processing of a partition in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

MAX_SLICE_BYTES = 2**20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose sizes exceed ``limit`` by at most one item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = run_starts(chunk_ids).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into a binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def flat_map_rows(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[..., Sequence[Sequence]],
    ddl: str,
) -> DataFrame:
    """Map each row to zero or more rows, copying ``passthrough_cols`` to each output row.

    ``func`` receives the row's remaining values, the first of which must be bytes. It returns one
    array or list per column in ``ddl``, all of the same length.
    """
    input_cols = [name for name in df.columns if name not in passthrough_cols]
    result_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def build_column(parts: Sequence[Sequence], dtype: pa.DataType) -> pa.Array:
        if isinstance(parts[0], np.ndarray):
            return pa.array(np.concatenate(parts), dtype)
        return pa.array([value for part in parts for value in part], dtype)

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_slice in slice_by_size(
                byte_sizes(batch[input_cols[0]]), MAX_SLICE_BYTES
            ):
                chunk = batch[chunk_slice]
                results = list(
                    map(func, *(chunk[name].to_pylist() for name in input_cols))
                )
                source_indices = np.repeat(
                    np.arange(len(results)), [len(result[0]) for result in results]
                )
                result_arrays = map(build_column, zip(*results), arrow_schema.types)
                passthrough_arrays = (
                    chunk[name].take(source_indices) for name in passthrough_cols
                )
                yield pa.record_batch(
                    [*passthrough_arrays, *result_arrays],
                    [*passthrough_cols, *arrow_schema.names],
                )

    return df.mapInArrow(
        map_batches,
        StructType([*(df.schema[name] for name in passthrough_cols), *result_schema]),
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that no key spans two output tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start or (
            buffered and len(keys) and buffered[-1][key][-1].as_py() != keys[0]
        ):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        if len(keys):
            buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)
