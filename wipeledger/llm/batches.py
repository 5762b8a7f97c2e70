"""How the corpus operators run NumPy and Arrow code inside tasks, a megabyte of text at a time."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Working arrays are many times larger than their text; at this size they stay in the processor's caches.
SLICE_SIZE = 2**20
MAX_BUFFERED_ROWS = 1024


class TaskLocal[T]:
    """A value that is too large to send, and that each task therefore builds on first use."""

    def __init__(self, build: Callable[[], T]):
        self._build = build

    @cached_property
    def value(self) -> T:
        return self._build()


def make_batch_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """A column function made of one that maps Arrow arrays to an array or list of the SQL type `returns`.

    Each slice's result is handed back at once, so a task never holds the results of a whole batch.
    It is marked non-deterministic only to stop the optimizer from running it once for each use of its result.
    """
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in _iter_slices(columns[0]):
                yield pa.array(
                    function(*(column[rows] for column in columns)), arrow_type
                )

    return F.arrow_udf(apply, data_type).asNondeterministic()


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Runs of whole rows with about SLICE_SIZE bytes or list items."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    filled = np.cumsum(measure(values).fill_null(0).to_numpy()) // SLICE_SIZE
    return (
        slice(*ends)
        for ends in pairwise([0, *(np.flatnonzero(np.diff(filled)) + 1), len(values)])
    )


def map_rows(
    frame: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], returns: str
) -> DataFrame:
    """Pass each partition through `function` as a stream of rows, of which few are held at a time."""
    schema = to_arrow_schema(DataType.fromDDL(returns))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            batch.slice(at, MAX_BUFFERED_ROWS)
            for batch in batches
            for at in range(0, len(batch), MAX_BUFFERED_ROWS)
        )
        held, size = [], 0
        for row in function(row for piece in pieces for row in piece.to_pylist()):
            held.append(row)
            size += sum(
                len(value) for value in row.values() if isinstance(value, str | bytes)
            )
            if size >= SLICE_SIZE or len(held) == MAX_BUFFERED_ROWS:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return frame.mapInArrow(apply, returns)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_segments(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of several runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and the lists' offsets. A null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `data` between neighbouring offsets, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_to_char_indices(data: bytes) -> np.ndarray:
    """For each byte of UTF-8, the number of the code point that it belongs to."""
    return np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80) - 1
