"""Ragged arrays: variable-length rows in one flat array, for vectorized NumPy operations."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Ragged:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray], dtype: DTypeLike) -> Ragged:
        """Build a ragged array from one array per row."""
        return cls.of_lengths(
            np.concatenate([np.empty(0, dtype), *rows]), list(map(len, rows))
        )

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Ragged:
        """View each value of a string or binary column without nulls as a row of ``dtype``."""
        array = column.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stacked(cls, parts: Sequence[Ragged]) -> Ragged:
        """Concatenate the rows of one or more ragged arrays, in order."""
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=dtype), self.lengths)

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged.of_lengths(
            self.values.take(concat_ranges(starts, lengths), axis=0), lengths
        )

    def expand(self, table: Ragged) -> Ragged:
        """Replace each value with the row of ``table`` at that index."""
        rows = table.take(self.values)
        return Ragged(rows.values, rows.offsets[self.offsets])

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with ``ufunc``, such as ``np.add``. Empty rows yield 0."""
        result = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return result

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with the raw bytes of each row."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def factorize(values: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and inverse indices of integers below ``upper_bound``."""
    present = np.zeros(upper_bound, bool)
    present[values] = True
    distinct = np.flatnonzero(present)
    codes = np.empty(upper_bound, np.int64)
    codes[distinct] = np.arange(len(distinct))
    return distinct, codes.take(values)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def group_runs(values: np.ndarray) -> Ragged:
    """Group consecutive equal values into rows."""
    return Ragged(
        values, np.append(np.flatnonzero(mark_run_starts(values)), len(values))
    )


def iter_slices(column: pa.Array | pa.ChunkedArray, n_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``n_bytes`` to limit the size of temporary arrays.

    Always yields at least one slice and never splits a value.
    """
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ends = np.cumsum(pc.binary_length(array).to_numpy())
    boundaries = [0, *(np.flatnonzero(np.diff(ends // n_bytes)) + 1), len(array)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield array[start:end]


def iter_slices_with_cleanup(
    column: pa.Array | pa.ChunkedArray, n_bytes: int
) -> Iterator[pa.Array]:
    """Like ``iter_slices``, but release the memory of temporary arrays after the last slice."""
    yield from iter_slices(column, n_bytes)
    release_memory()


def iter_batch_slices(
    batches: Iterator[pa.RecordBatch], column_name: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with about ``n_bytes`` in the given column."""
    for batch in filter(len, batches):
        start = 0
        for column_slice in iter_slices_with_cleanup(batch[column_name], n_bytes):
            yield batch.slice(start, len(column_slice))
            start += len(column_slice)


def release_memory() -> None:
    """Return freed memory to the OS so that a reused Python worker does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
