"""Cache a row of numbers for each word, with a lookup cost independent of the cache size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from cupel.llm.ragged import Ragged
from cupel.llm.words import MULTIPLIER

# Sized so that the arrays for one batch fit in the CPU cache.
_WORD_BATCH_SIZE = 1 << 16
# Words up to this length are uniquely identified by the prefix and suffix from ``_ends``.
_PREFIX_SUFFIX_BYTES = 15


class WordCache:
    """A direct-mapped cache with one word per slot. Words evicted by a collision are recomputed."""

    def __init__(self, dtype: DTypeLike, slot_bits: int = 21) -> None:
        self._slots = np.zeros(1 << slot_bits, np.int32)
        self._shift = np.uint64(64 - slot_bits)
        self._words = _RowBuffer(np.uint8)
        self._rows = _RowBuffer(dtype)
        self._ends, self._dtype = bytearray(16), dtype

    def __len__(self) -> int:
        return len(self._words.view())

    def expand(
        self,
        words: Ragged,
        boundaries: np.ndarray,
        compute: Callable[[pa.Array], Ragged],
    ) -> Ragged:
        """Concatenate the rows for the ``words`` between each pair of consecutive ``boundaries``.

        Words must be non-empty UTF-8. ``compute`` returns the rows for cache misses.
        """
        chunks = []
        offsets = np.empty(len(boundaries), np.int64)
        n_values = 0
        for start in range(0, len(words) + 1, _WORD_BATCH_SIZE):
            batch_offsets = words.offsets[start : start + _WORD_BATCH_SIZE + 1]
            batch = Ragged(
                words.values[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )
            word_ids = self._numbers(batch, compute)
            rows = Ragged.of_binary(self._rows.view().take(word_ids), self._dtype)
            in_batch = slice(
                *np.searchsorted(boundaries, [start, start + _WORD_BATCH_SIZE])
            )
            offsets[in_batch] = n_values + rows.offsets[boundaries[in_batch] - start]
            chunks.append(rows.values)
            n_values += len(rows.values)
        return Ragged(np.concatenate(chunks), offsets)

    def _numbers(
        self, words: Ragged, compute: Callable[[pa.Array], Ragged]
    ) -> np.ndarray:
        (prefixes, suffixes), word_bytes = _ends(words), _to_binary_array(words)
        slots = (_mix_bits(_mix_bits(prefixes) ^ suffixes) >> self._shift).view(
            np.int64
        )
        word_ids = self._slots.take(slots).astype(np.int64)
        cached_ends = (
            np.frombuffer(self._ends, np.uint64).reshape(-1, 2).take(word_ids, axis=0)
        )
        is_miss = (cached_ends[:, 0] != prefixes) | (cached_ends[:, 1] != suffixes)
        ambiguous_indices = np.flatnonzero(
            ~is_miss & (words.lengths > _PREFIX_SUFFIX_BYTES)
        )
        cached_words = self._words.view().take(word_ids[ambiguous_indices])
        is_miss[ambiguous_indices] = pc.not_equal(
            cached_words, word_bytes.take(ambiguous_indices)
        )
        miss_indices = np.flatnonzero(is_miss)
        encoded_misses = (
            word_bytes.take(miss_indices).cast(pa.string()).dictionary_encode()
        )
        word_ids[miss_indices] = len(self) + encoded_misses.indices.to_numpy()
        self._rows.extend(compute(encoded_misses.dictionary))
        self._words.extend(new_words := Ragged.of_binary(encoded_misses.dictionary))
        self._ends += np.column_stack(_ends(new_words)).tobytes()
        self._slots[slots[miss_indices]] = word_ids[miss_indices]
        return word_ids


class _RowBuffer:
    """A row buffer that grows in place. The first row is an empty sentinel for unused slots."""

    def __init__(self, dtype: DTypeLike) -> None:
        self._values = bytearray()
        self._offsets = bytearray(16)
        self._dtype = np.dtype(dtype)

    def view(self) -> pa.Array:
        """Return a zero-copy view of each row's bytes. Rows cannot be appended while it exists."""
        values = np.frombuffer(self._values, np.uint8)
        offsets = np.frombuffer(self._offsets, "i8")
        return _to_binary_array(Ragged(values, offsets))

    def extend(self, rows: Ragged) -> None:
        """Append ``rows``."""
        self._offsets += (
            rows.offsets[1:] * self._dtype.itemsize + len(self._values)
        ).tobytes()
        self._values += rows.values.astype(self._dtype).tobytes()


def _ends(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 8-byte prefix, and its length packed with a 7-byte suffix if longer."""
    padded = np.append(words.values, np.zeros(8, np.uint8))
    windows = np.ndarray(len(words.values), "<u8", padded, strides=1)
    lengths = words.lengths
    prefixes = windows[words.offsets[:-1]] << (8 * np.maximum(8 - lengths, 0)).view(
        np.uint64
    )
    suffixes = np.minimum(lengths, 255).view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    suffixes[long_indices] |= windows[words.offsets[1:][long_indices] - 8] & ~np.uint64(
        255
    )
    return prefixes, suffixes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * MULTIPLIER


def _to_binary_array(rows: Ragged) -> pa.Array:
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
