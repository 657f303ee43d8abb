"""Find long repeated substrings by sampling suffixes with winnowing and sorting them.

Each window of the target length selects an anchor: the start of its minimum-hash n-gram (Schleimer
et al., "Winnowing", 2003). Identical windows select the same relative position, so only suffixes
at anchors need sorting. An anchor's context is the span covered by the windows that selected it.
Each window belongs to exactly one context, and all its occurrences belong to contexts with the
same n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cupel.llm.ragged import (
    Ragged,
    iter_slices_with_cleanup,
    concat_ranges,
    mark_run_starts,
    group_runs,
)
from cupel.llm.suffix_sort import sort_suffixes
from cupel.llm.words import MULTIPLIER

ANCHORS_TYPE = "array<struct<gram long, offset int, length int, lead int, echo int>>"
SPANS_SCHEMA = "doc_id long, start long, end long"

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MULTIPLIER_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))


def find_anchors(contents: pa.Array, window_size: int, ngram_size: int) -> pa.Array:
    """Return the anchors, as ``ANCHORS_TYPE``, of byte strings at least ``window_size`` long.

    Each anchor has ``gram`` (its n-gram hash), the ``offset`` and ``length`` of its context, and
    ``lead`` (the number of context bytes before the anchor). Periodic text produces runs of
    identical contexts. Only the first of each run is returned, with ``echo`` set to the byte length
    of the whole run. For all other anchors, ``echo`` is 0.
    """
    chunks = iter_slices_with_cleanup(contents, 1 << 17)
    return pa.concat_arrays(
        [
            _find_chunk_anchors(Ragged.of_binary(chunk), window_size, ngram_size)
            for chunk in chunks
        ]
    )


def find_repeated_spans(contexts: pa.Table, window_size: int) -> pa.Table:
    """Return the spans, as ``SPANS_SCHEMA``, covered by windows that occur in multiple contexts.

    Each context has ``doc_id``, ``start``, ``gram``, ``lead`` and its bytes in ``content``. Suffixes
    are sorted both forward and backward from the anchors. A window starting ``lookback`` bytes
    before an anchor is repeated if another anchor matches that many bytes backward and the rest of
    the window forward, i.e. if the two are in the same prefix group in both suffix arrays.
    """
    contexts = contexts.sort_by("gram")
    content = Ragged.of_binary(contexts["content"])
    ngram_hashes = contexts["gram"].to_numpy()
    lead_lengths = contexts["lead"].to_numpy()
    anchor_positions = content.offsets[:-1] + lead_lengths
    forward = _build_suffix_matrix(
        content.values,
        anchor_positions,
        np.minimum(content.lengths - lead_lengths, window_size),
    )
    backward = _build_suffix_matrix(
        content.values[::-1], len(content.values) - anchor_positions, lead_lengths
    )
    sorted_forward, sorted_backward = (
        sort_suffixes(suffixes, ngram_hashes) for suffixes in (forward, backward)
    )

    min_lookback = np.full(len(anchor_positions), window_size)
    max_lookback = np.full(len(anchor_positions), -1)
    for lookback in range(lead_lengths.max() + 1):
        forward_group_ids = _assign_prefix_group_ids(
            *sorted_forward, window_size - lookback
        )
        window_ids = forward_group_ids * (
            len(anchor_positions) + 1
        ) + _assign_prefix_group_ids(*sorted_backward, lookback)
        duplicate_indices = _find_duplicate_indices(window_ids)
        min_lookback[duplicate_indices] = np.minimum(
            min_lookback[duplicate_indices], lookback
        )
        max_lookback[duplicate_indices] = lookback
    anchor_doc_offsets = contexts["start"].to_numpy() + lead_lengths
    columns = [
        contexts["doc_id"],
        anchor_doc_offsets - max_lookback,
        anchor_doc_offsets - min_lookback + window_size,
    ]
    return pa.table(columns, ["doc_id", "start", "end"]).filter(max_lookback >= 0)


def _find_chunk_anchors(
    contents: Ragged, window_size: int, ngram_size: int
) -> pa.Array:
    hashes = _hash_ngrams(contents.values, ngram_size)
    packed_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_starts = concat_ranges(
        contents.offsets[:-1], contents.lengths - window_size + 1
    )
    minimizer_runs = group_runs(
        _sliding_minimum(packed_keys, window_size - ngram_size + 1)[window_starts]
    )
    context_starts = window_starts[minimizer_runs.offsets[:-1]]
    lengths = minimizer_runs.lengths + window_size - 1
    anchor_positions = (
        minimizer_runs.values[minimizer_runs.offsets[:-1]] & _LOW_32_BITS_MASK
    ).astype(np.int64)
    row_indices = np.searchsorted(contents.offsets, context_starts, "right") - 1
    may_match_next = (
        (np.diff(row_indices) == 0)
        & (np.diff(hashes[anchor_positions]) == 0)
        & (np.diff(lengths) == 0)
    )
    run_lengths = _count_duplicate_contexts(
        contents.values, context_starts, lengths, may_match_next
    )

    int32_fields = np.array(
        [
            context_starts - contents.offsets[row_indices],
            lengths,
            anchor_positions - context_starts,
            run_lengths,
        ],
        np.int32,
    )
    field_names = ["gram", "offset", "length", "lead", "echo"]
    anchors = pa.StructArray.from_arrays(
        [hashes[anchor_positions].view(np.int64), *int32_fields], field_names
    )
    offsets = np.searchsorted(
        context_starts[run_lengths >= 0], contents.offsets
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, anchors.filter(run_lengths >= 0))


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the polynomial rolling hash, modulo 2^64, of the byte n-gram at each position."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * np.cumprod(np.full(len(data), MULTIPLIER)), out=prefix_sums[1:])
    hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    hashes[1:] *= np.cumprod(np.full(len(hashes) - 1, _MULTIPLIER_INVERSE))
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _count_duplicate_contexts(
    data: np.ndarray,
    context_starts: np.ndarray,
    lengths: np.ndarray,
    may_match_next: np.ndarray,
) -> np.ndarray:
    """Return the byte length of each run of identical contexts at the index of its first context.

    The remaining contexts in a run get -1, and contexts outside any run get 0.
    """
    run_bounds = np.flatnonzero(np.diff(may_match_next, prepend=False, append=False))
    run_lengths = np.zeros(len(context_starts), np.int64)
    for first, last in run_bounds.reshape(-1, 2):
        period = context_starts[first + 1] - context_starts[first]
        span = data[context_starts[first] : context_starts[last] + lengths[last]]
        if np.array_equal(span[period:], span[:-period]):
            run_lengths[first], run_lengths[first + 1 : last + 1] = len(span), -1
    return run_lengths


def _build_suffix_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    width = lengths.max() + 1
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return (suffixes + np.uint16(1)) * (np.arange(width) < lengths[:, None])


def _assign_prefix_group_ids(
    suffix_array: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Assign suffixes the same ID if and only if their first ``prefix_length`` symbols match."""
    group_ids = np.empty_like(suffix_array)
    group_ids[suffix_array] = np.cumsum(lcp < prefix_length)
    return group_ids


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    is_run_start = mark_run_starts(values[order])
    return order[~(is_run_start & np.append(is_run_start[1:], True))]
