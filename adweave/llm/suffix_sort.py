"""Suffix selection for a sparse suffix array, and suffix sorting and comparison within a bucket."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from adweave.llm.arrays import TextBatch, find_segment_ids

WORD_BYTES = 8
WINDOWS_PER_STEP = 1 << 15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_anchored_pieces(
    texts: TextBatch, window: int, prefix_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch-relative start, anchor and stop of each piece (a text's consecutive windows sharing an anchor).

    A window's anchor is its minimizer: the leftmost minimum-hash position with at least `prefix_length` bytes left
    in the window. It depends only on the window's content, so identical windows have the same anchor offset.
    """
    n_windows = len(texts.data) - window + 1
    n_candidates = window - prefix_length + 1
    words = _sliding_uint64_view(texts.data)
    previous_anchor = -1
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for start in range(0, n_windows, WINDOWS_PER_STEP):
        stop = min(start + WINDOWS_PER_STEP, n_windows) + n_candidates - 1
        packed_keys = (
            ~words[start:stop] * _HASH_MULTIPLIER & ~_POSITION_MASK
        ) | np.arange(start, stop, dtype=np.uint64)
        minimizers = (
            _sliding_minimum(packed_keys, n_candidates) & _POSITION_MASK
        ).view(np.int64)
        change_indices = np.flatnonzero(
            np.diff(minimizers, prepend=previous_anchor) != 0
        )
        starts.append(start + change_indices)
        anchors.append(minimizers[change_indices])
        previous_anchor = minimizers[-1]

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    text_indices = find_segment_ids(texts.offsets, anchors)
    stops = np.minimum(
        np.append(starts, n_windows)[1:] + window - 1, texts.offsets[text_indices + 1]
    )
    starts = np.maximum(starts, texts.offsets[text_indices])
    has_window = stops - starts >= window
    return starts[has_window], anchors[has_window], stops[has_window]


def hash_prefixes(
    texts: TextBatch, anchors: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Hash the `prefix_length` bytes starting at each anchor."""
    words = _sliding_uint64_view(texts.data)
    hashes = np.zeros(len(anchors), np.uint64)
    for offset in range(0, prefix_length, WORD_BYTES):
        hashes = (hashes ^ hashes >> 29 ^ words[anchors + offset]) * _HASH_MULTIPLIER
    return hashes.view(np.int64)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows, using Bentley and Sedgewick (1997) vectorized over unsorted ranges.

    Each range is partitioned three ways around a random pivot. Only rows equal to the pivot advance to the next key.
    """
    n_rows, n_keys = keys.shape
    range_starts = np.zeros(n_rows, np.int64)
    depth = np.zeros(n_rows, np.int64)
    pivots = np.zeros(n_rows, keys.dtype)
    active_rows = np.random.default_rng(0).permutation(n_rows)
    while len(active_rows):
        range_ids = range_starts[active_rows]
        values = keys[active_rows, depth[active_rows]]
        pivots[range_ids] = values
        partition = (values >= pivots[range_ids]).astype(np.int64) + (
            values > pivots[range_ids]
        )
        sizes = np.bincount(3 * range_ids + partition, minlength=3 * n_rows).reshape(
            n_rows, 3
        )
        range_starts[active_rows] += (partition > 0) * sizes[range_ids, 0] + (
            partition > 1
        ) * sizes[range_ids, 1]
        depth[active_rows] += partition == 1
        active_rows = active_rows[
            (sizes[range_ids, partition] > 1) & (depth[active_rows] < n_keys)
        ]
    return np.argsort(range_starts)


@dataclass(frozen=True)
class SortedStrings:
    """Each string's sort `rank`, and `common`: its longest common prefix (LCP) length with its predecessor, by rank."""

    rank: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int, indices: np.ndarray) -> np.ndarray:
        """Return equivalence class ids that group the strings at `indices` by their first `prefix_length` bytes."""
        return np.cumsum(self.common < prefix_length)[self.rank[indices]]

    def common_with_ends(self, lengths: np.ndarray) -> np.ndarray:
        """Return each string's LCP length with the first or last string in sort order, whichever is greater."""
        adjacent_lcp = self.common[1:]
        max_length = lengths.max()
        lcp_with_first = np.minimum.accumulate(np.append(max_length, adjacent_lcp))
        lcp_with_last = np.minimum.accumulate(
            np.append(adjacent_lcp, max_length)[::-1]
        )[::-1]
        return np.minimum(np.maximum(lcp_with_first, lcp_with_last)[self.rank], lengths)


def sort_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> SortedStrings:
    """Sort slices of `data` using 8-byte keys and compute their LCP array."""
    width = (int(lengths.max()) // WORD_BYTES + 1) * WORD_BYTES
    matrix = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    matrix *= np.arange(width) < lengths[:, None]
    order = multikey_quicksort(
        np.column_stack([matrix.view(">u8"), lengths.astype(np.uint64)])
    )
    matrix, lengths = matrix[order], lengths[order]
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return SortedStrings(np.argsort(order), np.append(0, lcp))


def find_bucket_duplicates(
    pieces: TextBatch, anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find windows that occur in multiple pieces of a bucket at the same offset from their anchors.

    Windows match if they are equal both from the anchor onward and before it. Returns three offsets
    into each piece: start, stop and boundary stop. Duplicate windows cover [start, stop), and there are
    none if start >= stop. Windows ending at or before the boundary stop may also occur in other buckets,
    because their bytes from the anchor onward are a prefix of the bucket's first or last suffix.
    """
    suffix_starts = pieces.offsets[:-1] + anchors
    suffix_lengths = pieces.lengths - anchors
    suffixes = sort_strings(pieces.data, suffix_starts, suffix_lengths)
    left_contexts = sort_strings(
        pieces.data[::-1], len(pieces.data) - suffix_starts, anchors
    )

    starts = pieces.lengths
    stops = np.zeros(len(pieces), np.int64)
    for anchor_offset in range(int(anchors.max()) + 1):
        candidates = np.flatnonzero(
            (anchors >= anchor_offset) & (suffix_lengths >= window - anchor_offset)
        )
        window_ids = suffixes.classes(
            window - anchor_offset, candidates
        ) << 32 | left_contexts.classes(anchor_offset, candidates)
        _, inverse, counts = np.unique(
            window_ids, return_inverse=True, return_counts=True
        )
        duplicates = candidates[counts[inverse] > 1]
        starts[duplicates] = anchors[duplicates] - anchor_offset
        stops[duplicates] = np.maximum(stops[duplicates], starts[duplicates] + window)
    return starts, stops, anchors + suffixes.common_with_ends(suffix_lengths)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), "<u8", data, strides=(1,))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
