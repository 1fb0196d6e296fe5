"""Text batches backed by flat arrays, and array utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_BYTES = [bytes([value]) for value in range(256)]
NOT_SPACE = np.array([not byte.isspace() for byte in _BYTES])
LETTER_OR_DIGIT = np.array([byte.isalnum() or not byte.isascii() for byte in _BYTES])


@dataclass(frozen=True)
class TextBatch:
    """Byte strings stored in a contiguous buffer. String `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, values: pa.Array) -> TextBatch:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the batch to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:stop].tobytes() for start, stop in pairwise(self.offsets)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.offsets)

    def lower(self) -> TextBatch:
        """Return a batch with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def split(
        self, is_word_byte: np.ndarray, breaks: np.ndarray | None = None
    ) -> WordBatch:
        """Split into maximal runs of bytes matching `is_word_byte`, never crossing string boundaries or `breaks`."""
        word_mask = is_word_byte[self.data]
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[
            self.offsets if breaks is None else np.append(self.offsets, breaks)
        ] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        stops = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        values = TextBatch(
            self.data[word_mask], lengths_to_offsets(stops - starts)
        ).to_arrow()
        return WordBatch(values, starts, stops, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordBatch:
    """Words and their byte ranges in a text batch. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    values: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges given by `starts` and `counts`, returning each element's range index and value."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(counts)[:-1])[range_ids],
    )


def iter_blocks(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group consecutive segments into blocks of at most `max_size` elements. An oversized segment gets its own block."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(find_segment_ids(offsets, offsets[start] + max_size)))
        yield slice(start, stop)
        start = stop


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
