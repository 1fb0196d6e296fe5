"""An FM-index over one shard's symbol sequence, with vectorized phrase search.

Based on Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet tree
is stored level by level, as in Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).
"""

import numpy as np

from adweave.llm.arrays import lengths_to_offsets

SAMPLE_RATE = 8


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """Supports access and rank queries over a symbol sequence, using one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            zero_bit_symbols = symbols.compress(~is_set)
            self._levels.append((BitVector(is_set), len(zero_bit_symbols)))
            symbols = np.concatenate([zero_bit_symbols, symbols.compress(is_set)])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus each symbol's rank before its position.

        `symbols` defaults to the symbols at `positions`. Levels partition by the least significant bit first,
        so the last level leaves the symbols sorted, and tracing a position through the levels yields this sum.
        """
        for bit, (bits, n_zeros) in enumerate(self._levels):
            ones_before = bits.rank(positions)
            positions = np.where(
                bits[positions] if symbols is None else symbols >> bit & 1,
                n_zeros + ones_before,
                positions - ones_before,
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive `symbols`, with a suffix array sampled every `sample_rate` symbols."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], int(text.max()) + 1)
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the occurrence count of each phrase `symbols[start:start + length]`.

        Uses backward search. Symbols that do not occur in the shard must be passed as negative values.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        cumulative_missing = lengths_to_offsets(symbols < 0)
        high[cumulative_missing[starts + lengths] > cumulative_missing[starts]] = 0
        n_matched, active = 0, np.arange(len(starts))
        while len(
            active := active[
                (low[active] < high[active]) & (lengths[active] > n_matched)
            ]
        ):
            n_matched += 1
            query_symbols = symbols[starts[active] + lengths[active] - n_matched]
            low[active], high[active] = self._transform.sorted_place(
                np.stack([low[active], high[active]]), query_symbols
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `text` must end with a unique 0 sentinel.

    The first pass sorts by as many symbols as fit in one integer. Later passes sort only tied suffixes.
    """
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_len = 63 // bits_per_symbol
    padded = np.concatenate([text, np.zeros(prefix_len, text.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = tied_suffixes = suffix_array[rows][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[tied_suffixes] = np.maximum.accumulate(
            np.where(is_group_start[:-1], rows, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        rows = rows[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array
