"""A word-level FM-index over one shard, with vectorized phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications", 2000. For the
level-wise layout of the wavelet tree, see Claude and Navarro, "The wavelet matrix", 2012.
"""

import numpy as np

from logweir.llm.arrays import lengths_to_offsets, run_start_mask


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._blocks))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with all left children first."""

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(symbols.max() + 1)
        self._levels: list[tuple[int, BitVector, int]] = []
        for shift in reversed(range(int(alphabet[-1]).bit_length())):
            is_right = symbols & 1 << shift != 0
            children = [symbols.compress(~is_right), symbols.compress(is_right)]
            self._levels.append((shift, BitVector(is_right), len(children[0])))
            symbols = np.concatenate(children)
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for _, bits, left_size in self._levels:
            is_right = bits.get(positions)
            n_ones = bits.rank(positions)
            symbols = 2 * symbols + is_right
            positions = np.where(is_right, left_size + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, bits, left_size in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, left_size + n_ones, positions - n_ones
            )
        return positions


class FmIndex:
    """A phrase index over a text of positive symbols, stored as its Burrows-Wheeler transform.

    A row is an index into the suffix array, which is sampled every `sample_step` text positions.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_step == 0
        self._sampled = BitVector(is_sampled)
        self._positions = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, using backward search.

        Each phrase is a range of `symbols`. Negative symbols never match.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        in_alphabet = (symbols > 0) & (symbols < len(self._smaller) - 1)
        unknown_prefix_sums = lengths_to_offsets(~in_alphabet)
        high[unknown_prefix_sums[starts + lengths] > unknown_prefix_sums[starts]] = 0
        active = np.flatnonzero(high)
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[(lengths[active] >= step) & (low[active] < high[active])]
            symbol = symbols[starts[active] + lengths[active] - step]
            low[active] = self._smaller[symbol] + self._preceding.rank(
                symbol, low[active]
            )
            high[active] = self._smaller[symbol] + self._preceding.rank(
                symbol, high[active]
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end in a unique 0 sentinel.

    A suffix's rank is the first row of its group of ties. Only tied suffixes are sorted again.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        suffixes[rows] = tied
        ranks[tied] = np.maximum.accumulate(rows * is_run_start)
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = ranks[tied] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffixes
