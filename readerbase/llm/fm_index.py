"""An FM-index (Ferragina and Manzini, 2000) over a shard's words, with batched phrase search."""

from __future__ import annotations

import numpy as np

from readerbase.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

END = 0
NO_SYMBOL = -1
SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of ones before it."""
        word = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return word & mask != 0, self._before[positions >> 6] + np.bitwise_count(
            word & (mask - 1)
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level (Claude and Navarro, 2012).

    Levels are partitioned starting from the least significant bit, so the leaves are sorted by
    symbol. Descending from a position with a symbol therefore gives the number of smaller symbols
    plus the rank of that symbol at the position, which is one backward search step (LF mapping).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def follow(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaf level using ``symbols``, by default the ones stored there."""
        for level, bit_vector in enumerate(self._levels):
            stored_bits, ranks = bit_vector.read(positions)
            go_right = stored_bits if symbols is None else symbols & (1 << level) != 0
            positions = np.where(go_right, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An index over symbols 1 to ``alphabet_size - 1``. Stores no text or full suffix array."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        text = np.append(symbols, END).astype(np.int32)
        suffixes = suffix_array(text, alphabet_size)
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1], alphabet_size)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's pattern index and start. Patterns are padded with ``NO_SYMBOL``."""
        active = np.arange(len(patterns))
        bounds = np.repeat([[0], [self._size]], len(patterns), axis=1)
        for column in patterns.T[::-1]:
            symbols = column[active]
            bounds = np.where(
                symbols == NO_SYMBOL, bounds, self._preceding.follow(bounds, symbols)
            )
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return active[lengths_to_segment_ids(counts)], self._locate(
            concat_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.follow(rows[~is_sampled])
        return positions


def suffix_array(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique ``END`` sentinel.

    Uses prefix doubling, where each round sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = alphabet_size.bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
