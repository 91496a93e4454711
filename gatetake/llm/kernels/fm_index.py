"""An FM-index over a sequence of word ids (Ferragina and Manzini, 2000), with batched phrase search."""

import numpy as np

from gatetake.llm.kernels.arrays import flag_run_starts, sizes_to_offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties on each pass. The last symbol must be unique."""
    order = np.argsort(symbols)
    keys = symbols[order]
    tied = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    prefix_length = 1
    while len(tied):
        is_run_start = flag_run_starts(keys)
        rank[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        suffixes = order[tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._counts = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._counts[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._counts[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class FmIndex:
    """The Burrows-Wheeler transform stored as a wavelet tree, plus a suffix array sampled every `sample_rate` symbols.

    The tree is stored level by level as a wavelet matrix and splits on the least significant bit first. This puts the
    leaves in symbol order, so a single traversal yields a symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        bwt = symbols[suffixes - 1].astype(np.int32)
        for bit in range(int(symbols.max()).bit_length()):
            is_set = bwt & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping: find each suffix's row after prepending a symbol (by default, the preceding one)."""
        for bit, level in enumerate(self._levels):
            n_ones = level.rank(rows)
            is_set = level.at(rows) if symbols is None else symbols >> bit & 1
            rows = np.where(is_set, level.n_zeros + n_ones, rows - n_ones)
        return rows

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase, using backward search.

        Phrase i is `symbols[starts[i]:starts[i] + lengths[i]]`. Negative symbols never match.
        """
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            query_symbols = symbols[starts[active] + lengths[active] - n_matched]
            bounds[:, active] = self._step_back(bounds[:, active], query_symbols) * (
                query_symbols >= 0
            )
            active = active[
                (bounds[0, active] < bounds[1, active]) & (lengths[active] > n_matched)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by stepping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._step_back(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
