"""Byte-pair encoding with dropout (Provilkov, Emelianenko and Voita, 2020), vectorized over a block of texts.

A merge queue holds a candidate for each pair of adjacent symbols that forms a vocabulary piece. The highest-scoring
candidate, leftmost on ties, is merged and produces two new candidates. A candidate whose keyed hash falls below the
dropout rate is dropped, and is only reconsidered if one of its two symbols changes.

Two characters that are not adjacent in any piece can never be merged. These boundaries split the text into
independent runs, mostly words, which are processed in lockstep.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from gatetake.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    from_binaries,
    mix64,
    sizes_to_offsets,
    ranges,
    find_runs,
    to_binaries,
)
from gatetake.llm.kernels.words import to_code_points

ID_BITS = 24
# Sentinel symbols for an out-of-vocabulary character and an empty position.
UNKNOWN = (1 << ID_BITS) - 1
_DELETED = UNKNOWN - 1

# A queue entry packs the rank into the high 32 bits and the position into the low 32, so the smallest merges next.
NO_RANK = 1 << 30
_POSITION_MASK = (1 << 32) - 1
_NO_ENTRY = NO_RANK << 32

# Lockstep merging scans the whole block for every step of the longest run, so runs longer than this get their own heap.
_LONG_RUN = 256

# Approximate number of symbols per merge queue. Input is split at run boundaries, even within a very long text.
_MERGE_QUEUE_SYMBOLS = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables. `pairs` holds `left << ID_BITS | right` for adjacent symbols that a piece may span.

    `merged` and `ranks` are aligned with `pairs` and end with a default for all other pairs; `NO_RANK` means no merge.
    """

    symbol_of_point: np.ndarray
    id_of_byte: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray
    spellings: pa.BinaryArray


class _MergeQueue:
    """Doubly linked list of symbols, indexed by start position, with the merge candidate that starts at each."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._salts = salts
        self._cutoff = int(dropout * (1 << 53))
        positions = np.arange(len(symbols))
        self._next = positions + 1
        self._previous = positions - 1
        self._entries = np.full(len(symbols), _NO_ENTRY)
        self._pairs = np.full(len(symbols), -1)
        self._offer(positions[:-1])

    def _offer(self, left: np.ndarray) -> None:
        keys = self._symbols[left] << ID_BITS | self._symbols[self._next[left]]
        self._pairs[left] = pairs = self._vocabulary.pairs.get_indexer(keys)
        is_dropped = (
            mix64(self._salts[left] + keys.view(np.uint64)) >> 11 < self._cutoff
        )
        self._entries[left] = (
            self._vocabulary.ranks[pairs] | is_dropped * NO_RANK
        ) << 32 | left

    def _merge(self, left: np.ndarray) -> np.ndarray:
        """Apply the merges at the given positions and return the positions of the new candidates."""
        right = self._next[left]
        successor = self._next[right]
        self._symbols[left] = self._vocabulary.merged[self._pairs[left]]
        self._symbols[right], self._entries[right] = _DELETED, _NO_ENTRY
        self._next[left], self._previous[successor] = successor, left
        candidates = np.concatenate([self._previous[left], left])
        self._offer(candidates)
        return candidates

    def _work_off_heaps(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        heaps = [
            sorted(self._entries[start : start + size].tolist())
            for start, size in zip(starts, sizes)
        ]
        while heaps:
            for heap in heaps:
                while (
                    heap[0] < _NO_ENTRY
                    and heap[0] != self._entries[heap[0] & _POSITION_MASK]
                ):
                    heapq.heappop(heap)
            heaps = [heap for heap in heaps if heap[0] < _NO_ENTRY]
            candidates = self._merge(
                np.array(
                    [heapq.heappop(heap) & _POSITION_MASK for heap in heaps], np.int64
                )
            )
            for heap, entry in zip(2 * heaps, self._entries[candidates].tolist()):
                heapq.heappush(heap, entry)

    def work_off(self) -> None:
        """Merge symbols in place until no candidates remain."""
        starts, sizes = find_runs(np.append(True, self._pairs[:-1] < 0))
        self._work_off_heaps(starts[sizes > _LONG_RUN], sizes[sizes > _LONG_RUN])
        starts = starts[sizes > 1]
        while len(starts):
            best = np.minimum.reduceat(self._entries, starts)
            active = np.flatnonzero(best < _NO_ENTRY)
            starts = starts[active]
            self._merge(best[active] & _POSITION_MASK)


def _find_next_run_start(
    vocabulary: Vocabulary, symbols: np.ndarray, position: int
) -> int:
    """Return the first run start at or after `position`."""
    for start in range(position, len(symbols), _LONG_RUN):
        window = symbols[start - 1 : start + _LONG_RUN]
        boundaries = np.flatnonzero(
            vocabulary.pairs.get_indexer(window[:-1] << ID_BITS | window[1:]) < 0
        )
        if len(boundaries):
            return start + boundaries[0]
    return len(symbols) - 1


def encode(
    vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as offsets and piece ids. Dropout is determined by the text's key, position and symbol pair."""
    # Prefix each text with a separator from the previous one, and the space SentencePiece prepends to non-empty text.
    offsets, code_points = to_code_points(texts, lead="  ")
    text_starts = offsets[:-1]
    sizes = np.diff(offsets)
    symbols = np.append(
        vocabulary.symbol_of_point.take(code_points, mode="clip").astype(np.int64),
        _DELETED,
    )
    symbols[text_starts] = symbols[text_starts[sizes == 2] + 1] = _DELETED
    salts = (
        np.repeat(keys.view(np.uint64), sizes)
        + ranges(0, sizes).view(np.uint64) * GOLDEN_GAMMA
    )
    start = 1
    while start < len(code_points):
        end = _find_next_run_start(vocabulary, symbols, start + _MERGE_QUEUE_SYMBOLS)
        _MergeQueue(
            vocabulary, symbols[start - 1 : end + 1], salts[start - 1 : end], dropout
        ).work_off()
        start = end

    positions = np.flatnonzero(symbols != _DELETED)
    ids = symbols[positions]
    widths = np.ones(len(positions), np.int64)
    unknown = code_points[positions[ids == UNKNOWN]]
    widths[ids == UNKNOWN] += np.searchsorted([0x7F, 0x7FF, 0xFFFF], unknown)
    ids = np.repeat(ids.astype(np.int32), widths)
    ids[ids == UNKNOWN] = vocabulary.id_of_byte[
        np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
    ]
    return sizes_to_offsets(widths)[np.searchsorted(positions, offsets)], ids


def decode(
    vocabulary: Vocabulary, offsets: np.ndarray, ids: np.ndarray | pa.Array
) -> pa.BinaryArray:
    """Decode each row's piece ids to bytes, removing the leading space added by `encode`."""
    piece_offsets, data = from_binaries(vocabulary.spellings.take(ids), np.uint8)
    decoded = to_binaries(piece_offsets[offsets], data)
    return pa.array(
        [text.removeprefix(b" ") for text in decoded.to_pylist()], pa.binary()
    )
