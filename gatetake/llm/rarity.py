"""Global token ordering by approximate corpus frequency, rarest first.

Tokens are counted in a fixed number of hash slots, so the lookup table takes 4 MB regardless of corpus size and
needs no join. Hash collisions overestimate frequencies, but this only adds candidates: prefix filtering is exact
under any ordering, as long as all sets use the same one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from gatetake.llm.blocks import iter_text_blocks
from gatetake.llm.kernels.arrays import GOLDEN_GAMMA, mix64

LEVEL_SHIFT = 56
HASH_MASK = (1 << LEVEL_SHIFT) - 1
PART_RECORDS = 1 << 17

_SLICES, _SLICE_SLOTS = 1 << 10, 1 << 12
_SLOT_MASK = _SLICES * _SLICE_SLOTS - 1
_LEVELS_PER_DOUBLING = 6


def _compress_counts(counts: np.ndarray) -> bytes:
    """Byte-shuffle and compress counts. Most are small, so grouping bytes by significance improves compression."""
    return zstandard.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), level=1)


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view(np.uint32)
    )


def _levels(counts: np.ndarray) -> bytes:
    excess = np.maximum(counts - np.median(counts), 0)
    return (
        np.minimum(_LEVELS_PER_DOUBLING * np.log2(1 + excess), 255)
        .astype(np.uint8)
        .tobytes()
    )


def _compute_slice_levels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for slice_id, compressed in zip(
            batch["slice"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[slice_id] = totals.get(slice_id, 0) + _decompress_counts(
                compressed
            ).astype(np.int64)
    if totals:
        yield pa.record_batch(
            {"slice": list(totals), "levels": list(map(_levels, totals.values()))}
        )


@dataclass(frozen=True)
class Rarity:
    """Token frequency sketch. Each slot holds a level (0-255): the log-scaled excess of its count over the median."""

    levels: np.ndarray

    @classmethod
    def count(
        cls, texts: DataFrame, tokenize: Callable[[pa.Array], np.ndarray]
    ) -> "Rarity":
        """Count the 64-bit tokens in the `text` column, pre-aggregating each partition before the shuffle."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((_SLICES, _SLICE_SLOTS), np.uint32)
            for block in iter_text_blocks(batches):
                np.add.at(
                    counts.ravel(),
                    (tokenize(block["text"]) & _SLOT_MASK).view(np.int64),
                    np.uint32(1),
                )
            slice_ids = np.flatnonzero(counts.any(axis=1))
            yield pa.record_batch(
                {
                    "slice": slice_ids,
                    "counts": pa.array(
                        (_compress_counts(counts[i]) for i in slice_ids), pa.binary()
                    ),
                }
            )

        partial_counts = (
            texts.select("text")
            .mapInArrow(count_partition, "slice bigint, counts binary")
            .repartition("slice")
        )
        levels = np.zeros((_SLICES, _SLICE_SLOTS), np.uint8)
        for slice_id, level_bytes in partial_counts.mapInArrow(
            _compute_slice_levels, "slice bigint, levels binary"
        ).collect():
            levels[slice_id] = np.frombuffer(level_bytes, np.uint8)
        return cls(levels.ravel())

    def ranked(self, tokens: np.ndarray) -> np.ndarray:
        """Replace each token's top byte with its frequency level so that the rarest tokens sort first."""
        levels = self.levels.take((tokens & _SLOT_MASK).view(np.int64))
        return levels.astype(np.uint64) << LEVEL_SHIFT | tokens & HASH_MASK


def estimate_frequency(ranked_tokens: np.ndarray) -> np.ndarray:
    """Estimate the corpus frequency of each ranked token."""
    return (np.exp2(np.arange(256) / _LEVELS_PER_DOUBLING) - 1).astype(np.int64)[
        (ranked_tokens >> LEVEL_SHIFT).view(np.int64)
    ]


def n_parts(ranked_tokens: np.ndarray, part_records: int) -> np.ndarray:
    """Return the number of salt buckets each token needs to limit a bucket to roughly `part_records` postings."""
    return estimate_frequency(ranked_tokens) // part_records + 1


def salt_keys(
    ranked_tokens: np.ndarray, member_ids: np.ndarray, part_records: int
) -> np.ndarray:
    """Return salted shuffle keys that spread each frequent token's posting list across its buckets."""
    n_buckets = n_parts(ranked_tokens, part_records).view(np.uint64)
    return ranked_tokens + mix64(member_ids.view(np.uint64)) % n_buckets * GOLDEN_GAMMA
