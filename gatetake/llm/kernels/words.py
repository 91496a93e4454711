"""Tokenization of a block of texts into words, shingles and code points."""

from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from gatetake.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    from_binaries,
    mix64,
    sizes_to_offsets,
    ranges,
    find_true_spans,
    to_binaries,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables for tokenization that map every separator to a space. Lowercasing applies to A-Z only.
WHITESPACE_TABLE = _make_separator_table(whitespace.encode())
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = _make_separator_table(
    bytes(range(128)).translate(None, (ascii_letters + digits).encode())
).lower()


def sliding_windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text window counts, window starts and lengths. A non-empty text shorter than `width` is one window."""
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return (
        counts,
        ranges(offsets[:-1], counts),
        np.repeat(np.minimum(n_words, width), counts),
    )


@dataclass(frozen=True)
class Words:
    """A tokenized block. Text i starts at byte `text_starts[i]` and spans words `offsets[i]` to `offsets[i + 1]`."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def spellings(self) -> pa.BinaryArray:
        word_bytes = np.frombuffer(self.data.translate(None, b" "), np.uint8)
        return to_binaries(sizes_to_offsets(self.ends - self.starts), word_bytes)

    def numbered(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words, returning their indices and the block's vocabulary."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across blocks. Short words are hashed eight bytes at a time."""
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            (u64_view[self.starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            chunk = u64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and 64-bit hashes of each text's shingles, including duplicates."""
        counts, window_starts, lengths = sliding_windows(self.offsets, width)
        word_hashes = np.append(self.hashes(), np.zeros(width, np.uint64))
        short_windows = np.flatnonzero(lengths < width)
        running_hashes = np.zeros(len(self.starts), np.uint64)
        short_hashes = np.zeros(len(short_windows), np.uint64)
        for i in range(width):
            running_hashes = mix64(
                running_hashes + word_hashes[i : i + len(running_hashes)]
            )
            short_hashes = np.where(
                lengths[short_windows] > i,
                running_hashes[window_starts[short_windows]],
                short_hashes,
            )
        hashes = running_hashes[window_starts]
        hashes[short_windows] = short_hashes
        return sizes_to_offsets(counts), hashes


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split all texts into words in one vectorized pass. Null texts produce no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    text_starts, raw = from_binaries(terminated, np.uint8)
    data = raw.tobytes().translate(translation_table) + b" " * 8
    starts, ends = find_true_spans(np.frombuffer(data, np.uint8) != _SPACE)
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def to_code_points(texts: pa.Array, lead: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and code points of the texts, each prefixed with `lead`. Nulls are treated as empty."""
    decoded = [
        lead + (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]
    return sizes_to_offsets([len(text) for text in decoded]), np.frombuffer(
        "".join(decoded).encode("utf-32-le"), "<u4"
    )
