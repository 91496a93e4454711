"""The Zstandard seekable format: independent frames followed by a seek table with their sizes and checksums.

The seek table and the custom metadata frame before it are skippable frames, so any Zstandard tool decompresses a
file to the concatenated contents of its data frames.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from gatetake.llm.kernels.arrays import flag_run_starts, sizes_to_offsets, find_runs

# Magic numbers, flag and struct layouts defined by the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"

_READ_BYTES = 4 << 20


class CorruptFile(ValueError):
    """Raised when a file's seek table or one of its frames fails an integrity check."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER_FORMAT, magic, len(content)) + content


class FrameWriter:
    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = []
        self.n_bytes = 0

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )
        self.n_bytes += len(frame)

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        self._append(
            _pack_skippable_frame(
                _METADATA_MAGIC, struct.pack("<I", _checksum(metadata)) + metadata
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )


class FrameReader:
    """Random-access reader that loads the seek table and metadata on open and reads data frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        table_end = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        n_entries, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(table_end, struct.calcsize(_FOOTER_FORMAT))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFile("the file does not end in a seek table")
        table_start = table_end - n_entries * struct.calcsize(_ENTRY_FORMAT)
        entries = (
            np.frombuffer(self._read(table_start, table_end - table_start), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        self._offsets = sizes_to_offsets(entries[:, 0])
        self.sizes = entries[:-1, 1]
        self._checksums = entries[:-1, 2]
        if self._offsets[-1] != table_start - struct.calcsize(_HEADER_FORMAT):
            raise CorruptFile("the seek table does not add up to the file's size")
        payload = self._read(self._offsets[-2], entries[-1, 0])[
            struct.calcsize(_HEADER_FORMAT) :
        ]
        self.metadata = payload[4:]
        if payload[:4] != struct.pack("<I", _checksum(self.metadata)):
            raise CorruptFile("the metadata fails its checksum")

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFile("the file is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)

    def frames(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the verified contents of the frames at the given ascending indices, coalescing adjacent reads."""
        decompressor = zstandard.ZstdDecompressor()
        starts = self._offsets[indices]
        ends = self._offsets[indices + 1]
        for first, count in zip(
            *find_runs(
                flag_run_starts(indices - np.arange(len(indices)))
                | flag_run_starts(starts // _READ_BYTES)
            )
        ):
            base = starts[first]
            buffer = self._read(base, ends[first + count - 1] - base)
            for i, frame_index in enumerate(indices[first : first + count], first):
                try:
                    content = decompressor.decompress(
                        buffer[starts[i] - base : ends[i] - base]
                    )
                except zstandard.ZstdError as error:
                    raise CorruptFile(
                        f"frame {frame_index} cannot be decompressed"
                    ) from error
                if (len(content), _checksum(content)) != (
                    self.sizes[frame_index],
                    self._checksums[frame_index],
                ):
                    raise CorruptFile(f"frame {frame_index} fails its checksum")
                yield content
