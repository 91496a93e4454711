"""Read and write token ids as seekable Zstandard files, with one frame per document for random access.

    <folder>/tokens-<range>-<number>.zst   little-endian ids, sorted by ascending doc_id across files
    <folder>/manifest/                     Parquet: each file's doc_id range, counts and start offset

Texts are range-partitioned by id and each task streams its own files. Writes are atomic and idempotent: a retried task
writes the same bytes under the same name. The manifest is committed last and is the source of truth for readers.
"""

import os
import struct
from collections.abc import Callable, Collection, Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatetake.llm.blocks import arrow_schema, iter_text_blocks, text_column
from gatetake.llm.kernels.arrays import (
    from_binaries,
    sizes_to_offsets,
    to_binaries,
    to_lists,
)
from gatetake.llm.kernels.seekable import FrameReader, FrameWriter
from gatetake.llm.kernels.words import WHITESPACE_TABLE, split_words
from gatetake.llm.shuffles import settings
from gatetake.storage import paths
from gatetake.storage.folders import Folder
from gatetake.storage.paths import Location

FILE_BYTES = 128 << 20

_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
# File metadata: bytes per token id and the number of leading documents with a null id, followed by the non-null ids.
_METADATA_FORMAT = "<II"
_BATCH_BYTES = 3 << 20
_MAX_CACHED_WORDS = 1 << 20
_ENCODE_CHUNK_BYTES = 1 << 16
_BATCH_TOKENS = 1 << 20
_MARKER = "~"
_SPACING_PROBE = " It's  12,5\tof\n\nthe\x0b\x0c\r tokens. "


def _encode_in_chunks(
    texts: pa.Array, encode: Callable[[list[str]], pa.BinaryArray]
) -> pa.BinaryArray:
    """Encode texts in small chunks, since the tokenizer needs about 100 times the input size in memory."""
    chunks = iter_text_blocks(
        [pa.record_batch({"text": texts.cast(pa.string())})], _ENCODE_CHUNK_BYTES
    )
    encoded_chunks = [
        encode(chunk["text"].to_numpy(zero_copy_only=False).tolist())
        for chunk in chunks
    ]
    return pa.chunked_array(encoded_chunks, pa.binary()).combine_chunks()


class _Encoder:
    """Encodes blocks of texts with the tokenizers library.

    If the tokenizer drops whitespace, a text's token ids are the concatenation of its words' ids. Each distinct word
    is then encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, id_type: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        text_ids, *word_ids = self._ids([_SPACING_PROBE, *_SPACING_PROBE.split()])
        (self._marker,) = self._ids([_MARKER])
        self._by_words = (
            text_ids == list(chain.from_iterable(word_ids)) and len(self._marker) == 1
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_apart(self, texts: list[str]) -> pa.BinaryArray:
        ids = pa.array(self._ids(texts), pa.list_(pa.int64()))
        return to_binaries(
            ids.offsets.to_numpy(), ids.values.to_numpy().astype(self._id_type)
        )

    def _encode_together(self, words: list[str]) -> pa.BinaryArray:
        """Encode words as one marker-delimited text to cut per-text overhead, unless a word contains the marker."""
        ids = np.array(self._ids([f" {_MARKER} ".join([*words, ""])])[0], self._id_type)
        marker_indices = np.flatnonzero(ids == self._marker[0])
        if len(marker_indices) != len(words):
            return self._encode_apart(words)
        return to_binaries(
            np.append(0, marker_indices - np.arange(len(words))),
            np.delete(ids, marker_indices),
        )

    def _encode_words(self, vocab: pa.BinaryArray) -> pa.BinaryArray:
        # Keep the oldest cache entries, since the words seen first tend to be the most frequent.
        cached_words = self._known_words[:_MAX_CACHED_WORDS]
        cached_ids = self._known_ids[:_MAX_CACHED_WORDS]
        vocab_idx = pc.index_in(cached_words, vocab).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocab), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        new_words = vocab.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached_words) + np.arange(len(new_words))
        self._known_words = pa.concat_arrays([cached_words, new_words])
        self._known_ids = pa.concat_arrays(
            [cached_ids, _encode_in_chunks(new_words, self._encode_together)]
        )
        return self._known_ids.take(cache_idx)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed bytes."""
        if not self._by_words:
            return _encode_in_chunks(texts, self._encode_apart).to_pylist()
        words = split_words(texts, WHITESPACE_TABLE)
        vocab_idx, vocab = words.numbered()
        word_offsets, ids = from_binaries(
            self._encode_words(vocab).take(vocab_idx), self._id_type
        )
        return to_binaries(word_offsets[words.offsets], ids).to_pylist()


def _write_file(
    folder: Folder,
    name: str,
    documents: Iterator[tuple[int | None, bytes]],
    id_bytes: int,
    file_bytes: int,
    level: int,
) -> dict:
    """Write documents until the file reaches `file_bytes`, and return its manifest row."""
    doc_ids, n_tokens = [], 0
    with folder.create(name) as stream:
        writer = FrameWriter(stream, level)
        for doc_id, token_ids in documents:
            writer.add(token_ids)
            doc_ids.append(doc_id)
            n_tokens += len(token_ids) // id_bytes
            if writer.n_bytes >= file_bytes:
                break
        non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
        writer.finish(
            struct.pack(_METADATA_FORMAT, id_bytes, len(doc_ids) - len(non_null_ids))
            + np.array(non_null_ids, "<i8").tobytes()
        )
        n_bytes = stream.tell()
    return {
        "file": name,
        "first_doc_id": min(non_null_ids, default=None),
        "last_doc_id": max(non_null_ids, default=None),
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
        "n_bytes": n_bytes,
    }


def read_manifest(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the manifest, one row per file. `start` is the total token count of all preceding files."""
    return spark.read.parquet(paths.join(folder, "manifest"))


def write_token_files(
    docs_df: DataFrame,
    folder: Location,
    tokenizer_file: Location,
    eos_id: int,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Tokenize each full text without special tokens, append `eos_id`, write the files and return their manifest.

    The tokenizer file is read on the driver and shipped to the executors. Fails if the folder already has a manifest.
    A null text is treated as empty and yields only `eos_id`; invalid UTF-8 is replaced with U+FFFD. Rows with a null
    id come first, and rows with duplicate ids are all written, in a deterministic order. Other columns are ignored,
    and empty input produces an empty manifest.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    root = paths.qualify(docs_df.sparkSession, folder)
    manifest_schema = arrow_schema(_MANIFEST_SCHEMA)

    def encode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        encoder = _Encoder(tokenizer_json, f"<u{id_bytes}")
        eos_bytes = eos_id.to_bytes(id_bytes, "little")
        for batch in batches:
            yield from zip(
                batch["doc_id"].to_pylist(),
                (ids + eos_bytes for ids in encoder.encode(batch["text"])),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Folder(root)
        documents = encode_partition(batches)
        for file_index, first_doc in zip(count(), documents):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
            row = _write_file(
                target, name, chain([first_doc], documents), id_bytes, file_bytes, level
            )
            yield pa.RecordBatch.from_pylist([row], manifest_schema)

    text = F.coalesce(F.make_valid_utf8(text_column()), F.lit("")).alias("text")
    keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        docs_df.select(F.col("doc_id").cast("bigint"), text)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    files_df = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    # Partitions of about the target file size avoid small files and improve each task's word cache hit rate.
    conf_overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_bytes,
        "spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES,
    }
    with settings(docs_df.sparkSession, conf_overrides):
        files_df.withColumn("start", start_offset).write.parquet(
            paths.join(folder, "manifest")
        )
    return read_manifest(docs_df.sparkSession, folder)


def _read_file(
    folder: Folder,
    name: str,
    start: int,
    requested_ids: np.ndarray | None,
    packed: bool,
) -> Iterator[dict]:
    with folder.open(name) as stream:
        reader = FrameReader(stream)
        id_bytes, n_null_ids = struct.unpack_from(_METADATA_FORMAT, reader.metadata)
        non_null_ids = np.frombuffer(
            reader.metadata, "<i8", offset=struct.calcsize(_METADATA_FORMAT)
        )
        doc_ids = np.pad(non_null_ids, (n_null_ids, 0))
        n_tokens = reader.sizes // id_bytes
        start_offsets = start + sizes_to_offsets(n_tokens)
        indices = (
            np.arange(len(doc_ids))
            if requested_ids is None
            else n_null_ids + np.flatnonzero(np.isin(non_null_ids, requested_ids))
        )
        batch_boundaries = (
            np.flatnonzero(np.diff(np.cumsum(n_tokens[indices]) // _BATCH_TOKENS)) + 1
        )
        for batch_indices in np.split(indices, batch_boundaries):
            token_ids = np.frombuffer(
                b"".join(reader.frames(batch_indices)), f"<u{id_bytes}"
            ).astype("<i4")
            yield {
                "doc_id": pa.array(
                    doc_ids[batch_indices], mask=batch_indices < n_null_ids
                ),
                "start": start_offsets[batch_indices],
                "n_tokens": n_tokens[batch_indices],
                "ids": (to_binaries if packed else to_lists)(
                    sizes_to_offsets(n_tokens[batch_indices]), token_ids
                ),
            }


def read_token_files(
    spark: SparkSession,
    folder: Location,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for the stored documents.

    If `doc_ids` is given, only the matching files and frames are read, and unknown ids are ignored. `ids` is an array,
    or little-endian 32-bit integers as bytes if `packed` is set. A frame checksum mismatch raises an error.
    """
    root = paths.qualify(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def should_read(file: dict) -> bool:
        if requested_ids is None or file["first_doc_id"] is None:
            return requested_ids is None
        return np.searchsorted(requested_ids, file["first_doc_id"]) < np.searchsorted(
            requested_ids, file["last_doc_id"], "right"
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Folder(root)
        for file in filter(
            should_read, chain.from_iterable(batch.to_pylist() for batch in batches)
        ):
            yield from map(
                pa.record_batch,
                _read_file(source, file["file"], file["start"], requested_ids, packed),
            )

    manifest_df = read_manifest(spark, folder)
    output_schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_files, output_schema
    )
