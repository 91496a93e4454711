"""Detect and remove benchmark contamination in training text, using one FM-index per shard.

A shard is a few megabytes of whole documents within one task, so the corpus is read once and never shuffled, and
a passage that appears in every document causes no skew. The benchmark is tokenized once and written to shared
storage, and each shard streams it in blocks. It is neither collected nor broadcast, so it can be any size.

Adjacent sliding windows share a short anchor phrase. Anchors are looked up first, and a window is searched only
if its anchor matches, so items that do not appear in a shard need few lookups.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.llm.blocks import add_struct_column, map_blocks, text_column
from gatetake.llm.kernels.arrays import (
    sizes_to_offsets,
    parent_indices,
    ranges,
    find_true_spans,
    to_lists,
)
from gatetake.llm.kernels.fm_index import FmIndex
from gatetake.llm.kernels.words import (
    ALPHANUMERIC_LOWER_TABLE,
    split_words,
    sliding_windows,
)
from gatetake.storage import paths
from gatetake.storage.folders import Folder
from gatetake.storage.scratch import scratch_path

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20

_FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start: bigint, end: bigint>>, "
    "remainder string"
)
# One row per block of items. The words of item i are `numbers[offsets[i]:offsets[i + 1]]`, as vocabulary indices.
_ITEM_BLOCK_SCHEMA = "item_ids array<string>, offsets array<bigint>, numbers array<int>, vocabulary array<binary>"
_ITEM_BLOCK_BYTES = 8 << 20
_ANCHOR_WORDS = 4


def _encode_item_block(items: pa.RecordBatch) -> list[pa.ListArray]:
    words = split_words(items["text"], ALPHANUMERIC_LOWER_TABLE)
    return [
        to_lists([0, len(values)], values)
        for values in (items["item_id"], words.offsets, *words.numbered())
    ]


class _ShardIndex:
    """An FM-index over one shard of documents that tracks matched words across searches."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._words = split_words(texts, ALPHANUMERIC_LOWER_TABLE)
        word_ids, self._vocabulary = self._words.numbered()
        # End each document with a unique terminator so that matches cannot cross document boundaries.
        terminators = len(self._vocabulary) + np.arange(len(texts))
        symbols = np.insert(
            word_ids.astype(np.int64), self._words.offsets[1:], terminators
        )
        self._ends = self._words.offsets[1:] + np.arange(len(texts))
        self._index = FmIndex(symbols)
        self._cover_changes = np.zeros(len(symbols), np.int64)

    def _anchored(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the start positions whose `width`-word window has an anchor found in this shard."""
        size = min(_ANCHOR_WORDS, width)
        stride = width - size + 1
        n_unknown = sizes_to_offsets(symbols < 0)
        anchors = np.arange(0, len(symbols) - size + 1, stride)
        anchors = anchors[n_unknown[anchors] == n_unknown[anchors + size]]
        anchors = anchors[
            self._index.search(symbols, anchors, np.full(len(anchors), size))[1] > 0
        ]
        has_anchor = np.zeros(len(symbols), bool)
        has_anchor[np.maximum(anchors[:, None] - np.arange(stride), 0)] = True
        return has_anchor

    def search(self, block: pa.RecordBatch, width: int) -> pd.DataFrame:
        """Record all window matches for an `_ITEM_BLOCK_SCHEMA` block and return the (`doc`, `item_id`) pairs."""
        item_ids, offsets, word_ids, vocabulary = (
            column.flatten() for column in block.columns
        )
        symbols = (
            pc.index_in(vocabulary, self._vocabulary)
            .fill_null(-1)
            .take(word_ids)
            .to_numpy()
        )
        _, starts, lengths = sliding_windows(offsets.to_numpy(), width)
        is_candidate = (lengths < width) | self._anchored(symbols, width)[starts]
        starts = starts[is_candidate]
        lengths = lengths[is_candidate]
        first_rows, n_rows = self._index.search(symbols, starts, lengths)
        matches = np.flatnonzero(n_rows)

        # Deduplicate phrases shared by several items so that each is located only once.
        _, unique_indices, phrase_ids = np.unique(
            first_rows[matches] * (width + 1) + lengths[matches], True, True
        )
        unique_matches = matches[unique_indices]
        positions = self._index.locate(
            ranges(first_rows[unique_matches], n_rows[unique_matches])
        )
        hit_phrase_ids = parent_indices(n_rows[unique_matches])
        np.add.at(self._cover_changes, positions, 1)
        np.add.at(
            self._cover_changes, positions + lengths[unique_matches][hit_phrase_ids], -1
        )

        doc_phrases = pd.DataFrame(
            {"phrase": hit_phrase_ids, "doc": np.searchsorted(self._ends, positions)}
        )
        item_indices = np.searchsorted(offsets.to_numpy(), starts[matches], "right") - 1
        item_phrases = pd.DataFrame(
            {"phrase": phrase_ids, "item_id": item_ids.take(item_indices)}
        )
        return doc_phrases.drop_duplicates().merge(
            item_phrases.dropna().drop_duplicates()
        )[["doc", "item_id"]]

    def findings(self, benchmark: Iterable[pa.RecordBatch], width: int) -> tuple:
        """Compute the `_FINDINGS_SCHEMA` columns. `remainder` is null for documents with no matches."""
        pairs = set()
        for block in benchmark:
            pairs.update(
                self.search(block, width)
                .drop_duplicates()
                .itertuples(index=False, name=None)
            )
        item_ids = [[] for _ in range(len(self._texts))]
        for doc_index, item_id in sorted(pairs):
            item_ids[doc_index].append(item_id)

        starts, ends = find_true_spans(np.cumsum(self._cover_changes) > 0)
        doc_indices = np.searchsorted(self._ends, starts)
        bounds = np.stack(
            [
                self._words.starts[starts - doc_indices],
                self._words.ends[ends - doc_indices - 1],
            ],
            axis=1,
        )
        text_starts = self._words.text_starts[doc_indices, None]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(self._texts) + 1))
        spans = self._in_code_points(bounds) - self._in_code_points(text_starts)
        return (
            np.diff(self._words.offsets),
            np.bincount(doc_indices, ends - starts, len(self._texts)),
            pa.array(item_ids, pa.list_(pa.string())),
            to_lists(
                span_offsets,
                pa.StructArray.from_arrays(list(spans.T), ["start", "end"]),
            ),
            self._remainders(span_offsets, bounds - text_starts),
        )

    def _in_code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._words.data, np.uint8) & 0xC0 == 0x80
        )
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def _remainders(self, span_offsets: np.ndarray, bounds: np.ndarray) -> pa.Array:
        cleaned_texts = []
        for text, (first_span, end_span) in zip(
            self._texts.cast(pa.binary()), pairwise(span_offsets)
        ):
            if first_span == end_span:
                cleaned_texts.append(None)
                continue
            raw_bytes, splits = text.as_py(), [
                0,
                *bounds[first_span:end_span].ravel(),
                None,
            ]
            cleaned_texts.append(
                b"".join(
                    raw_bytes[start:end]
                    for start, end in zip(splits[0::2], splits[1::2])
                )
            )
        return pa.array(cleaned_texts, pa.binary()).view(pa.string())


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, width: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    spark = docs.sparkSession
    benchmark_path = paths.qualify(spark, scratch_path(spark, "benchmark"))
    items = benchmark.select(F.col("item_id").cast("string"), text_column())
    map_blocks(
        items, _encode_item_block, _ITEM_BLOCK_SCHEMA, _ITEM_BLOCK_BYTES
    ).write.parquet(benchmark_path)
    part_files = [
        name
        for name in paths.children(spark, benchmark_path)
        if name.startswith("part-")
    ]

    def read_item_blocks() -> Iterator[pa.RecordBatch]:
        folder = Folder(benchmark_path)
        for name in part_files:
            with folder.open(name) as stream:
                yield from pq.ParquetFile(stream).iter_batches(
                    batch_size=1, use_threads=False
                )

    def search_shard(block: pa.RecordBatch) -> tuple:
        return _ShardIndex(block["text"]).findings(read_item_blocks(), width)

    return add_struct_column(docs, search_shard, _FINDINGS_SCHEMA, shard_bytes)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Search each document's full text for the `width`-word windows of every benchmark item (`item_id`, `text`).

    Returns one row per document with `doc_id`, `n_words`, `n_hit` (words covered by any match), `item_ids` (the
    distinct matched ids as sorted strings) and the `spans` to remove. Spans are end-exclusive code point offsets,
    with overlapping and adjacent matches merged.

    An item shorter than `width` is treated as a single window. Null and empty texts have no words in either input.
    Items with a null id still match but are omitted from `item_ids`. Null and duplicate document ids are passed
    through, other columns are ignored, and an empty benchmark produces no matches.
    """
    annotated, findings_col = _with_findings(
        docs.select("doc_id", "text"), benchmark, width, shard_bytes
    )
    return annotated.select("doc_id", f"{findings_col}.*").drop("remainder")


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from `text`, preserving all other columns.

    Documents that lose all their words are dropped. Documents with no matches are unchanged, even if their text is
    null or empty.
    """
    annotated, findings_col = _with_findings(docs, benchmark, width, shard_bytes)
    findings = F.col(findings_col)
    retained_docs = annotated.where(
        (findings["n_hit"] == 0) | (findings["n_hit"] < findings["n_words"])
    )
    return retained_docs.withColumn(
        "text", F.coalesce(findings["remainder"], "text")
    ).drop(findings_col)
