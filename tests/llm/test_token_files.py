import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from gatetake.llm import queries
from gatetake.llm.kernels.seekable import CorruptFile, FrameReader, FrameWriter
from gatetake.llm.token_files import read_token_files, write_token_files
from tests.llm.support import sorted_rows, table

WORDS = queries.tokenizer_file("word_bpe_49k.json")
BYTES = queries.tokenizer_file("byte_bpe_50k.json")

ROWS = [
    (None, "without an id"),
    (-5, None),
    (0, ""),
    (1, "It's ~ 12,5 €\tΟΔΟΣ İ é ́x\x00\x1c <|endoftext|>a <|ENDOFTEXT|> 😀\r\n  ~"),
    (2, "twice"),
    (2, "twice"),
    (3, " ".join(f"word{i}" for i in range(20_000))),
    *((doc_id, f"Document number {doc_id}.") for doc_id in range(4, 60)),
]


def expected_rows(rows, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    return [
        (row[0], offset, len(ids), ids)
        for row, ids, offset in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]


@pytest.mark.parametrize(
    "tokenizer_file, end_id, id_type", [(WORDS, 1, "<u2"), (BYTES, 70_000, "<u4")]
)
def test_round_trip_in_doc_id_order(spark, tmp_path, tokenizer_file, end_id, id_type):
    manifest_df = write_token_files(
        table(spark, ROWS[::-1]), tmp_path, tokenizer_file, end_id, file_bytes=100
    )
    expected = expected_rows(ROWS, tokenizer_file, end_id)
    assert sorted_rows(read_token_files(spark, tmp_path)) == sorted_rows(expected)

    files = sorted(tmp_path.glob("*.zst"))
    assert sorted_rows(manifest_df.select("file", "n_bytes")) == [
        (file.name, file.stat().st_size) for file in files
    ]
    concatenated = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, id_type).tolist() == [
        token for row in expected for token in row[3]
    ]


def test_only_requested_frames_are_decompressed(spark, tmp_path):
    write_token_files(table(spark, ROWS), tmp_path, WORDS, 1)
    # Simulate corruption inside the long document's frame.
    largest_file = max(tmp_path.glob("*.zst"), key=lambda file: file.stat().st_size)
    content = bytearray(largest_file.read_bytes())
    content[len(content) // 2] ^= 1
    largest_file.write_bytes(content)

    expected = [row for row in expected_rows(ROWS, WORDS, 1) if row[0] in (0, 2, 4, 59)]
    assert sorted_rows(
        read_token_files(spark, tmp_path, [59, 0, 2, 4, 1000])
    ) == sorted_rows(expected)
    assert read_token_files(spark, tmp_path, [-3]).collect() == []
    with pytest.raises(PythonException, match="CorruptFile"):
        read_token_files(spark, tmp_path, [3]).collect()


def test_corrupt_file_never_returns_wrong_content():
    stream = io.BytesIO()
    contents = [b"first frame", b"second " * 20]
    writer = FrameWriter(stream, level=3)
    for content in contents:
        writer.add(content)
    writer.finish(b"about")
    original = stream.getvalue()
    assert original.endswith(b"\x03\x00\x00\x00\x80\xb1\xea\x92\x8f")

    # Simulate corruption: truncate at every offset, and flip one bit in each byte in turn.
    bit_flipped = [
        original[:i] + bytes([original[i] ^ 4]) + original[i + 1 :]
        for i in range(len(original))
    ]
    for corrupted in [*(original[:end] for end in range(len(original))), *bit_flipped]:
        try:
            reader = FrameReader(io.BytesIO(corrupted))
            actual = reader.metadata, list(reader.frames(np.arange(2)))
        except CorruptFile:
            continue
        assert actual == (b"about", contents)


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path):
    assert write_token_files(table(spark, []), tmp_path, WORDS, 1).collect() == []
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(table(spark, ROWS), tmp_path, WORDS, 1)


def test_query_matches_tokenizers_library(spark, corpus):
    rows = sorted(
        pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
        .to_pandas()
        .values.tolist()
    )
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in expected_rows(rows, WORDS, 1)
    ]
    assert sorted_rows(queries.token_files(spark, corpus)) == sorted_rows(expected)
