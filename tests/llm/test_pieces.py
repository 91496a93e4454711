import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gatetake.llm import queries
from gatetake.llm.kernels import merges
from gatetake.llm.kernels.arrays import GOLDEN_GAMMA, mix64
from gatetake.llm.pieces import decode_pieces, encode_pieces, load_vocabulary
from tests.llm.support import sorted_rows, table

MODEL_FILE = queries.tokenizer_file(queries.PIECE_MODEL)
LIBRARY = SentencePieceProcessor(model_file=MODEL_FILE)
VOCABULARY = load_vocabulary(MODEL_FILE)
SYLLABLES = [
    "the",
    "in",
    "tion",
    "re",
    " ",
    "  ",
    "\n",
    "é",
    "😀",
    "ing",
    "s",
    "<s>",
    "\x00",
    "1",
    "語",
]
TEXTS = [
    "",
    " ",
    "ends in a space ",
    "An  unremarkable\tsentence.",
    "there" * 200 + " " * 500 + "in" * 300,
    "".join(random.Random(0).choices(SYLLABLES, k=150_000)),
]


def brute_force(text, key, dropout):
    """Encode text with naive BPE-dropout, rescanning all adjacent symbol pairs for every merge."""

    def is_merge_dropped(start, left, right):
        salt = (
            key
            + start * GOLDEN_GAMMA
            + (LIBRARY.piece_to_id(left) << merges.ID_BITS | LIBRARY.piece_to_id(right))
        )
        return mix64(np.array([salt % 2**64], np.uint64))[0] / 2**64 < dropout

    symbols = list(enumerate(text and f" {text}".replace(" ", "▁"), start=1))
    while candidates := [
        (-LIBRARY.get_score(piece), pos)
        for pos, ((start, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if (piece := LIBRARY.piece_to_id(left + right)) > 258
        and not is_merge_dropped(start, left, right)
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [
            (symbols[pos][0], symbols[pos][1] + symbols[pos + 1][1])
        ]
    ids = []
    for _, piece in symbols:
        piece_id = LIBRARY.piece_to_id(piece)
        ids += (
            [piece_id]
            if piece_id
            else [LIBRARY.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]
        )
    return ids


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SYLLABLES), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.floats(0, 1),
)
def test_bpe_dropout_matches_brute_force(texts, dropout):
    offsets, ids = merges.encode(
        VOCABULARY, pa.array(texts), np.arange(len(texts)), dropout
    )
    expected = [brute_force(text, key, dropout) for key, text in enumerate(texts)]
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_bpe_dropout_matches_brute_force_on_long_runs():
    text = "there" * 55 + "." + "inter" * 53
    assert merges.encode(VOCABULARY, pa.array([text]), np.array([7]), 0.2)[
        1
    ].tolist() == brute_force(text, 7, 0.2)


def test_ids_match_sentencepiece_without_dropout(spark):
    encoded_df = encode_pieces(table(spark, enumerate(TEXTS)), VOCABULARY, dropout=0)
    assert sorted_rows(encoded_df) == [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in enumerate(LIBRARY.encode(TEXTS))
    ]


def test_round_trip_is_lossless_on_edge_cases(spark):
    rows = [
        *enumerate([*TEXTS, None, "▁ a literal▁mark"]),
        (None, "no id"),
        (3, TEXTS[3]),
    ]
    encoded_df = encode_pieces(table(spark, rows), VOCABULARY, dropout=0.3)
    assert sorted_rows(decode_pieces(encoded_df, VOCABULARY)) == sorted_rows(rows)
    assert all(row.lossless for row in encoded_df.collect())
    assert (
        decode_pieces(encode_pieces(table(spark, []), VOCABULARY), VOCABULARY).collect()
        == []
    )


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(spark):
    docs = table(
        spark,
        [
            (doc_id, "Internationalization is unquestionably interesting. " * 5)
            for doc_id in range(8)
        ],
    )
    baseline = sorted_rows(encode_pieces(docs, VOCABULARY, seed=1))
    assert (
        sorted_rows(encode_pieces(docs.repartition(5), VOCABULARY, seed=1)) == baseline
    )
    assert (
        len(
            {
                tuple(row[1])
                for row in baseline
                + sorted_rows(encode_pieces(docs, VOCABULARY, seed=2))
            }
        )
        == 16
    )


def test_decode_skips_control_tokens_and_replaces_invalid_bytes(spark):
    encoded_df = spark.createDataFrame(
        [(1, [1, 272, None, 258, 2])], "doc_id bigint, piece_ids array<int>"
    )
    assert sorted_rows(decode_pieces(encoded_df, VOCABULARY)) == [(1, "the\ufffd")]


def test_sentencepiece_decodes_query_output(spark, corpus):
    rows = (
        queries.piece_encoding(spark, corpus)
        .join(queries.read(spark, corpus, "documents"), "doc_id")
        .toArrow()
    )
    assert LIBRARY.decode(rows["piece_ids"].to_pylist()) == rows["text"].to_pylist()
    assert sum(rows["n_pieces"].to_pylist()) > 1.02 * sum(
        map(len, LIBRARY.encode(rows["text"].to_pylist()))
    )
