"""SentencePiece encoding with seeded BPE dropout, and decoding. Both run in a single pass without a shuffle.

Each merge is dropped based on a hash of the seed, the document id, the position and the two pieces. Segmentation is
therefore deterministic across partitionings and task retries. Change the seed to get a different segmentation, for
example for the next epoch.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gatetake.llm.blocks import map_blocks, text_column
from gatetake.llm.kernels.arrays import sizes_to_offsets, to_lists
from gatetake.llm.kernels.merges import (
    ID_BITS,
    NO_RANK,
    UNKNOWN,
    Vocabulary,
    decode,
    encode,
)
from gatetake.storage.paths import Location

_SPACE_MARK = "▁"

# Whitespace, a ligature, a full-width letter and an unassigned code point, to detect models that normalise input.
_PROBE_TEXT = " The  ﬁrst Ａ unhappiness,\ttokenization 2024\n\U0003fffd "


def load_vocabulary(model_file: Location) -> Vocabulary:
    """Load a SentencePiece BPE model from a local file. Its lookup tables are shipped to executors with the job.

    The model must support lossless encoding: it needs byte fallback and must not normalise its input.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    piece_bytes, piece_to_id, byte_to_id = [], {}, {}
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if model.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:5]))
            byte_to_id[piece_bytes[-1]] = piece_id
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_bytes.append(b"")
        else:
            piece_bytes.append(piece.encode())
            piece_to_id[piece] = piece_id
    if len(byte_to_id) < 256:
        raise ValueError(f"{model_file} has no byte fallback")

    char_ids = {
        ord(piece): piece_id
        for piece, piece_id in piece_to_id.items()
        if len(piece) == 1
    }
    code_point_to_id = np.full(max(char_ids) + 2, UNKNOWN, np.int32)
    code_point_to_id[list(char_ids)] = list(char_ids.values())
    bigrams = {pair for piece in piece_to_id for pair in pairwise(piece)}
    splits = {
        (piece[:pos], piece[pos:])
        for piece in piece_to_id
        for pos in range(1, len(piece))
    }
    merges = {
        piece_to_id[left] << ID_BITS
        | piece_to_id[right]: piece_to_id.get(left + right, -1)
        for left, right in bigrams | splits
        if left in piece_to_id and right in piece_to_id
    }
    merged_ids = np.array([*merges.values(), -1])
    _, id_to_rank = np.unique(
        [-model.get_score(piece_id) for piece_id in range(len(piece_bytes))],
        return_inverse=True,
    )
    vocabulary = Vocabulary(
        symbol_of_point=code_point_to_id,
        id_of_byte=np.array(
            [piece_id for _, piece_id in sorted(byte_to_id.items())], np.int32
        ),
        pairs=pd.Index(list(merges)),
        merged=merged_ids,
        ranks=np.where(merged_ids < 0, NO_RANK, id_to_rank[merged_ids]),
        spellings=pa.array(piece_bytes, pa.binary()),
    )
    if encode(vocabulary, pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), 0.0)[
        1
    ].tolist() != model.encode(_PROBE_TEXT):
        raise ValueError(
            f"{model_file} is not a merge-type model, or it normalises its input"
        )
    return vocabulary


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each text in full, returning `doc_id`, `piece_ids`, `n_pieces` and `lossless` (the text round-trips).

    Without dropout the ids match SentencePiece's, except that a literal U+2581, which SentencePiece would turn into
    a space, is encoded as bytes. Empty text yields no pieces, and null text yields null `piece_ids`. Rows with the
    same id (including null) and text get the same segmentation. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_block(block: pa.RecordBatch) -> tuple:
        texts = block["text"].cast(pa.binary())
        offsets, ids = encode(vocabulary, texts, block["key"].to_numpy(), dropout)
        lossless = pc.equal(decode(vocabulary, offsets, ids), texts.fill_null(b""))
        return (
            block["doc_id"],
            to_lists(offsets, ids, texts.is_null()),
            np.diff(offsets),
            lossless,
        )

    doc_id = F.col("doc_id").cast("bigint")
    keyed = docs.select(
        doc_id,
        text_column(),
        F.xxhash64(F.lit(seed).cast("bigint"), doc_id).alias("key"),
    )
    return map_blocks(
        keyed,
        encode_block,
        "doc_id bigint, piece_ids array<int>, n_pieces bigint, lossless boolean",
    )


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `piece_ids`, returning `doc_id` and `text`. A null array decodes to null.

    Control pieces and null ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD. An out-of-vocabulary
    id raises an error.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["piece_ids"]
            texts = decode(
                vocabulary,
                sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
                ids.flatten(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pc.if_else(ids.is_valid(), texts, None),
                }
            )

    typed = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("piece_ids").cast("array<int>")
    )
    decoded = typed.mapInArrow(decode_batches, "doc_id bigint, text binary")
    return decoded.withColumn("text", F.make_valid_utf8(text_column()))
