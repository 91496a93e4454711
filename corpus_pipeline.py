"""Corpus preprocessing pipeline: language identification, deduplication, benchmark decontamination and tokenization.

Each stage consumes the full output of the previous one. Outputs are written to the shared checkpoint directory and
read back, so losing an executor only requires recomputing part of one stage.

Every stage processes texts without truncation and returns empty output for empty input. All but the last preserve
their input columns, including extra columns of any name, and keep `n_chars` in sync with the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.llm.decontamination import remove_contamination
from gatetake.llm.language import LanguageProfiles, filter_by_language
from gatetake.llm.line_dedup import remove_duplicate_lines
from gatetake.llm.pieces import encode_pieces, load_vocabulary
from gatetake.llm.queries import PIECE_MODEL, read, tokenizer_file
from gatetake.llm.shingle_join import deduplicate_documents
from gatetake.llm.shuffles import store
from gatetake.operators.frames import repartition_if_small


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's language labels.

    Null, empty and letterless texts are dropped. Rows with a null `lang` are excluded from training and assigned the
    predicted language, with ties broken alphabetically. Rows with null or duplicate ids are classified independently.
    """
    docs = repartition_if_small(docs)
    return filter_by_language(docs, LanguageProfiles.train(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents with no remaining lines.

    Null and empty texts are unchanged. Null ids sort last. Duplicate rows are treated as one document and get the
    same output text. If two similar lines tie in sort order, one is kept.
    """
    return _refresh_char_count(remove_duplicate_lines(repartition_if_small(docs)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last. Exactly one row is kept among ties or duplicates. Null and empty texts are never treated as
    near duplicates.
    """
    return deduplicate_documents(repartition_if_small(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in the benchmark, and drop documents with no remaining passages.

    Null and empty texts are unchanged. Rows with null or duplicate ids are processed independently.
    """
    return _refresh_char_count(
        remove_contamination(
            repartition_if_small(docs), read(spark, sf_dir, "benchmark")
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with merge dropout, and check that they decode to its text.

    Returns `doc_id`, `piece_ids`, `n_pieces` and `lossless`. Empty text yields no pieces, and null text yields null
    `piece_ids`. Duplicate rows are encoded identically, and a null id is treated as a regular key.
    """
    return encode_pieces(
        repartition_if_small(docs), load_vocabulary(tokenizer_file(PIECE_MODEL))
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("shingle_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the encoded documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = store(stage(spark, docs, sf_dir), name)
    return docs
