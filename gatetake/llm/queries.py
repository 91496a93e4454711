"""Queries that run each operator with its production settings on its full input table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.llm.decontamination import find_contamination
from gatetake.llm.embedding_dedup import group_similar_embeddings
from gatetake.llm.language import LanguageProfiles, identify_languages
from gatetake.llm.line_dedup import dedup_lines
from gatetake.llm.pieces import encode_pieces, load_vocabulary
from gatetake.llm.secret_scan import (
    BASE_PATTERNS,
    RandomnessModel,
    generate_training_samples,
    find_secrets,
)
from gatetake.llm.shingle_join import group_by_shingle_similarity
from gatetake.llm.token_files import read_token_files, write_token_files
from gatetake.llm.toxicity import score_toxicity, train_toxicity
from gatetake.llm.url_templates import Rule, classify_urls
from gatetake.operators.frames import repartition_if_small
from gatetake.operators.joins import lookup_join
from gatetake.storage import paths
from gatetake.storage.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(paths.join(sf_dir, f"{table}.parquet"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Flag the 20% of documents held out from training to evaluate model accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the exact and near duplicates of earlier lines in the corpus."""
    return dedup_lines(repartition_if_small(read(spark, sf_dir, "documents")))


def token_files(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read(spark, sf_dir, "documents"), output_dir, tokenizer_path, END_OF_DOCUMENT
    )
    tokenized = read_token_files(spark, output_dir, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity threshold of 0.95, its group, and whether to keep it."""
    return group_similar_embeddings(read(spark, sf_dir, "embeddings"))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = repartition_if_small(read(spark, sf_dir, "documents"))
    predictions = identify_languages(
        docs, LanguageProfiles.train(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of whole pattern matches, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read(spark, sf_dir, "documents")
    kinds = [pattern.kind for pattern in BASE_PATTERNS]
    return find_secrets(
        docs, RandomnessModel.train(generate_training_samples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shingle_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return group_by_shingle_similarity(
        repartition_if_small(read(spark, sf_dir, "documents"))
    )


def piece_encoding(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and check that it round-trips."""
    vocabulary = load_vocabulary(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(
        repartition_if_small(read(spark, sf_dir, "documents")), vocabulary
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, the matching items, and the spans to remove."""
    hits = find_contamination(
        repartition_if_small(read(spark, sf_dir, "documents")),
        read(spark, sf_dir, "benchmark"),
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Each URL path ends in the id of the page's document. A page is labelled bad if its document is labelled toxic or
    low quality.
    """
    pages = read(spark, sf_dir, "pages")
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*/([0-9]+)[^0-9?#]*(?:[?#]|$)", 1
    ).try_cast("bigint")
    labels = (
        read(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(toxic = 1 OR quality = 0) AS is_bad"))
    )
    return classify_urls(
        pages,
        lookup_join(pages.select("page_id", doc_id.alias("doc_id")), labels, "doc_id"),
        URL_RULES,
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split."""
    docs = repartition_if_small(read(spark, sf_dir, "documents"))
    scored = score_toxicity(
        docs, train_toxicity(docs, read(spark, sf_dir, "labels").filter(~held_out()))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(), "score", predicted, "n_hits", "n_misspelled"
    )


QUERIES = {
    query.__name__: query
    for query in (
        line_dedup,
        token_files,
        embedding_dedup,
        language_id,
        secret_scan,
        shingle_join,
        piece_encoding,
        decontamination,
        url_filter,
        toxicity,
    )
}
