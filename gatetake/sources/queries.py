"""Source extraction queries over the raw files in a data folder's `source_files` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatetake.sources.extraction import extract
from gatetake.sources.lake import build_change_log
from gatetake.sources.registry import (
    ALL_SOURCES,
    DELIVERY_SOURCES,
    LOOSE_SOURCES,
    RECORDED_SOURCES,
    Source,
)
from gatetake.sources.trees import PackedTree


def extract_totals(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = DELIVERY_SOURCES
) -> DataFrame:
    """Return the file count and total bytes that each source would deliver, as a dry run."""
    return extract(PackedTree.open(spark, data_dir), sources).totals()


def source_zip_entries(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = DELIVERY_SOURCES
) -> DataFrame:
    """List matching archive members with their uncompressed size and hash, flagging corruption and name collisions."""
    members = extract(PackedTree.open(spark, data_dir), sources).inventory.dropna(
        subset="member"
    )
    return members.select(
        "file_path", "source", "member", "file_name", "status", "size_bytes", "sha256"
    )


def source_glob_files(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = LOOSE_SOURCES
) -> DataFrame:
    """List matching loose files of any format, with the size and hash of their raw bytes."""
    files = extract(PackedTree.open(spark, data_dir), sources).inventory
    return files.select(
        "source", "file_path", "file_name", "status", "size_bytes", "sha256"
    )


def source_http_snapshot(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = RECORDED_SOURCES
) -> DataFrame:
    """Return each endpoint's snapshot file metadata, or a `skipped` status."""
    snapshots = extract(PackedTree.open(spark, data_dir), sources).inventory
    return snapshots.selectExpr(
        "file_path AS url", "status", "file_name", "size_bytes", "sha256"
    )


def source_registry(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = ALL_SOURCES
) -> DataFrame:
    """List the delivered files from all source types in a single DataFrame."""
    files = extract(PackedTree.open(spark, data_dir), sources).delivered
    return files.selectExpr(
        "source_type",
        "source",
        "file_path AS origin",
        "file_name",
        "size_bytes",
        "sha256",
    )


def sink_changed_files(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = DELIVERY_SOURCES
) -> DataFrame:
    """Classify each delivered file as new to the lake, changed or unchanged."""
    return build_change_log(
        extract(PackedTree.open(spark, data_dir), sources).delivered
    )
