"""Extraction: build a single file inventory across all configured sources."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake import web
from gatetake.functions.files import base_name
from gatetake.operators.frames import labels, union_all
from gatetake.schemas import INTEGER, TEXT
from gatetake.sources.archives import SPLIT_BYTES, scan_archive_members
from gatetake.sources.endpoints import fetch, responses_to_snapshots
from gatetake.sources.registry import Source, with_source
from gatetake.sources.trees import FileTree, PackedTree
from gatetake.storage.paths import Location
from gatetake.storage.scratch import materialize_measured, report_path
from gatetake.storage.tables import conform_to_schema, write_problems

log = logging.getLogger(__name__)

SOURCE_TYPES = ("zip", "path", "api")

# `file_path` is the archive, file or endpoint. `member` and `share` (the split index) locate a file inside an archive.
INVENTORY_SCHEMA = {
    "source_type": TEXT,
    "source": TEXT,
    "file_path": TEXT,
    "modified_at": "timestamp_ntz",
    "member": TEXT,
    "share": "int",
    "file_name": TEXT,
    "status": TEXT,
    "error": TEXT,
    "size_bytes": INTEGER,
    "sha256": TEXT,
}


def _select_failures(inventory: DataFrame) -> DataFrame:
    return inventory.filter("status <> 'ok'").select(
        "source", "file_path", "member", "status", "error"
    )


@dataclass(frozen=True)
class Extraction:
    """An inventory of file metadata, plus a mapping from each file tree to the sources whose content it stores."""

    sources: Sequence[Source]
    inventory: DataFrame
    holders: Mapping[FileTree, Sequence[Source]]

    @property
    def delivered(self) -> DataFrame:
        return self.inventory.filter("status = 'ok'")

    @property
    def failures(self) -> DataFrame:
        return _select_failures(self.inventory)

    def totals(self) -> DataFrame:
        """Return delivered file counts and uncompressed bytes per source, including empty ones, plus an `all` total."""
        source_names = labels(
            self.inventory.sparkSession,
            "source",
            (source.name for source in self.sources),
        )
        return (
            union_all([source_names, self.delivered])
            .rollup("source")
            .agg(
                F.count("sha256").alias("n_files"),
                F.zeroifnull(F.sum("size_bytes")).alias("total_bytes"),
            )
            .fillna({"source": "all"})
        )


def _get_validation_error(source: Source) -> str | None:
    """Return the reason a source config is invalid, or None if it is valid."""
    if source.type not in SOURCE_TYPES:
        return f"its type {source.type!r} is unknown"
    if source.url and not (
        source.type == "api" and source.url.startswith(("http://", "https://"))
    ):
        return "a URL must be HTTP and belong to an api source"
    return (
        None if source.url or source.pattern else "it has neither a pattern nor a URL"
    )


def filter_valid_sources(sources: Sequence[Source]) -> list[Source]:
    return [source for source in sources if not _get_validation_error(source)]


def _scan_path_sources(tree: FileTree, sources: Sequence[Source]) -> DataFrame:
    return with_source(
        tree.fingerprints(*(source.pattern for source in sources)), sources
    ).withColumns(
        {
            "file_name": base_name("file_path"),
            "status": F.when(F.isnull("sha256"), "unreadable").otherwise("ok"),
        }
    )


def _materialize_and_report_failures(
    inventory: DataFrame, sources: Sequence[Source], report: Location | None
) -> DataFrame:
    match_counts = F.array(*(F.count_if(source.owns()) for source in sources)).alias(
        "found"
    )
    n_failed = F.count_if(F.col("status") != "ok").alias("n_failed")
    materialized, metrics = materialize_measured(
        inventory, "inventory", match_counts, n_failed
    )
    for source, n_matches in zip(sources, metrics["found"], strict=True):
        if not n_matches:
            pattern_label = (
                f"{source.members} in {source.pattern}"
                if source.type == "zip"
                else source.pattern
            )
            log.warning("source %s: nothing matches %s", source.name, pattern_label)
    if metrics["n_failed"] or report:
        write_problems(
            _select_failures(materialized),
            report or report_path(materialized.sparkSession, "undelivered-files"),
        )
    return materialized


def extract(
    tree: FileTree,
    configured_sources: Sequence[Source],
    send: web.Send = web.send,
    share_bytes: int = SPLIT_BYTES,
    archives: FileTree | None = None,
    report: Location | None = None,
) -> Extraction:
    """Build the inventory of all sources without landing any files. Zip sources read only from `archives`, if given.

    Invalid source configs are logged and skipped. Files that cannot be retrieved stay in the inventory with a
    failure status. Neither aborts the extraction. Failed files are recorded in the `report` table, or in a default
    table whose location is logged.
    """
    for source in filter(_get_validation_error, configured_sources):
        log.error(
            "source %s is skipped: %s", source.name, _get_validation_error(source)
        )
    sources = filter_valid_sources(configured_sources)
    live_sources = [source for source in sources if source.url]
    tree_sources = [source for source in sources if not source.url]
    zip_sources, path_sources, recorded_sources = (
        [source for source in tree_sources if source.type == source_type]
        for source_type in SOURCE_TYPES
    )

    parts, sources_by_tree = [], defaultdict(list)
    if path_sources or recorded_sources:
        sources_by_tree[tree] += [*path_sources, *recorded_sources]
    if zip_sources:
        sources_by_tree[archives or tree] += zip_sources
        parts.append(
            ("zip", scan_archive_members(archives or tree, zip_sources, share_bytes))
        )
    if path_sources:
        parts.append(("path", _scan_path_sources(tree, path_sources)))
    if recorded_sources:
        parts.append(
            (
                "api",
                responses_to_snapshots(
                    tree.find(*(source.pattern for source in recorded_sources)),
                    recorded_sources,
                ),
            )
        )
    if live_sources:
        responses = fetch(tree.spark, live_sources, send)
        sources_by_tree[PackedTree(responses)] = live_sources
        parts.append(("api", responses_to_snapshots(responses, live_sources)))

    tagged_parts = [
        part.withColumn("source_type", F.lit(source_type))
        for source_type, part in parts
    ] or [tree.spark.range(0)]
    inventory = union_all(
        conform_to_schema(part, INVENTORY_SCHEMA) for part in tagged_parts
    )
    return Extraction(
        sources,
        _materialize_and_report_failures(inventory, sources, report),
        dict(sources_by_tree),
    )
