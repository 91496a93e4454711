"""The data lake: a byte-for-byte copy of every delivered file, stored as `<source>/<file name>`."""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack
from functools import cache, partial, reduce
from operator import add, or_
from typing import BinaryIO
from zipfile import ZipFile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatetake.operators.frames import union_all
from gatetake.operators.joins import lookup_join
from gatetake.operators.sequences import with_previous
from gatetake.sources.archives import READ_ERRORS, open_member
from gatetake.sources.extraction import Extraction
from gatetake.sources.manifest import (
    ENTRY_SCHEMA,
    LANDED_OUTCOMES,
    FILE_KEY_COLUMNS,
    SUPERSEDED,
    Manifest,
    failures,
)
from gatetake.sources.trees import FileTree, FolderTree, Opener, open_tree
from gatetake.storage import paths
from gatetake.storage.folders import TEMP_FILE_SUFFIX, Folder, fingerprint
from gatetake.storage.paths import Location
from gatetake.storage.tables import conform_to_schema, log_problem_rows

log = logging.getLogger(__name__)

_ARRIVAL_ORDER = ("modified_at", "file_path")
_LANDING_FAILURES = ("collision", "unwritable")


def build_change_log(delivered: DataFrame) -> DataFrame:
    """Classify each delivery as `new`, `changed` or `unchanged` relative to the previous delivery of the same file."""
    previous_hash = F.col("previous.sha256")
    outcome = (
        F.when(previous_hash.isNull(), "new")
        .when(previous_hash == F.col("sha256"), "unchanged")
        .otherwise("changed")
    )
    return with_previous(
        delivered.select(*FILE_KEY_COLUMNS, *_ARRIVAL_ORDER, "sha256"),
        FILE_KEY_COLUMNS,
        _ARRIVAL_ORDER,
        ["sha256"],
    ).select(
        "file_path",
        *FILE_KEY_COLUMNS,
        "sha256",
        previous_hash.alias("previous_sha256"),
        outcome.alias("outcome"),
    )


def _land_file(
    lake: Folder,
    file: dict,
    open_content: Callable[[], AbstractContextManager[BinaryIO]],
) -> str:
    target_path = f"{file['source']}/{file['file_name']}"
    existing_size = lake.size(target_path)
    if existing_size == file["size_bytes"]:
        with lake.open(target_path) as existing_file:
            if fingerprint(existing_file) == (existing_size, file["sha256"]):
                return "unchanged"
    with open_content() as content:
        lake.put(target_path, content)
    return "new" if existing_size is None else "changed"


def _land_split(lake: Folder, share: dict, open_file: Opener) -> Iterator[dict]:
    """Land the files of one archive split, loose file or API response, opening the input only if a write is needed."""
    with ExitStack() as stack:
        get_archive = cache(
            lambda: stack.enter_context(ZipFile(stack.enter_context(open_file())))
        )

        def open_content(member: str | None) -> AbstractContextManager[BinaryIO]:
            return open_member(get_archive(), member) if member else open_file()

        for file in share["files"]:
            try:
                result = {
                    "outcome": _land_file(
                        lake, file, partial(open_content, file["member"])
                    )
                }
            except READ_ERRORS as error:
                result = {"outcome": "unwritable", "error": repr(error)}
            yield {**file, **result}


def _flag_collisions(inventory: DataFrame) -> DataFrame:
    """Flag loose files and API responses with the same target path. Archive members are flagged by the archive scan."""
    is_loose = F.expr("status = 'ok' AND source_type <> 'zip'")
    duplicate_keys = (
        inventory.filter(is_loose)
        .groupBy(*FILE_KEY_COLUMNS)
        .count()
        .filter("count > 1")
    )
    status = F.when(is_loose & F.isnotnull("count"), "collision").otherwise(
        F.col("status")
    )
    return (
        lookup_join(inventory, duplicate_keys, *FILE_KEY_COLUMNS)
        .withColumn("status", status)
        .drop("count")
    )


def _plan_landing(extraction: Extraction, manifest: Manifest) -> DataFrame:
    """Return the inventory with an `outcome` column, which is null for files that still need to be landed."""
    inventory = extraction.inventory
    if any(source.type != "zip" for source in extraction.sources):
        inventory = _flag_collisions(inventory)
    delivered = inventory.filter("status = 'ok'").select(
        *FILE_KEY_COLUMNS, *_ARRIVAL_ORDER
    )
    # Include existing lake files when picking the latest version, unless they were re-read from the same source path.
    existing = (
        manifest.held()
        .join(delivered, [*FILE_KEY_COLUMNS, "file_path"], "left_anti")
        .select(*FILE_KEY_COLUMNS, *_ARRIVAL_ORDER)
    )
    latest = (
        delivered.union(existing)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(F.max(F.struct(*_ARRIVAL_ORDER)).alias("latest"))
    )
    outcome = F.when(F.col("status") != "ok", F.col("status")).when(
        F.struct(*_ARRIVAL_ORDER) < F.col("latest"), SUPERSEDED
    )
    return lookup_join(inventory, latest, *FILE_KEY_COLUMNS).withColumn(
        "outcome", outcome
    )


def land_files(extraction: Extraction, lake_root: Location) -> DataFrame:
    """Upsert the latest delivery of each file into the lake and return the manifest entries for the inventory.

    Each file is compared with the content actually stored in the lake and written atomically only if it differs.
    Nothing is deleted. The load is therefore idempotent and safe to restart after an interruption.
    """
    spark = extraction.inventory.sparkSession
    manifest = Manifest(spark, lake_root)
    land_split = partial(_land_split, Folder(paths.qualify(spark, lake_root)))
    planned = _plan_landing(extraction, manifest)
    parts = [conform_to_schema(planned.filter("outcome IS NOT NULL"), ENTRY_SCHEMA)]
    for tree, sources in extraction.holders.items():
        pending = planned.filter(
            F.isnull("outcome") & reduce(or_, (source.owns() for source in sources))
        )
        splits = pending.groupBy("file_path", "share").agg(
            F.collect_list(F.struct(*ENTRY_SCHEMA)).alias("files")
        )
        parts.append(tree.visit(tree.locate(splits), land_split, ENTRY_SCHEMA))

    observation = Observation()
    outcomes = (*LANDED_OUTCOMES, SUPERSEDED, *_LANDING_FAILURES)
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in outcomes
    )
    entries = manifest.record(
        union_all(parts).observe(observation, *counts), extraction.sources
    )
    log.info(
        "files for %s: %s",
        lake_root,
        ", ".join(f"{observation.get[outcome]} {outcome}" for outcome in outcomes),
    )
    failed_entries = failures(entries.filter(F.col("outcome").isin(*_LANDING_FAILURES)))
    log_problem_rows(
        failed_entries,
        sum(map(observation.get.get, _LANDING_FAILURES)),
        f"files not landed, all listed in {manifest.root}",
    )
    return entries


def landed_files(spark: SparkSession, lake_root: Location) -> FolderTree:
    """Return a file tree of the lake based on its manifest, using each file's hash as its version."""
    current_entries = Manifest(spark, lake_root).held()
    listing = current_entries.withColumns(
        {"file_path": F.concat_ws("/", *FILE_KEY_COLUMNS), "version": F.col("sha256")}
    )
    return FolderTree(spark, lake_root, listing)


def open_lake(spark: SparkSession, lake_root: Location) -> FileTree:
    """Open a lake that may have external writers, listing it unless its file count and size match the manifest."""
    manifest = Manifest(spark, lake_root)
    if manifest.live():
        manifest_totals = (
            manifest.held().agg(F.count("*"), F.zeroifnull(F.sum("size_bytes"))).first()
        )
        if tuple(
            map(add, manifest_totals, paths.get_disk_usage(spark, manifest.root))
        ) == paths.get_disk_usage(spark, lake_root):
            return landed_files(spark, lake_root)
        log.warning("%s differs from its manifest, so its files are listed", lake_root)
    return open_tree(spark, lake_root)


def fingerprint_lake_files(lake: FileTree) -> DataFrame:
    """Return the source and name of every lake file, with the size and hash computed from its content."""
    source, file_name = (
        F.substring_index("file_path", "/", index) for index in (1, -1)
    )
    return (
        lake.fingerprints("*/*")
        .select(
            source.alias("source"), file_name.alias("file_name"), "size_bytes", "sha256"
        )
        .filter(~F.col("file_name").endswith(TEMP_FILE_SUFFIX))
    )
