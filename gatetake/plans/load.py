"""The load job: ingest the declared sources into the data lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatetake.sources.extraction import extract, filter_valid_sources
from gatetake.sources.lake import land_files
from gatetake.sources.manifest import Manifest, failures
from gatetake.sources.registry import Source
from gatetake.sources.trees import FileTree
from gatetake.storage.paths import Location
from gatetake.storage.tables import write_parquet


def list_new_archives(
    deliveries: FileTree, sources: Sequence[Source], lake: Location
) -> DataFrame:
    """List the source archives not yet processed by any load into this lake."""
    zip_sources = [
        source for source in filter_valid_sources(sources) if source.type == "zip"
    ]
    return Manifest(deliveries.spark, lake).unopened(
        deliveries.listing(*{source.pattern for source in zip_sources}), zip_sources
    )


def load(
    deliveries: FileTree,
    sources: Sequence[Source],
    lake: Location,
    report: Location | None = None,
    rescan: bool = False,
) -> DataFrame:
    """Ingest new or changed files and return each file's outcome.

    Previously processed archives are skipped unless `rescan` is set, which can be used to repair a damaged
    lake. Failures are recorded in the lake's manifest, and also written to the `report` table if one is given.
    """
    is_full_scan = rescan or not Manifest(deliveries.spark, lake).live()
    archives = (
        deliveries
        if is_full_scan
        else deliveries.only(list_new_archives(deliveries, sources, lake))
    )
    entries = land_files(extract(deliveries, sources, archives=archives), lake)
    if report:
        write_parquet(failures(entries), report)
    return entries
