"""Incremental file ingestion from the lake and from delivered archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatetake.plans.load import load, list_new_archives
from gatetake.plans.stage import stage_new, list_unstaged_files
from gatetake.schemas import TRANSACTION_TABLES
from gatetake.sources.lake import landed_files
from gatetake.sources.registry import Source
from gatetake.sources.trees import FileTree
from gatetake.staging.reader import Staging
from gatetake.storage import paths
from gatetake.storage.paths import Location
from gatetake.streaming.runner import for_each_file_batch


def upsert_exports(
    lake: FileTree, store: Location, files_per_batch: int | None = None
) -> dict[str, DataFrame]:
    """Upsert new and changed lake exports into the store's five transaction tables, and return the tables.

    Each batch is parsed once and written as a layer under `staging`, along with its rejected files and quarantined
    records. Readers select the latest version per ID. Older versions are retained because a corrected export
    replaces all rows from its previous copy, which may retract a newer version.
    """
    staging_path = paths.join(store, "staging")
    pending_files = list_unstaged_files(lake, staging_path, TRANSACTION_TABLES)
    for_each_file_batch(
        lake,
        pending_files,
        store,
        lambda files: stage_new(files, staging_path, TRANSACTION_TABLES),
        files_per_batch,
    )
    staging = Staging(lake.spark, staging_path)
    return {table.name: staging.latest(table) for table in TRANSACTION_TABLES}


def ingest_deliveries(
    deliveries: FileTree,
    sources: Sequence[Source],
    root: Location,
    files_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Ingest new archives into `lake` and `staging` under `root`, and return the twelve staging tables.

    Only new archives are opened and only new or changed files are staged. The copy from the latest archive takes
    precedence regardless of arrival order. The daily job can use the same root, but must not run concurrently.
    """
    spark = deliveries.spark
    lake_path = paths.join(root, "lake")
    staging_path = paths.join(root, "staging")
    zip_sources = [source for source in sources if source.type == "zip"]

    def process_batch(archives: FileTree) -> None:
        load(archives, zip_sources, lake_path)
        stage_new(landed_files(spark, lake_path), staging_path)

    pending_archives = list_new_archives(deliveries, zip_sources, lake_path)
    for_each_file_batch(
        deliveries,
        pending_archives,
        paths.join(root, "stream"),
        process_batch,
        files_per_batch,
    )
    return Staging(spark, staging_path).tables()
