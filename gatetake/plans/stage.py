"""Staging job that loads data lake files into twelve flat tables.

Each run writes a layer to the staging folder, visible to readers only once complete. `stage` does a full refresh
that supersedes all earlier layers; `stage_new` incrementally loads only new or changed files.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.functions.files import base_name
from gatetake.functions.money import total
from gatetake.operators.frames import labels, union_with_label, union_all
from gatetake.operators.versions import get_latest_versions
from gatetake.parallel import run_concurrently
from gatetake.schemas import (
    EXPORT_SOURCE,
    MONEY,
    STAGING_TABLES,
    TEXT,
    TILL_TABLES,
    ExportTable,
    TillTable,
)
from gatetake.sources.trees import FileTree
from gatetake.staging import reader
from gatetake.staging.reader import FILE_KEY_SCHEMA, Staging
from gatetake.staging.records import ExportRecords
from gatetake.staging.tills import read_till
from gatetake.storage import paths
from gatetake.storage.layers import Layers
from gatetake.storage.paths import Location
from gatetake.storage.scratch import materialize_measured
from gatetake.storage.tables import (
    conform_to_schema,
    write_csv,
    write_parquet,
    write_problems,
)

Tables = Sequence[ExportTable | TillTable]

# Maps each staging table with monetary values to the column summed for its control total.
AMOUNT_COLUMNS = {
    "products": "amount_inc_tax",
    "tickets": "amount",
    "charges": "amount",
    "payments": "amount",
    "fb_transactions": "montant",
}


def _with_file_key(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            "source": F.substring_index("file_path", "/", 1),
            "source_file": base_name("file_path"),
        }
    )


def _list_table_files(lake: FileTree, tables: Tables) -> DataFrame:
    return _with_file_key(lake.listing(*sorted({table.pattern for table in tables})))


def rejected_files(
    lake: FileTree,
    records: ExportRecords,
    till_tables: Sequence[TillTable] = TILL_TABLES,
) -> DataFrame:
    """Return the export and till files that cannot be staged, with the rejection reason."""
    unreadable = (
        _with_file_key(lake.unreadable(table.pattern)) for table in till_tables
    )
    return union_all(
        [
            records.rejected_files().select(F.lit(EXPORT_SOURCE).alias("source"), "*"),
            *(
                files.select(*FILE_KEY_SCHEMA, F.lit("cannot be read").alias("error"))
                for files in unreadable
            ),
        ]
    )


def _write_layer(
    lake: FileTree, folder: str, tables: Tables, as_csv: bool = False
) -> None:
    spark = lake.spark
    files = _list_table_files(lake, tables)
    path_for = partial(paths.join, folder)
    export_tables = [table for table in tables if isinstance(table, ExportTable)]
    till_tables = [table for table in tables if isinstance(table, TillTable)]
    write_table = write_csv if as_csv else write_parquet

    def write_till_table(table: TillTable) -> None:
        write_table(read_till(lake, table), path_for(table.name))

    ingest_tasks = {
        table.name: partial(write_till_table, table) for table in till_tables
    }
    ingest_tasks["files"] = partial(
        write_parquet,
        files.select(*FILE_KEY_SCHEMA, "version"),
        path_for(reader.STAGED_FILES),
    )
    ingest_tasks["exports"] = lambda: ExportRecords.read(lake, export_tables).stored()
    records = run_concurrently(spark, ingest_tasks)["exports"]

    def write_export_table(table: ExportTable) -> None:
        df = records.rows(table)
        write_table(
            get_latest_versions(df, table.key) if table.is_lookup else df,
            path_for(table.name),
        )

    error_tables = {
        reader.REJECTED_FILES: rejected_files(lake, records, till_tables),
        reader.QUARANTINE: records.quarantined(),
    }
    write_tasks = {
        table.name: partial(write_export_table, table) for table in export_tables
    }
    write_tasks |= {
        name: partial(write_problems, df, path_for(name))
        for name, df in error_tables.items()
    }
    if lookups := {
        table.name: records.rows(table) for table in export_tables if table.is_lookup
    }:
        write_tasks["versions"] = partial(
            write_parquet,
            union_with_label(lookups, "table_name"),
            path_for(reader.LOOKUP_VERSIONS),
        )
    run_concurrently(spark, write_tasks)


def stage(
    lake: FileTree, staging: Location, as_csv: bool = False
) -> dict[str, DataFrame]:
    """Atomically replace all twelve staging tables, including empty ones, and return the stored tables.

    Transaction tables keep every version; lookup tables keep only the latest. Invalid input does not fail the
    job: it is recorded in the `rejected_files` and `quarantine` tables alongside the staging tables.
    """
    with Layers(lake.spark, staging).replacing() as folder:
        _write_layer(lake, folder, STAGING_TABLES, as_csv)
    return Staging(lake.spark, staging).tables()


def list_unstaged_files(
    lake: FileTree, staging: Location, tables: Tables = STAGING_TABLES
) -> DataFrame:
    """List the files whose current version is not staged, with their `staged_version` if any."""
    files = _list_table_files(lake, tables)
    if not Layers(lake.spark, staging).live():
        return files.withColumn("staged_version", F.lit(None).cast(TEXT))
    staged_files = (
        Staging(lake.spark, staging)
        .staged_files()
        .withColumnRenamed("version", "staged_version")
    )
    return files.join(staged_files, list(FILE_KEY_SCHEMA), "left").filter(
        "NOT version <=> staged_version"
    )


def stage_new(
    lake: FileTree, staging: Location, tables: Tables = STAGING_TABLES
) -> None:
    """Incrementally update the staging tables, reading only new or changed lake files.

    Rows from a changed file replace all rows from its previous version. This operation is idempotent.
    """
    layers, n_changed = Layers(lake.spark, staging), 0
    if layers.live():
        count_aggs = (
            F.count("*").alias("n_files"),
            F.count("staged_version").alias("n_changed"),
        )
        pending_files, metrics = materialize_measured(
            list_unstaged_files(lake, staging, tables), "unstaged", *count_aggs
        )
        if not metrics["n_files"]:
            return
        lake = lake.only(pending_files)
        n_changed = metrics["n_changed"]
    with layers.appending() as folder:
        _write_layer(lake, folder, tables)
        if n_changed:
            changed_files = pending_files.dropna(subset="staged_version").select(
                *FILE_KEY_SCHEMA
            )
            write_parquet(changed_files, paths.join(folder, reader.REPLACED_FILES))


def _union_amounts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the staging tables into rows of `table_name`, `source_file` and `amount`."""

    def select_amounts(name: str) -> DataFrame:
        renamed = tables[name].withColumnRenamed(
            AMOUNT_COLUMNS.get(name, "amount"), "amount"
        )
        return conform_to_schema(renamed, {"source_file": TEXT, "amount": MONEY})

    return union_with_label(
        {name: select_amounts(name) for name in tables}, "table_name"
    )


def _total_amount_agg() -> Column:
    return F.when(F.col("table_name").isin(*AMOUNT_COLUMNS), total("amount")).alias(
        "amount"
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, source file count and total amount for each staging table, including empty ones."""
    amounts = _union_amounts(tables)
    return (
        union_all([labels(amounts.sparkSession, "table_name", tables), amounts])
        .groupBy("table_name")
        .agg(
            F.count("source_file").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            _total_amount_agg(),
        )
    )


def file_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total amount per staging table and contributing source file."""
    return (
        _union_amounts(tables)
        .groupBy("table_name", "source_file")
        .agg(F.count("*").alias("n_rows"), _total_amount_agg())
    )
