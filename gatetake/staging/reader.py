"""Read access to a directory of staging tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.operators.joins import lookup_join
from gatetake.operators.versions import get_latest_versions
from gatetake.schemas import (
    EXPORT_SOURCE,
    INTEGER,
    MONEY,
    STAGING_TABLES,
    TEXT,
    Columns,
    ExportTable,
    TillTable,
    to_ddl,
    qualified_name,
)
from gatetake.storage import paths
from gatetake.storage.layers import LatestTable, Layers
from gatetake.storage.paths import Location
from gatetake.storage.tables import conform_to_schema, read_table

# Auxiliary tables stored in a layer alongside the twelve staging tables.
STAGED_FILES = "staged_files"
REPLACED_FILES = "replaced_files"
LOOKUP_VERSIONS = "lookup_versions"
REJECTED_FILES = "rejected_files"
QUARANTINE = "quarantine"

FILE_KEY_SCHEMA = {"source": TEXT, "source_file": TEXT}
_QUARANTINE_SCHEMA = {
    "table_name": TEXT,
    "source_file": TEXT,
    "pos": "int",
    "bad_columns": TEXT,
    "raw_values": "map<string, string>",
}


def _source_layer_name() -> Column:
    """Extract the layer name from a row's file path. Layer names sort from oldest to newest."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -3), "/", 1)


class Staging:
    """A snapshot of the staging tables under one root, taken on first access.

    The root contains either plain tables or layers written by staging runs. With layers, each source file's rows
    come from the latest layer that staged it.
    """

    def __init__(self, spark: SparkSession, root: Location):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    @cached_property
    def _folders(self) -> list[str]:
        return Layers(self.spark, self.root).folders()

    def _scan(self, layer_dirs: list[str], name: str, columns: Columns) -> DataFrame:
        df = self.spark.read.schema(to_ddl(columns)).parquet(
            *(paths.join(path, name) for path in layer_dirs)
        )
        return df.withColumn("layer", _source_layer_name())

    @cached_property
    def _replacements(self) -> DataFrame | None:
        layer_dirs = [
            path
            for path in self._folders
            if paths.exists(self.spark, paths.join(path, REPLACED_FILES))
        ]
        if not layer_dirs:
            return None
        return (
            self._scan(layer_dirs, REPLACED_FILES, FILE_KEY_SCHEMA)
            .groupBy(*FILE_KEY_SCHEMA)
            .agg(F.max("layer").alias("last_layer"))
        )

    def _read(self, *names: str, columns: Columns, source: Column) -> DataFrame:
        base_dir, *incremental_dirs = self._folders
        df = read_table(self.spark, base_dir, *names, columns=columns)
        if not incremental_dirs:
            return df
        df = df.withColumn("layer", _source_layer_name()).union(
            self._scan(incremental_dirs, names[-1], columns)
        )
        if self._replacements is not None:
            joined_df = lookup_join(
                df.withColumn("source", source), self._replacements, *FILE_KEY_SCHEMA
            )
            df = joined_df.filter("last_layer IS NULL OR layer = last_layer")
        return df.select(*columns)

    def _rows(self, table: ExportTable | TillTable) -> DataFrame:
        source = F.lit(table.source)
        if (
            isinstance(table, ExportTable)
            and table.is_lookup
            and len(self._folders) > 1
        ):
            # Replacing an export can remove the latest version, so recompute it from the full version history.
            versions = self._read(
                LOOKUP_VERSIONS,
                columns={"table_name": TEXT, **table.columns},
                source=source,
            )
            return get_latest_versions(
                versions.filter(F.col("table_name") == table.name), table.key
            ).drop("table_name")
        return self._read(
            qualified_name(table), table.name, columns=table.columns, source=source
        )

    def rows(self, table: ExportTable | TillTable) -> DataFrame:
        """Return all staged rows, including older versions and duplicates."""
        if table.name not in self._tables:
            self._tables[table.name] = self._rows(table)
        return self._tables[table.name]

    def tables(self) -> dict[str, DataFrame]:
        return {table.name: self.rows(table) for table in STAGING_TABLES}

    def latest(self, table: ExportTable) -> DataFrame:
        """Return the latest version of each record."""
        return get_latest_versions(self.rows(table), table.key)

    def staged_files(self) -> DataFrame:
        """Return each staged lake file with its `version`."""
        return self._read(
            STAGED_FILES,
            columns={**FILE_KEY_SCHEMA, "version": TEXT},
            source=F.col("source"),
        )

    def rejected_files(self) -> DataFrame:
        """Return the rejected exports and till files, with the rejection reason."""
        return self._read(
            REJECTED_FILES,
            columns={**FILE_KEY_SCHEMA, "error": TEXT},
            source=F.col("source"),
        )

    def quarantine(self) -> DataFrame:
        """Return the records that failed type validation, with their raw values."""
        return self._read(
            QUARANTINE, columns=_QUARANTINE_SCHEMA, source=F.lit(EXPORT_SOURCE)
        )


def open_latest_table(
    spark: SparkSession, store: Location, table: ExportTable
) -> LatestTable:
    """Open a store's latest-version table, the target for upserting staged rows."""
    return LatestTable(spark, paths.join(store, table.name), table.columns, table.key)


def normalize_transactions(df: DataFrame, table: ExportTable) -> DataFrame:
    """Conform any transaction table to a common schema: id, version, order id and amount including tax."""
    return conform_to_schema(
        df.withColumn("id", df[table.key]).withColumnRenamed(
            "amount_inc_tax", "amount"
        ),
        {
            "id": INTEGER,
            "source_file": TEXT,
            "pos": "int",
            "order_id": INTEGER,
            "amount": MONEY,
        },
    )
