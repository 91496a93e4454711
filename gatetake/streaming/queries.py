"""Streaming queries over the raw files in a data directory's `source_files` table.

Tables and checkpoints are written under `out`, which defaults to a new path in the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from gatetake.operators.frames import union_with_label
from gatetake.plans.stage import file_totals
from gatetake.schemas import TRANSACTION_TABLES
from gatetake.sources.registry import DELIVERY_SOURCES
from gatetake.sources.trees import PackedTree, packed_lake
from gatetake.staging.reader import normalize_transactions
from gatetake.storage.scratch import scratch_path
from gatetake.streaming.exports import upsert_exports, ingest_deliveries


def incremental_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the lake's exports into stored tables, and return the latest version of each transaction."""
    stored_tables = upsert_exports(
        packed_lake(spark, data_dir), out or scratch_path(spark, "store")
    )
    return union_with_label(
        {
            table.name: normalize_transactions(stored_tables[table.name], table)
            for table in TRANSACTION_TABLES
        },
        "table_name",
    )


def stream_deliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the archives into the lake and staging, and return the row count and total amount per file."""
    deliveries = PackedTree.open(spark, data_dir)
    return file_totals(
        ingest_deliveries(
            deliveries, DELIVERY_SOURCES, out or scratch_path(spark, "deliveries")
        )
    )
