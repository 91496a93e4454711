"""Data quality checks for staged exports: duplicates, amendments and orphan records."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.functions.text import blank_to_null
from gatetake.operators.frames import labels, union_with_label, union_all
from gatetake.schemas import (
    ORDERS,
    PRODUCTS,
    TICKETS,
    TRANSACTION_TABLES,
    ExportTable,
    qualified_name,
)
from gatetake.staging.reader import Staging, normalize_transactions

# Target number of rows per task when counting distinct ids, regardless of table size.
ROWS_PER_TASK = 500_000


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Count rows, duplicate positions and null ids.

    Positions within an export are dense, so a bitmap counts each block of 64 exactly before the shuffle.
    """
    n_positions = F.expr("bit_count(bit_or(shiftleft(1L, pos & 63))) AS n_positions")
    return (
        df.groupBy("table_name", "source_file", F.shiftright("pos", 6))
        .agg(
            F.count("*").alias("n_rows"),
            n_positions,
            F.count_if(F.isnull("id")).alias("n_null_ids"),
        )
        .selectExpr(
            "table_name", "n_rows", "n_rows - n_positions AS n_repeated", "n_null_ids"
        )
    )


def _ids(df: DataFrame) -> DataFrame:
    """Return one row per table and non-null id, flagging ids that appear in multiple exports.

    Deduplicating first limits skew: even a hot key sends only one row per export to its task. The partition count is
    explicit because Spark sizes partitions by shuffle bytes, and ids compress so well that each would hold millions.
    """
    n_partitions = max(
        ceil(df.count() / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    id_occurrences = df.select("id", "table_name", "source_file").filter(
        "id IS NOT NULL"
    )
    return (
        id_occurrences.repartition(n_partitions, *id_occurrences.columns)
        .distinct()
        .select("id", "table_name", F.isnotnull("source_file").alias("has_file"))
        .repartition(n_partitions, "id", "table_name")
        .groupBy("id", "table_name")
        .agg(
            F.lit(1).alias("n_ids"),
            (F.count_if("has_file") > 1).cast("bigint").alias("n_reexported"),
        )
    )


def _count_orphans(
    tables: dict[str, DataFrame], parent: ExportTable, metric: str
) -> DataFrame:
    """Count rows whose foreign key is null or missing from the parent table, using one shuffle for all tables."""
    counts = (F.count_if(F.col("table_name") == name).alias(name) for name in tables)
    return (
        union_with_label(tables, "table_name")
        .groupBy(parent.key)
        .agg(*counts)
        .filter(F.isnull(parent.key) | (F.col(qualified_name(parent)) == 0))
        .unpivot([], list(tables), "table_name", metric)
    )


def build_quality_report(staging: Staging) -> DataFrame:
    """Count rows, duplicates, ids, re-exported ids and orphans per transaction table, across all versions."""
    tables = {
        qualified_name(table): normalize_transactions(staging.rows(table), table)
        for table in TRANSACTION_TABLES
    }
    product_keys = {
        qualified_name(table): staging.rows(table).select(PRODUCTS.key)
        for table in (PRODUCTS, TICKETS)
    }
    transactions = union_with_label(tables, "table_name")
    partial_counts = [
        labels(staging.spark, "table_name", tables),
        _count_duplicates(transactions),
        _ids(transactions),
        _count_orphans(tables, ORDERS, "n_no_order"),
        _count_orphans(product_keys, PRODUCTS, "n_no_product"),
    ]
    metrics = (
        "n_rows",
        "n_repeated",
        "n_null_ids",
        "n_ids",
        "n_reexported",
        "n_no_order",
    )
    n_no_product = F.when(
        F.col("table_name") == TICKETS.name, F.zeroifnull(F.sum("n_no_product"))
    )
    return (
        union_all(partial_counts)
        .groupBy("table_name")
        .agg(
            *(F.zeroifnull(F.sum(metric)).alias(metric) for metric in metrics),
            n_no_product.alias("n_no_product"),
        )
    )


def find_reexported_orders(order_versions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Find orders that appear in multiple exports, flagging customer changes and counting stale tickets.

    `tickets` holds the latest version of each ticket. A ticket omitted from an amendment is stale but remains in the
    warehouse, because each table is versioned by its own id.
    """
    same_customer = F.equal_null(
        F.min_by("ext_id", "source_file"), F.max_by("ext_id", "source_file")
    )
    amended_orders = (
        order_versions.dropna(subset="order_id")
        .groupBy("order_id", "source_file")
        .agg(F.min_by(blank_to_null("ext_id"), "pos").alias("ext_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_exports"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            (~same_customer).alias("customer_changed"),
        )
        .filter("n_exports > 1")
    )
    ticket_counts = tickets.groupBy("order_id", "source_file").count()
    stale_ticket_count = F.when(
        F.col("source_file") < F.col("last_file"), F.col("count")
    )
    return (
        amended_orders.join(ticket_counts, "order_id", "left")
        .groupBy(*amended_orders.columns)
        .agg(F.zeroifnull(F.sum(stale_ticket_count)).alias("n_left_tickets"))
    )
