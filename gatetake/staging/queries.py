"""Standalone staging steps for a data directory containing a packed lake or staging tables.

Output goes to `out` and invalid records go to `quarantine`. Both default to the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake import schemas
from gatetake.operators.frames import union_with_label
from gatetake.operators.versions import get_latest_versions_with_count
from gatetake.schemas import ExportTable
from gatetake.sources.trees import packed_lake
from gatetake.staging.documents import EXPORT_PATTERN, parse_documents
from gatetake.staging.reader import Staging, normalize_transactions
from gatetake.staging.records import ExportRecords
from gatetake.staging.tills import read_till
from gatetake.storage.scratch import materialize, report_path, scratch_path
from gatetake.storage.tables import write_csv, write_parquet, write_problems


def _records(spark: SparkSession, data_dir: str, *tables: ExportTable) -> ExportRecords:
    return ExportRecords.read(packed_lake(spark, data_dir), tables)


def _load_validated_records(
    spark: SparkSession, data_dir: str, quarantine: str | None, *tables: ExportTable
) -> ExportRecords:
    records = _records(spark, data_dir, *tables).stored()
    write_problems(
        records.quarantined(), quarantine or report_path(spark, "quarantine")
    )
    return records


def _flatten(
    spark: SparkSession, data_dir: str, table: ExportTable, quarantine: str | None
) -> DataFrame:
    return _load_validated_records(spark, data_dir, quarantine, table).rows(table)


def scan_order_documents(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return each landed export's parse status (ok, salvaged or rejected) and its order and session counts."""
    documents = parse_documents(
        packed_lake(spark, data_dir).read(EXPORT_PATTERN), [schemas.SESSIONS]
    )
    array_paths = {
        "n_orders": "document.orders",
        "n_sessions": "document.included.sessions",
    }
    count_columns = (
        F.zeroifnull(F.array_size(path)).cast("bigint").alias(name)
        for name, path in array_paths.items()
    )
    scanned = materialize(
        documents.select("source_file", "status", *count_columns, "error"), "scanned"
    )
    rejected = scanned.filter("status = 'rejected'").select("source_file", "error")
    write_problems(rejected, quarantine or report_path(spark, "rejected-files"))
    return scanned


def salvage_truncated_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders recovered from malformed JSON exports, with their product, ticket and payment counts."""
    files = packed_lake(spark, data_dir).read(EXPORT_PATTERN)
    documents = parse_documents(files, [schemas.TICKETS, schemas.PAYMENTS])
    # Avoid filtering on status: predicate pushdown would parse each document again.
    recovered_orders = F.when(F.col("status") == "salvaged", F.col("document.orders"))
    n_tickets = F.aggregate(
        "order.products",
        F.lit(0),
        lambda acc, x: acc + F.zeroifnull(F.array_size(x["tickets"])),
    )
    counts = {
        "n_products": F.array_size("order.products"),
        "n_tickets": n_tickets,
        "n_payments": F.array_size("order.payments"),
    }
    return documents.select(
        "source_file", F.posexplode(recovered_orders).alias("pos", "order")
    ).select(
        "source_file",
        "pos",
        "order.order_id",
        *(
            F.zeroifnull(count).cast("bigint").alias(name)
            for name, count in counts.items()
        ),
    )


def flatten_orders(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return one row per exported order, with its customer, two addresses and external reference."""
    return _flatten(spark, data_dir, schemas.ORDERS, quarantine)


def flatten_products(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return one row per exported product, with its order id."""
    return _flatten(spark, data_dir, schemas.PRODUCTS, quarantine)


def flatten_tickets(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return one row per exported ticket, with its seat, order id and product id."""
    return _flatten(spark, data_dir, schemas.TICKETS, quarantine)


def flatten_charges(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return one row per exported delivery charge."""
    return _flatten(spark, data_dir, schemas.CHARGES, quarantine)


def flatten_payments(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return one row per exported payment, including failed attempts."""
    return _flatten(spark, data_dir, schemas.PAYMENTS, quarantine)


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine and return transaction records that fail type validation. Raw values are written but not returned."""
    quarantined = _records(spark, data_dir, *schemas.TRANSACTION_TABLES).quarantined()
    return write_parquet(quarantined, out or report_path(spark, "quarantine")).drop(
        "raw_values"
    )


def extract_lookups(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return the latest session, venue, event, competition and team records, with their version counts."""
    records = _load_validated_records(
        spark, data_dir, quarantine, *schemas.LOOKUP_TABLES
    )
    versions = union_with_label(
        {table.name: records.rows(table) for table in schemas.LOOKUP_TABLES},
        "table_name",
    )
    attribute_columns = (
        "name",
        "label",
        "code",
        "start_at",
        "venue_id",
        "competition_id",
        "capacity",
    )
    versions = versions.select(
        "table_name", "id", "source_file", "pos", *attribute_columns
    )
    return get_latest_versions_with_count(versions, "table_name", "id").drop("pos")


def stage_concession_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the concession till files as one typed Parquet table."""
    transactions = read_till(packed_lake(spark, data_dir), schemas.CONCESSIONS)
    return write_parquet(transactions, out or scratch_path(spark, "concessions"))


def stage_shop_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the shop's semicolon-delimited files as one comma-delimited table with `ext_id` as the customer key."""
    return write_csv(
        read_till(packed_lake(spark, data_dir), schemas.SHOP),
        out or scratch_path(spark, "shop"),
    )


def staging_csv_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the staged orders as CSV and read them back with their declared schema."""
    orders = Staging(spark, data_dir).rows(schemas.ORDERS)
    return write_csv(
        orders, out or scratch_path(spark, "orders"), schemas.ORDERS.columns
    )


def latest_fact_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order, product, ticket, charge and payment, with its version count."""
    staging = Staging(spark, data_dir)
    tables = {
        schemas.qualified_name(table): normalize_transactions(
            staging.rows(table), table
        )
        for table in schemas.TRANSACTION_TABLES
    }
    return union_with_label(
        {name: get_latest_versions_with_count(df, "id") for name, df in tables.items()},
        "table_name",
    )


def latest_lookup_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current match calendar: the latest version of each session, with all columns."""
    return Staging(spark, data_dir).latest(schemas.SESSIONS)
