"""Star schema access for reports, either derived lazily from staging or read from a built warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake import schemas
from gatetake.functions.money import total
from gatetake.operators.frames import union_with_label
from gatetake.reports import revenue
from gatetake.staging.reader import Staging
from gatetake.storage import paths
from gatetake.storage.layers import Layers, get_published_path
from gatetake.storage.paths import Location
from gatetake.storage.tables import MONTH_COLUMN, conform_to_schema, find_table
from gatetake.warehouse import dimensions, facts
from gatetake.warehouse.dimensions import Calendar

# Maps each warehouse table to its monetary amount column, if it has one.
AMOUNT_COLUMNS = {
    "dim_matchs": None,
    "dim_client": None,
    "dim_date": None,
    "fact_billetterie": "amount",
    "fact_buvette": "montant",
    "fact_boutique": "total",
    "fact_commandes": "amount",
    "fact_paiements": "amount",
}
TABLE_NAMES = tuple(AMOUNT_COLUMNS)

# Source tables and output table for match revenue.
REVENUE_TABLES = ("dim_matchs", "fact_billetterie", "fact_buvette")
MATCH_REVENUE = "match_revenue"


class DerivedStar:
    """Star schema tables derived lazily from staging.

    In addition to the eight tables, this exposes the intermediate DataFrames before their final join, such as
    `live_tickets` for `fact_billetterie`. Reports that do not need the joined columns use these to avoid shuffles.
    """

    def __init__(self, staging: Staging, calendar: Calendar = Calendar()):
        self.spark = staging.spark
        self.staging = staging
        self.calendar = calendar

    @cached_property
    def orders(self) -> DataFrame:
        return facts.current_orders(self.staging.rows(schemas.ORDERS))

    @cached_property
    def schedule(self) -> DataFrame:
        return dimensions.schedule(self.staging.latest(schemas.SESSIONS))

    @cached_property
    def schedule_with_venues(self) -> DataFrame:
        return dimensions.with_venue(self.schedule, self.staging.latest(schemas.VENUES))

    @cached_property
    def dim_matchs(self) -> DataFrame:
        venues = self.staging.latest(schemas.VENUES)
        competitions = self.staging.latest(schemas.COMPETITIONS)
        return dimensions.dim_matchs(self.schedule, venues, competitions)

    @cached_property
    def dim_client(self) -> DataFrame:
        return dimensions.dim_client(
            self.orders, *map(self.staging.rows, schemas.TILL_TABLES)
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.calendar)

    @cached_property
    def live_tickets(self) -> DataFrame:
        return facts.live_tickets(
            self.staging.rows(schemas.TICKETS), self.staging.rows(schemas.PRODUCTS)
        )

    @cached_property
    def fact_billetterie(self) -> DataFrame:
        return facts.fact_billetterie(self.live_tickets, self.orders)

    @cached_property
    def concession_sales(self) -> DataFrame:
        return facts.concession_sales(self.staging.rows(schemas.CONCESSIONS))

    @cached_property
    def fact_buvette(self) -> DataFrame:
        return facts.fact_buvette(self.concession_sales, self.schedule)

    @cached_property
    def shop_lines(self) -> DataFrame:
        return facts.shop_lines(self.staging.rows(schemas.SHOP))

    @cached_property
    def fact_boutique(self) -> DataFrame:
        return facts.fact_boutique(self.shop_lines, self.fact_billetterie)

    @cached_property
    def fact_commandes(self) -> DataFrame:
        return facts.fact_commandes(self.staging.rows(schemas.CHARGES), self.orders)

    @cached_property
    def successful_payments(self) -> DataFrame:
        return facts.successful_payments(self.staging.rows(schemas.PAYMENTS))

    @cached_property
    def fact_paiements(self) -> DataFrame:
        return facts.fact_paiements(self.successful_payments, self.orders)

    @cached_property
    def match_revenue(self) -> DataFrame:
        return revenue.match_revenue(
            self.dim_matchs, self.live_tickets, self.fact_buvette
        )


def _stored(name: str) -> property:
    return property(lambda star: star.table(name))


class StoredStar:
    """A built warehouse or a snapshot of one, with the same tables as `DerivedStar`."""

    def __init__(self, spark: SparkSession, root: Location, origin: str = "live"):
        self.spark = spark
        self.root = root
        self.origin = origin

    @classmethod
    def live_or_snapshot(
        cls, spark: SparkSession, live_path: Location, snapshot_path: Location
    ) -> StoredStar:
        """Open the live warehouse, falling back to the snapshot so reports work in snapshot-only deployments.

        A live warehouse is treated as missing until its first build completes.
        """
        is_live = (
            paths.exists(spark, live_path)
            and not Layers(spark, live_path).is_unfinished()
        )
        return (
            cls(spark, live_path) if is_live else cls(spark, snapshot_path, "snapshot")
        )

    @cached_property
    def folder(self) -> str:
        """The published table directory, resolved once so that all tables come from the same build."""
        return get_published_path(self.spark, self.root)

    def table(self, name: str) -> DataFrame:
        path = find_table(self.spark, self.folder, name)
        if path is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.spark.read.parquet(path).drop(MONTH_COLUMN)

    @property
    def match_revenue(self) -> DataFrame:
        """Revenue per match, read from the stored aggregate to avoid fact table scans, or recomputed if missing."""
        if find_table(self.spark, self.folder, MATCH_REVENUE):
            return self.table(MATCH_REVENUE)
        return revenue.match_revenue(*map(self.table, REVENUE_TABLES))

    dim_matchs = schedule = schedule_with_venues = _stored("dim_matchs")
    dim_client = _stored("dim_client")
    dim_date = _stored("dim_date")
    fact_billetterie = live_tickets = _stored("fact_billetterie")
    fact_buvette = concession_sales = _stored("fact_buvette")
    fact_boutique = shop_lines = _stored("fact_boutique")
    fact_commandes = _stored("fact_commandes")
    fact_paiements = successful_payments = _stored("fact_paiements")


Star = DerivedStar | StoredStar


def open_star(
    spark: SparkSession, data_dir: Location, calendar: Calendar = Calendar()
) -> Star:
    """Open the built warehouse in `data_dir`, or derive the star schema from the staging tables there.

    A built warehouse has its own calendar, so `calendar` applies only to staging tables.
    """
    stored = StoredStar(spark, data_dir)
    return (
        stored
        if find_table(spark, stored.folder, "dim_matchs")
        else DerivedStar(Staging(spark, data_dir), calendar)
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of control totals per warehouse table. A measure is null if the table lacks its column."""

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        measures = [F.count("*").alias("n_rows")]
        if "session_id" in df.columns:
            measures.append(F.count("session_id").alias("n_with_session"))
            measures.append(F.count_distinct("session_id").alias("n_sessions"))
        if "ext_id" in df.columns:
            measures.append(F.count("ext_id").alias("n_with_customer"))
        if AMOUNT_COLUMNS[name]:
            measures.append(total(AMOUNT_COLUMNS[name]).alias("amount"))
        return df.agg(*measures)

    count_types = dict.fromkeys(
        ("n_rows", "n_with_session", "n_sessions", "n_with_customer"), schemas.INTEGER
    )
    totals_df = union_with_label(
        {name: aggregate_table(name, df) for name, df in tables.items()}, "table_name"
    )
    return conform_to_schema(
        totals_df,
        {"table_name": schemas.TEXT, **count_types, "amount": schemas.MONEY_TOTAL},
    )
