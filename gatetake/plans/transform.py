"""Transform job that builds the warehouse from the staging tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from gatetake.parallel import run_concurrently
from gatetake.staging.reader import Staging
from gatetake.storage import paths
from gatetake.storage.layers import Layers
from gatetake.storage.paths import Location
from gatetake.storage.scratch import materialize
from gatetake.storage.tables import write_by_month, write_parquet
from gatetake.warehouse.dimensions import Calendar
from gatetake.warehouse.star import MATCH_REVENUE, TABLE_NAMES, DerivedStar

# Date column used to partition each fact table by month.
DATE_COLUMNS = {
    "fact_billetterie": "ticket_date",
    "fact_buvette": "match_date",
    "fact_boutique": "vente_date",
    "fact_commandes": "order_date",
    "fact_paiements": "payment_date",
}


def _write_tables(star: DerivedStar, folder: str) -> dict[str, DataFrame]:
    """Write the warehouse tables, materializing shared inputs once: the latest orders, matches and two fact tables."""
    written_tables = {}

    def write_table(name: str) -> DataFrame:
        writer = (
            partial(write_by_month, date_column=DATE_COLUMNS[name])
            if name in DATE_COLUMNS
            else write_parquet
        )
        written_tables[name] = writer(getattr(star, name), paths.join(folder, name))
        return written_tables[name]

    def write_concurrently(*names: str, **extra_tasks: Callable[[], None]) -> None:
        run_concurrently(
            star.spark,
            {name: partial(write_table, name) for name in names} | extra_tasks,
        )

    def write_match_tables() -> None:
        star.dim_matchs = star.schedule = write_table("dim_matchs")
        star.fact_buvette = write_table("fact_buvette")

    def write_order_tables() -> None:
        star.orders = materialize(star.orders, "orders")
        write_concurrently(
            "fact_billetterie", "dim_client", "fact_commandes", "fact_paiements"
        )
        star.fact_billetterie = star.live_tickets = written_tables["fact_billetterie"]

    write_concurrently(
        "dim_date", orders=write_order_tables, matches=write_match_tables
    )
    write_concurrently("fact_boutique", MATCH_REVENUE)
    return written_tables


def transform(
    staging: Staging, warehouse: Location, calendar: Calendar = Calendar()
) -> dict[str, DataFrame]:
    """Atomically replace the warehouse, including revenue per match, and return the eight star schema tables.

    If any write fails, the job fails and readers continue to see the previous warehouse.
    """
    with Layers(staging.spark, warehouse).replacing() as folder:
        written_tables = _write_tables(DerivedStar(staging, calendar), folder)
    return {name: written_tables[name] for name in TABLE_NAMES}
