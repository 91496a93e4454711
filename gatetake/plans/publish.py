"""The publish job: export spreadsheets and report snapshots for use outside the cluster."""

from functools import partial

from pyspark.sql import DataFrame

from gatetake.forecast.model import RevenueModel
from gatetake.parallel import run_concurrently
from gatetake.reports import matches, revenue
from gatetake.storage import paths
from gatetake.storage.layers import Layers
from gatetake.storage.paths import Location
from gatetake.storage.tables import write_csv_file, write_parquet
from gatetake.warehouse.dimensions import MATCH_COLUMNS
from gatetake.warehouse.star import MATCH_REVENUE, REVENUE_TABLES, Star


def _write_csv_exports(
    star: Star, output_dir: Location, **exports: tuple[DataFrame, list[str]]
) -> dict[str, DataFrame]:
    def write_export(name: str) -> DataFrame:
        df, sort_cols = exports[name]
        return write_csv_file(df, output_dir, f"{name}.csv", sort_cols)

    return run_concurrently(
        star.spark, {name: partial(write_export, name) for name in exports}
    )


def export_spreadsheets(
    star: Star, output_dir: Location, include_detail: bool = False
) -> dict[str, DataFrame]:
    """Overwrite one date-sorted CSV file each for match revenue, the match dimension and the date dimension.

    Each file has one row per match or day, regardless of sales volume. Timestamps are UTC with no zone suffix.
    If `include_detail` is set, the files from `export_detail` are also written.
    """
    exports = _write_csv_exports(
        star,
        output_dir,
        revenu_par_match=(
            matches.format_for_spreadsheet(star.match_revenue),
            ["date", "match_id"],
        ),
        dim_matchs=(star.dim_matchs, ["match_date", "session_id"]),
        dim_date=(star.dim_date, ["date"]),
    )
    return exports | export_detail(star, output_dir) if include_detail else exports


def export_detail(star: Star, output_dir: Location) -> dict[str, DataFrame]:
    """Overwrite two CSV files of per-match detail: tickets by category, and concessions by family and payment method."""
    tickets = matches.format_detail_for_spreadsheet(
        revenue.ticket_detail(star.live_tickets), star.schedule
    )
    concessions = matches.format_detail_for_spreadsheet(
        revenue.concession_detail(star.fact_buvette), star.schedule
    )
    return _write_csv_exports(
        star,
        output_dir,
        detail_billetterie=(tickets, ["date", "match_id", "category_id"]),
        detail_buvette=(concessions, ["date", "match_id", "famille", "moyen_paiement"]),
    )


def write_snapshot(star: Star, root: Location, suffix: str = ".parquet") -> None:
    """Snapshot the tables needed for match revenue, each as `<name><suffix>`, replacing the previous set as a unit."""
    with Layers(star.spark, root).replacing() as output_dir:
        write_args = {
            name: (getattr(star, name), paths.join(output_dir, name + suffix))
            for name in REVENUE_TABLES
        }
        run_concurrently(
            star.spark,
            {name: partial(write_parquet, *args) for name, args in write_args.items()},
        )


def publish_reports(star: Star, root: Location) -> None:
    """Publish a snapshot of revenue per match and a model trained on it, replacing the previous ones as a unit.

    `root` can then be used as the data folder for match reports and what-if scenarios, without any fact tables.
    """
    with Layers(star.spark, root).replacing() as output_dir:
        match_revenue_df = write_parquet(
            star.match_revenue, paths.join(output_dir, MATCH_REVENUE)
        )
        write_parquet(
            match_revenue_df.select(*MATCH_COLUMNS),
            paths.join(output_dir, "dim_matchs"),
        )
        RevenueModel.train_into(matches.history(match_revenue_df), output_dir)
