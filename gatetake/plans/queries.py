"""Job entry points that run on a data directory and return a DataFrame read back from their output.

Output is written to `out` if given, otherwise to a new path in the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from gatetake import schemas
from gatetake.forecast.model import RevenueModel
from gatetake.forecast.scenarios import score_matches
from gatetake.operators.frames import union_with_label
from gatetake.plans import logs
from gatetake.plans.load import load
from gatetake.plans.publish import export_detail, export_spreadsheets, publish_reports
from gatetake.plans.refresh import refresh
from gatetake.plans.stage import control_totals, rejected_files, stage
from gatetake.plans.transform import transform
from gatetake.sources.extraction import extract
from gatetake.sources.lake import fingerprint_lake_files, landed_files
from gatetake.sources.registry import DELIVERY_SOURCES
from gatetake.sources.trees import PackedTree, packed_lake
from gatetake.staging.reader import Staging
from gatetake.staging.records import ExportRecords
from gatetake.storage import paths
from gatetake.storage.scratch import scratch_path
from gatetake.warehouse.star import StoredStar, compute_control_totals, open_star


def load_data_lake(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the delivered archives into the data lake and return a listing of its files."""
    lake_path = out or scratch_path(spark, "lake")
    load(PackedTree.open(spark, data_dir), DELIVERY_SOURCES, lake_path)
    return fingerprint_lake_files(landed_files(spark, lake_path))


def stage_exports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the packed lake and return control totals for the twelve staging tables."""
    return control_totals(
        stage(packed_lake(spark, data_dir), out or scratch_path(spark, "staging"))
    )


def star_schema(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the warehouse from the staging tables and return control totals for its eight tables."""
    return compute_control_totals(
        transform(Staging(spark, data_dir), out or scratch_path(spark, "warehouse"))
    ).drop("n_sessions")


def daily_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the pipeline from the delivered archives to the warehouse and return revenue per match."""
    root = out or scratch_path(spark, "refresh")
    refresh(PackedTree.open(spark, data_dir), DELIVERY_SOURCES, root)
    return StoredStar(spark, paths.join(root, "warehouse")).match_revenue.select(
        "session_id",
        "name",
        "match_date",
        "revenu_billetterie",
        "nb_billets",
        "revenu_buvette",
        "revenu_total",
    )


def export_gold_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the spreadsheets and return the revenue-per-match sheet."""
    return export_spreadsheets(
        open_star(spark, data_dir), out or scratch_path(spark, "gold")
    )["revenu_par_match"]


def export_detail_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the ticket and concession detail sheets and return their union, with sales count and revenue per row."""
    sheets = export_detail(
        open_star(spark, data_dir), out or scratch_path(spark, "gold")
    )
    return union_with_label(sheets, "sheet").selectExpr(
        *(
            "sheet",
            "match_id",
            "match",
            "date",
            "category_id",
            "famille",
            "moyen_paiement",
        ),
        "coalesce(nb_billets, n_transactions) AS n_sales",
        "coalesce(revenu_billetterie, revenu_buvette) AS revenu",
    )


def publish_report_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a snapshot of match revenue and its model, then score every match using only that snapshot."""
    root = out or scratch_path(spark, "report-snapshot")
    publish_reports(open_star(spark, data_dir), root)
    return score_matches(
        StoredStar(spark, root).match_revenue, RevenueModel(spark, root)
    ).select(
        *("session_id", "name", "match_date", "competition_name", "venue_name"),
        *(
            "revenu_billetterie",
            "revenu_buvette",
            "revenu_total",
            "nb_billets",
            "taux_remplissage",
            "predicted",
            "mae",
        ),
    )


def archive_logs_by_day(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive all workers' log lines by day and return the archived lines."""
    root = out or scratch_path(spark, "log-archive")
    logs.archive(
        logs.parse_dated_lines(PackedTree.open(spark, data_dir).lines("logs/**.log")),
        root,
    )
    return logs.read_archive(spark, root)


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives, archive members and landed files that yield no data, with the rejecting step and reason."""
    lake = packed_lake(spark, data_dir)
    records = ExportRecords.read(lake, [schemas.ORDERS])
    failures = {
        "load": extract(
            PackedTree.open(spark, data_dir), DELIVERY_SOURCES
        ).failures.drop("source"),
        "stage": rejected_files(lake, records).selectExpr(
            "source_file AS file_path", "'rejected' AS status", "error"
        ),
    }
    return union_with_label(failures, "step")
