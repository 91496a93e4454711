"""Example calls to the parameterized queries, using names and dates from the sample club's data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatetake.forecast import queries as forecast
from gatetake.forecast.scenarios import Question
from gatetake.reports import queries as reports
from gatetake.reports.kpis import Selection
from gatetake.sources import queries as sources
from gatetake.sources.registry import ALL_SOURCES, LOOSE_SOURCES, Source

_LEAGUE = "LIGUE DES SEPT RIVES"
_FINALS = "SÉRIE FINALE DES RIVES"
_TROPHY = "TROPHÉE OSTRAVENT"

# There are no refund files and FTP is unsupported. Extraction reports both problems and continues.
REFUNDS = Source("refunds", "path", "lake/refunds/*")
PARTNERS = Source("partners", "ftp", "partners/*")


def source_glob_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the standalone source files, including a source whose glob matches nothing."""
    return sources.source_glob_files(spark, data_dir, (*LOOSE_SOURCES, REFUNDS))


def source_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files for all sources, including one empty source and one unsupported source."""
    return sources.source_registry(spark, data_dir, (*ALL_SOURCES, REFUNDS, PARTNERS))


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs for all matches, a season, two competitions with no end date, and an empty selection."""
    selections = {
        "all": Selection(),
        "season": Selection(start=date(2025, 7, 1), end=date(2026, 6, 30)),
        "league": Selection((_LEAGUE, _FINALS), start=date(2026, 1, 1)),
        "none": Selection(()),
    }
    return reports.revenue_report(spark, data_dir, selections)


def match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league and trophy matches from October to May."""
    return reports.match_detail(
        spark,
        data_dir,
        Selection((_LEAGUE, _TROPHY), date(2025, 10, 1), date(2026, 5, 31)),
    )


def selection_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build briefs for the default selection, the winter cups, the league with no end date, and an empty selection."""
    selections = {
        "default": Selection(),
        "winter": Selection((_TROPHY, _FINALS), date(2025, 12, 1), date(2026, 2, 28)),
        "open": Selection((_LEAGUE,), start=date(2026, 1, 1)),
        "none": Selection(()),
    }
    return reports.selection_brief(spark, data_dir, selections)


def ask_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the default scenario, a rescheduled match, an unseen competition, and two invalid scenarios."""
    questions = {
        "default": Question(),
        "moved": Question(venue="DÔME TRÉVANNE", month=12, weekend=True),
        "new_cup": Question(competition="COUPE DES ÎLES ULVES", weekend=False),
        "typo": Question(month=13),
        "stranger": Question(opponent="Zorvignac"),
    }
    return forecast.ask_what_if(spark, data_dir, questions)
