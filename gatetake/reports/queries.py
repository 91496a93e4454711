"""Report queries over a directory of staging tables or a built warehouse."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake import schemas
from gatetake.functions.dates import format_year_month
from gatetake.reports import (
    backfill,
    briefs,
    channels,
    estimates,
    kpis,
    matches,
    revenue,
)
from gatetake.reports.kpis import Selection
from gatetake.staging.reader import Staging
from gatetake.storage.scratch import materialize, scratch_path
from gatetake.storage.tables import write_parquet
from gatetake.warehouse.dimensions import Calendar
from gatetake.warehouse.star import open_star

log = logging.getLogger(__name__)

_TOTALS = ("n_matches", "total_revenue", "avg_revenue", "avg_fill_rate")


def _compute_selection_kpis(
    per_match: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute KPIs per selection eagerly, so that selections without matches can be logged."""
    kpi_table = kpis.kpis_by_selection(per_match, selections).toArrow()
    for name in sorted(selections.keys() - kpi_table["selection"].to_pylist()):
        log.warning("selection %r has no matches", name)
    return per_match.sparkSession.createDataFrame(kpi_table)


def revenue_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket and concession revenue, tickets sold and fill rate per match."""
    return open_star(spark, data_dir).match_revenue


def ticket_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket revenue per session, including sessions missing from the match schedule."""
    return revenue.ticket_revenue(open_star(spark, data_dir).live_tickets)


def concession_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concession revenue for each match with concession sales."""
    return revenue.concession_revenue(open_star(spark, data_dir).fact_buvette)


def ticket_revenue_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket revenue per match and price category."""
    return revenue.ticket_detail(open_star(spark, data_dir).live_tickets)


def concession_revenue_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concession revenue per match, product family and payment method."""
    return revenue.concession_detail(open_star(spark, data_dir).fact_buvette)


def ticket_sales_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative ticket sales per match."""
    star = open_star(spark, data_dir)
    return revenue.sales_curve(star.schedule_with_venues, star.live_tickets)


def backfill_ticket_revenue(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each session's ticket revenue as of every export that changed it, using the staged record versions."""
    staging = Staging(spark, data_dir)
    history = backfill.ticket_revenue_history(
        staging.rows(schemas.TICKETS), staging.rows(schemas.PRODUCTS)
    )
    return write_parquet(history, out or scratch_path(spark, "ticket-history"))


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Return KPIs per named selection. Selections without matches are logged and omitted."""
    return _compute_selection_kpis(
        revenue_per_match(spark, data_dir), selections or {"all": Selection()}
    ).select(
        "selection",
        *_TOTALS,
        "best_match",
        "best_revenue",
        "worst_match",
        "worst_revenue"
    )


def selection_brief(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Build one text brief per named selection. Selections without matches are logged and omitted."""
    per_match = materialize(revenue_per_match(spark, data_dir), "match-revenue")
    resolved = {
        name: sel.spelled_out(per_match)
        for name, sel in (selections or {"default": Selection()}).items()
    }
    return briefs.with_selection_brief(
        _compute_selection_kpis(per_match, resolved), resolved
    ).select(
        "selection",
        "competitions",
        "start_date",
        "end_date",
        *_TOTALS[:2],
        "best_match",
        "worst_match",
        "brief"
    )


def revenue_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return all KPIs for a selection as a single row, or no rows if it has no matches."""
    return kpis.compute_kpis(
        revenue_per_match(spark, data_dir).filter(selection.condition())
    )


def best_worst_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches with the highest and lowest revenue in each competition."""
    kpi_df = kpis.compute_kpis(revenue_per_match(spark, data_dir), "competition_name")
    return kpi_df.select("competition_name", kpi_df.colRegex("`(best|worst)_.*`"))


def revenue_kpis_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs grouped separately by competition, venue, month and weekday."""
    return kpis.kpis_by_factor(revenue_per_match(spark, data_dir)).select(
        "factor",
        "level",
        *_TOTALS,
        "best_session_id",
        "best_revenue",
        "worst_session_id",
        "worst_revenue"
    )


def revenue_brief(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Build one text brief per month from the KPIs of the selected matches."""
    dated_matches = (
        revenue_per_match(spark, data_dir)
        .filter(selection.condition())
        .dropna(subset="match_date")
    )
    monthly_kpis = kpis.compute_kpis(
        dated_matches, format_year_month("match_date").alias("period")
    )
    return briefs.with_revenue_brief(monthly_kpis, F.col("period")).select(
        "period",
        "n_matches",
        "competitions",
        "total_revenue",
        "best_match",
        "worst_match",
        "brief",
    )


def match_detail(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the selected matches, numbered in date order."""
    return matches.listing(
        revenue_per_match(spark, data_dir).filter(selection.condition())
    )


def matches_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches sorted by date, nulls last."""
    return match_detail(spark, data_dir).orderBy("position")


def format_report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the match table for display in French."""
    return matches.format_for_display(revenue_per_match(spark, data_dir))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competitions, venues and opponents available as report filters."""
    return matches.get_filter_options(open_star(spark, data_dir).dim_matchs)


def match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated match with its opponent, calendar features and total revenue."""
    return matches.history(revenue_per_match(spark, data_dir))


def opponent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches against each opponent, numbered in date order."""
    return matches.number_matches_by_opponent(match_history(spark, data_dir))


def last_match_per_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest match against each opponent, with its features and revenue."""
    return matches.get_latest_match_per_opponent(match_history(spark, data_dir))


def customer_channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend across ticketing, concessions and shop."""
    star = open_star(spark, data_dir)
    return channels.customer_spend(
        star.dim_client, star.fact_billetterie, star.concession_sales, star.shop_lines
    )


def daily_channel_revenue(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return ticket, concession, shop, delivery charge and payment totals per calendar day."""
    return channels.daily_revenue(open_star(spark, data_dir, calendar))


def shop_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly shop revenue per product family. Shop sales are excluded from match revenue."""
    return channels.shop_net_sales(open_star(spark, data_dir).shop_lines)


def ticket_holder_concessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concession revenue per match, split by ticket holders, other customers and anonymous buyers."""
    star = open_star(spark, data_dir)
    return channels.holder_concessions(
        star.schedule, star.fact_billetterie, star.fact_buvette
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts per match, per competition and overall."""
    star = open_star(spark, data_dir)
    return estimates.distinct_buyers(
        star.schedule, star.fact_billetterie, star.fact_buvette
    )


def approx_ticket_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the ticket prices paid for each match."""
    return estimates.price_quantiles(open_star(spark, data_dir).live_tickets)
