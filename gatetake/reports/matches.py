"""Match reporting tables: listings, display text, filter options and head-to-head history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetake.functions import display
from gatetake.functions.dates import day_name, is_weekend
from gatetake.functions.money import rounded_fill_rate
from gatetake.functions.text import opponent_name
from gatetake.operators.versions import first_per_key


def _chronological_order() -> list[Column]:
    return [F.asc_nulls_last("match_date"), F.asc_nulls_last("session_id")]


def listing(match_revenue: DataFrame) -> DataFrame:
    """Return matches numbered chronologically, with ticket and concession revenue, for the report table and charts.

    The unpartitioned window covers only the match schedule, which does not grow with sales volume.
    """
    return match_revenue.select(
        F.row_number()
        .over(Window.orderBy(*_chronological_order()))
        .cast("bigint")
        .alias("position"),
        "match_date",
        "name",
        "competition_name",
        "venue_name",
        "revenu_billetterie",
        "revenu_buvette",
        "revenu_total",
        "nb_billets",
        "taux_remplissage",
    )


def format_for_display(match_revenue: DataFrame) -> DataFrame:
    """Format each match's details and metrics as French display strings."""
    return match_revenue.select(
        "session_id",
        display.format_day_month_year("match_date").alias("date_text"),
        display.month_name(F.month("match_date")).alias("month_text"),
        display.sentence_case("competition_name").alias("competition_text"),
        display.sentence_case("venue_name").alias("venue_text"),
        display.euros("revenu_billetterie").alias("billetterie_text"),
        display.euros("revenu_buvette").alias("buvette_text"),
        display.euros("revenu_total").alias("total_text"),
        display.format_percent(
            rounded_fill_rate("nb_billets", "venue_capacity", 0)
        ).alias("fill_text"),
    )


def format_for_spreadsheet(match_revenue: DataFrame) -> DataFrame:
    """Map revenue per match to the columns of the published spreadsheet."""
    return match_revenue.select(
        F.col("session_id").alias("match_id"),
        F.col("name").alias("match"),
        F.col("match_date").alias("date"),
        F.col("competition_name").alias("competition"),
        F.col("venue_name").alias("lieu"),
        "revenu_billetterie",
        "revenu_buvette",
        "revenu_total",
        "nb_billets",
        rounded_fill_rate("nb_billets", "venue_capacity", 1).alias(
            "taux_remplissage_pct"
        ),
    )


def format_detail_for_spreadsheet(detail: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add the match name and date to detail rows using the spreadsheet's column names. Unmatched rows are kept."""
    match_lookup = schedule.selectExpr(
        "session_id AS match_id", "name AS match", "match_date AS date"
    )
    joined = detail.withColumnRenamed("session_id", "match_id").join(
        match_lookup, "match_id", "left"
    )
    return joined.select(*match_lookup.columns, *detail.drop("session_id").columns)


def get_filter_options(matches: DataFrame) -> DataFrame:
    """Return the distinct competitions, venues and opponents, ranked by code point and by French collation.

    The windows cover only distinct names from the match schedule, which do not grow with sales volume.
    """
    fields = {
        "competition": F.col("competition_name"),
        "venue": F.col("venue_name"),
        "opponent": opponent_name("name"),
    }

    def rank_by(*sort_keys: Column | str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy("field").orderBy(*sort_keys))
            .cast("bigint")
        )

    return (
        matches.withColumns(fields)
        .unpivot("match_date", list(fields), "field", "value")
        .dropna(subset="value")
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("n_matches"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
        .withColumns(
            {
                "position": rank_by("value"),
                "position_fr": rank_by(F.collate("value", "fr"), "value"),
            }
        )
    )


def build_match_features(matches: DataFrame) -> DataFrame:
    """Drop matches without a date and add the opponent, month, weekday name and a 0/1 weekend flag."""
    return matches.dropna(subset="match_date").withColumns(
        {
            "opponent": opponent_name("name"),
            "month": F.month("match_date"),
            "day_of_week": day_name("match_date"),
            "is_weekend": is_weekend("match_date").cast("int"),
        }
    )


def history(match_revenue: DataFrame) -> DataFrame:
    """Build the training data for the revenue model. Matches without sales are kept with zero revenue."""
    return build_match_features(match_revenue).select(
        "session_id",
        "name",
        "opponent",
        "match_date",
        "competition_name",
        "venue_name",
        "month",
        "day_of_week",
        "is_weekend",
        "revenu_total",
    )


def number_matches_by_opponent(match_history: DataFrame) -> DataFrame:
    """Number each opponent's matches chronologically. Spelling variants are treated as different opponents."""
    opponent_window = Window.partitionBy("opponent")
    return match_history.dropna(subset="opponent").select(
        "opponent",
        F.row_number()
        .over(opponent_window.orderBy(*_chronological_order()))
        .cast("bigint")
        .alias("meeting"),
        F.count("*").over(opponent_window).alias("n_meetings"),
        "session_id",
        "match_date",
        "competition_name",
        "venue_name",
        "revenu_total",
    )


def get_latest_match_per_opponent(match_history: DataFrame) -> DataFrame:
    """Return each opponent's most recent match, used as the baseline for what-if scenarios."""
    latest_first = [F.desc("match_date"), F.desc_nulls_last("session_id")]
    return first_per_key(
        match_history.dropna(subset="opponent"), ["opponent"], latest_first
    ).select(
        "opponent",
        "session_id",
        "match_date",
        "competition_name",
        "venue_name",
        "month",
        "is_weekend",
        "revenu_total",
    )
