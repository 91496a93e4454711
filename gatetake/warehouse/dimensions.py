"""The match, customer and date dimensions. Exported records must already be deduplicated to their latest versions."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetake.functions.dates import day_name, instant, is_weekend, utc_date
from gatetake.operators.frames import union_all


class Calendar(NamedTuple):
    """The inclusive date range for reporting."""

    first: date = date(2025, 7, 1)
    last: date = date(2026, 12, 31)


MATCH_COLUMNS = (
    "session_id",
    "name",
    "label",
    "match_date",
    "start_at",
    "end_at",
    "is_away",
    "venue_id",
    "venue_name",
    "venue_capacity",
    "competition_id",
    "competition_name",
)


def schedule(sessions: DataFrame) -> DataFrame:
    """Convert all sessions, including away and inactive ones, to matches with parsed timestamps."""
    return sessions.select(
        F.col("id").alias("session_id"),
        "name",
        "label",
        utc_date("start_at").alias("match_date"),
        instant("start_at").alias("start_at"),
        instant("end_at").alias("end_at"),
        "is_away",
        "venue_id",
        "competition_id",
        "home_team_id",
    )


def with_venue(matches: DataFrame, venues: DataFrame) -> DataFrame:
    venue_lookup = venues.selectExpr(
        "id AS venue_id", "name AS venue_name", "capacity AS venue_capacity"
    )
    return matches.join(venue_lookup, "venue_id", "left")


def dim_matchs(
    matches: DataFrame, venues: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Build the match dimension by enriching the schedule with venue name, venue capacity and competition name."""
    competition_lookup = competitions.selectExpr(
        "id AS competition_id", "name AS competition_name"
    )
    return (
        with_venue(matches, venues)
        .join(competition_lookup, "competition_id", "left")
        .select(*MATCH_COLUMNS)
    )


def match_days(matches: DataFrame) -> DataFrame:
    """Return the match count per date, with `session_id` set only for dates with exactly one match."""
    n_matches = F.count("*")
    return matches.groupBy("match_date").agg(
        n_matches.alias("n_matches"),
        F.when(n_matches == 1, F.min("session_id")).alias("session_id"),
    )


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Drop anonymous rows, where `ext_id` is null or empty."""
    return df.filter(F.col("ext_id") != "")


def union_customer_records(orders: DataFrame, *pos_dfs: DataFrame) -> DataFrame:
    """Return one row per order or point-of-sale line with a known customer. Only orders have a `customer_id`."""
    channels = [
        orders.select("ext_id", "customer_id"),
        *(df.select("ext_id") for df in pos_dfs),
    ]
    return filter_known_customers(union_all(channels))


def dim_client(orders: DataFrame, *pos_dfs: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per `ext_id` across all channels, with its lowest `customer_id`."""
    return (
        union_customer_records(orders, *pos_dfs)
        .groupBy("ext_id")
        .agg(F.min("customer_id").alias("customer_id"))
    )


def dim_date(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """Build the date dimension over an inclusive range. Day and month names are in English, and Sunday is day 1."""
    start_date, end_date = calendar
    days = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    ).select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("day_of_week"),
        day_name("date").alias("day_name"),
        is_weekend("date").alias("is_weekend"),
    )
