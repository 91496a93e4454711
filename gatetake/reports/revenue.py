"""Per-match revenue aggregations and breakdowns.

Match revenue is ticket plus concession revenue. Shop sales and delivery charges cannot be reliably attributed
to a single match, so they appear only in the channel reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatetake.functions.money import (
    fill_rate,
    mean,
    coalesce_amount,
    safe_divide,
    total,
)


def _filter_matched_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("session_id").isNotNull())


def ticket_revenue(tickets: DataFrame) -> DataFrame:
    """Aggregate revenue and ticket count per session from non-cancelled tickets, including free ones."""
    return (
        _filter_matched_sales(tickets)
        .groupBy("session_id")
        .agg(
            total("amount").alias("revenu_billetterie"),
            F.count("ticket_id").alias("nb_billets"),
        )
    )


def concession_revenue(sales: DataFrame) -> DataFrame:
    """Sum concession amounts paid per session. The amount paid may differ from quantity times price."""
    return (
        _filter_matched_sales(sales)
        .groupBy("session_id")
        .agg(total("montant").alias("revenu_buvette"))
    )


def match_revenue(
    matches: DataFrame, tickets: DataFrame, sales: DataFrame
) -> DataFrame:
    """Add revenue, tickets sold and fill rate to every match, defaulting to zero when there are no sales.

    Both fact tables are aggregated to one row per match before the join, to avoid skew from high-volume matches.
    """
    ticket_amount = coalesce_amount("revenu_billetterie")
    concession_amount = coalesce_amount("revenu_buvette")
    return (
        matches.join(ticket_revenue(tickets), "session_id", "left")
        .join(concession_revenue(sales), "session_id", "left")
        .select(
            *matches.columns,
            ticket_amount.alias("revenu_billetterie"),
            F.zeroifnull("nb_billets").alias("nb_billets"),
            concession_amount.alias("revenu_buvette"),
            coalesce_amount(ticket_amount + concession_amount).alias("revenu_total"),
        )
        .withColumn("taux_remplissage", fill_rate("nb_billets", "venue_capacity"))
    )


def ticket_detail(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket count, free ticket count, revenue and mean price per session and price category."""
    return (
        _filter_matched_sales(tickets)
        .groupBy("session_id", "category_id")
        .agg(
            F.count("ticket_id").alias("nb_billets"),
            F.count(F.when(F.col("amount") == 0, F.col("ticket_id"))).alias("nb_free"),
            total("amount").alias("revenu_billetterie"),
            mean("amount").alias("avg_price"),
        )
    )


def concession_detail(sales: DataFrame) -> DataFrame:
    """Aggregate concession sales per session, product family and payment method, with their share of session total."""
    return (
        _filter_matched_sales(sales)
        .groupBy("session_id", "famille", "moyen_paiement")
        .agg(
            F.count("*").alias("n_transactions"),
            F.zeroifnull(F.sum("quantite")).alias("quantite"),
            total("montant").alias("revenu_buvette"),
        )
        .withColumn(
            "share",
            safe_divide(
                F.col("revenu_buvette"),
                F.sum("revenu_buvette").over(Window.partitionBy("session_id")),
            ),
        )
    )


def sales_curve(matches: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute daily and cumulative ticket counts and revenue for each dated match.

    The window runs over daily aggregates rather than individual tickets.
    """
    daily_sales = tickets.groupBy("session_id", "ticket_date").agg(
        F.count("ticket_id").alias("nb_billets"), total("amount").alias("amount")
    )
    window = Window.partitionBy("session_id").orderBy("ticket_date")
    return (
        daily_sales.join(matches, "session_id")
        .dropna(subset=["match_date", "ticket_date"])
        .withColumns(
            {
                "cum_billets": F.sum("nb_billets").over(window),
                "cum_amount": coalesce_amount(F.sum("amount").over(window)),
            }
        )
        .select(
            "session_id",
            F.datediff("match_date", "ticket_date").alias("days_before"),
            "nb_billets",
            "amount",
            "cum_billets",
            "cum_amount",
            fill_rate("cum_billets", "venue_capacity").alias("cum_fill_rate"),
        )
    )
