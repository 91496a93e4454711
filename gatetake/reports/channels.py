"""Reports across sales channels, by customer, by day and by match.

Fact tables are unioned and aggregated rather than joined to each other. This avoids join fan-out and lets
partial aggregation reduce skewed customer, day or match keys before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.functions.dates import format_year_month
from gatetake.functions.money import coalesce_amount, total
from gatetake.operators.frames import union_with_label, union_all
from gatetake.warehouse.dimensions import filter_known_customers
from gatetake.warehouse.star import Star


def customer_spend(
    customers: DataFrame,
    tickets: DataFrame,
    concession_sales: DataFrame,
    shop_lines: DataFrame,
) -> DataFrame:
    """Return each customer's ticket, concession and shop spend."""
    amount_columns = ("ticket_amount", "concession_amount", "shop_amount")
    ticket_spend = tickets.groupBy("ext_id").agg(
        total("amount").alias("ticket_amount"),
        F.count_distinct("session_id").alias("n_matches"),
    )
    concession_spend = concession_sales.groupBy("ext_id").agg(
        total("montant").alias("concession_amount")
    )
    shop_spend = shop_lines.groupBy("ext_id").agg(total("total").alias("shop_amount"))
    return (
        customers.join(ticket_spend, "ext_id", "left")
        .join(concession_spend, "ext_id", "left")
        .join(shop_spend, "ext_id", "left")
        .select(
            "ext_id",
            "customer_id",
            *(coalesce_amount(column).alias(column) for column in amount_columns),
            coalesce_amount(
                sum(coalesce_amount(column) for column in amount_columns)
            ).alias("total_amount"),
            F.zeroifnull("n_matches").alias("n_matches"),
            sum(
                F.col(column).isNotNull().cast("int") for column in amount_columns
            ).alias("n_channels"),
        )
    )


def daily_revenue(star: Star) -> DataFrame:
    """Return daily totals for all five fact tables over the reporting calendar, zero-filling days without activity."""
    facts_by_measure = {
        "ticket_amount": star.live_tickets.select("ticket_date", "amount"),
        "concession_amount": star.concession_sales.select("match_date", "montant"),
        "shop_amount": star.shop_lines.select("vente_date", "total"),
        "charges_amount": star.fact_commandes.select("order_date", "amount"),
        "paid_amount": star.successful_payments.select("payment_date", "amount"),
    }
    daily_totals = (
        union_all(
            fact.toDF("date", measure) for measure, fact in facts_by_measure.items()
        )
        .groupBy("date")
        .agg(*(F.sum(measure).alias(measure) for measure in facts_by_measure))
    )
    return star.dim_date.join(daily_totals, "date", "left").select(
        "date",
        "is_weekend",
        *(coalesce_amount(measure).alias(measure) for measure in facts_by_measure),
    )


def shop_net_sales(shop_lines: DataFrame) -> DataFrame:
    """Aggregate gross sales, credit notes and net sales by month and product family."""
    return shop_lines.groupBy(
        format_year_month("vente_date").alias("period"), "famille"
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("vente_id").alias("n_sales"),
        total("total", where=F.col("total") > 0).alias("sales_amount"),
        total("total", where=F.col("total") < 0).alias("credit_amount"),
        total("total").alias("net_amount"),
        F.zeroifnull(F.sum("quantite")).alias("net_quantity"),
    )


def holder_concessions(
    matches: DataFrame, tickets: DataFrame, concession_sales: DataFrame
) -> DataFrame:
    """Count ticket holders who bought concessions at each match and break down concession revenue by buyer type."""
    purchases = union_with_label(
        {
            "ticket": filter_known_customers(tickets).select("session_id", "ext_id"),
            "concession": concession_sales.select("session_id", "ext_id", "montant"),
        },
        "kind",
    )
    per_customer = purchases.groupBy("session_id", "ext_id").agg(
        F.bool_or(F.col("kind") == "ticket").alias("holds"),
        F.bool_or(F.col("kind") == "concession").alias("buys"),
        F.sum("montant").alias("spent"),
    )
    has_ticket = F.col("holds")
    is_anonymous = F.col("ext_id").isNull()
    per_match = per_customer.groupBy("session_id").agg(
        F.count_if(has_ticket).alias("n_holders"),
        F.count_if(has_ticket & F.col("buys")).alias("n_holders_buying"),
        total("spent", where=has_ticket).alias("holder_amount"),
        total("spent", where=~has_ticket & ~is_anonymous).alias("other_amount"),
        total("spent", where=is_anonymous).alias("anonymous_amount"),
    )
    return (
        matches.select("session_id")
        .join(per_match, "session_id", "left")
        .fillna(0, per_match.columns[1:])
    )
