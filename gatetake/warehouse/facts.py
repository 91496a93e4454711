"""The five fact tables.

Dates are parsed before deduplicating to the latest version, so Spark shuffles dates rather than strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.functions.dates import shop_date, utc_date
from gatetake.functions.money import comma_amount
from gatetake.functions.text import blank_to_null
from gatetake.operators.joins import lookup_join
from gatetake.operators.versions import get_latest_versions
from gatetake.warehouse.dimensions import filter_known_customers, match_days


def exclude_cancelled(df: DataFrame) -> DataFrame:
    """Keep rows where `is_cancelled` is false. A null flag is treated as cancelled."""
    return df.filter(~F.col("is_cancelled"))


def current_orders(order_versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, with only the customer and date columns the star schema needs."""
    parsed_orders = order_versions.withColumns(
        {"ext_id": blank_to_null("ext_id"), "order_date": utc_date("creation_date")}
    )
    return get_latest_versions(parsed_orders, "order_id").select(
        "order_id", "ext_id", "customer_id", "order_date"
    )


def live_tickets(ticket_versions: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Return the latest tickets whose latest product is not cancelled. Ticket and order statuses are ignored."""
    tickets = get_latest_versions(
        ticket_versions.withColumn("ticket_date", utc_date("creation_date")),
        "ticket_id",
    )
    products = exclude_cancelled(
        get_latest_versions(product_versions, "order_product_id")
    )
    return lookup_join(tickets, products, "order_product_id", how="left_semi")


def fact_billetterie(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Join `live_tickets` to their buyers in `current_orders`. Unmatched tickets are kept as anonymous."""
    return lookup_join(tickets, orders, "order_id").select(
        "ticket_id",
        "order_id",
        "order_product_id",
        "session_id",
        "ext_id",
        "category_id",
        "amount",
        "ticket_date",
    )


def concession_sales(transactions: DataFrame) -> DataFrame:
    """Normalize the date and customer key of point-of-sale transactions. All rows are kept, including duplicates."""
    return transactions.withColumns(
        {"match_date": utc_date("date_match"), "ext_id": blank_to_null("ext_id")}
    )


def fact_buvette(sales: DataFrame, matches: DataFrame) -> DataFrame:
    """Join `concession_sales` to matches by date, because point-of-sale match codes do not map to sessions.

    Sales on dates with multiple matches get a null `session_id` to avoid double-counting. The lookup table has
    one row per match day, so it is always small enough for Spark to broadcast.
    """
    return sales.join(match_days(matches), "match_date", "left").select(
        "transaction_id",
        "session_id",
        "ext_id",
        "famille",
        "quantite",
        "prix_unitaire",
        "montant",
        "moyen_paiement",
        "match_date",
    )


def ticket_holders(ticket_fact: DataFrame) -> DataFrame:
    """Count match tickets per customer, with `session_id` set only if all are for the same match."""
    min_session_id = F.min("session_id")
    max_session_id = F.max("session_id")
    return (
        filter_known_customers(ticket_fact)
        .filter(F.col("session_id").isNotNull())
        .groupBy("ext_id")
        .agg(
            F.when(min_session_id == max_session_id, min_session_id).alias(
                "session_id"
            ),
            F.count("*").alias("n_tickets"),
        )
    )


def single_match_customers(ticket_fact: DataFrame) -> DataFrame:
    """Return customers whose live tickets are all for the same match."""
    return ticket_holders(ticket_fact).filter(F.col("session_id").isNotNull())


def shop_lines(lines: DataFrame) -> DataFrame:
    """Parse the date and total of shop sales and credit notes. All rows are kept."""
    return lines.select(
        F.col("ligne_ligne").alias("ligne_id"),
        F.col("vente_vente").alias("vente_id"),
        blank_to_null("ext_id").alias("ext_id"),
        F.col("ligne_famille").alias("famille"),
        F.col("ligne_designation").alias("designation"),
        F.col("ligne_quantite").alias("quantite"),
        comma_amount("ligne_total").alias("total"),
        shop_date("vente_date").alias("vente_date"),
    )


def fact_boutique(lines: DataFrame, ticket_fact: DataFrame) -> DataFrame:
    """Return all `shop_lines`, attributed to a match only if the buyer has tickets for exactly one match."""
    return lookup_join(lines, single_match_customers(ticket_fact), "ext_id").select(
        "ligne_id",
        "vente_id",
        "ext_id",
        "session_id",
        "famille",
        "designation",
        "quantite",
        "total",
        "vente_date",
    )


def fact_commandes(charge_versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich the latest delivery charges with their order's customer and date, regardless of cancellations."""
    return lookup_join(
        get_latest_versions(charge_versions, "charge_id"), orders, "order_id"
    ).select(
        "charge_id", "order_id", "ext_id", "delivery_mode_id", "amount", "order_date"
    )


def successful_payments(payment_versions: DataFrame) -> DataFrame:
    """Return each payment's latest version and date, if successful. Here `is_cancelled` marks a failed attempt."""
    parsed_payments = payment_versions.withColumn(
        "payment_date", utc_date("payment_time")
    )
    return exclude_cancelled(get_latest_versions(parsed_payments, "payment_id"))


def fact_paiements(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich `successful_payments` with their order's customer."""
    return lookup_join(payments, orders, "order_id").select(
        "payment_id", "order_id", "ext_id", "payment_type_id", "amount", "payment_date"
    )
