"""Revenue attribution audits: how much revenue is attributed to a match, and why the rest is not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.functions.dates import shop_date, detect_shop_date_format
from gatetake.functions.money import comma_amount, safe_divide, total
from gatetake.functions.text import blank_to_null
from gatetake.operators.frames import union_with_label, union_all
from gatetake.operators.joins import lookup_join
from gatetake.operators.versions import get_latest_versions
from gatetake.warehouse.dimensions import match_days
from gatetake.warehouse.facts import ticket_holders


def audit_concession_dates(matches: DataFrame, sales: DataFrame) -> DataFrame:
    """Check whether each date with a match or a concession sale has both sales and exactly one match."""
    sales_by_till_id = sales.groupBy("match_date", "match_id").agg(
        F.count("*").alias("n_transactions"), F.sum("montant").alias("montant")
    )
    verdict = (
        F.when(F.isnull("match_date"), "no_date")
        .when(F.col("n_matches") == 0, "no_match")
        .when(F.col("n_matches") > 1, "ambiguous")
        .when(F.col("n_transactions") == 0, "no_sales")
        .otherwise("matched")
    )
    return (
        union_all(
            [
                sales_by_till_id,
                matches.select("match_date", F.lit(True).alias("is_match")),
            ]
        )
        .groupBy("match_date")
        .agg(
            F.count("is_match").alias("n_matches"),
            F.zeroifnull(F.sum("n_transactions")).alias("n_transactions"),
            F.count("match_id").alias("n_till_ids"),
            total("montant").alias("montant"),
        )
        .withColumn("verdict", verdict)
    )


def _build_ticket_entries(
    ticket_versions: DataFrame, products: DataFrame, matches: DataFrame
) -> DataFrame:
    """Count every staged row as superseded, then reclassify each latest version with offsetting entries.

    This only needs the latest row per id, whereas ranking all versions would sort a hot key in a single task.
    """
    product_flags = products.select(
        "order_product_id", F.col("is_cancelled").eqNullSafe(False).alias("is_live")
    )
    latest_totals = (
        lookup_join(
            get_latest_versions(ticket_versions, "ticket_id"),
            product_flags,
            "order_product_id",
        )
        .groupBy("session_id", "is_live")
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("amount"))
        .join(
            matches.select("session_id", F.lit(True).alias("is_known")),
            "session_id",
            "left",
        )
    )
    bucket = (
        F.when(F.isnull("is_live"), "no_product")
        .when(~F.col("is_live"), "cancelled")
        .when(F.isnull("session_id"), "no_session")
        .when(F.isnull("is_known"), "unknown_session")
        .otherwise("counted")
    )
    adjustments = latest_totals.select(
        "*",
        F.explode(F.create_map(bucket, F.lit(1), F.lit("superseded"), F.lit(-1))).alias(
            "bucket", "sign"
        ),
    ).selectExpr("bucket", "sign * n_rows AS n_rows", "sign * amount AS amount")
    return adjustments.union(
        ticket_versions.selectExpr("'superseded'", "count(*)", "sum(amount)")
    )


def _build_concession_entries(sales: DataFrame, matches: DataFrame) -> DataFrame:
    bucket = (
        F.when(F.isnull("match_date"), "no_date")
        .when(F.col("n_matches") > 1, "ambiguous_date")
        .when(F.isnull("session_id"), "no_match")
        .otherwise("counted")
    )
    return (
        sales.groupBy("match_date")
        .agg(F.count("*").alias("n_rows"), F.sum("montant").alias("amount"))
        .join(match_days(matches), "match_date", "left")
        .select(bucket.alias("bucket"), "n_rows", "amount")
    )


def reconcile_revenue(
    ticket_versions: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    matches: DataFrame,
) -> DataFrame:
    """Aggregate all staged ticket rows and concession sales into counted revenue or an exclusion reason."""
    entries = {
        "billetterie": _build_ticket_entries(ticket_versions, products, matches),
        "buvette": _build_concession_entries(sales, matches),
    }
    return (
        union_with_label(entries, "channel")
        .groupBy("channel", "bucket")
        .agg(F.sum("n_rows").alias("n_rows"), total("amount").alias("amount"))
        .filter("n_rows > 0")
    )


def audit_shop_coverage(shop_lines: DataFrame, ticket_fact: DataFrame) -> DataFrame:
    """Aggregate shop revenue by buyer type: anonymous, or holding tickets for zero, one or several matches."""
    buyer_totals = shop_lines.groupBy("ext_id").agg(
        F.count("*").alias("n_lines"), F.sum("total").alias("total")
    )
    buyer_kind = (
        F.when(F.isnull("ext_id"), "anonymous")
        .when(F.isnull("n_tickets"), "no_match")
        .when(F.isnull("session_id"), "several_matches")
        .otherwise("single_match")
    )
    totals_by_kind = (
        buyer_totals.join(ticket_holders(ticket_fact), "ext_id", "left")
        .groupBy(buyer_kind.alias("buyer_kind"))
        .agg(
            F.count("ext_id").alias("n_buyers"),
            F.sum("n_lines").alias("n_lines"),
            total("total").alias("total"),
        )
    )
    return (
        totals_by_kind.agg(
            F.collect_list(F.struct("*")).alias("kinds"),
            F.sum("total").alias("overall"),
        )
        .select(F.inline("kinds"), "overall")
        .select(
            *totals_by_kind.columns,
            safe_divide(F.col("total"), F.col("overall")).alias("share")
        )
    )


def audit_shop_formats(staged_lines: DataFrame) -> DataFrame:
    """Profile the shop feed's date and amount formats, including missing and unparseable values."""
    parsed = staged_lines.withColumns(
        {"date": shop_date("vente_date"), "total": comma_amount("ligne_total")}
    )

    def classify_format(raw_col: str, parsed_col: str, label):
        return (
            F.when(blank_to_null(raw_col).isNull(), "missing")
            .when(F.isnull(parsed_col), "invalid")
            .otherwise(label)
        )

    return parsed.groupBy(
        classify_format(
            "vente_date", "date", detect_shop_date_format("vente_date")
        ).alias("date_format"),
        classify_format("ligne_total", "total", "number").alias("total_format"),
    ).agg(
        F.count("*").alias("n_lines"),
        total("total").alias("total"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def summarize_orders_by_match_count(
    order_versions: DataFrame, tickets: DataFrame, charges: DataFrame
) -> DataFrame:
    """Aggregate orders and their delivery charges by the number of matches their non-cancelled tickets cover."""
    per_order_tickets = tickets.groupBy("order_id").agg(
        F.count_distinct("session_id").alias("n_matches"),
        F.count("*").alias("n_tickets"),
        F.sum("amount").alias("ticket_amount"),
    )
    per_order_charges = charges.groupBy("order_id").agg(
        F.sum("amount").alias("charges_amount")
    )
    return (
        order_versions.select("order_id")
        .dropna()
        .distinct()
        .join(per_order_tickets, "order_id", "left")
        .join(per_order_charges, "order_id", "left")
        .groupBy(F.zeroifnull("n_matches").alias("n_matches"))
        .agg(
            F.count("*").alias("n_orders"),
            F.zeroifnull(F.sum("n_tickets")).alias("n_tickets"),
            total("ticket_amount").alias("ticket_amount"),
            total("charges_amount").alias("charges_amount"),
        )
    )
