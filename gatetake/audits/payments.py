"""Payment audits: check that orders were paid and that cancelled payments are failed attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.functions.dates import instant
from gatetake.functions.money import coalesce_amount, total
from gatetake.operators.frames import union_all
from gatetake.operators.joins import lookup_join
from gatetake.warehouse.facts import exclude_cancelled


def audit_payment_retries(payments: DataFrame) -> DataFrame:
    """Summarize failed, successful and recovered payments for each order with a failed payment.

    A failure is recovered if a payment of the same amount succeeded at the same time or later. Only the latest
    success per order and amount is needed, which avoids a pairwise self-join of attempts.
    """
    attempts = payments.dropna(subset=["order_id", "is_cancelled"]).withColumn(
        "paid_at", instant("payment_time")
    )
    last_success = (
        exclude_cancelled(attempts)
        .groupBy("order_id", "amount")
        .agg(F.max("paid_at").alias("last_success"))
    )
    is_failed = F.col("is_cancelled")
    is_recovered = is_failed & (F.col("last_success") >= F.col("paid_at")).eqNullSafe(
        True
    )
    return (
        lookup_join(attempts, last_success, "order_id", "amount")
        .groupBy("order_id")
        .agg(
            F.count_if(is_failed).alias("n_failed"),
            F.count_if(~is_failed).alias("n_successful"),
            F.count_if(is_recovered).alias("n_recovered"),
            total("amount", where=is_failed & ~is_recovered).alias(
                "unrecovered_amount"
            ),
        )
        .filter("n_failed > 0")
    )


def compute_order_balances(
    order_versions: DataFrame,
    products: DataFrame,
    charges: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Compute each order's balance: non-cancelled products plus charges, minus successful payments."""
    entries = [
        order_versions.selectExpr("order_id", "true AS is_order"),
        exclude_cancelled(products).selectExpr(
            "order_id", "amount_inc_tax AS products_amount"
        ),
        charges.selectExpr("order_id", "amount AS charges_amount"),
        exclude_cancelled(payments).selectExpr("order_id", "amount AS paid_amount"),
    ]
    amount_cols = ("products_amount", "charges_amount", "paid_amount")
    balance = coalesce_amount(
        F.col("products_amount") + F.col("charges_amount") - F.col("paid_amount")
    )
    status = (
        F.when(balance > 0, "underpaid")
        .when(balance < 0, "overpaid")
        .otherwise("settled")
    )
    return (
        union_all(entries)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.bool_or("is_order").alias("is_order"),
            *(total(column).alias(column) for column in amount_cols)
        )
        .filter("is_order")
        .select(
            "order_id", *amount_cols, balance.alias("balance"), status.alias("status")
        )
    )
