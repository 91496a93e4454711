"""Backfill ticket revenue per match as of each export, recovering the history that daily rebuilds overwrite.

Exports are not replayed. Each record version is converted to a delta and the deltas are accumulated in
export order, so the cost scales with the number of versions rather than versions times exports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.functions.money import coalesce_amount, total
from gatetake.operators.frames import union_all
from gatetake.operators.sequences import with_previous, with_running_totals
from gatetake.operators.versions import get_latest_versions

_PRODUCT_SESSION_KEYS = ["order_product_id", "session_id"]


def _latest_per_export(
    versions: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Return the latest version per key and export, with the prior values of `columns` in `previous`."""
    return with_previous(
        versions,
        keys,
        ["source_file"],
        columns,
        fold=lambda df: get_latest_versions(df, *keys, "source_file"),
    )


def _ticket_deltas(versions: DataFrame) -> DataFrame:
    """Return `n` and `amount` deltas by product and session that add each version and reverse the previous one."""
    keyed_versions = versions.selectExpr(
        "coalesce(ticket_id, 0) AS id",
        "int(ticket_id IS NOT NULL) AS n",
        "source_file",
        "pos",
        *_PRODUCT_SESSION_KEYS,
        "amount"
    )
    return (
        _latest_per_export(
            keyed_versions, ["id", "n"], [*_PRODUCT_SESSION_KEYS, "amount"]
        )
        .withColumn("own", F.struct(*_PRODUCT_SESSION_KEYS, "amount"))
        .selectExpr(
            "source_file", "n", "stack(2, 1, own, -1, previous) AS (sign, version)"
        )
        .select("source_file", "n", "sign", "version.*")
        # Multiplying by the sign would increase the decimal's precision and the size of every shuffled row.
        .selectExpr(
            *_PRODUCT_SESSION_KEYS,
            "source_file",
            "sign * n AS n",
            "if(sign < 0, -amount, amount) AS amount"
        )
        .dropna(subset=_PRODUCT_SESSION_KEYS)
    )


def _product_status_changes(versions: DataFrame) -> DataFrame:
    """Return product status changes per export: `flip` is 1 on activation and -1 on cancellation."""
    statuses = versions.dropna(subset="order_product_id").selectExpr(
        "order_product_id", "source_file", "pos", "int(is_cancelled IS FALSE) AS live"
    )
    status_history = _latest_per_export(statuses, ["order_product_id"], ["live"])
    changes = status_history.selectExpr(
        "order_product_id", "source_file", "live - ifnull(previous.live, 0) AS flip"
    )
    return changes.filter("flip <> 0")


def _aggregate_deltas(entries: DataFrame) -> DataFrame:
    """Sum ticket deltas and status changes per product, session and export."""
    sum_aggs = (F.zeroifnull(F.sum(name)).alias(name) for name in ("n", "flip"))
    return entries.groupBy(*_PRODUCT_SESSION_KEYS, "source_file").agg(
        *sum_aggs, total("amount").alias("amount")
    )


def ticket_revenue_history(
    ticket_versions: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Return each session's active ticket count and revenue, with deltas, for every export that changes either."""
    # Pairs found only in superseded rows have no tickets or revenue, so their status changes do not affect totals.
    product_sessions = (
        ticket_versions.select(*_PRODUCT_SESSION_KEYS).dropna().distinct()
    )
    status_changes = product_sessions.join(
        _product_status_changes(product_versions), "order_product_id"
    )
    entries = union_all([_ticket_deltas(ticket_versions), status_changes])

    # A product contributes to a session only while active. The delta is its current minus its previous contribution.
    delta_sql = (
        "total_{0} * int(total_flip) - (total_{0} - {0}) * int(total_flip - flip)"
    )
    deltas = (
        with_running_totals(
            entries,
            _PRODUCT_SESSION_KEYS,
            ["source_file"],
            ["n", "amount", "flip"],
            fold=_aggregate_deltas,
        )
        .groupBy("session_id", "source_file")
        .agg(
            F.sum(F.expr(delta_sql.format("n"))).alias("n"),
            total(F.expr(delta_sql.format("amount"))).alias("amount"),
        )
        .filter("n <> 0 OR amount <> 0")
    )
    return with_running_totals(
        deltas, ["session_id"], ["source_file"], ["n", "amount"]
    ).select(
        "session_id",
        "source_file",
        F.col("total_n").alias("nb_billets"),
        coalesce_amount("total_amount").alias("revenu_billetterie"),
        F.col("n").alias("delta_billets"),
        F.col("amount").alias("delta_revenue"),
    )
