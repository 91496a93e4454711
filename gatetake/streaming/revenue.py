"""Incremental aggregation of ticket revenue per match and concession revenue per day."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.functions.money import total
from gatetake.operators.frames import union_with_label, union_all
from gatetake.operators.joins import semi_join_null_safe, lookup_join
from gatetake.operators.versions import get_version_transitions
from gatetake.parallel import run_concurrently
from gatetake.schemas import INTEGER, MONEY_TOTAL, PRODUCTS, TEXT, TICKETS
from gatetake.storage import paths
from gatetake.storage.layers import LatestTable, LayeredTable
from gatetake.storage.paths import Location
from gatetake.storage.scratch import materialize
from gatetake.streaming.runner import run_available_now, for_each_batch
from gatetake.warehouse.dimensions import match_days
from gatetake.warehouse.facts import concession_sales

_TICKET_SCHEMA = TICKETS.version_columns("order_product_id", "session_id", "amount")
_PRODUCT_SCHEMA = PRODUCTS.version_columns("is_cancelled")
_REVENUE_SCHEMA = {
    "session_id": INTEGER,
    "n_live": INTEGER,
    "nb_billets": INTEGER,
    "revenu_billetterie": MONEY_TOTAL,
}
_CONCESSION_TOTALS_SCHEMA = {
    "match_date": "date",
    "famille": TEXT,
    "session_id": INTEGER,
    "n_transactions": INTEGER,
    "montant": MONEY_TOTAL,
}

# Takes a DataFrame of keys and the key column name, and returns a superset of the matching stored rows.
StoredRowLookup = Callable[[DataFrame, str], DataFrame]


def _sum_revenue_deltas(entries: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _REVENUE_SCHEMA if name != "session_id")
    return entries.groupBy("session_id").agg(*sums).filter("n_live > 0")


def compute_revenue_deltas(
    lookup_tickets: StoredRowLookup,
    new_tickets: DataFrame,
    lookup_products: StoredRowLookup,
    new_products: DataFrame,
) -> DataFrame:
    """Return signed deltas that retract each affected ticket's previous contribution and add its current one.

    A ticket is affected if the batch contains a version of it or of its product. Only the affected key ranges are
    read and only the affected keys are re-aggregated, so cost scales with batch size rather than history.
    """
    candidate_tickets = lookup_tickets(new_products, "order_product_id")
    product_tickets = lookup_join(
        candidate_tickets, new_products, "order_product_id", how="left_semi"
    )
    affected_ids = materialize(
        union_all([new_tickets, product_tickets]).select("ticket_id"), "touched-ids"
    )
    signed_tickets = materialize(
        get_version_transitions(
            semi_join_null_safe(
                lookup_tickets(affected_ids, "ticket_id"), affected_ids, "ticket_id"
            ),
            new_tickets,
            "ticket_id",
        )
        .selectExpr("ticket_id", "stack(2, -1, before, 1, after) AS (sign, version)")
        .select("ticket_id", "sign", "version.*")
        .dropna(subset=["session_id", "order_product_id"]),
        "touched-tickets",
    )
    product_ids = signed_tickets.select("order_product_id").distinct()
    stored_products = semi_join_null_safe(
        lookup_products(product_ids, "order_product_id"),
        product_ids,
        "order_product_id",
    )
    product_transitions = get_version_transitions(
        stored_products, new_products, "order_product_id"
    )
    return (
        lookup_join(
            signed_tickets, product_transitions, "order_product_id", how="inner"
        )
        .filter("NOT if(sign < 0, before.is_cancelled, after.is_cancelled)")
        .selectExpr(
            "session_id",
            "sign AS n_live",
            "if(ticket_id IS NULL, 0, sign) AS nb_billets",
            "sign * coalesce(amount, 0) AS revenu_billetterie",
        )
    )


def maintain_ticket_revenue(
    ticket_stream: DataFrame, product_stream: DataFrame, store: Location
) -> DataFrame:
    """Update and return revenue per session from streams of ticket and product versions.

    A ticket counts once its product arrives. Cancelling, repricing or moving it retracts its previous contribution.
    """
    spark = ticket_stream.sparkSession
    version_tables = {
        "tickets": LatestTable(
            spark, paths.join(store, "tickets"), _TICKET_SCHEMA, TICKETS.key
        ),
        "products": LatestTable(
            spark, paths.join(store, "products"), _PRODUCT_SCHEMA, PRODUCTS.key
        ),
    }
    revenue = LayeredTable(
        spark, paths.join(store, "revenue"), _REVENUE_SCHEMA, _sum_revenue_deltas
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserts = {
            kind: partial(table.add, batch_id, batch_df.filter(batch_df.kind == kind))
            for kind, table in version_tables.items()
        }
        new_versions = run_concurrently(spark, upserts)
        lookups = {
            kind: partial(table.near, before=batch_id)
            for kind, table in version_tables.items()
        }
        deltas = compute_revenue_deltas(
            lookups["tickets"],
            new_versions["tickets"],
            lookups["products"],
            new_versions["products"],
        )
        revenue.replace(batch_id, revenue.read(before=batch_id).unionByName(deltas))

    streams = {
        "tickets": ticket_stream.select(*_TICKET_SCHEMA),
        "products": product_stream.select(*_PRODUCT_SCHEMA),
    }
    for_each_batch(union_with_label(streams, "kind"), store, process_batch)
    return revenue.read().drop("n_live")


def maintain_concession_totals(
    transactions: DataFrame, matches: DataFrame, store: Location
) -> DataFrame:
    """Update and return revenue per day and product family from a stream of point-of-sale transactions.

    Running totals are kept in Spark's state store. Matches are joined by date at write time, so after a match is
    rescheduled, the next batch also reattributes earlier sales.
    """
    spark = transactions.sparkSession
    totals_table = LayeredTable(
        spark, paths.join(store, "totals"), _CONCESSION_TOTALS_SCHEMA, lambda df: df
    )

    def process_batch(totals: DataFrame, batch_id: int) -> None:
        if batch_id < totals_table.next_batch():
            # This replayed batch is already stored, but it must be recomputed for Spark's state to advance.
            totals.write.save(format="noop", mode="append")
        else:
            totals_table.replace(
                batch_id, totals.join(match_days(matches), "match_date", "left")
            )

    running_totals = (
        concession_sales(transactions)
        .groupBy("match_date", "famille")
        .agg(F.count("*").alias("n_transactions"), total("montant").alias("montant"))
    )
    run_available_now(
        spark,
        running_totals.writeStream.outputMode("complete").foreachBatch(process_batch),
        store,
    )
    return totals_table.read()
