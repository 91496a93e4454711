"""Incremental maintenance of the customer dimension from the three sales channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.operators.frames import union_all
from gatetake.operators.joins import semi_join_null_safe, lookup_join
from gatetake.operators.versions import first_per_key, get_version_transitions
from gatetake.schemas import FLAG, INTEGER, ORDERS, TEXT
from gatetake.storage import paths
from gatetake.storage.layers import LatestTable, LayeredTable
from gatetake.storage.paths import Location
from gatetake.streaming.runner import for_each_batch
from gatetake.warehouse.dimensions import filter_known_customers

_ORDER_SCHEMA = ORDERS.version_columns("ext_id", "customer_id")
_REF_COUNT_SCHEMA = {"ext_id": TEXT, "customer_id": INTEGER, "n_rows": INTEGER}
_CUSTOMER_SCHEMA = {
    "ext_id": TEXT,
    "customer_id": INTEGER,
    "is_removed": FLAG,
    "batch": INTEGER,
}


def _sum_ref_counts(support: DataFrame) -> DataFrame:
    return support.groupBy("ext_id", "customer_id").agg(F.sum("n_rows").alias("n_rows"))


def _get_latest_customers(customers: DataFrame) -> DataFrame:
    return first_per_key(customers, ["ext_id"], [F.desc("batch")])


def maintain_customers(
    order_stream: DataFrame, pos_streams: list[DataFrame], store: Location
) -> DataFrame:
    """Update and return the customer dimension from streams of order versions and point-of-sale (POS) rows.

    The store tracks how many current rows reference each (`ext_id`, `customer_id`) pair. An update decrements the
    count of the version it supersedes, and an ID with no remaining references is removed from the dimension.
    """
    spark = order_stream.sparkSession
    orders = LatestTable(spark, paths.join(store, "orders"), _ORDER_SCHEMA, ORDERS.key)
    ref_counts = LayeredTable(
        spark,
        paths.join(store, "support"),
        _REF_COUNT_SCHEMA,
        _sum_ref_counts,
        key="ext_id",
    )
    dimension = LayeredTable(
        spark, paths.join(store, "dim_client"), _CUSTOMER_SCHEMA, _get_latest_customers
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = orders.add(batch_id, batch_df.filter("is_order"))
        old_orders = semi_join_null_safe(
            orders.near(new_orders, ORDERS.key, before=batch_id), new_orders, ORDERS.key
        )
        order_deltas = (
            get_version_transitions(old_orders, new_orders, ORDERS.key)
            .selectExpr("stack(2, -1, before, 1, after) AS (n_rows, version)")
            .select("version.ext_id", "version.customer_id", "n_rows")
        )
        pos_deltas = batch_df.filter("NOT is_order").selectExpr("ext_id", "1 AS n_rows")
        deltas = ref_counts.add(
            batch_id, filter_known_customers(union_all([order_deltas, pos_deltas]))
        )

        affected_ids = deltas.filter("n_rows <> 0").select("ext_id").distinct()
        is_referenced = F.col("n_rows") > 0
        customers = (
            _sum_ref_counts(
                lookup_join(
                    ref_counts.near(affected_ids, "ext_id", before=batch_id + 1),
                    affected_ids,
                    "ext_id",
                    how="left_semi",
                )
            )
            .groupBy("ext_id")
            .agg(
                F.min(F.when(is_referenced, F.col("customer_id"))).alias("customer_id"),
                (~F.bool_or(is_referenced)).alias("is_removed"),
            )
        )
        dimension.add(batch_id, customers.withColumn("batch", F.lit(batch_id)))

    pos_customers = [
        stream.selectExpr("false AS is_order", "ext_id") for stream in pos_streams
    ]
    for_each_batch(
        union_all(
            [
                order_stream.selectExpr("true AS is_order", *_ORDER_SCHEMA),
                *pos_customers,
            ]
        ),
        store,
        process_batch,
    )
    return dimension.read().filter("NOT is_removed").select("ext_id", "customer_id")
