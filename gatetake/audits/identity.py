"""Group transitively linked orders and customer keys using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.operators.components import connected_components
from gatetake.operators.joins import lookup_join
from gatetake.storage.scratch import materialize
from gatetake.warehouse.dimensions import filter_known_customers


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each linked `node` with the `smallest` node and the `size` of its connected component."""
    labels = connected_components(edges)
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return lookup_join(labels, component_stats, "component").drop("component")


def group_related_orders(orders: DataFrame) -> DataFrame:
    """Assign each order to a group linked by resales and exchanges. References to unknown orders are ignored."""
    orders = materialize(
        orders.dropna(subset="order_id").select("order_id", "related_order_ids"),
        "orders",
    )
    links = orders.select(
        "order_id", F.explode(F.split("related_order_ids", ";")).alias("piece")
    )
    links = links.filter("piece <> ''").select(
        "order_id", F.trim("piece").try_cast("bigint").alias("related")
    )
    edges = lookup_join(
        links, orders.selectExpr("order_id AS related"), "related", how="left_semi"
    )
    return orders.join(
        _label_components(edges).withColumnRenamed("node", "order_id"),
        "order_id",
        "left",
    ).select(
        "order_id",
        F.coalesce("smallest", "order_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def group_linked_customers(orders: DataFrame) -> DataFrame:
    """Assign each customer key (`ext_id`) to a group of keys linked by shared ticketing ids (`customer_id`).

    The graph nodes are ticketing ids. Each key links all its ids to its smallest one, whose component determines
    the key's group. Most keys have a single id and add no edge.
    """
    id_pairs = materialize(
        filter_known_customers(orders).select("ext_id", "customer_id").distinct(),
        "customer-numbers",
    )
    min_ids = id_pairs.groupBy("ext_id").agg(F.min("customer_id").alias("node"))
    components = _label_components(
        lookup_join(id_pairs, min_ids, "ext_id").select("customer_id", "node")
    )
    group_assignments = lookup_join(min_ids, components, "node").select(
        "ext_id",
        F.coalesce("smallest", "node").alias("group"),
        F.coalesce("size", F.isnotnull("node").cast("bigint")).alias("n_customer_ids"),
    )
    group_stats = group_assignments.groupBy("group").agg(
        F.min("ext_id").alias("first_key"), F.count("*").alias("n_keys")
    )
    return lookup_join(group_assignments, group_stats, "group").select(
        "ext_id",
        F.coalesce("first_key", "ext_id").alias("group_ext_id"),
        F.coalesce("n_keys", F.lit(1)).alias("n_ext_ids"),
        "n_customer_ids",
    )
