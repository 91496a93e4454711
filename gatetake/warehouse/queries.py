"""Star schema queries over a directory of staging tables or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from gatetake import schemas
from gatetake.operators.frames import union_with_label
from gatetake.staging.reader import Staging
from gatetake.warehouse import dimensions, facts
from gatetake.warehouse.star import open_star


def dim_matchs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its date, venue, capacity and competition."""
    return open_star(spark, data_dir).dim_matchs


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer key across ticketing, concessions and the shop."""
    return open_star(spark, data_dir).dim_client


def fact_billetterie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current tickets for non-cancelled products, with their match and buyer."""
    return open_star(spark, data_dir).fact_billetterie


def fact_buvette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all concession sales, attributed to matches by date."""
    return open_star(spark, data_dir).fact_buvette


def fact_boutique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shop lines, attributed to a match only if the buyer has tickets for exactly one match."""
    return open_star(spark, data_dir).fact_boutique


def fact_commandes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current delivery charges with their order's customer and date."""
    return open_star(spark, data_dir).fact_commandes


def fact_paiements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current successful payments with their customer and date."""
    return open_star(spark, data_dir).fact_paiements


def single_match_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with tickets for exactly one match. Only their shop purchases can be attributed to a match."""
    return facts.single_match_customers(open_star(spark, data_dir).fact_billetterie)


def union_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension's lineage: source row counts per `ext_id`, channel and `customer_id`."""
    staging = Staging(spark, data_dir)
    channels = {
        "billetterie": staging.latest(schemas.ORDERS).select("ext_id", "customer_id"),
        "buvette": staging.rows(schemas.CONCESSIONS).select("ext_id"),
        "boutique": staging.rows(schemas.SHOP).select("ext_id"),
    }
    customer_records = dimensions.filter_known_customers(
        union_with_label(channels, "channel")
    )
    return (
        customer_records.groupBy("ext_id", "channel", "customer_id")
        .count()
        .withColumnRenamed("count", "n_rows")
    )
