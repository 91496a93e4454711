"""Entry points for running audits on a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from gatetake.audits import attribution, exports, identity, payments, schedule
from gatetake.schemas import (
    CHARGES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SESSIONS,
    SHOP,
    TICKETS,
)
from gatetake.staging.reader import Staging
from gatetake.warehouse.star import DerivedStar


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, re-exports, null ids and orphans in the five transaction tables."""
    return exports.build_quality_report(Staging(spark, data_dir))


def reexported_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were amended and re-exported, and report what changed."""
    staging = Staging(spark, data_dir)
    return exports.find_reexported_orders(staging.rows(ORDERS), staging.latest(TICKETS))


def concession_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether concession dates map one-to-one to match dates."""
    star = DerivedStar(Staging(spark, data_dir))
    return attribution.audit_concession_dates(star.schedule, star.concession_sales)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged ticket and concession revenue into counted and excluded amounts."""
    staging = Staging(spark, data_dir)
    star = DerivedStar(staging)
    return attribution.reconcile_revenue(
        staging.rows(TICKETS),
        staging.latest(PRODUCTS),
        star.concession_sales,
        star.schedule,
    )


def shop_attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much shop revenue can be attributed to a match."""
    star = DerivedStar(Staging(spark, data_dir))
    return attribution.audit_shop_coverage(star.shop_lines, star.fact_billetterie)


def shop_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date and amount formats in the shop feed."""
    return attribution.audit_shop_formats(Staging(spark, data_dir).rows(SHOP))


def multi_match_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by number of matches. Charges on multi-match orders cannot be attributed to a single match."""
    staging = Staging(spark, data_dir)
    tickets = DerivedStar(staging).live_tickets
    return attribution.summarize_orders_by_match_count(
        staging.rows(ORDERS), tickets, staging.latest(CHARGES)
    )


def failed_payment_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed payments per order and how many were recovered by a successful retry."""
    return payments.audit_payment_retries(Staging(spark, data_dir).latest(PAYMENTS))


def order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed and paid amounts for each order."""
    staging = Staging(spark, data_dir)
    return payments.compute_order_balances(
        staging.rows(ORDERS), *map(staging.latest, (PRODUCTS, CHARGES, PAYMENTS))
    )


def match_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match date or venue changes between consecutive exports."""
    return schedule.find_rescheduled_matches(Staging(spark, data_dir).rows(SESSIONS))


def opponent_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opponent names that may refer to the same club. The warehouse does not merge them."""
    return schedule.find_opponent_name_variants(
        DerivedStar(Staging(spark, data_dir)).schedule
    )


def related_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that are transitively linked by resales and exchanges."""
    return identity.group_related_orders(Staging(spark, data_dir).latest(ORDERS))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer keys that are linked by shared ticketing ids."""
    return identity.group_linked_customers(Staging(spark, data_dir).latest(ORDERS))
