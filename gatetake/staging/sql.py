"""DuckDB reference SQL that tests compare with the staging queries. It reads views named after the tables."""

from gatetake import schemas


def latest(table: str, key: str = "id") -> str:
    """Build a subquery that selects the latest version of each key."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY source_file DESC, pos) = 1)"


TRANSACTION_ROWS_SQL = """
SELECT 'ticket_orders' AS table_name, order_id AS id, source_file, pos, order_id, NULL::DECIMAL(18,2) AS amount
FROM ticket_orders
UNION ALL SELECT 'order_products', order_product_id, source_file, pos, order_id, amount_inc_tax FROM order_products
UNION ALL SELECT 'tickets', ticket_id, source_file, pos, order_id, amount FROM tickets
UNION ALL SELECT 'order_charges', charge_id, source_file, pos, order_id, amount FROM order_charges
UNION ALL SELECT 'order_payments', payment_id, source_file, pos, order_id, amount FROM order_payments
"""

LATEST_FACT_VERSION_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY table_name, id) AS n_versions
FROM (SELECT DISTINCT * FROM ({TRANSACTION_ROWS_SQL}))
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY source_file DESC, pos) = 1
"""

LATEST_LOOKUP_VERSION_SQL = f"SELECT * FROM {latest('match_sessions')}"

_EMPTY_TO_NULL_SQL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, dtype in schemas.ORDERS.columns.items()
    if dtype == schemas.TEXT
)

STAGING_CSV_ROUND_TRIP_SQL = (
    f"SELECT * REPLACE ({_EMPTY_TO_NULL_SQL}) FROM ticket_orders"
)
