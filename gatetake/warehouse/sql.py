"""The star schema, stated in DuckDB SQL over views named like the staging tables. Tests compare the two."""

from gatetake.staging.sql import latest


def utc_timestamp(text: str) -> str:
    """The UTC timestamp of wholly valid ISO text."""
    shape = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    local = rf"try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    offset = rf"try_cast(ltrim(regexp_extract({text}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL)"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN {local} - coalesce({offset}, INTERVAL 0 HOUR) END"


def utc_date(text: str) -> str:
    head = rf"try_cast(regexp_extract({text}, '^\d\d\d\d-\d\d-\d\d') AS DATE)"
    return f"coalesce(({utc_timestamp(text)})::DATE, {head})"


def total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(28,2)"


ORDERS = latest("ticket_orders", "order_id")
PRODUCTS = latest("order_products", "order_product_id")
TICKETS = latest("tickets", "ticket_id")
CHARGES = latest("order_charges", "charge_id")
PAYMENTS = latest("order_payments", "payment_id")

DIM_MATCHS_SQL = f"""
SELECT s.id AS session_id, s.name, s.label, {utc_date("s.start_at")} AS match_date,
       {utc_timestamp("s.start_at")} AS start_at, {utc_timestamp("s.end_at")} AS end_at, s.is_away,
       s.venue_id, v.name AS venue_name, v.capacity AS venue_capacity, s.competition_id, c.name AS competition_name
FROM {latest("match_sessions")} s
LEFT JOIN {latest("venues")} v ON v.id = s.venue_id
LEFT JOIN {latest("competitions")} c ON c.id = s.competition_id
"""

UNION_CUSTOMERS_SQL = f"""
SELECT ext_id, channel, customer_id, count(*) AS n_rows
FROM (SELECT ext_id, 'billetterie' AS channel, customer_id FROM {ORDERS}
      UNION ALL SELECT ext_id, 'buvette', NULL FROM fb_transactions
      UNION ALL SELECT ext_id, 'boutique', NULL FROM boutique_lines)
WHERE ext_id <> ''
GROUP BY ALL
"""

DIM_CLIENT_SQL = f"SELECT ext_id, min(customer_id) AS customer_id FROM ({UNION_CUSTOMERS_SQL}) GROUP BY ext_id"

DIM_DATE_SQL = """
SELECT d::DATE AS date, year(d)::INT AS year, month(d)::INT AS month, monthname(d) AS month_name, day(d)::INT AS day,
       dayofweek(d)::INT + 1 AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2025-07-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(d)
"""

FACT_BILLETTERIE_SQL = f"""
SELECT t.ticket_id, t.order_id, t.order_product_id, t.session_id, nullif(o.ext_id, '') AS ext_id, t.category_id,
       t.amount, {utc_date("t.creation_date")} AS ticket_date
FROM {TICKETS} t
JOIN {PRODUCTS} p ON p.order_product_id = t.order_product_id AND NOT p.is_cancelled
LEFT JOIN {ORDERS} o ON o.order_id = t.order_id
"""

DATED_CONCESSIONS_SQL = (
    f"SELECT *, {utc_date('date_match')} AS match_date FROM fb_transactions"
)

FACT_BUVETTE_SQL = f"""
SELECT transaction_id, session_id, nullif(ext_id, '') AS ext_id, famille, quantite, prix_unitaire, montant,
       moyen_paiement, match_date
FROM ({DATED_CONCESSIONS_SQL})
LEFT JOIN (SELECT * FROM ({DIM_MATCHS_SQL}) QUALIFY count(*) OVER (PARTITION BY match_date) = 1) USING (match_date)
"""

SINGLE_MATCH_CUSTOMERS_SQL = f"""
SELECT ext_id, max(session_id) AS session_id, count(session_id) AS n_tickets
FROM ({FACT_BILLETTERIE_SQL}) t
WHERE ext_id IS NOT NULL
GROUP BY ext_id
HAVING count(DISTINCT t.session_id) = 1
"""

PARSED_SHOP_LINES_SQL = r"""
SELECT *,
       try_cast(CASE WHEN regexp_full_match(vente_date, '\d{4}-\d\d-\d\d') THEN vente_date
                     WHEN regexp_full_match(vente_date, '\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4}')
                     THEN vente_date[7:10] || '-' || vente_date[4:5] || '-' || vente_date[1:2] END AS DATE) AS sold_on,
       CASE WHEN regexp_full_match(ligne_total, ' *[+-]?\d*[.,]?\d* *') AND regexp_matches(ligne_total, '\d')
            THEN try_cast(replace(trim(ligne_total), ',', '.') AS DECIMAL(18,2)) END AS total
FROM boutique_lines
"""

FACT_BOUTIQUE_SQL = f"""
SELECT ligne_ligne AS ligne_id, vente_vente AS vente_id, nullif(ext_id, '') AS ext_id, session_id,
       ligne_famille AS famille, ligne_designation AS designation, ligne_quantite AS quantite, total,
       sold_on AS vente_date
FROM ({PARSED_SHOP_LINES_SQL}) LEFT JOIN ({SINGLE_MATCH_CUSTOMERS_SQL}) USING (ext_id)
"""

FACT_COMMANDES_SQL = f"""
SELECT charge_id, order_id, nullif(ext_id, '') AS ext_id, delivery_mode_id, amount,
       {utc_date("creation_date")} AS order_date
FROM {CHARGES} LEFT JOIN {ORDERS} USING (order_id)
"""

FACT_PAIEMENTS_SQL = f"""
SELECT payment_id, order_id, nullif(ext_id, '') AS ext_id, payment_type_id, amount,
       {utc_date("payment_time")} AS payment_date
FROM {PAYMENTS} LEFT JOIN {ORDERS} USING (order_id)
WHERE NOT is_cancelled
"""
