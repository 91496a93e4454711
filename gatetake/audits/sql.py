"""What the audits return, stated in DuckDB SQL over views named like the staging tables. Tests compare the two."""

from gatetake.reports.sql import OPPONENT
from gatetake.staging.sql import TRANSACTION_ROWS_SQL
from gatetake.warehouse.sql import (
    CHARGES,
    DATED_CONCESSIONS_SQL,
    DIM_MATCHS_SQL,
    FACT_BILLETTERIE_SQL,
    FACT_BOUTIQUE_SQL,
    FACT_BUVETTE_SQL,
    ORDERS,
    PARSED_SHOP_LINES_SQL,
    PAYMENTS,
    PRODUCTS,
    TICKETS,
    utc_timestamp,
    total,
    utc_date,
)

STAGING_QUALITY_REPORT_SQL = f"""
WITH staged AS ({TRANSACTION_ROWS_SQL})
SELECT name AS table_name, count(pos) AS n_rows, count(pos) - count(DISTINCT source_file || '/' || pos) AS n_repeated,
       count(pos) - count(id) AS n_null_ids, count(DISTINCT id) AS n_ids,
       count(DISTINCT id) FILTER (n_files > 1) AS n_reexported,
       count(pos) FILTER ((order_id IN (SELECT order_id FROM ticket_orders)) IS NOT TRUE) AS n_no_order,
       CASE name WHEN 'tickets' THEN (
           SELECT count(*) FROM tickets
           WHERE (order_product_id IN (SELECT order_product_id FROM order_products)) IS NOT TRUE
       ) END AS n_no_product
FROM unnest(['ticket_orders', 'order_products', 'tickets', 'order_charges', 'order_payments']) AS names(name)
LEFT JOIN (SELECT *, count(DISTINCT source_file) OVER (PARTITION BY table_name, id) AS n_files FROM staged) s
       ON s.table_name = name
GROUP BY name
"""

REEXPORTED_ORDERS_SQL = f"""
SELECT *, (SELECT count(*) FROM {TICKETS} t WHERE t.order_id = o.order_id AND t.source_file < last_file)
          AS n_left_tickets
FROM (SELECT order_id, count(DISTINCT source_file) AS n_exports, min(source_file) AS first_file,
             max(source_file) AS last_file,
             first(coalesce(ext_id, '') ORDER BY source_file, pos)
                 <> first(coalesce(ext_id, '') ORDER BY source_file DESC, pos) AS customer_changed
      FROM ticket_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING n_exports > 1) o
"""

CONCESSION_DATE_AUDIT_SQL = f"""
SELECT *, CASE WHEN match_date IS NULL THEN 'no_date' WHEN n_matches = 0 THEN 'no_match'
               WHEN n_matches > 1 THEN 'ambiguous' WHEN n_transactions = 0 THEN 'no_sales' ELSE 'matched' END AS verdict
FROM (SELECT match_date, count(*) FILTER (is_match) AS n_matches, count(*) FILTER (NOT is_match) AS n_transactions,
             count(DISTINCT match_id) AS n_till_ids, {total("montant")} AS montant
      FROM (SELECT match_date, false AS is_match, match_id, montant FROM ({DATED_CONCESSIONS_SQL})
            UNION ALL SELECT match_date, true, NULL, NULL FROM ({DIM_MATCHS_SQL}))
      GROUP BY match_date)
"""

REVENUE_RECONCILIATION_SQL = f"""
SELECT channel, bucket, count(*) AS n_rows, {total("amount")} AS amount
FROM (SELECT 'billetterie' AS channel, t.amount,
             CASE WHEN row_number() OVER (PARTITION BY ticket_id ORDER BY t.source_file DESC, t.pos) > 1
                  THEN 'superseded'
                  WHEN p.order_product_id IS NULL THEN 'no_product'
                  WHEN p.is_cancelled IS NOT FALSE THEN 'cancelled'
                  WHEN session_id IS NULL THEN 'no_session'
                  WHEN session_id IN (SELECT id FROM match_sessions) THEN 'counted'
                  ELSE 'unknown_session' END AS bucket
      FROM tickets t LEFT JOIN {PRODUCTS} p ON p.order_product_id = t.order_product_id
      UNION ALL
      SELECT 'buvette', montant,
             CASE WHEN match_date IS NULL THEN 'no_date'
                  WHEN match_date IN (SELECT match_date FROM ({DIM_MATCHS_SQL}) GROUP BY 1 HAVING count(*) > 1)
                  THEN 'ambiguous_date'
                  WHEN session_id IS NULL THEN 'no_match' ELSE 'counted' END
      FROM ({FACT_BUVETTE_SQL}))
GROUP BY channel, bucket
"""

SHOP_ATTRIBUTION_COVERAGE_SQL = f"""
SELECT *, total / nullif(sum(total) OVER (), 0) AS share
FROM (SELECT CASE WHEN ext_id IS NULL THEN 'anonymous' WHEN n_matches = 1 THEN 'single_match'
                  WHEN n_matches > 1 THEN 'several_matches' ELSE 'no_match' END AS buyer_kind,
             count(DISTINCT ext_id) AS n_buyers, count(*) AS n_lines, {total("total")} AS total
      FROM ({FACT_BOUTIQUE_SQL})
      LEFT JOIN (SELECT ext_id, count(DISTINCT session_id) AS n_matches FROM ({FACT_BILLETTERIE_SQL}) GROUP BY 1)
          USING (ext_id)
      GROUP BY 1)
"""

SHOP_FORMAT_AUDIT_SQL = f"""
SELECT CASE WHEN coalesce(vente_date, '') = '' THEN 'missing' WHEN sold_on IS NULL THEN 'invalid'
            WHEN vente_date[3] = '/' THEN 'dd/MM/yyyy' WHEN vente_date[3] = '-' THEN 'dd-MM-yyyy'
            ELSE 'yyyy-MM-dd' END AS date_format,
       CASE WHEN coalesce(ligne_total, '') = '' THEN 'missing' WHEN l.total IS NULL THEN 'invalid'
            ELSE 'number' END AS total_format,
       count(*) AS n_lines, {total("l.total")} AS total, min(sold_on) AS first_date, max(sold_on) AS last_date
FROM ({PARSED_SHOP_LINES_SQL}) l GROUP BY 1, 2
"""

MULTI_MATCH_ORDERS_SQL = f"""
SELECT n_matches, count(*) AS n_orders, sum(n_tickets)::BIGINT AS n_tickets,
       {total("ticket_amount")} AS ticket_amount, {total("charges_amount")} AS charges_amount
FROM (SELECT count(DISTINCT session_id) AS n_matches, count(t.order_id) AS n_tickets, sum(amount) AS ticket_amount,
             (SELECT sum(amount) FROM {CHARGES} c WHERE c.order_id = o.order_id) AS charges_amount
      FROM {ORDERS} o LEFT JOIN ({FACT_BILLETTERIE_SQL}) t ON t.order_id = o.order_id
      WHERE o.order_id IS NOT NULL GROUP BY o.order_id)
GROUP BY n_matches
"""

FAILED_PAYMENT_RETRIES_SQL = f"""
WITH payments AS (SELECT *, {utc_timestamp("payment_time")} AS paid_at FROM {PAYMENTS} WHERE order_id IS NOT NULL)
SELECT order_id, count(*) FILTER (is_cancelled) AS n_failed, count(*) FILTER (NOT is_cancelled) AS n_successful,
       count(*) FILTER (is_cancelled AND made_good) AS n_recovered,
       {total("amount", "is_cancelled AND NOT made_good")} AS unrecovered_amount
FROM (SELECT *, EXISTS (SELECT 1 FROM payments s WHERE NOT s.is_cancelled AND s.order_id = p.order_id
                                                   AND s.amount = p.amount AND s.paid_at >= p.paid_at) AS made_good
      FROM payments p)
GROUP BY order_id HAVING n_failed > 0
"""

ORDER_PAYMENT_BALANCE_SQL = f"""
SELECT *, (products_amount + charges_amount - paid_amount)::DECIMAL(28,2) AS balance,
       CASE sign(balance) WHEN 0 THEN 'settled' WHEN 1 THEN 'underpaid' ELSE 'overpaid' END AS status
FROM (SELECT order_id,
             (SELECT {total("amount_inc_tax", "NOT is_cancelled")} FROM {PRODUCTS} WHERE order_id = o.order_id)
                 AS products_amount,
             (SELECT {total("amount")} FROM {CHARGES} WHERE order_id = o.order_id) AS charges_amount,
             (SELECT {total("amount", "NOT is_cancelled")} FROM {PAYMENTS} WHERE order_id = o.order_id) AS paid_amount
      FROM {ORDERS} o WHERE order_id IS NOT NULL)
"""

MATCH_RESCHEDULES_SQL = f"""
SELECT id AS session_id, source_file, lag(day) OVER exports AS old_date, day AS new_date,
       lag(venue_id) OVER exports AS old_venue_id, venue_id AS new_venue_id
FROM (SELECT *, {utc_date("start_at")} AS day FROM match_sessions WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, source_file ORDER BY pos) = 1)
WINDOW exports AS (PARTITION BY id ORDER BY source_file)
QUALIFY row_number() OVER exports > 1
    AND (old_date IS DISTINCT FROM new_date OR old_venue_id IS DISTINCT FROM new_venue_id)
"""

OPPONENT_NAME_VARIANTS_SQL = f"""
WITH names AS (
    SELECT opponent, count(*) AS n_matches, regexp_extract_all(lower(opponent), '[^ ]+') AS words
    FROM (SELECT {OPPONENT} AS opponent FROM ({DIM_MATCHS_SQL}))
    WHERE regexp_matches(opponent, '[^ ]') GROUP BY opponent
)
SELECT a.opponent AS opponent_a, b.opponent AS opponent_b, a.n_matches AS n_matches_a, b.n_matches AS n_matches_b,
       list_has_all(a.words, b.words) AND list_has_all(b.words, a.words) AS same_words
FROM names a JOIN names b ON a.opponent < b.opponent
WHERE list_has_all(a.words, b.words) OR list_has_all(b.words, a.words)
"""
