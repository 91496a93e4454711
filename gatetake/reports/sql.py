"""DuckDB reference queries that tests compare the reports against. They read views named after the staging tables."""

from gatetake.functions.display import MONTH_NAMES
from gatetake.warehouse.sql import (
    DIM_CLIENT_SQL,
    DIM_DATE_SQL,
    DIM_MATCHS_SQL,
    FACT_BILLETTERIE_SQL,
    FACT_BOUTIQUE_SQL,
    FACT_BUVETTE_SQL,
    FACT_COMMANDES_SQL,
    FACT_PAIEMENTS_SQL,
    total,
)

OPPONENT = "regexp_replace(name, '(?s)^.* - ', '')"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build a SQL expression that divides two integers and rounds half to even."""
    a = f"abs({numerator})::HUGEINT"
    b = f"nullif(abs({denominator}), 0)"
    rounds_up = f"2 * ({a} % {b}) + ({a} // {b}) % 2 > {b}"
    return f"(sign({numerator}) * sign({denominator}) * ({a} // {b} + ({rounds_up})::INT))::BIGINT"


def _format_euros(amount: str) -> str:
    return f"replace(format('{{:,}} €', {divide_half_even(f'100 * {amount}', '100')}), ',', ' ')"


TICKET_REVENUE_SQL = f"""
SELECT session_id, {total("amount")} AS revenu_billetterie, count(ticket_id) AS nb_billets
FROM ({FACT_BILLETTERIE_SQL}) WHERE session_id IS NOT NULL GROUP BY session_id
"""

CONCESSION_REVENUE_SQL = f"""
SELECT session_id, {total("montant")} AS revenu_buvette
FROM ({FACT_BUVETTE_SQL}) WHERE session_id IS NOT NULL GROUP BY session_id
"""

REVENUE_PER_MATCH_SQL = f"""
SELECT *, (revenu_billetterie + revenu_buvette)::DECIMAL(28,2) AS revenu_total,
       100 * nb_billets / nullif(venue_capacity, 0) AS taux_remplissage
FROM (SELECT m.*, coalesce(t.revenu_billetterie, 0) AS revenu_billetterie, coalesce(t.nb_billets, 0) AS nb_billets,
             coalesce(c.revenu_buvette, 0) AS revenu_buvette
      FROM ({DIM_MATCHS_SQL}) m
      LEFT JOIN ({TICKET_REVENUE_SQL}) t USING (session_id)
      LEFT JOIN ({CONCESSION_REVENUE_SQL}) c USING (session_id))
"""

TICKET_REVENUE_DETAIL_SQL = f"""
SELECT session_id, category_id, count(ticket_id) AS nb_billets, count(ticket_id) FILTER (amount = 0) AS nb_free,
       {total("amount")} AS revenu_billetterie, avg(amount) AS avg_price
FROM ({FACT_BILLETTERIE_SQL}) WHERE session_id IS NOT NULL GROUP BY ALL
"""

CONCESSION_REVENUE_DETAIL_SQL = f"""
SELECT session_id, famille, moyen_paiement, count(*) AS n_transactions, coalesce(sum(quantite), 0)::BIGINT AS quantite,
       {total("montant")} AS revenu_buvette, {total("montant")} / nullif(any_value(whole.revenu_buvette), 0) AS share
FROM ({FACT_BUVETTE_SQL}) JOIN ({CONCESSION_REVENUE_SQL}) whole USING (session_id) GROUP BY 1, 2, 3
"""

TICKET_SALES_CURVE_SQL = f"""
SELECT session_id, days_before, nb_billets, amount, (sum(nb_billets) OVER so_far)::BIGINT AS cum_billets,
       (sum(amount) OVER so_far)::DECIMAL(28,2) AS cum_amount,
       100 * cum_billets / nullif(venue_capacity, 0) AS cum_fill_rate
FROM (SELECT session_id, venue_capacity, (match_date - ticket_date)::INT AS days_before,
             count(ticket_id) AS nb_billets, {total("amount")} AS amount
      FROM ({FACT_BILLETTERIE_SQL}) JOIN ({DIM_MATCHS_SQL}) USING (session_id)
      WHERE days_before IS NOT NULL GROUP BY 1, 2, 3)
WINDOW so_far AS (PARTITION BY session_id ORDER BY days_before DESC)
"""

_KPI_AGGREGATES = f"""count(*) AS n_matches, {total("revenu_total")} AS total_revenue, avg(revenu_total) AS avg_revenue,
       avg(taux_remplissage) AS avg_fill_rate"""

_BEST_WORST_AGGREGATES = ", ".join(
    f"first({column} ORDER BY revenu_total {direction}, match_date, session_id) AS {prefix}_{name}"
    for prefix, direction in (("best", "DESC"), ("worst", "ASC"))
    for name, column in (
        ("session_id", "session_id"),
        ("match", "name"),
        ("revenue", "revenu_total"),
    )
)

REVENUE_REPORT_SQL = f"""
WITH matches AS ({REVENUE_PER_MATCH_SQL}),
selected AS (
    SELECT 'all' AS selection, * FROM matches
    UNION ALL SELECT 'season', * FROM matches WHERE match_date BETWEEN '2025-07-01' AND '2026-06-30'
    UNION ALL SELECT 'league', * FROM matches
              WHERE competition_name IN ('LIGUE DES SEPT RIVES', 'SÉRIE FINALE DES RIVES')
)
SELECT * EXCLUDE (best_session_id, worst_session_id)
FROM (SELECT selection, {_KPI_AGGREGATES}, {_BEST_WORST_AGGREGATES} FROM selected GROUP BY selection)
"""

REVENUE_KPIS_SQL = f"""
SELECT {_KPI_AGGREGATES}, coalesce(string_agg(DISTINCT competition_name, ', ' ORDER BY competition_name), '') AS competitions,
       min(match_date) AS first_date, max(match_date) AS last_date, {_BEST_WORST_AGGREGATES}
FROM ({REVENUE_PER_MATCH_SQL}) HAVING count(*) > 0
"""

BEST_WORST_MATCH_SQL = f"SELECT competition_name, {_BEST_WORST_AGGREGATES} FROM ({REVENUE_PER_MATCH_SQL}) GROUP BY 1"

REVENUE_KPIS_BY_FACTOR_SQL = f"""
WITH levelled AS (
    SELECT *, unnest(['competition', 'venue', 'month', 'weekday']) AS factor,
           unnest([competition_name, venue_name, strftime(match_date, '%Y-%m'), dayname(match_date)]) AS level
    FROM ({REVENUE_PER_MATCH_SQL})
)
SELECT * EXCLUDE (best_match, worst_match)
FROM (SELECT factor, level, {_KPI_AGGREGATES}, {_BEST_WORST_AGGREGATES} FROM levelled GROUP BY factor, level)
"""

_MATCH_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY match_date, session_id) AS position, match_date, name, competition_name,
       venue_name, revenu_billetterie, revenu_buvette, revenu_total, nb_billets, taux_remplissage
FROM ({REVENUE_PER_MATCH_SQL})
"""

MATCHES_CHRONOLOGICAL_SQL = f"{_MATCH_LIST_SQL} ORDER BY position"

MATCH_DETAIL_SQL = f"""{_MATCH_LIST_SQL}
WHERE competition_name IN ('LIGUE DES SEPT RIVES', 'TROPHÉE OSTRAVENT')
  AND match_date BETWEEN '2025-10-01' AND '2026-05-31'
"""

FORMAT_REPORT_VALUES_SQL = f"""
SELECT session_id, strftime(match_date, '%d/%m/%Y') AS date_text, {MONTH_NAMES}[month(match_date)] AS month_text,
       competition_name[1] || lower(competition_name[2:]) AS competition_text,
       venue_name[1] || lower(venue_name[2:]) AS venue_text,
       {_format_euros("revenu_billetterie")} AS billetterie_text, {_format_euros("revenu_buvette")} AS buvette_text,
       {_format_euros("revenu_total")} AS total_text, {divide_half_even("100 * nb_billets", "venue_capacity")} || '%' AS fill_text
FROM ({REVENUE_PER_MATCH_SQL})
"""

FILTER_DOMAINS_SQL = f"""
SELECT field, value, count(*) AS n_matches, min(match_date) AS first_date, max(match_date) AS last_date,
       row_number() OVER (PARTITION BY field ORDER BY value) AS position,
       row_number() OVER (PARTITION BY field ORDER BY icu_sort_key(value, 'fr'), value) AS position_fr
FROM (SELECT match_date, unnest(['competition', 'venue', 'opponent']) AS field,
             unnest([competition_name, venue_name, {OPPONENT}]) AS value
      FROM ({DIM_MATCHS_SQL}))
WHERE value IS NOT NULL GROUP BY field, value
"""

MATCH_HISTORY_SQL = f"""
SELECT session_id, name, {OPPONENT} AS opponent, match_date, competition_name, venue_name,
       month(match_date)::INT AS month, dayname(match_date) AS day_of_week,
       (isodow(match_date) > 5)::INT AS is_weekend, revenu_total
FROM ({REVENUE_PER_MATCH_SQL}) WHERE match_date IS NOT NULL
"""

OPPONENT_HISTORY_SQL = f"""
SELECT opponent, row_number() OVER (PARTITION BY opponent ORDER BY match_date, session_id) AS meeting,
       count(*) OVER (PARTITION BY opponent) AS n_meetings,
       session_id, match_date, competition_name, venue_name, revenu_total
FROM ({MATCH_HISTORY_SQL}) WHERE opponent IS NOT NULL
"""

LAST_MATCH_PER_OPPONENT_SQL = f"""
SELECT opponent, session_id, match_date, competition_name, venue_name, month, is_weekend, revenu_total
FROM ({MATCH_HISTORY_SQL}) WHERE opponent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY opponent ORDER BY match_date DESC, session_id DESC NULLS LAST) = 1
"""

CUSTOMER_CHANNEL_SPEND_SQL = f"""
SELECT ext_id, customer_id, {total("amount", "channel = 1")} AS ticket_amount,
       {total("amount", "channel = 2")} AS concession_amount, {total("amount", "channel = 3")} AS shop_amount,
       {total("amount")} AS total_amount, count(DISTINCT session_id) AS n_matches,
       count(DISTINCT channel)::INT AS n_channels
FROM ({DIM_CLIENT_SQL})
LEFT JOIN (SELECT ext_id, 1 AS channel, amount, session_id FROM ({FACT_BILLETTERIE_SQL})
           UNION ALL SELECT ext_id, 2, montant, NULL FROM ({FACT_BUVETTE_SQL})
           UNION ALL SELECT ext_id, 3, total, NULL FROM ({FACT_BOUTIQUE_SQL})) USING (ext_id)
GROUP BY ext_id, customer_id
"""

DAILY_CHANNEL_REVENUE_SQL = f"""
SELECT date, is_weekend,
       (SELECT {total("amount")} FROM ({FACT_BILLETTERIE_SQL}) WHERE ticket_date = d.date) AS ticket_amount,
       (SELECT {total("montant")} FROM ({FACT_BUVETTE_SQL}) WHERE match_date = d.date) AS concession_amount,
       (SELECT {total("total")} FROM ({FACT_BOUTIQUE_SQL}) WHERE vente_date = d.date) AS shop_amount,
       (SELECT {total("amount")} FROM ({FACT_COMMANDES_SQL}) WHERE order_date = d.date) AS charges_amount,
       (SELECT {total("amount")} FROM ({FACT_PAIEMENTS_SQL}) WHERE payment_date = d.date) AS paid_amount
FROM ({DIM_DATE_SQL}) d
"""

SHOP_NET_SALES_SQL = f"""
SELECT strftime(vente_date, '%Y-%m') AS period, famille, count(*) AS n_lines, count(DISTINCT vente_id) AS n_sales,
       {total("total", "total > 0")} AS sales_amount, {total("total", "total < 0")} AS credit_amount,
       {total("total")} AS net_amount, coalesce(sum(quantite), 0)::BIGINT AS net_quantity
FROM ({FACT_BOUTIQUE_SQL}) GROUP BY 1, 2
"""

TICKET_HOLDER_CONCESSIONS_SQL = f"""
WITH holders AS (SELECT DISTINCT session_id, ext_id FROM ({FACT_BILLETTERIE_SQL}) WHERE ext_id IS NOT NULL)
SELECT m.session_id, (SELECT count(*) FROM holders WHERE holders.session_id = m.session_id) AS n_holders,
       count(DISTINCT h.ext_id) AS n_holders_buying, {total("montant", "h.ext_id IS NOT NULL")} AS holder_amount,
       {total("montant", "h.ext_id IS NULL AND b.ext_id IS NOT NULL")} AS other_amount,
       {total("montant", "b.ext_id IS NULL")} AS anonymous_amount
FROM ({DIM_MATCHS_SQL}) m
LEFT JOIN ({FACT_BUVETTE_SQL}) b ON b.session_id = m.session_id
LEFT JOIN holders h ON h.session_id = b.session_id AND h.ext_id = b.ext_id
GROUP BY m.session_id
"""

# Exact baselines for the sketch-based estimates.
EXACT_DISTINCT_BUYERS_SQL = f"""
SELECT scope, scope_id, count(*) AS n_rows, count(DISTINCT ext_id) AS buyers
FROM (SELECT ext_id, unnest(['match', 'competition', 'all']) AS scope,
             unnest([session_id, competition_id, NULL]) AS scope_id
      FROM (SELECT session_id, ext_id FROM ({FACT_BILLETTERIE_SQL})
            UNION ALL SELECT session_id, ext_id FROM ({FACT_BUVETTE_SQL}))
      JOIN ({DIM_MATCHS_SQL}) USING (session_id))
WHERE ext_id IS NOT NULL GROUP BY ALL
"""

SORTED_TICKET_PRICES_SQL = f"""
SELECT session_id, list(amount ORDER BY amount) AS amounts
FROM ({FACT_BILLETTERIE_SQL}) WHERE session_id IS NOT NULL AND amount IS NOT NULL GROUP BY session_id
"""

BACKFILL_TICKET_REVENUE_SQL = f"""
WITH exports AS (SELECT source_file AS export FROM tickets UNION SELECT source_file FROM order_products),
ticket_spans AS (
    SELECT *, lead(source_file) OVER (PARTITION BY ticket_id ORDER BY source_file, pos DESC) AS replaced_in FROM tickets
),
product_spans AS (
    SELECT *, lead(source_file) OVER (PARTITION BY order_product_id ORDER BY source_file, pos DESC) AS replaced_in
    FROM order_products
),
live AS (
    SELECT export, session_id, ticket_id, amount
    FROM ticket_spans t JOIN product_spans p USING (order_product_id)
    JOIN exports ON export >= greatest(t.source_file, p.source_file)
    WHERE NOT is_cancelled AND coalesce(export < least(t.replaced_in, p.replaced_in), true)
),
figures AS (
    SELECT session_id, export AS source_file, count(ticket_id) AS nb_billets, {total("amount")} AS revenu_billetterie
    FROM exports CROSS JOIN (SELECT DISTINCT session_id FROM tickets) LEFT JOIN live USING (export, session_id)
    GROUP BY session_id, export
)
SELECT *, nb_billets - lag(nb_billets, 1, 0) OVER in_order AS delta_billets,
       (revenu_billetterie - lag(revenu_billetterie, 1, 0) OVER in_order)::DECIMAL(28,2) AS delta_revenue
FROM figures WINDOW in_order AS (PARTITION BY session_id ORDER BY source_file)
QUALIFY delta_billets <> 0 OR delta_revenue <> 0
"""
