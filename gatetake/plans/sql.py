"""DuckDB reference queries that tests compare with the job outputs. They read views named after the tables."""

from gatetake.reports.sql import (
    CONCESSION_REVENUE_DETAIL_SQL,
    REVENUE_PER_MATCH_SQL,
    TICKET_REVENUE_DETAIL_SQL,
    divide_half_even,
)
from gatetake.warehouse import sql as star
from gatetake.warehouse.sql import total

STAR_SCHEMA_SQL = f"""
SELECT 'dim_matchs' AS table_name, count(*) AS n_rows, count(session_id) AS n_with_session,
       NULL::BIGINT AS n_with_customer, NULL::DECIMAL(28,2) AS amount
FROM ({star.DIM_MATCHS_SQL})
UNION ALL SELECT 'dim_client', count(*), NULL, count(ext_id), NULL FROM ({star.DIM_CLIENT_SQL})
UNION ALL SELECT 'dim_date', count(*), NULL, NULL, NULL FROM ({star.DIM_DATE_SQL})
UNION ALL SELECT 'fact_billetterie', count(*), count(session_id), count(ext_id), {total("amount")}
          FROM ({star.FACT_BILLETTERIE_SQL})
UNION ALL SELECT 'fact_buvette', count(*), count(session_id), count(ext_id), {total("montant")}
          FROM ({star.FACT_BUVETTE_SQL})
UNION ALL SELECT 'fact_boutique', count(*), count(session_id), count(ext_id), {total("total")}
          FROM ({star.FACT_BOUTIQUE_SQL})
UNION ALL SELECT 'fact_commandes', count(*), NULL, count(ext_id), {total("amount")} FROM ({star.FACT_COMMANDES_SQL})
UNION ALL SELECT 'fact_paiements', count(*), NULL, count(ext_id), {total("amount")} FROM ({star.FACT_PAIEMENTS_SQL})
"""

EXPORT_GOLD_CSV_SQL = f"""
SELECT session_id AS match_id, nullif(name, '') AS match, match_date AS date,
       nullif(competition_name, '') AS competition, nullif(venue_name, '') AS lieu,
       revenu_billetterie, revenu_buvette, revenu_total, nb_billets,
       ({divide_half_even("1000 * nb_billets", "venue_capacity")} * 0.1)::DECIMAL(18,1) AS taux_remplissage_pct
FROM ({REVENUE_PER_MATCH_SQL})
"""

EXPORT_DETAIL_CSV_SQL = f"""
SELECT sheet, session_id AS match_id, nullif(name, '') AS match, match_date AS date, category_id,
       nullif(famille, '') AS famille, nullif(moyen_paiement, '') AS moyen_paiement, n_sales, revenu
FROM (SELECT 'detail_billetterie' AS sheet, session_id, category_id, nb_billets AS n_sales, revenu_billetterie AS revenu
      FROM ({TICKET_REVENUE_DETAIL_SQL})
      UNION ALL BY NAME
      SELECT 'detail_buvette' AS sheet, session_id, famille, moyen_paiement, n_transactions AS n_sales,
             revenu_buvette AS revenu
      FROM ({CONCESSION_REVENUE_DETAIL_SQL}))
LEFT JOIN ({star.DIM_MATCHS_SQL}) USING (session_id)
"""
