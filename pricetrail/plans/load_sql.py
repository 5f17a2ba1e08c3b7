"""Expected-row SQL (DuckDB) for the warehouse load."""

from pricetrail.plans.quality_sql import CONFORM_TO_WAREHOUSE_SQL
from pricetrail.plans.refresh_sql import REPLAY_DAYS_SQL

LOAD_INCREMENTAL_SQL = f"""
SELECT * FROM ({CONFORM_TO_WAREHOUSE_SQL}) h
WHERE NOT EXISTS (SELECT 1 FROM warehouse_prices w WHERE w.deal_id = h.deal_id AND w.date = h.date)"""

RELOAD_WAREHOUSE_DAYS_SQL = f"""
WITH fresh AS (SELECT DISTINCT * REPLACE (TRY_CAST(round(deal_score) AS INTEGER) AS deal_score)
  FROM ({REPLAY_DAYS_SQL}) WHERE date BETWEEN DATE '2024-02-10' AND DATE '2024-02-19')
SELECT * FROM warehouse_prices WHERE date NOT BETWEEN DATE '2024-02-10' AND DATE '2024-02-19'
UNION ALL
SELECT * FROM fresh WHERE deal_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY deal_id, date) = 1"""
