"""Expected-row SQL (DuckDB) stating the history each refresh job ends with."""

from pricetrail.plans.sql_text import HISTORY_COLUMNS_SQL, LEGACY_TYPED, PRICE_FACTS

_WATERMARK = "(SELECT coalesce(max(date), DATE '1900-01-01') FROM legacy)"

REFRESH_HISTORY_SQL = f"""
WITH legacy AS ({LEGACY_TYPED})
SELECT {HISTORY_COLUMNS_SQL} FROM legacy
UNION ALL
SELECT * FROM ({PRICE_FACTS}) WHERE date > {_WATERMARK}"""

RESUME_REFRESH_SQL = REFRESH_HISTORY_SQL

_CHOSEN = "(DATE '2024-02-16', DATE '2024-02-17', DATE '2024-02-18', DATE '2024-02-19')"

REPLAY_DAYS_SQL = f"""
WITH legacy AS ({LEGACY_TYPED})
SELECT {HISTORY_COLUMNS_SQL} FROM legacy WHERE date IS NULL OR date NOT IN {_CHOSEN}
UNION ALL
SELECT * FROM ({PRICE_FACTS}) WHERE date IN {_CHOSEN}"""

EXPORT_HISTORY_CSV_SQL = LEGACY_TYPED

WAREHOUSE_KEY_REPAIR_HISTORY_SQL = f"""
WITH once AS (SELECT DISTINCT * FROM ({REFRESH_HISTORY_SQL}))
SELECT *, deal_id IS NOT NULL AND date IS NOT NULL AND count(*) OVER (PARTITION BY deal_id, date) > 1 AS conflict FROM once"""
