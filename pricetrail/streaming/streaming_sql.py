"""Expected-row SQL (DuckDB) stating what the streaming jobs hold after all input."""

from pricetrail.plans.sql_text import PRICE_FACTS, amount

STREAM_STORE_DAY_COUNTS_SQL = """
SELECT capture_day AS day, store_id, count(*) AS records FROM deal_feed
WHERE ingested_at < CAST(capture_day + 3 AS TIMESTAMPTZ) GROUP BY 1, 2"""

STREAM_PRICE_FACTS_SQL = PRICE_FACTS

STREAM_PRICE_DROP_ALERTS_SQL = f"""
WITH r AS (
  SELECT deal_id, ingested_at, {amount('sale_price')} AS p FROM deal_feed
  WHERE deal_id IS NOT NULL AND {amount('sale_price')} IS NOT NULL),
ts AS (SELECT DISTINCT deal_id, ingested_at FROM r),
pl AS (SELECT ts.deal_id, ts.ingested_at, min(r.p) AS prev_low FROM ts JOIN r
       ON r.deal_id = ts.deal_id AND r.ingested_at < ts.ingested_at GROUP BY 1, 2)
SELECT DISTINCT r.deal_id, r.ingested_at, r.p AS price, pl.prev_low
FROM r JOIN pl USING (deal_id, ingested_at) WHERE r.p < pl.prev_low"""
