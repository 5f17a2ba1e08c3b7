"""Expected-row SQL (DuckDB) stating what each quality and key-check job returns."""

from pricetrail.plans.sql_text import (
    DEAL_FACTS, HISTORY_COLUMNS_SQL, LEGACY_TYPED, PRICE_FACTS, amount, day, flag, score, trimmed,
)

CAPTURE_DAYS_SQL = """
SELECT capture_day AS day, count(*) AS records, max(ingested_at) AS last_ingested_at
FROM deal_feed GROUP BY 1"""

LATE_CAPTURES_SQL = """
SELECT capture_day AS day, count(*) AS records,
  count(*) FILTER (WHERE CAST(ingested_at AS DATE) > capture_day) AS late,
  CAST(greatest(max(CAST(ingested_at AS DATE) - capture_day), 0) AS INTEGER) AS max_delay_days
FROM deal_feed GROUP BY 1"""

_CASTS = [
    ("is_on_sale", flag), ("normal_price", amount), ("sale_price", amount),
    ("deal_rating", amount), ("metacritic_score", score), ("steam_rating_percent", score),
]
CAST_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT capture_day AS day, '{f}' AS field, count({f}) AS present,
  count(*) FILTER (WHERE {f} IS NOT NULL AND {cast(f)} IS NULL) AS failed
FROM deal_feed GROUP BY 1"""
    for f, cast in _CASTS
)

DUPLICATE_CAPTURES_SQL = """
SELECT capture_day AS day, deal_id, count(*) AS rows,
  count(DISTINCT (capture_day, ingested_at, page, deal_id, game_id, store_id, title, is_on_sale,
    normal_price, sale_price, savings, metacritic_score, steam_rating_text, steam_rating_percent,
    steam_rating_count, steam_app_id, deal_rating, release_date, last_change, thumb)) AS distinct_rows,
  count(DISTINCT sale_price) AS distinct_sale_prices
FROM deal_feed WHERE deal_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

DEAL_GAME_IDS_SQL = """
SELECT capture_day AS day, game_id, count(*) AS deals FROM deal_feed
WHERE game_id IS NOT NULL GROUP BY 1, 2"""

DEALS_WITHOUT_GAME_SQL = """
SELECT capture_day AS day, game_id, count(*) AS deals FROM deal_feed d
WHERE NOT EXISTS (SELECT 1 FROM game_lookups g WHERE g.capture_day = d.capture_day AND g.info.game_id = d.game_id)
GROUP BY 1, 2"""

DEALS_WITHOUT_STORE_SQL = """
SELECT capture_day AS day, store_id, count(*) AS deals FROM deal_feed d
WHERE NOT EXISTS (SELECT 1 FROM store_catalog s WHERE s.capture_day = d.capture_day AND s.store_id = d.store_id)
GROUP BY 1, 2"""

REPEATED_GAME_LOOKUPS_SQL = """
SELECT capture_day AS day, info.game_id AS game_id, count(*) AS rows,
  count(DISTINCT cheapest_price_ever.price) AS distinct_prices
FROM game_lookups GROUP BY 1, 2 HAVING count(*) > 1"""

TITLE_VARIANTS_SQL = f"""
WITH t AS (SELECT game_id, title, count(*) AS n FROM deal_feed
           WHERE game_id IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2)
SELECT game_id, count(*) AS variants,
  count(DISTINCT lower({trimmed("regexp_replace(title, '\\s+', ' ', 'g')")})) AS normalized_variants,
  arg_min(title, (-n, title)) AS display_title
FROM t GROUP BY 1 HAVING count(*) >= 2"""

HISTORY_DUPLICATES_SQL = f"""
WITH e AS (SELECT {HISTORY_COLUMNS_SQL}, count(*) AS n FROM price_history GROUP BY ALL)
SELECT date, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra
FROM e GROUP BY date HAVING sum(n) - count(*) > 0"""

_PLAIN = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _bad_int(c):
    t = trimmed(c)
    return f"coalesce(length({t}) > 0 AND NOT regexp_full_match({t}, '[+-]?[0-9]+'), false)"


QUARANTINE_BAD_DEALS_SQL = f"""
SELECT * FROM (
  SELECT capture_day, ingested_at, deal_id, game_id, store_id,
    list_filter([
      CASE WHEN deal_id IS NULL THEN 'null_deal_id' END,
      CASE WHEN game_id IS NULL THEN 'null_game_id' END,
      CASE WHEN sale_price IS NULL OR NOT regexp_full_match({trimmed('sale_price')}, {_PLAIN}) THEN 'bad_sale_price' END,
      CASE WHEN normal_price IS NULL OR NOT regexp_full_match({trimmed('normal_price')}, {_PLAIN}) THEN 'bad_normal_price' END,
      CASE WHEN {_bad_int('metacritic_score')} OR {_bad_int('steam_rating_percent')} THEN 'bad_score' END,
      CASE WHEN release_date IS NULL THEN 'bad_release_date' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM deal_feed
) WHERE len(reasons) > 0"""

CAPTURE_GAPS_SQL = f"""
WITH covered AS (
  SELECT {day('date')} AS day FROM price_history UNION SELECT capture_day FROM deal_feed),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM covered WHERE day IS NOT NULL)
SELECT CAST(g.d AS DATE) AS day FROM b, generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) AS g(d)
WHERE b.lo + 1 <= b.hi - 1 AND CAST(g.d AS DATE) NOT IN (SELECT day FROM covered WHERE day IS NOT NULL)"""

TOP_DEALS_PER_DAY_SQL = f"""
WITH fcw AS (
  SELECT DISTINCT * EXCLUDE (first_at) FROM (
    SELECT *, min(ingested_at) OVER (PARTITION BY deal_id, capture_day) AS first_at FROM deal_feed
  ) WHERE deal_id IS NULL OR ingested_at = first_at),
f AS ({DEAL_FACTS.replace('FROM deal_feed', 'FROM fcw')})
SELECT * FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY deal_score DESC NULLS LAST,
      deal_id ASC NULLS LAST, sale_price ASC NULLS LAST, store_id ASC NULLS LAST,
      game_title ASC NULLS LAST) AS INTEGER) AS rank,
    deal_id, game_title, store_id, sale_price, deal_score
  FROM f WHERE is_on_sale) WHERE rank <= 60"""

GAME_ID_BATCHES_SQL = """
WITH ids AS (SELECT DISTINCT capture_day AS day, game_id FROM deal_feed WHERE game_id IS NOT NULL),
p AS (SELECT day, game_id, CAST((row_number() OVER (PARTITION BY day ORDER BY game_id) - 1) // 25 AS INTEGER) AS batch FROM ids)
SELECT day, batch, list(game_id ORDER BY game_id) AS ids, string_agg(game_id, ',' ORDER BY game_id) AS ids_param,
  CAST(count(*) AS INTEGER) AS size
FROM p GROUP BY 1, 2"""

IMPORT_LEGACY_HISTORY_SQL = LEGACY_TYPED

CONFORM_TO_WAREHOUSE_SQL = f"""
SELECT * REPLACE (TRY_CAST(round(deal_score) AS INTEGER) AS deal_score) FROM ({LEGACY_TYPED})"""

HISTORY_WATERMARK_SQL = f"""
SELECT coalesce(max({day('date')}), DATE '1900-01-01') AS watermark, count(*) AS history_rows FROM price_history"""

PENDING_DAYS_SQL = f"""
SELECT capture_day AS day, count(*) AS records FROM deal_feed
WHERE capture_day > (SELECT coalesce(max({day('date')}), DATE '1900-01-01') FROM price_history)
GROUP BY 1"""

LOADED_KEYS_SQL = "SELECT deal_id, date, count(*) AS copies FROM warehouse_prices GROUP BY 1, 2"

UNLOADED_ROWS_SQL = f"""
SELECT * FROM ({LEGACY_TYPED}) h
WHERE NOT EXISTS (SELECT 1 FROM warehouse_prices w WHERE w.deal_id = h.deal_id AND w.date = h.date)"""

KEY_VIOLATIONS_SQL = f"""
SELECT deal_id, date, count(*) AS rows,
  CASE WHEN deal_id IS NULL OR date IS NULL THEN 'null_key' ELSE 'repeated' END AS reason
FROM ({PRICE_FACTS}) GROUP BY 1, 2
HAVING deal_id IS NULL OR date IS NULL OR count(*) > 1"""

LOAD_COUNTS_SQL = f"""
WITH h AS ({LEGACY_TYPED}),
t AS (SELECT h.date, EXISTS (SELECT 1 FROM warehouse_prices w WHERE w.deal_id = h.deal_id AND w.date = h.date) AS hit FROM h)
SELECT date, count(*) FILTER (WHERE hit) AS already_loaded, count(*) FILTER (WHERE NOT hit) AS to_insert
FROM t GROUP BY 1"""

_NON_KEY = [c.strip() for c in HISTORY_COLUMNS_SQL.split(",") if c.strip() not in ("deal_id", "date")]


def _differing_sql():
    parts = []
    for c in _NON_KEY:
        parts.append(
            f"CASE WHEN (SELECT list(DISTINCT {{'v': {c}}} ORDER BY {{'v': {c}}}) FROM hh WHERE hh.deal_id = k.deal_id AND hh.date = k.date)"
            f" IS DISTINCT FROM (SELECT list(DISTINCT {{'v': {c}}} ORDER BY {{'v': {c}}}) FROM ww WHERE ww.deal_id = k.deal_id AND ww.date = k.date)"
            f" THEN '{c}' END"
        )
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


HISTORY_VS_WAREHOUSE_DIFF_SQL = f"""
WITH hh AS (SELECT DISTINCT * FROM ({CONFORM_TO_WAREHOUSE_SQL})),
ww AS (SELECT DISTINCT * FROM warehouse_prices),
k AS (SELECT DISTINCT deal_id, date FROM hh INTERSECT SELECT DISTINCT deal_id, date FROM ww),
d AS (
  SELECT k.deal_id, k.date FROM k WHERE EXISTS (
    (SELECT * FROM hh WHERE hh.deal_id = k.deal_id AND hh.date = k.date
     EXCEPT SELECT * FROM ww WHERE ww.deal_id = k.deal_id AND ww.date = k.date)
    UNION ALL
    (SELECT * FROM ww WHERE ww.deal_id = k.deal_id AND ww.date = k.date
     EXCEPT SELECT * FROM hh WHERE hh.deal_id = k.deal_id AND hh.date = k.date)))
SELECT k.deal_id, k.date, {_differing_sql()} AS differing FROM d k"""

WAREHOUSE_KEY_REPAIR_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM warehouse_prices),
c AS (SELECT deal_id, date, count(*) AS n FROM d GROUP BY ALL)
SELECT d.*, c.n > 1 AS conflict FROM d JOIN c ON d.deal_id IS NOT DISTINCT FROM c.deal_id AND d.date IS NOT DISTINCT FROM c.date"""
