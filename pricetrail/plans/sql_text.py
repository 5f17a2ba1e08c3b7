"""DuckDB SQL fragments shared by the expected-row queries that test the jobs.

They restate the casts of pricetrail.functions.casts in plain SQL, so each expected-row
query can compute its expected rows straight from the stored tables.
"""


def trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def amount(x: str) -> str:
    t = trimmed(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END)"
    )


def score(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({trimmed(x)}, '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS INTEGER)"


def flag(x: str) -> str:
    t = f"lower({trimmed(x)})"
    return f"(CASE WHEN {t} IN ('1','true','yes') THEN true WHEN {t} IN ('0','false','no') THEN false END)"


def epoch_date(x: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({x} / 86400.0) AS INTEGER))"


def day(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS BIGINT)"


def percent(part: str, whole: str, dtype: str = "DECIMAL(7,2)") -> str:
    """100 * part / whole rounded half away from zero to 2 places, in exact integers."""
    n, d = f"(10000 * {cents(part)})", cents(whole)
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return f"(CASE WHEN {d} <> 0 THEN TRY_CAST(CAST({q} AS DECIMAL(18,0)) * 0.01 AS {dtype}) END)"


DEAL_FACTS = f"""
SELECT capture_day AS date, deal_id, game_id, store_id, title AS game_title,
  {flag('is_on_sale')} AS is_on_sale,
  {amount('normal_price')} AS original_price,
  {amount('sale_price')} AS sale_price,
  {score('metacritic_score')} AS metacritic_score,
  steam_rating_text AS rating_text,
  {score('steam_rating_percent')} AS rating,
  {amount('deal_rating')} AS deal_score,
  {epoch_date('release_date')} AS release_date,
  thumb AS thumbnail_url,
  ingested_at
FROM deal_feed"""

GAME_DIMENSION = f"""
SELECT capture_day AS date, info.game_id AS game_id,
  {amount('cheapest_price_ever.price')} AS cheapest_price_ever,
  {epoch_date('cheapest_price_ever.date')} AS cheapest_price_ever_date
FROM game_lookups"""

DAILY_OFFERS = f"""
SELECT date, deal_id, game_id, store_id, game_title, original_price, sale_price,
  {percent('original_price - sale_price', 'original_price', 'DECIMAL(5,2)')} AS discount_pct,
  deal_score, metacritic_score, rating
FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id, date ORDER BY ingested_at, sale_price,
      original_price IS NULL, original_price, store_id NULLS FIRST, game_id NULLS FIRST,
      game_title NULLS FIRST, deal_score NULLS FIRST, metacritic_score NULLS FIRST, rating NULLS FIRST) AS rn
  FROM ({DEAL_FACTS}) f
  WHERE deal_id IS NOT NULL AND sale_price IS NOT NULL
) r
WHERE rn = 1"""

HISTORY_COLUMNS_SQL = (
    "store_id, game_id, deal_id, game_title, is_on_sale, original_price, sale_price, "
    "metacritic_score, rating_text, rating, deal_score, release_date, thumbnail_url, "
    "cheapest_price_ever, cheapest_price_ever_date, store_name, date"
)

PRICE_FACTS = f"""
SELECT {HISTORY_COLUMNS_SQL} FROM (
  SELECT f.store_id, f.game_id, f.deal_id, f.game_title, f.is_on_sale, f.original_price,
    f.sale_price, f.metacritic_score, f.rating_text, f.rating, f.deal_score, f.release_date,
    f.thumbnail_url, g.cheapest_price_ever, g.cheapest_price_ever_date, s.store_name, f.date
  FROM ({DEAL_FACTS}) f
  LEFT JOIN ({GAME_DIMENSION}) g ON g.date = f.date AND g.game_id = f.game_id
  LEFT JOIN store_catalog s ON s.capture_day = f.date AND s.store_id = f.store_id
)"""

LEGACY_TYPED = f"""
SELECT store_id, game_id, deal_id, game_title,
  (CASE WHEN lower({trimmed('is_on_sale')}) = 'true' THEN true
        WHEN lower({trimmed('is_on_sale')}) = 'false' THEN false END) AS is_on_sale,
  {amount('original_price')} AS original_price, {amount('sale_price')} AS sale_price,
  {score('metacritic_score')} AS metacritic_score, rating_text, {score('rating')} AS rating,
  {amount('deal_score')} AS deal_score, {day('release_date')} AS release_date, thumbnail_url,
  {amount('cheapest_price_ever')} AS cheapest_price_ever,
  {day('cheapest_price_ever_date')} AS cheapest_price_ever_date, store_name, {day('date')} AS date
FROM price_history"""

CHEAPEST_OFFER = """
SELECT game_id, date, min(sale_price) AS min_price, count(DISTINCT store_id) AS stores,
  arg_min_null(store_id, (sale_price, store_id IS NULL, store_id, deal_id)) AS best_store_id,
  arg_min_null(deal_id, (sale_price, store_id IS NULL, store_id, deal_id)) AS best_deal_id
FROM offers WHERE game_id IS NOT NULL GROUP BY game_id, date"""
