"""Expected-row SQL (DuckDB) stating what each analytics job returns.

The tables are registered as views under their own names; tests compare every job with
its statement here.
"""

from pricetrail.plans.sql_text import (
    CHEAPEST_OFFER, DAILY_OFFERS, DEAL_FACTS, GAME_DIMENSION, LEGACY_TYPED, PRICE_FACTS, amount, percent,
)

_OFFERS = f"WITH offers AS ({DAILY_OFFERS})"
_CHEAPEST = f"{_OFFERS}, cheapest AS ({CHEAPEST_OFFER})"

PRICE_FACTS_SQL = PRICE_FACTS

DEAL_FACTS_SQL = f"""
SELECT date, deal_id, game_id, store_id, game_title, is_on_sale, original_price, sale_price,
  metacritic_score, rating_text, rating, deal_score, release_date, thumbnail_url
FROM ({DEAL_FACTS})"""

ON_SALE_DEALS_SQL = f"""
SELECT date, deal_id, game_id, store_id, game_title, original_price, sale_price, deal_score
FROM ({DEAL_FACTS}) WHERE is_on_sale"""

STORE_DIMENSION_SQL = "SELECT capture_day AS date, store_id, store_name FROM store_catalog"

GAME_DIMENSION_SQL = GAME_DIMENSION

DAILY_OFFERS_SQL = DAILY_OFFERS

FIRST_CAPTURE_WINS_SQL = """
SELECT * EXCLUDE (first_at) FROM (
  SELECT *, min(ingested_at) OVER (PARTITION BY deal_id, capture_day) AS first_at FROM deal_feed
) WHERE deal_id IS NULL OR ingested_at = first_at"""

CHEAPEST_OFFER_PER_GAME_DAY_SQL = f"{_OFFERS} {CHEAPEST_OFFER}"

ALL_TIME_LOW_PER_GAME_SQL = f"""{_OFFERS}
SELECT game_id, min(sale_price) AS low_price,
  arg_min_null(date, (sale_price, date, store_id IS NULL, store_id)) AS first_low_date,
  arg_min_null(store_id, (sale_price, date, store_id IS NULL, store_id)) AS low_store_id,
  count(*) AS offers
FROM offers WHERE game_id IS NOT NULL GROUP BY game_id"""

NEW_ALL_TIME_LOWS_SQL = f"""{_CHEAPEST},
reported AS (
  SELECT game_id, date, min(cheapest_price_ever) AS cpe FROM ({GAME_DIMENSION})
  WHERE cheapest_price_ever IS NOT NULL AND game_id IS NOT NULL GROUP BY game_id, date)
SELECT c.game_id, c.date, c.min_price, r.cpe AS cheapest_price_ever,
  CAST(r.cpe - c.min_price AS DECIMAL(12,2)) AS saving
FROM cheapest c JOIN reported r USING (game_id, date) WHERE c.min_price < r.cpe"""

PRICE_SPREAD_PER_GAME_DAY_SQL = f"""{_OFFERS}
SELECT game_id, date, min(sale_price) AS min_price, max(sale_price) AS max_price,
  CAST(max(sale_price) - min(sale_price) AS DECIMAL(12,2)) AS spread,
  count(DISTINCT store_id) AS stores
FROM offers WHERE game_id IS NOT NULL GROUP BY game_id, date HAVING count(DISTINCT store_id) >= 2"""

MOVING_MIN_PRICE_SQL = f"""{_CHEAPEST}
SELECT a.game_id, a.date, min(b.min_price) AS min_7d, CAST(count(*) AS INTEGER) AS days_seen
FROM cheapest a JOIN cheapest b ON a.game_id = b.game_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.game_id, a.date"""

GAME_PRICE_SUMMARY_SQL = f"""{_OFFERS}
SELECT game_id, min(sale_price) AS min_sale_price, max(sale_price) AS max_sale_price,
  avg(CAST(sale_price AS DOUBLE)) AS avg_sale_price, count(DISTINCT date) AS days_on_sale,
  count(DISTINCT store_id) AS stores, count(DISTINCT deal_id) AS deals
FROM offers WHERE game_id IS NOT NULL GROUP BY game_id"""

DEAL_FIRST_LAST_SEEN_SQL = f"""{_OFFERS}
SELECT deal_id, min(date) AS first_seen, max(date) AS last_seen, count(*) AS days_seen,
  min(sale_price) AS min_sale_price, max(sale_price) AS max_sale_price,
  arg_max_null(sale_price, date) AS last_price
FROM offers GROUP BY deal_id"""

CHEAPEST_EVER_CHANGES_SQL = f"""
WITH d AS (
  SELECT game_id, date, min(cheapest_price_ever) AS v FROM ({GAME_DIMENSION})
  WHERE cheapest_price_ever IS NOT NULL AND game_id IS NOT NULL GROUP BY game_id, date),
l AS (SELECT *, lag(v) OVER (PARTITION BY game_id ORDER BY date) AS prev FROM d)
SELECT game_id, date, prev AS old_price, v AS new_price FROM l WHERE prev IS NOT NULL AND prev <> v"""

PRICE_INTERVALS_SQL = f"""{_OFFERS},
s AS (SELECT *, CASE WHEN lag(sale_price) OVER w IS NOT DISTINCT FROM sale_price THEN 0 ELSE 1 END AS st
      FROM offers WINDOW w AS (PARTITION BY deal_id ORDER BY date)),
g AS (SELECT *, sum(st) OVER (PARTITION BY deal_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS grp FROM s)
SELECT deal_id, min(date) AS valid_from, max(date) AS valid_to, any_value(sale_price) AS sale_price,
  count(*) AS days
FROM g GROUP BY deal_id, grp"""

SALE_STREAKS_SQL = f"""{_OFFERS},
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY deal_id ORDER BY date) AS INTEGER) AS grp FROM offers)
SELECT deal_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS length,
  min(sale_price) AS min_sale_price
FROM g GROUP BY deal_id, grp"""

PRICE_DROPS_SQL = f"""{_OFFERS},
l AS (SELECT deal_id, date, sale_price, lag(date) OVER w AS prev_date, lag(sale_price) OVER w AS prev_price
      FROM offers WINDOW w AS (PARTITION BY deal_id ORDER BY date))
SELECT deal_id, date, prev_date, prev_price, sale_price,
  CAST(prev_price - sale_price AS DECIMAL(12,2)) AS "drop",
  {percent('(prev_price - sale_price)', 'prev_price')} AS drop_pct
FROM l WHERE sale_price < prev_price"""

DEAL_CHURN_SQL = f"""{_OFFERS},
days AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM (SELECT DISTINCT date FROM offers)),
k AS (SELECT DISTINCT deal_id, date FROM offers)
SELECT d.date, d.prev_date,
  (SELECT count(*) FROM k a WHERE a.date = d.date AND NOT EXISTS (SELECT 1 FROM k b WHERE b.date = d.prev_date AND b.deal_id = a.deal_id)) AS started,
  (SELECT count(*) FROM k a WHERE a.date = d.date AND EXISTS (SELECT 1 FROM k b WHERE b.date = d.prev_date AND b.deal_id = a.deal_id)) AS continued,
  (SELECT count(*) FROM k b WHERE b.date = d.prev_date AND NOT EXISTS (SELECT 1 FROM k a WHERE a.date = d.date AND a.deal_id = b.deal_id)) AS ended
FROM days d WHERE d.prev_date IS NOT NULL"""

STORE_NAME_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT store_id, capture_day AS day, store_name FROM store_catalog),
ld AS (SELECT store_id, day, row_number() OVER (PARTITION BY store_id ORDER BY day) AS n,
          max(day) OVER (PARTITION BY store_id) AS last_day
       FROM (SELECT DISTINCT store_id, day FROM p)),
x AS (SELECT p.store_id, p.store_name, p.day, ld.n, ld.last_day,
        ld.n - row_number() OVER (PARTITION BY p.store_id, p.store_name ORDER BY ld.n) AS grp
      FROM p JOIN ld USING (store_id, day))
SELECT store_id, store_name, min(day) AS valid_from, max(day) AS valid_to, max(day) = max(last_day) AS is_current
FROM x GROUP BY store_id, store_name, grp"""

STORE_DAILY_SUMMARY_SQL = f"""{_OFFERS},
names AS (SELECT capture_day AS date, store_id, min(store_name) AS store_name FROM store_catalog GROUP BY 1, 2),
a AS (SELECT store_id, date, count(*) AS offers, count(DISTINCT game_id) AS games,
        avg(CAST(discount_pct AS DOUBLE)) AS avg_discount_pct,
        CAST(sum(original_price - sale_price) AS DECIMAL(22,2)) AS total_saving
      FROM offers GROUP BY store_id, date)
SELECT a.store_id, a.date, n.store_name, a.offers, a.games, a.avg_discount_pct, a.total_saving
FROM a LEFT JOIN names n ON n.date = a.date AND n.store_id = a.store_id"""

DISCOUNT_DISTRIBUTION_SQL = f"""{_OFFERS},
b AS (SELECT store_id, CAST(least(greatest(floor(discount_pct / 10) * 10, 0), 90) AS INTEGER) AS band
      FROM offers WHERE discount_pct IS NOT NULL)
SELECT store_id, band, count(*) AS offers,
  count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM b GROUP BY store_id, band"""

WEEKLY_STORE_TREND_SQL = f"""{_OFFERS},
w AS (SELECT store_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS offers,
        avg(CAST(discount_pct AS DOUBLE)) AS avg_discount_pct
      FROM offers GROUP BY 1, 2)
SELECT a.store_id, a.week_start, a.offers, a.avg_discount_pct, coalesce(b.offers, 0) AS prev_offers
FROM w a LEFT JOIN w b ON b.store_id = a.store_id AND b.week_start = a.week_start - 7"""

SCORE_BAND_DISCOUNTS_SQL = f"""{_OFFERS}
SELECT CASE WHEN metacritic_score IS NULL OR metacritic_score = 0 THEN 'none'
            ELSE CAST(CAST(floor(metacritic_score / 10) * 10 AS BIGINT) AS VARCHAR) END AS band,
  count(*) AS offers, count(DISTINCT game_id) AS games, avg(CAST(discount_pct AS DOUBLE)) AS avg_discount_pct
FROM offers GROUP BY 1"""

STORE_SHARE_OF_OFFERS_SQL = f"""{_OFFERS},
c AS (SELECT date, store_id, count(*) AS offers FROM offers GROUP BY 1, 2)
SELECT date, store_id, offers, offers / sum(offers) OVER (PARTITION BY date) AS share,
  CAST(row_number() OVER (PARTITION BY date ORDER BY offers DESC, store_id ASC NULLS LAST) AS INTEGER) AS rank
FROM c"""

STORE_OVERLAP_SQL = f"""{_OFFERS},
p AS (SELECT game_id, date, store_id, min(sale_price) AS price FROM offers
      WHERE game_id IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS shared,
  count(*) FILTER (WHERE a.price < b.price) AS a_cheaper,
  count(*) FILTER (WHERE a.price > b.price) AS b_cheaper,
  count(*) FILTER (WHERE a.price = b.price) AS equal
FROM p a JOIN p b ON a.game_id = b.game_id AND a.date = b.date AND a.store_id < b.store_id
GROUP BY 1, 2"""

WEEKDAY_DISCOUNT_PROFILE_SQL = f"""{_OFFERS}
SELECT store_id, CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS offers,
  avg(CAST(discount_pct AS DOUBLE)) AS avg_discount_pct,
  avg(CASE WHEN discount_pct IS NOT NULL THEN CAST(discount_pct >= 50 AS DOUBLE) END) AS deep_share
FROM offers GROUP BY 1, 2"""

PRICE_VOLATILITY_PER_GAME_SQL = f"""{_CHEAPEST},
s AS (SELECT game_id, min_price, lag(min_price) OVER (PARTITION BY game_id ORDER BY date) AS prev FROM cheapest)
SELECT game_id, count(*) AS days, count(*) FILTER (WHERE min_price <> prev) AS changes,
  avg(CAST(abs(min_price - prev) AS DOUBLE)) AS avg_abs_change,
  TRY_CAST(max(prev - min_price) AS DECIMAL(12,2)) AS max_drop
FROM s GROUP BY game_id"""

DISCOUNT_VS_PRIOR_LOW_SQL = f"""{_OFFERS},
every AS (SELECT deal_id, date, original_price, sale_price FROM offers
  UNION ALL SELECT deal_id, date, original_price, sale_price FROM ({LEGACY_TYPED})
  WHERE deal_id IS NOT NULL AND date IS NOT NULL AND sale_price IS NOT NULL),
days AS (SELECT deal_id, date, min(sale_price) AS sale_price, max(original_price) AS original_price FROM every GROUP BY ALL),
starts AS (SELECT d.*, least(d.original_price, (SELECT min(p.sale_price) FROM days p
    WHERE p.deal_id = d.deal_id AND p.date BETWEEN d.date - 30 AND d.date - 1)) AS prior_price
  FROM days d ANTI JOIN days y ON y.deal_id = d.deal_id AND y.date = d.date - 1
  WHERE d.original_price > 0 AND d.date >= (SELECT min(date) FROM every) + 30)
SELECT deal_id, date, sale_price, original_price, prior_price,
  100 * (original_price - sale_price)::DOUBLE / original_price::DOUBLE AS claimed_pct,
  CASE WHEN prior_price > 0 THEN 100 * (prior_price - sale_price)::DOUBLE / prior_price::DOUBLE END AS real_pct
FROM starts"""

FEED_VS_LOOKUP_OFFERS_SQL = f"""
WITH fed AS (SELECT deal_id, date, list(DISTINCT sale_price) FILTER (sale_price IS NOT NULL) AS prices
  FROM ({DEAL_FACTS}) WHERE deal_id IS NOT NULL GROUP BY ALL),
raw AS (SELECT capture_day AS date, unnest(deals) AS d FROM game_lookups),
typed AS (SELECT date, d.deal_id AS deal_id, {amount('d.price')} AS price, {amount('d.retail_price')} AS full_price FROM raw),
listed AS (SELECT deal_id, date, list(DISTINCT price) FILTER (price IS NOT NULL) AS prices, bool_or(price < full_price) AS on_sale
  FROM typed WHERE deal_id IS NOT NULL GROUP BY deal_id, date)
SELECT coalesce(f.deal_id, l.deal_id) AS deal_id, coalesce(f.date, l.date) AS date,
  CASE WHEN f.deal_id IS NULL THEN 'lookup_only' WHEN l.deal_id IS NULL THEN 'feed_only' ELSE 'price_differs' END AS status,
  list_min(f.prices) AS feed_price, list_min(l.prices) AS lookup_price
FROM fed f FULL JOIN listed l ON f.deal_id = l.deal_id AND f.date = l.date
WHERE CASE WHEN f.deal_id IS NULL THEN l.on_sale WHEN l.deal_id IS NULL THEN true
  ELSE len(f.prices) > 0 AND len(l.prices) > 0 AND NOT list_has_any(f.prices, l.prices) END"""
