"""Expected-row SQL (DuckDB) for the current game catalog."""

from pricetrail.plans.sql_text import amount

CURRENT_GAME_CATALOG_SQL = f"""
WITH r AS (
  SELECT info.game_id AS game_id, capture_day, info.title AS title, info.steam_app_id AS steam_app_id,
    {amount('cheapest_price_ever.price')} AS price
  FROM game_lookups WHERE info.game_id IS NOT NULL)
SELECT game_id,
  arg_min_null(title, (-(capture_day - DATE '1970-01-01'), price IS NULL, price, title IS NULL, title, steam_app_id)) AS title,
  arg_min_null(steam_app_id, (-(capture_day - DATE '1970-01-01'), price IS NULL, price, title IS NULL, title, steam_app_id)) AS steam_app_id,
  arg_min_null(price, (-(capture_day - DATE '1970-01-01'), price IS NULL, price, title IS NULL, title, steam_app_id)) AS cheapest_price_ever,
  min(capture_day) AS first_seen, max(capture_day) AS last_seen, count(DISTINCT capture_day) AS days_listed
FROM r GROUP BY game_id"""

GAME_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE keyed AS (
  SELECT DISTINCT info.game_id AS game_id, 'app:' || regexp_replace(info.steam_app_id, '^\\s+|\\s+$', '', 'g') AS k
  FROM game_lookups WHERE info.game_id IS NOT NULL AND info.steam_app_id IS NOT NULL
  UNION
  SELECT DISTINCT game_id, 'deal:' || d.deal_id FROM (
    SELECT info.game_id AS game_id, unnest(deals) AS d FROM game_lookups WHERE info.game_id IS NOT NULL
  ) WHERE d.deal_id IS NOT NULL),
hubs AS (SELECT k, min(game_id) AS hub FROM keyed GROUP BY k),
star AS (SELECT keyed.game_id AS src, hubs.hub AS dst FROM keyed JOIN hubs USING (k) WHERE keyed.game_id <> hubs.hub),
links AS (SELECT src, dst FROM star UNION SELECT dst, src FROM star),
nodes AS (SELECT DISTINCT info.game_id AS node FROM game_lookups WHERE info.game_id IS NOT NULL),
walk(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT l.dst, w.label FROM walk w JOIN links l ON l.src = w.node),
comp AS (SELECT node, min(label) AS cluster_id FROM walk GROUP BY node),
sizes AS (SELECT cluster_id, count(*) AS size FROM comp GROUP BY cluster_id)
SELECT node AS game_id, cluster_id, size FROM comp JOIN sizes USING (cluster_id) WHERE size >= 2"""
