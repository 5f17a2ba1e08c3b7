"""Expected-row SQL (DuckDB) stating what the feed-answer jobs return."""

_GOOD = ("http_status = 200 AND json_valid(body) AND "
         "coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)")


def _elements(endpoint: str) -> str:
    return f"""
  SELECT request_id, CAST(requested_at AS DATE) AS day, request_params,
    unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS el
  FROM feed_responses WHERE endpoint = '{endpoint}' AND {_GOOD}"""


def _integer(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


DECODE_DEAL_PAGES_SQL = f"""
SELECT request_id, day,
  TRY_CAST(regexp_extract(request_params, '(?:^|&)pageNumber=([^&]*)', 1) AS INTEGER) AS page,
  el->>'dealID' AS deal_id, el->>'gameID' AS game_id, el->>'storeID' AS store_id, el->>'title' AS title,
  el->>'normalPrice' AS normal_price, el->>'salePrice' AS sale_price, el->>'dealRating' AS deal_rating,
  {_integer("(el->>'releaseDate')")} AS release_date
FROM ({_elements('deals')})"""

DECODE_GAME_BATCHES_SQL = f"""
SELECT request_id, day, el->'info'->>'gameID' AS game_id, el->'info'->>'title' AS title,
  el->'cheapestPriceEver'->>'price' AS cheapest_price,
  {_integer("(el->'cheapestPriceEver'->>'date')")} AS cheapest_date,
  CAST(CASE WHEN regexp_extract(request_params, '(?:^|&)ids=([^&]*)', 1) = '' THEN 0
       ELSE len(string_split(regexp_extract(request_params, '(?:^|&)ids=([^&]*)', 1), ',')) END AS INTEGER) AS requested_ids
FROM ({_elements('games')})"""

DECODE_STORE_LISTS_SQL = f"""
SELECT request_id, day, el->>'storeID' AS store_id, el->>'storeName' AS store_name,
  CASE WHEN el->>'isActive' = '1' THEN true WHEN el->>'isActive' = '0' THEN false END AS is_active
FROM ({_elements('stores')})"""

RESPONSE_VALIDATION_SQL = """
SELECT request_id, endpoint,
  CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body) <> 'ARRAY' THEN 'not_array' WHEN json_array_length(body) = 0 THEN 'empty'
       ELSE 'ok' END AS verdict,
  CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
       THEN CAST(json_array_length(CASE WHEN json_valid(body) THEN body ELSE '[]' END) AS BIGINT) END AS records,
  EXISTS (SELECT 1 FROM feed_responses o WHERE o.endpoint = r.endpoint AND o.request_params = r.request_params
          AND CAST(o.requested_at AS DATE) = CAST(r.requested_at AS DATE) AND o.requested_at > r.requested_at) AS superseded
FROM feed_responses r"""

CAPTURE_SNAPSHOTS_SQL = f"""
WITH c AS (
  SELECT endpoint, CAST(requested_at AS DATE) AS day, ({_GOOD}) AS good,
    json_array_length(CASE WHEN {_GOOD} THEN body ELSE '[]' END) AS n
  FROM feed_responses r
  WHERE endpoint IN ('deals', 'games', 'stores') AND NOT EXISTS (
    SELECT 1 FROM feed_responses o WHERE o.endpoint = r.endpoint AND o.request_params = r.request_params
      AND CAST(o.requested_at AS DATE) = CAST(r.requested_at AS DATE) AND o.requested_at > r.requested_at))
SELECT day, endpoint AS entity, CASE WHEN bool_and(good) THEN 'written' ELSE 'rejected' END AS status,
  CAST(CASE WHEN bool_and(good) THEN coalesce(sum(n), 0) ELSE 0 END AS BIGINT) AS records
FROM c GROUP BY 1, 2"""
