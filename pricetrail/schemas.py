"""Explicit schemas of the stored tables and of the typed outputs.

Every table is read with one of these schemas so that a file with a missing or retyped
column fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

S, D, B, I, L = T.StringType(), T.DateType(), T.BooleanType(), T.IntegerType(), T.LongType()
TS = T.TimestampType()
AMOUNT = T.DecimalType(12, 2)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEAL_FEED = _struct(
    ("capture_day", D), ("ingested_at", TS), ("page", I), ("deal_id", S), ("game_id", S),
    ("store_id", S), ("title", S), ("is_on_sale", S), ("normal_price", S), ("sale_price", S),
    ("savings", S), ("metacritic_score", S), ("steam_rating_text", S),
    ("steam_rating_percent", S), ("steam_rating_count", S), ("steam_app_id", S),
    ("deal_rating", S), ("release_date", L), ("last_change", L), ("thumb", S),
)

GAME_INFO = _struct(("game_id", S), ("title", S), ("steam_app_id", S), ("thumb", S))
CHEAPEST_EVER = _struct(("price", S), ("date", L))
GAME_OFFER = _struct(("store_id", S), ("deal_id", S), ("price", S), ("retail_price", S), ("savings", S))
GAME_LOOKUPS = _struct(
    ("capture_day", D), ("info", GAME_INFO), ("cheapest_price_ever", CHEAPEST_EVER),
    ("deals", T.ArrayType(GAME_OFFER, True)),
)

STORE_IMAGES = _struct(("banner", S), ("logo", S), ("icon", S))
STORE_CATALOG = _struct(
    ("capture_day", D), ("store_id", S), ("store_name", S), ("is_active", S), ("images", STORE_IMAGES),
)

# The 17 history columns in their stored order (also the warehouse order).
HISTORY_COLUMNS = [
    "store_id", "game_id", "deal_id", "game_title", "is_on_sale", "original_price", "sale_price",
    "metacritic_score", "rating_text", "rating", "deal_score", "release_date", "thumbnail_url",
    "cheapest_price_ever", "cheapest_price_ever_date", "store_name", "date",
]

LEGACY_HISTORY = _struct(*[(c, S) for c in HISTORY_COLUMNS])

_HISTORY_TYPES = {
    "store_id": S, "game_id": S, "deal_id": S, "game_title": S, "is_on_sale": B,
    "original_price": AMOUNT, "sale_price": AMOUNT, "metacritic_score": I, "rating_text": S,
    "rating": I, "deal_score": AMOUNT, "release_date": D, "thumbnail_url": S,
    "cheapest_price_ever": AMOUNT, "cheapest_price_ever_date": D, "store_name": S, "date": D,
}
HISTORY = _struct(*[(c, _HISTORY_TYPES[c]) for c in HISTORY_COLUMNS])

# The warehouse differs from the history only in an integer deal score.
WAREHOUSE = _struct(*[(c, I if c == "deal_score" else _HISTORY_TYPES[c]) for c in HISTORY_COLUMNS])

FEED_RESPONSES = _struct(
    ("request_id", L), ("endpoint", S), ("request_params", S), ("requested_at", TS),
    ("http_status", I), ("body", S),
)

TABLES = {
    "deal_feed": DEAL_FEED,
    "game_lookups": GAME_LOOKUPS,
    "store_catalog": STORE_CATALOG,
    "price_history": LEGACY_HISTORY,
    "warehouse_prices": WAREHOUSE,
    "feed_responses": FEED_RESPONSES,
}

WAREHOUSE_KEY = ["deal_id", "date"]
