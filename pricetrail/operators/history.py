"""Typing the legacy text history, the watermark, and warehouse-key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.casts import parse_day, round_half_up_int, to_amount, to_score, trimmed
from pricetrail.schemas import HISTORY_COLUMNS, WAREHOUSE_KEY

DEFAULT_WATERMARK = "1900-01-01"
_TEXT = ["store_id", "game_id", "deal_id", "game_title", "rating_text", "thumbnail_url", "store_name"]
_AMOUNTS = ["original_price", "sale_price", "deal_score", "cheapest_price_ever"]
_SCORES = ["metacritic_score", "rating"]
_DAYS = ["release_date", "cheapest_price_ever_date", "date"]


def _legacy_flag(c: str) -> F.Column:
    t = F.lower(trimmed(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def import_legacy_history(legacy: DataFrame, extra: tuple = ()) -> DataFrame:
    """Type the all-text history into the 17 typed columns, keeping every row.

    Decimals come straight from their text (never through binary floating point),
    scores keep the integer part of a plain decimal and dates must be yyyy-MM-dd.
    `extra` names further columns carried along unchanged (such as the source file).
    """
    out = []
    for c in HISTORY_COLUMNS:
        if c in _TEXT:
            e = F.col(c)
        elif c == "is_on_sale":
            e = _legacy_flag(c)
        elif c in _AMOUNTS:
            e = to_amount(c)
        elif c in _SCORES:
            e = to_score(c)
        else:
            e = parse_day(c)
        out.append(e.alias(c))
    return legacy.select(*out, *extra)


def conform_to_warehouse(history: DataFrame) -> DataFrame:
    """Coerce typed history rows to the warehouse types and order (deal score rounded)."""
    return history.select(
        *[(round_half_up_int(c) if c == "deal_score" else F.col(c)).alias(c) for c in HISTORY_COLUMNS]
    )


def high_watermark(days: DataFrame, column: str = "date", default: str = DEFAULT_WATERMARK) -> DataFrame:
    """One row: the greatest non-null day of `column`, or `default` when there is none."""
    return days.agg(F.coalesce(F.max(column), F.lit(default).cast("date")).alias("watermark"))


def history_watermark(legacy: DataFrame) -> DataFrame:
    """The watermark of a text history (unparsable dates ignored) and its row count."""
    return legacy.agg(
        F.coalesce(F.max(parse_day("date")), F.lit(DEFAULT_WATERMARK).cast("date")).alias("watermark"),
        F.count(F.lit(1)).alias("history_rows"),
    )


def after_watermark(df: DataFrame, watermark, column: str = "date") -> DataFrame:
    """Rows strictly later than the watermark (a literal day or a date Column)."""
    w = F.lit(watermark).cast("date") if isinstance(watermark, str) else watermark
    return df.where(F.col(column) > w)


def loaded_keys(warehouse: DataFrame, keys=WAREHOUSE_KEY) -> DataFrame:
    """Distinct warehouse keys with the number of rows holding each (NULL parts kept)."""
    return warehouse.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def unloaded_rows(incoming: DataFrame, loaded: DataFrame, keys=WAREHOUSE_KEY) -> DataFrame:
    """Incoming rows whose key is not loaded yet; NULL keys match nothing and stay."""
    return incoming.join(loaded.select(*keys), list(keys), "left_anti")


def key_violations(df: DataFrame, keys=WAREHOUSE_KEY) -> DataFrame:
    """Keys with a NULL part ('null_key') or carried by more than one row ('repeated')."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("reason", F.when(any_null, "null_key").otherwise("repeated")).where(
        any_null | (F.col("rows") > 1)
    )


def load_counts(incoming: DataFrame, loaded: DataFrame, keys=WAREHOUSE_KEY, by: str = "date") -> DataFrame:
    """Per source day: incoming rows already loaded and rows that would be inserted."""
    hit = loaded.select(*keys).distinct().withColumn("hit", F.lit(1))
    tagged = incoming.join(hit, list(keys), "left")
    return tagged.groupBy(by).agg(
        F.count(F.col("hit")).alias("already_loaded"),
        F.sum(F.when(F.col("hit").isNull(), 1).otherwise(0)).cast("bigint").alias("to_insert"),
    )


def first_file_wins(df: DataFrame, keys=WAREHOUSE_KEY, file_col: str = "source_file") -> DataFrame:
    """Keep each key's rows from the earliest file holding it; repeats inside that file stay.

    The earliest file per key is a map-side-combined min, joined back with a semi join,
    so a key spread over many files never gathers into one task.
    """
    first = df.groupBy(*keys).agg(F.min(file_col).alias(file_col))
    keyed = df.join(first, [*keys, file_col], "left_semi")
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    # Rows with a NULL key part match no key; they are kept as they are.
    return keyed.unionByName(df.where(any_null))


def union_days(frames: list) -> DataFrame:
    """Bag union by column name of several days' rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def extend_history(history: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Old rows plus new rows (new rows alone on a first run); column sets must match."""
    return new_rows if history is None else history.unionByName(new_rows)


def stringify(df: DataFrame) -> DataFrame:
    """Every column cast to text (NULL stays NULL), the shape of a text history file."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
