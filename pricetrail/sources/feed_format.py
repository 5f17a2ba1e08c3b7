"""The fields that the feed's records have, and how they change from day to day."""

from __future__ import annotations

import functools
import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.functions.casts import utc_date
from pricetrail.functions.json_text import element_spans

_TYPES = {str: "string", int: "number", bool: "boolean", type(None): "null", tuple: "object", list: "array"}


@functools.cache
def _decoder() -> json.JSONDecoder:
    """Objects become tuples of their fields, repeated names included; a number's value doesn't matter."""
    return json.JSONDecoder(object_pairs_hook=tuple, parse_int=lambda _: 0, parse_float=lambda _: 0)


def value_types(record) -> set[tuple[str, str]]:
    """(path, JSON type) of the record and of every value in it."""
    found, todo = set(), [("[]", record)]
    while todo:
        path, value = todo.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, tuple):
            todo += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return found


def _count_types(body: str | None) -> list[tuple[str, str, int]]:
    try:
        spans = element_spans(body or "") or []
    except ValueError:
        return []
    counts = Counter(t for begin, _ in spans for t in value_types(_decoder().raw_decode(body, begin)[0]))
    # Half of a surrogate pair is no character; it is shown by its escape.
    return [(path.encode("utf-8", "backslashreplace").decode(), kind, n) for (path, kind), n in counts.items()]


_COUNTED = T.StructType([T.StructField("path", T.StringType()), T.StructField("json_type", T.StringType()), T.StructField("records", T.LongType())])


@F.pandas_udf(T.ArrayType(_COUNTED))
def field_types(body: pd.Series) -> pd.Series:
    """The paths and types in a JSON array's records, each with its number of records; none for other text."""
    return body.map(_count_types)


def feed_format_changes(responses: DataFrame) -> DataFrame:
    """Per day and endpoint, every field and type in the records, and whether it is new, gone or the same.

    Compared is the endpoint's previous day with records; its first day has no change.
    Answers are reduced to counts where they are read, so only those are shuffled.
    """
    answers = responses.where("http_status = 200").select(utc_date("requested_at").alias("day"), "endpoint", F.inline(field_types("body")))
    found = answers.groupBy("day", "endpoint", "path", "json_type").agg(F.sum("records").alias("records"))
    # One row for each day and endpoint.
    in_order = Window.partitionBy("endpoint").orderBy("day")
    days = found.select("endpoint", "day").distinct().select(
        "endpoint", "day", F.lag("day").over(in_order).isNull().alias("first"), F.lead("day").over(in_order).alias("next_day")
    )
    dated = found.join(days, ["endpoint", "day"])
    today = dated.select("day", "endpoint", "path", "json_type", "records", "first", F.lit(False).alias("before"))
    carried = dated.where("next_day IS NOT NULL").select(
        F.col("next_day").alias("day"), "endpoint", "path", "json_type", F.lit(0).alias("records"), F.lit(False).alias("first"), F.lit(True).alias("before")
    )
    merged = today.unionByName(carried).groupBy("day", "endpoint", "path", "json_type").agg(
        F.sum("records").alias("records"), F.max("first").alias("first"), F.max("before").alias("before")
    )
    change = F.when(F.col("records") == 0, "gone").when(F.col("before"), "same").when(~F.col("first"), "new")
    return merged.select("day", "endpoint", "path", "json_type", "records", change.alias("change"))
