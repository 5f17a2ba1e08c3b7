"""What no good answer of a captured day covers yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.json_text import array_elements
from pricetrail.sources.feed import as_integer, query_param


def missing_items(answers: DataFrame) -> DataFrame:
    """(day, endpoint, item, tries): deals pages, game ids and store lists without a good answer.

    `answers` are raw answers with their `day`. An answer is good if it has status 200 and a
    complete JSON array. Missing are deals pages up to the highest one asked for, and the page
    after it unless it was empty; games that good deals pages mention and no good
    answer was asked for; and the store list, as the item ''. `tries` counts the requests made.
    """
    params = F.col("request_params")
    records = answers.select("day", "endpoint", params, (F.col("http_status") == 200).alias("ok"), array_elements("body").alias("records"))
    mentioned = F.array_distinct(F.transform("records", lambda r: F.get_json_object(r, "$.gameID")))
    checked = records.select(
        "day", "endpoint", (F.col("ok") & F.col("records").isNotNull()).alias("good"), F.size("records").alias("n"),
        as_integer(query_param(params, "pageNumber")).alias("page"), F.array_distinct(F.split(query_param(params, "ids"), ",")).alias("ids"),
        F.when(F.col("endpoint") == "deals", mentioned).alias("mentioned"),
    ).checkpoint()
    of = lambda endpoint: checked.where(F.col("endpoint") == endpoint)
    covered = [F.count(F.lit(1)).alias("tries"), F.max("good").alias("good")]
    days = checked.select("day").distinct()

    pages = of("deals").where("page IS NOT NULL").groupBy("day", "page").agg(*covered, F.min(F.when(F.col("good"), F.col("n"))).alias("least"))
    last = pages.groupBy("day").agg(F.max_by(F.struct("page", (F.col("good") & (F.col("least") > 0)).alias("more")), "page").alias("last"))
    until = F.coalesce(F.col("last.page") + F.coalesce("last.more", F.lit(False)).cast("int"), F.lit(0))
    deals = days.join(last, "day", "left").select("day", F.explode(F.sequence(F.lit(0).cast("long"), until)).alias("page")).join(pages, ["day", "page"], "left")

    asked = of("games").select("day", "good", F.explode("ids").alias("item")).groupBy("day", "item").agg(*covered)
    games = of("deals").where("good").select("day", F.explode("mentioned").alias("item")).where("item IS NOT NULL").distinct().join(asked, ["day", "item"], "left")
    stores = days.join(of("stores").groupBy("day").agg(*covered), "day", "left")

    def lacking(rows: DataFrame, endpoint: str, item) -> DataFrame:
        without = rows.where(~F.coalesce("good", F.lit(False)))
        return without.select("day", F.lit(endpoint).alias("endpoint"), item.alias("item"), F.coalesce("tries", F.lit(0)).alias("tries"))

    return lacking(deals, "deals", F.col("page").cast("string")).union(lacking(games, "games", F.col("item"))).union(lacking(stores, "stores", F.lit("")))
