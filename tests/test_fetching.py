"""Capture through an injected fetch: one task per request batch, repeatable id batches."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from pricetrail.sources import fetching


def made_up_api(n_deals=130, page_size=60):
    """An offline stand-in for the feed: made-up deals, games and stores, served by params."""
    deals = [{"dealID": f"d{i}", "gameID": str(1000 + i % 37), "storeID": str(1 + i % 5), "title": f"Game {i % 37} é",
              "salePrice": "4.99", "normalPrice": "9.99", "dealRating": str(round(10 - i / 20, 1)), "releaseDate": 1700000000}
             for i in range(n_deals)]

    def fetch(endpoint, params):
        q = dict(p.split("=", 1) for p in params.split("&") if p)
        if endpoint == "deals":
            page = int(q["pageNumber"])
            return 200, json.dumps(deals[page * page_size:(page + 1) * page_size], ensure_ascii=False)
        if endpoint == "games":
            ids = q["ids"].split(",")
            if len(ids) > 25:
                return 400, '{"error": "too many ids"}'
            return 200, json.dumps([{"info": {"gameID": g, "title": f"Game {g}"}, "cheapestPriceEver": {"price": "1.99", "date": 1600000000}, "deals": []} for g in ids])
        return 200, json.dumps([{"storeID": str(s), "storeName": f"Store {s}", "isActive": 1} for s in range(1, 6)])

    return fetch


def test_pages_and_batches(spark):
    fetch = made_up_api()
    pages = fetching.paged_source(spark, fetch, range(3)).collect()
    assert sorted(r["request_params"] for r in pages) == sorted(fetching.deals_page_params(p) for p in range(3))
    ids = spark.createDataFrame([(str(1000 + i % 61),) for i in range(500)] + [(None,)], "game_id string")
    batches = fetching.lookup_by_keys(ids, fetch).collect()
    sent = [r["request_params"].split("&")[0][4:].split(",") for r in batches]
    assert all(len(b) <= 25 for b in sent)
    assert sorted(x for b in sent for x in b) == sorted(str(1000 + i) for i in range(61))
    again = sorted(r["request_params"] for r in fetching.lookup_by_keys(ids, fetch).collect())
    assert again == sorted(r["request_params"] for r in batches)
    assert fetching.lookup_by_keys(ids.limit(0), fetch).count() == 0


def test_each_request_is_a_task_with_an_id_of_its_own(spark):
    answers = fetching.paged_source(spark, made_up_api(), range(40))
    assert answers.select(F.spark_partition_id()).distinct().count() == 40
    assert answers.select("request_id").distinct().count() == 40


DAY = dt.date(2024, 3, 9)


def _captured(rows):
    return {(r["entity"], r["status"], r["records"], r["ids"]) for r in rows.collect() if r["day"] == DAY}
