"""Capture feed answers through a caller-supplied fetch, with one Spark task for each request.

`fetch(endpoint, params) -> (http_status, body_text)` is any picklable function (an HTTP
client in production, a lookup table in tests). The answers come back as a table shaped
like the stored raw answers, which the decoding and snapshot jobs then unpack. A task retried by
Spark repeats its request, so fetch must be safe to repeat, and the answers should be
stored before they are used twice. As many requests run at once as the cluster has cores.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pricetrail.operators.ranking import BATCH_SIZE, PAGE_SIZE, positions
from pricetrail.schemas import FEED_RESPONSES

Fetch = Callable[[str, str], tuple[int, str]]
# Requests that one call may number before its ids could meet those of a later call.
REQUESTS_A_CALL = 1 << 20


def deals_page_params(page: int, page_size: int = PAGE_SIZE) -> str:
    """Query string of one page of on-sale deals, best deal rating first."""
    return f"onSale=1&sortBy=dealRating&pageSize={page_size}&pageNumber={page}"


def game_batch_params(ids_param: str) -> str:
    return f"ids={ids_param}&format=array"


def fetch_responses(spark: SparkSession, requests: Iterable[tuple[str, str]], fetch: Fetch) -> DataFrame:
    """Answers of (endpoint, params) requests. Each is a partition, and so a task, of its own.

    Ids count up from the time of the call in milliseconds, times `REQUESTS_A_CALL`, so no
    two requests share one.
    """
    requests = list(requests)
    if not requests:
        return spark.createDataFrame([], FEED_RESPONSES)
    if len(requests) > REQUESTS_A_CALL:
        raise ValueError(f"at most {REQUESTS_A_CALL} requests a call")
    first_id = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000) * REQUESTS_A_CALL
    source = f"feed-requests-{uuid.uuid4().hex}"

    class Reader(DataSourceReader):
        def partitions(self):
            return [InputPartition((first_id + i, *request)) for i, request in enumerate(requests)]

        def read(self, partition):
            request_id, endpoint, params = partition.value
            at = dt.datetime.now(dt.timezone.utc)
            status, body = fetch(endpoint, params)
            yield request_id, endpoint, params, at, int(status), body

    class Requests(DataSource):
        @classmethod
        def name(cls):
            return source

        def schema(self):
            return FEED_RESPONSES

        def reader(self, schema):
            return Reader()

    spark.dataSource.register(Requests)
    return spark.read.format(source).load()


def paged_source(spark: SparkSession, fetch: Fetch, pages: Iterable[int], page_size: int = PAGE_SIZE) -> DataFrame:
    """Answers of the given pages of the deals feed."""
    return fetch_responses(spark, [("deals", deals_page_params(p, page_size)) for p in pages], fetch)


def catalog_source(spark: SparkSession, fetch: Fetch) -> DataFrame:
    """The answer of the store list, a single unpaged request."""
    return fetch_responses(spark, [("stores", "")], fetch)


def lookup_by_keys(ids: DataFrame, fetch: Fetch, size: int = BATCH_SIZE) -> DataFrame:
    """Answers of the game lookup for the distinct ids in `ids.game_id`, `size` ids a request.

    Ids are sorted as text and cut into repeatable batches (the same ids always give the
    same requests); no request carries more than `size` ids. The list of requests, a short text
    for every `size` games, passes through the Spark driver, which must know each task.
    """
    distinct_ids = ids.where(F.col("game_id").isNotNull()).select(F.lit(0).alias("g"), "game_id").distinct()
    placed = positions(distinct_ids, "g", "game_id").withColumn("batch", F.floor(F.col("pos") / size))
    batches = placed.groupBy("batch").agg(F.array_join(F.sort_array(F.collect_list("game_id")), ",").alias("ids"))
    requests = [("games", game_batch_params(r["ids"])) for r in batches.orderBy("batch").select("ids").toLocalIterator()]
    return fetch_responses(ids.sparkSession, requests, fetch)
