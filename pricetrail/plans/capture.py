"""Unpack captured feed answers: decoders, validation and per-day snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.casts import utc_date
from pricetrail.functions.json_text import array_elements
from pricetrail.schemas import FEED_RESPONSES
from pricetrail.session import scratch_path
from pricetrail.sources import feed, feed_format, fetching, tables
from pricetrail.sources.missing import missing_items
from pricetrail.sources.snapshots import clear_snapshot, write_snapshot


def decode_deal_pages(spark: SparkSession, root: str) -> DataFrame:
    return feed.decode_deal_pages(tables.feed_responses(spark, root))


def decode_game_batches(spark, root):
    return feed.decode_game_batches(tables.feed_responses(spark, root))


def decode_store_lists(spark, root):
    return feed.decode_store_lists(tables.feed_responses(spark, root))


def feed_format_changes(spark, root):
    return feed_format.feed_format_changes(tables.feed_responses(spark, root))


def response_validation(spark, root):
    """Classify every answer, and store the usable and the unusable ones apart."""
    good, quarantine = scratch_path(spark, "usable-answers"), scratch_path(spark, "quarantined-answers")
    return split_responses(tables.feed_responses(spark, root), good, quarantine)


def split_responses(responses: DataFrame, good_path: str, quarantine_path: str) -> DataFrame:
    """Write usable answers and unusable ones (with their verdict) to separate tables.

    Returns the classification, read back from both. It is persisted between the two
    writes, so the bodies are parsed once.
    """
    classified = feed.classify_responses(responses).persist()
    usable = F.col("verdict").isin("ok", "empty")
    try:
        classified.where(usable).write.mode("overwrite").parquet(good_path)
        classified.where(~usable).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
    stored = responses.sparkSession.read.schema(classified.schema).parquet(good_path, quarantine_path)
    return stored.select("request_id", "endpoint", "verdict", "records", "superseded")


def latest_responses(responses: DataFrame) -> DataFrame:
    """The answers that count: of each endpoint, UTC day and parameters the latest."""
    latest = feed.latest_requests(responses)
    days = responses.where(F.col("endpoint").isin(feed.ENTITIES)).withColumn("day", utc_date("requested_at"))
    return days.join(latest, ["endpoint", "request_params", "day"]).where(F.col("requested_at") == F.col("latest_at"))


def _parsed(answers: DataFrame) -> DataFrame:
    """(entity, day, records, good): each body split into its records once, without the body."""
    records = array_elements("body")
    return answers.select(F.col("endpoint").alias("entity"), "day", "http_status", records.alias("records")).select(
        "entity", "day", "records", ((F.col("http_status") == 200) & F.col("records").isNotNull()).alias("good")
    )


def counted_responses(responses: DataFrame) -> DataFrame:
    """The answers that count, with their size `n` and whether they are `good`."""
    sized = latest_responses(responses).withColumn("n", feed.array_length("body"))
    return sized.withColumn("good", (F.col("http_status") == 200) & F.col("n").isNotNull())


def capture_snapshots_to(responses: DataFrame, snapshot_root: str, days=None) -> DataFrame:
    """Write each good (day, entity) as a per-day snapshot; write nothing for rejected ones.

    Per (day, entity) the status is 'written', with the number of records, when every answer
    that counts has status 200 and a complete JSON array as its body. Returns the status rows,
    computed once and checkpointed for the caller. `days` limits the run to the given UTC days.
    """
    if days is not None:
        responses = responses.where(utc_date("requested_at").isin([F.lit(d).cast("date") for d in days]))
    parsed = _parsed(latest_responses(responses)).persist()
    try:
        written = F.min("good")
        status = parsed.groupBy("day", "entity").agg(
            F.when(written, "written").otherwise("rejected").alias("status"),
            F.when(written, F.sum(F.size("records"))).otherwise(0).cast("bigint").alias("records"),
        ).checkpoint(eager=True)
        accepted = status.where(F.col("status") == "written").select("day", "entity")
        records = parsed.join(accepted, ["day", "entity"], "left_semi")
        write_snapshot(records.select("entity", "day", F.explode("records").alias("record")), snapshot_root)
    finally:
        parsed.unpersist()
    for day, entity in status.where("status = 'written' AND records = 0").select("day", "entity").collect():
        clear_snapshot(status.sparkSession, snapshot_root, entity, day)
    return status


def capture_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Unpack every captured day of feed answers into snapshots under a fresh work folder."""
    return capture_snapshots_to(tables.feed_responses(spark, root), scratch_path(spark, "snapshots"))


# Where each entity's records hold their id.
RECORD_IDS = {"deals": "$.dealID", "games": "$.info.gameID", "stores": "$.storeID"}
FIRST_PAGES = 8


def _all_deal_pages(spark: SparkSession, fetch, folder: str) -> None:
    """Store page after page until one is not full, asking for twice as many at once each time."""
    first, count = 0, FIRST_PAGES
    while True:
        path = f"{folder}/deals/from={first}"
        fetching.paged_source(spark, fetch, range(first, first + count)).write.parquet(path)
        sizes = spark.read.schema(FEED_RESPONSES).parquet(path).select("http_status", feed.array_length("body").alias("n"))
        if not sizes.where(f"http_status <> 200 OR n IS NULL OR n < {fetching.PAGE_SIZE}").isEmpty():
            return
        first, count = first + count, count * 2


def capture_day(
    spark: SparkSession, fetch, snapshot_root: str, day: dt.date, deal_requests: list | None = None,
    store_requests: list = ("",), answers_path: str | None = None,
) -> DataFrame:
    """Capture `day` through `fetch`: the deals, the games they mention and the store list.

    Each request is a task of its own. `deal_requests` names the deals pages by their
    parameters; by default all pages are read until one is not full. The answers are
    stored (in `answers_path`, a new folder) before anything reads them again, so no request is
    repeated by a later action. An entity with an answer that is not good, or without any,
    is rejected and leaves the day's snapshot as it was; without deals no game is asked for.
    All others replace it. The day is the one given, whenever the requests are made.

    Returns (day, entity, status, records, ids), with the number of distinct ids.
    """
    folder = (answers_path or scratch_path(spark, "answers")).rstrip("/")

    def parsed(entity: str) -> DataFrame:
        stored = spark.read.schema(FEED_RESPONSES).option("recursiveFileLookup", "true").parquet(f"{folder}/{entity}")
        return _parsed(stored.withColumn("day", F.lit(day)))

    def summary(entity: str, needs_answers: bool = True) -> tuple[str, int, int]:
        answers = parsed(entity)
        good, found = answers.agg(F.min("good"), F.count(F.lit(1))).first()
        if good is False or (needs_answers and not found):
            return "rejected", 0, 0
        record = answers.select(F.explode("records").alias("record"))
        return "written", *record.agg(F.count(F.lit(1)), F.count_distinct(F.get_json_object("record", RECORD_IDS[entity]))).first()

    if deal_requests is None:
        _all_deal_pages(spark, fetch, folder)
    else:
        fetching.fetch_responses(spark, [("deals", p) for p in deal_requests], fetch).write.parquet(f"{folder}/deals")
    fetching.fetch_responses(spark, [("stores", p) for p in store_requests], fetch).write.parquet(f"{folder}/stores")
    status = {"deals": summary("deals"), "games": ("rejected", 0, 0), "stores": summary("stores")}
    if status["deals"][0] == "written":
        mentioned = parsed("deals").select(F.explode("records").alias("record"))
        ids = mentioned.select(F.get_json_object("record", "$.gameID").alias("game_id"))
        fetching.lookup_by_keys(ids, fetch).write.parquet(f"{folder}/games")
        status["games"] = summary("games", needs_answers=False)
    for entity, (state, records, _) in status.items():
        if state == "written" and records:
            write_snapshot(parsed(entity).select("entity", "day", F.explode("records").alias("record")), snapshot_root)
        elif state == "written":
            clear_snapshot(spark, snapshot_root, entity, day)
    rows = [(day, entity, *found) for entity, found in status.items()]
    return spark.createDataFrame(rows, "day date, entity string, status string, records bigint, ids bigint")


def resume_capture_day(spark: SparkSession, responses: DataFrame, fetch, snapshot_root: str, day: dt.date, answers_path: str | None = None) -> DataFrame:
    """Complete the capture of `day` by asking `fetch` only for what no good answer in `responses` covers.

    After the missing deals pages, further ones are read until one is empty, twice as many
    at once each time. Then follow the games that old and new deals mention, and the store
    list. Each item is asked for once. The new answers are stored in `answers_path`, a new folder.
    The snapshots of complete entities are written from old and new good answers
    together, of each page or request the latest; an entity that still lacks an item keeps its snapshot.

    Returns (day, entity, status, missing), with the number of items still missing.
    """
    folder = (answers_path or scratch_path(spark, "resumed-answers")).rstrip("/")
    stored = responses.where(utc_date("requested_at") == F.lit(day)).select(*FEED_RESPONSES.names)
    parts: list[str] = []

    def ask(answers: DataFrame) -> None:
        parts.append(f"{folder}/part={len(parts)}")
        answers.write.parquet(parts[-1])

    def answers() -> DataFrame:
        return (stored.union(spark.read.schema(FEED_RESPONSES).parquet(*parts)) if parts else stored).withColumn("day", F.lit(day))

    def missing(entity: str) -> DataFrame:
        return missing_items(answers()).where(F.col("endpoint") == entity)

    asked: set[int] = set()
    ahead = 1
    while pages := sorted({int(r["item"]) for r in missing("deals").select("item").collect()} - asked):
        if asked:
            pages, ahead = [*pages[:-1], *range(pages[-1], pages[-1] + ahead)], ahead * 2
        asked.update(pages)
        ask(fetching.paged_source(spark, fetch, pages))
    games = missing("games").select(F.col("item").alias("game_id")).checkpoint()
    if not games.isEmpty():
        ask(fetching.lookup_by_keys(games, fetch))
    if not missing("stores").isEmpty():
        ask(fetching.catalog_source(spark, fetch))

    left = {r["endpoint"]: r["count"] for r in missing_items(answers()).groupBy("endpoint").count().collect()}
    complete = [e for e in feed.ENTITIES if e not in left]
    good = answers().where((F.col("http_status") == 200) & F.col("endpoint").isin(complete)).withColumn("n", feed.array_length("body")).where("n IS NOT NULL")
    page = feed.as_integer(feed.query_param(F.col("request_params"), "pageNumber")).cast("string")
    request = F.when(F.col("endpoint") == "deals", page).otherwise(F.col("request_params"))
    latest = good.groupBy("endpoint", request.alias("request")).agg(F.max_by(F.struct("request_id", "n"), F.struct("requested_at", "request_id")).alias("last"))
    latest = latest.select("endpoint", "last.*").checkpoint()
    counts = {r["endpoint"]: r["n"] for r in latest.groupBy("endpoint").agg(F.sum("n").alias("n")).collect()}
    records = _parsed(answers().join(latest.select("request_id"), "request_id", "left_semi"))
    if any(counts.values()):
        write_snapshot(records.select("entity", "day", F.explode("records").alias("record")), snapshot_root)
    for entity in complete:
        if not counts.get(entity):
            clear_snapshot(spark, snapshot_root, entity, day)
    rows = [(day, e, "written" if e in complete else "incomplete", left.get(e, 0)) for e in feed.ENTITIES]
    return spark.createDataFrame(rows, "day date, entity string, status string, missing bigint")
