"""What advertised sales are worth: real savings, how long they last, and which stores lead on price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRIOR_DAYS = 30


def discount_vs_prior_low(offers: DataFrame, prior_days: int = PRIOR_DAYS) -> DataFrame:
    """Each sale's advertised discount beside the saving against the offer's recent lowest price.

    `offers` holds deal_id, date, original_price and sale_price, and may repeat a deal's day:
    its lowest sale price and highest original price count. A sale starts on a day with an
    offer after a day without one. Days without an offer count as sold at the original price.
    Starts in the first `prior_days` days of all offers are left out, as their past is unknown.
    """
    known = offers.where("deal_id IS NOT NULL AND date IS NOT NULL AND sale_price IS NOT NULL")
    first = known.agg(F.min("date")).first()[0]
    days = known.groupBy("deal_id", "date").agg(F.min("sale_price").alias("sale_price"), F.max("original_price").alias("original_price"))
    # A deal has at most one row a day, so a window over one deal stays small.
    by_day = Window.partitionBy("deal_id").orderBy(F.unix_date("date"))
    before = F.min("sale_price").over(by_day.rangeBetween(-prior_days, -1))
    marked = days.withColumn("before", before).withColumn("yesterday", F.count("date").over(by_day.rangeBetween(-1, -1)))
    starts = marked.where((F.col("yesterday") == 0) & (F.col("original_price") > 0) & (F.date_sub("date", prior_days) >= F.lit(first)))
    priced = starts.withColumn("prior_price", F.least("original_price", "before"))
    saving = lambda price: 100 * (F.col(price) - F.col("sale_price")).cast("double") / F.col(price).cast("double")
    return priced.select(
        "deal_id", "date", "sale_price", "original_price", "prior_price",
        saving("original_price").alias("claimed_pct"),
        F.when(F.col("prior_price") > 0, saving("prior_price")).alias("real_pct"),
    )


def sale_survival(offers: DataFrame, streaks: DataFrame) -> DataFrame:
    """Per store and number of days, the share of sales that last longer (Kaplan-Meier estimate).

    `streaks` are the runs of days of `offers`. Runs whose first day follows a day without
    any capture are left out, as they may have begun earlier. Runs whose last day precedes
    such a day count as long as they were seen, but not as ended.
    """
    captured = offers.select("date").distinct()
    store = offers.select("deal_id", F.col("date").alias("start_date"), "store_id")
    begun = captured.select(F.date_add("date", 1).alias("start_date"))
    over = captured.select(F.date_sub("date", 1).alias("end_date"), F.lit(1).alias("seen"))
    runs = streaks.join(begun, "start_date", "left_semi").join(over, "end_date", "left").join(store, ["deal_id", "start_date"])
    lengths = runs.groupBy("store_id", F.col("length").alias("days")).agg(F.count(F.lit(1)).alias("runs"), F.count("seen").alias("ended"))
    every_day = lengths.groupBy("store_id").agg(F.max("days").alias("longest")).select(
        "store_id", F.explode(F.sequence(F.lit(1), "longest")).alias("days"), F.lit(0).alias("runs"), F.lit(0).alias("ended")
    )
    filled = lengths.unionByName(every_day).groupBy("store_id", "days").agg(F.sum("runs").alias("runs"), F.sum("ended").alias("ended"))
    # A store has one row for each day of its longest run.
    by_days = Window.partitionBy("store_id").orderBy("days")
    at_risk = filled.withColumn("at_risk", F.sum("runs").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("store_id", "days", "at_risk", "ended", lasting.alias("survival"))


def stores_to_watch(offers: DataFrame) -> DataFrame:
    """Stores in the order in which each next one adds the most cheapest prices of games and days.

    Game-days are first counted by the set of stores that share their lowest price. Each
    choice then reads only these counts and brings one row to the driver, so there are as many
    small jobs as stores chosen. Ties go to the smallest id.
    """
    spark = offers.sparkSession
    known = offers.where("game_id IS NOT NULL AND store_id IS NOT NULL AND sale_price IS NOT NULL")
    at_price = known.groupBy("game_id", "date", "sale_price").agg(F.sort_array(F.collect_set("store_id")).alias("stores"))
    winners = at_price.groupBy("game_id", "date").agg(F.min_by("stores", "sale_price").alias("stores"))
    left = winners.groupBy("stores").agg(F.count(F.lit(1)).alias("pairs")).checkpoint()
    total = left.agg(F.sum("pairs")).first()[0]
    chosen, covered = [], 0
    while covered < (total or 0):
        open_pairs = left.where(~F.arrays_overlap("stores", F.array(*(F.lit(s) for s, *_ in chosen)))) if chosen else left
        wins = open_pairs.select(F.explode("stores").alias("store_id"), "pairs").groupBy("store_id").agg(F.sum("pairs").alias("added"))
        store, added = wins.orderBy(F.desc("added"), "store_id").first()
        covered += added
        chosen.append((store, len(chosen) + 1, added, covered / total))
    return spark.createDataFrame(chosen, "store_id string, position int, added bigint, covered double")


def feed_vs_lookup_offers(facts: DataFrame, lookup_offers: DataFrame) -> DataFrame:
    """Deals of a day that only the feed or only the game lookup has, or whose prices differ.

    `facts` and `lookup_offers` hold deal_id, date and sale_price; the latter also
    original_price. A deal that only the lookup has counts if it is on sale there. Prices
    differ if both sides know some and share none. The rows of a deal are first counted by
    price, so repeated records are reduced before they meet.
    """
    on_sale = F.coalesce(F.col("sale_price") < F.col("original_price"), F.lit(False))
    sides = facts.select("deal_id", "date", "sale_price", F.lit(True).alias("fed"), F.lit(False).alias("listed"), F.lit(False).alias("on_sale")).unionByName(
        lookup_offers.select("deal_id", "date", "sale_price", F.lit(False).alias("fed"), F.lit(True).alias("listed"), on_sale.alias("on_sale"))
    ).where(F.col("deal_id").isNotNull())
    flags = ["fed", "listed", "on_sale"]
    prices = sides.groupBy("deal_id", "date", "sale_price").agg(*(F.max(c).alias(c) for c in flags))
    both = F.col("fed") & F.col("listed") & F.col("sale_price").isNotNull()
    deals = prices.groupBy("deal_id", "date").agg(
        *(F.max(c).alias(f"any_{c}") for c in flags), F.max(both).alias("agree"),
        F.min(F.when(F.col("fed"), F.col("sale_price"))).alias("feed_price"),
        F.min(F.when(F.col("listed"), F.col("sale_price"))).alias("lookup_price"),
    )
    status = (
        F.when(~F.col("any_fed"), F.when(F.col("any_on_sale"), "lookup_only"))
        .when(~F.col("any_listed"), "feed_only")
        .when(F.col("feed_price").isNotNull() & F.col("lookup_price").isNotNull() & ~F.col("agree"), "price_differs")
    )
    return deals.select("deal_id", "date", status.alias("status"), "feed_price", "lookup_price").where(F.col("status").isNotNull())
