"""Forecast how deeply each game will be discounted in the coming week, with held-out weeks beside it.

A week's depth is a game's largest discount in it. It is estimated from the depths of the weeks before
and of the last days before it begins, by a linear model. Every forecast week has a model of
its own, fitted to earlier weeks only. As least squares needs no more than sums of products,
one pass adds these up by week, and each model takes those of the weeks before its own.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7
HELD_OUT_WEEKS = 4
FEATURES = ["one", "week_1", "week_2", "week_3", "week_4", "last_day", "last_days", "mean", "offered"]
RIDGE = 1.0


def weekly_depths(offers: DataFrame, last: dt.date) -> DataFrame:
    """(game_id, week, depth, last_day, last_days) for (game_id, date, original_price, sale_price) offers.

    Week 0 begins after `last`, and earlier ones count down from -1. Prices above the
    original one are a depth of 0.
    """
    day = F.datediff("date", F.lit(last)) - 1
    week = F.floor(day / WEEK)
    depth = F.greatest(F.lit(0.0), (100 * (F.col("original_price") - F.col("sale_price")) / F.col("original_price")).cast("double"))
    left = WEEK - 1 - (day - week * WEEK)
    return offers.select("game_id", week.cast("int").alias("week"), depth.alias("depth"), left.alias("left")).groupBy("game_id", "week").agg(
        F.max("depth").alias("depth"),
        F.coalesce(F.max(F.when(F.col("left") == 0, F.col("depth"))), F.lit(0.0)).alias("last_day"),
        F.coalesce(F.max(F.when(F.col("left") <= 2, F.col("depth"))), F.lit(0.0)).alias("last_days"),
    )


def week_features(depths: DataFrame) -> DataFrame:
    """Every game's weeks after its first one, up to week 0, with FEATURES of earlier weeks and the `depth`.

    A week without an offer has depth 0. A game has at most one row a calendar week.
    """
    every = depths.groupBy("game_id").agg(F.min("week").alias("first")).select(
        "game_id", "first", F.explode(F.sequence("first", F.lit(0))).alias("week")
    )
    known = every.join(depths.withColumn("seen", F.lit(1.0)), ["game_id", "week"], "left").fillna(0.0)
    weeks = Window.partitionBy("game_id").orderBy("week")
    before = weeks.rowsBetween(Window.unboundedPreceding, -1)
    lag = lambda c, n=1: F.coalesce(F.lag(c, n).over(weeks), F.lit(0.0))
    features = [F.lit(1.0), *(lag("depth", n) for n in (1, 2, 3, 4)), lag("last_day"), lag("last_days"), F.avg("depth").over(before), 100 * F.avg("seen").over(before)]
    return known.select("game_id", "first", "week", "depth", *(f.alias(n) for f, n in zip(features, FEATURES))).where("week > first").drop("first")


def fit_weeks(rows: DataFrame, weeks: list[int]) -> dict[int, np.ndarray]:
    """For each of `weeks` the weights of FEATURES, from the weeks before it.

    Without earlier weeks the estimate is the depth of the last one.
    """
    columns = [*FEATURES, "depth"]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.where("week < 0").groupBy("week").agg(*(F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"p{i}_{j}") for i, j in pairs)).collect()
    models = {}
    for week in weeks:
        products = np.zeros((len(columns), len(columns)))
        for r in sums:
            if r["week"] < week:
                for i, j in pairs:
                    products[i, j] += r[f"p{i}_{j}"]
        products = products + np.triu(products, 1).T
        if products[0, 0]:
            models[week] = np.linalg.solve(products[:-1, :-1] + RIDGE * np.eye(len(FEATURES)), products[:-1, -1])
        else:
            models[week] = np.eye(len(FEATURES))[FEATURES.index("week_1")]
    return models


def forecast_depth(offers: DataFrame) -> DataFrame:
    """(week_start, game_id, expected_depth, actual_depth) for the coming week and the held-out weeks before it.

    `offers` has (game_id, date, original_price, sale_price). Every game with an offer
    before a week is forecast for it. expected_depth lies between 0 and 100.
    """
    usable = offers.where("game_id IS NOT NULL AND date IS NOT NULL AND sale_price IS NOT NULL AND original_price > 0")
    last = usable.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    rows = week_features(weekly_depths(usable, last)).checkpoint()
    weeks = list(range(-HELD_OUT_WEEKS, 1))

    def estimate(weights: np.ndarray) -> Column:
        return sum((F.lit(float(w)) * F.col(name) for w, name in zip(weights, FEATURES)), F.lit(0.0))

    expected = F.coalesce(*(F.when(F.col("week") == week, estimate(weights)) for week, weights in fit_weeks(rows, weeks).items()))
    return rows.where(F.col("week") >= -HELD_OUT_WEEKS).select(
        F.date_add(F.lit(last), F.col("week") * WEEK + 1).alias("week_start"), "game_id",
        F.greatest(F.least(expected, F.lit(100.0)), F.lit(0.0)).alias("expected_depth"),
        F.when(F.col("week") < 0, F.col("depth")).alias("actual_depth"),
    )
