"""Whether waiting would have paid: the next day on which a game was cheaper."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _next_lower(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Over rows sorted by game and day: each row with the next day and price below its own.

    Days that wait for a lower price are kept in order of time, and so their prices never fall;
    a new price ends the wait of those above it, from the latest back. Each day is taken up and
    ended once.
    """
    game, waiting = None, []
    for batch in batches:
        found = []
        for own, day, price in zip(batch["game_id"], batch["day"].tolist(), batch["price"].tolist()):
            if own != game:
                found += [(game, d, p, None, None) for d, p in waiting]
                game, waiting = own, []
            while waiting and waiting[-1][1] > price:
                found.append((game, *waiting.pop(), day, price))
            waiting.append((day, price))
        yield _frame(found)
    yield _frame([(game, d, p, None, None) for d, p in waiting])


def _frame(rows: list) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["game_id", "day", "price", "next_day", "next_price"])
    return frame.astype({"next_day": "Int64", "next_price": "Int64"})


def next_better_price(cheapest: DataFrame) -> DataFrame:
    """(game_id, date, min_price, next_date, next_price, wait_days, saving) for (game_id, date, min_price) rows.

    next_date is the earliest later day with a strictly lower price, however far ahead; it and
    what follows from it are null if there is none. One game's days, at most one row a
    calendar day, are read in order by one task.
    """
    cents = (F.col("min_price") * 100).cast("long")
    ordered = cheapest.select("game_id", F.unix_date("date").alias("day"), cents.alias("price")).repartition("game_id").sortWithinPartitions("game_id", "day")
    found = ordered.mapInPandas(_next_lower, "game_id string, day int, price long, next_day int, next_price long")
    amount = lambda c: (F.col(c).cast("decimal(20,0)") / 100).cast("decimal(12,2)")
    return found.select(
        "game_id", F.date_from_unix_date("day").alias("date"), amount("price").alias("min_price"),
        F.date_from_unix_date("next_day").alias("next_date"), amount("next_price").alias("next_price"),
        (F.col("next_day") - F.col("day")).alias("wait_days"),
        (amount("price") - amount("next_price")).cast("decimal(12,2)").alias("saving"),
    )
