"""Run one job from the command line and write its result as Parquet.

    python -m pricetrail plans.analytics.cheapest_offer_per_game_day /data/deals /out/cheapest

The job is named by its module path inside the package and must take (spark, root).
Settings come from spark-submit or spark-defaults; spark.checkpoint.dir must name a
folder every executor can reach.
"""

from __future__ import annotations

import argparse
import importlib

from pricetrail.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pricetrail")
    parser.add_argument("job", help="module path and function, e.g. plans.analytics.daily_offers")
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out", help="folder to write the result to (overwritten)")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"pricetrail.{module_name}"), func_name)
    spark = build_session(app_name=f"pricetrail {func_name}")
    job(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
