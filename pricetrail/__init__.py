"""pricetrail: a Spark engine for the daily price history of store deals on video games.

Raw captures (a paged deals feed, a batched game lookup and a store list) are typed,
enriched with the same day's game and store details, appended to a date-partitioned
history, and loaded into a warehouse table without repeating keys. On top of the history
sit the price analytics a dashboard needs: lowest prices, price intervals, sale streaks,
store comparisons, data-quality reports and approximate sketches.

Layout:
    functions/  Column expressions (casts, text normalisation, time helpers).
    sources/    Table readers, feed-response decoding, snapshot, history and warehouse I/O.
    operators/  DataFrame -> DataFrame building blocks.
    plans/      End-to-end jobs; each registered job takes (spark, root) and returns a DataFrame.
    streaming/  Structured Streaming versions of the capture, enrich and load jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions run by Python workers (Arrow-batched operators) are shipped by value, so
# executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
