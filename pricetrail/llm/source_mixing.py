"""Mix sources of documents to target weights by systematic sampling.

Every source gets a target in words: its share by weight of all words, but at most a few
times its own size, with the excess shared among the others. A document is expected in
the mix target / size times. Within a source the expected copies are summed up document by
document, beginning at a random offset, and a document is taken once for every whole number
that its part of the sum crosses. As documents are summed from short to long, the words
taken miss the target by no more than about one long document.

Nulls: a null text has no words, a null source is a source of its own and comes last, and a
null id is an id like any other. Repeated rows are sampled one by one. An empty table gives
an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are summed as decimals, so that no order of adding changes a result.
COPIES = "decimal(20,12)"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), most: int = 3) -> DataFrame:
    """(source, source_no, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, take the weights in turn. A source whose share
    would exceed `most` times its size stops there, and the rest is shared again by weight.

    Sources are ordered by how soon they reach their limit. If those before a source have
    stopped, what is left gives `level` words a weight to the others. The level rises as long
    as sources stop and falls afterwards, so its maximum is the final one. There is one row a
    source here, so the windows without partitions stay small.
    """
    by_name = F.col("source").asc_nulls_last()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_no", F.row_number().over(Window.orderBy(by_name)) - 1
    ).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
    everything = Window.partitionBy()
    stopped = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(stopped), F.lit(0))
    left = F.sum("source_size").over(everything) - most * before("source_size")
    level = (left / (F.sum("weight").over(everything) - before("weight"))).alias("level")
    shares = sources.select("*", level)
    share = F.max("level").over(everything) * F.col("weight")
    return shares.select(
        "source", "source_no", "source_size", F.least(share, (most * F.col("source_size")).cast("double")).alias("target")
    )


def plan_mixture(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple = (5, 2, 1), most: int = 3, seed: int = 0,
) -> DataFrame:
    """(key, source, size, source_size, target, copies): how often the mix takes every document.

    The texts are read once, for their word counts. The counts are sorted into ranges of
    (source, size, key); each range is summed up by itself and starts where the ranges before
    it end, so a source of any size is spread over many tasks. Both steps are stored, which
    fixes the ranges if a task is repeated. The same documents always give the same copies.
    """
    spark = docs.sparkSession
    counted, ranged = scratch_path(spark, "mixture-sizes"), scratch_path(spark, "mixture-ranges")
    docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")).write.parquet(counted)
    sizes = spark.read.parquet(counted)
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "name")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    (
        placed.withColumn("expected", expected.cast(COPIES))
        .repartitionByRange("source_no", "size", "key")
        .withColumn("range", F.spark_partition_id())
        .write.parquet(ranged)
    )
    placed = spark.read.parquet(ranged)
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offset = (F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1_000_000)) / 1_000_000).cast(COPIES)
    starts = placed.groupBy("source_no", "range").agg(F.sum("expected").alias("part")).select(
        "source_no", "range", (F.coalesce(F.sum("part").over(earlier), F.lit(0)) + offset).alias("start")
    )
    so_far = Window.partitionBy("source_no", "range").orderBy("size", "key").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.col("sum")
    return placed.withColumn("sum", F.sum("expected").over(so_far)).join(starts, ["source_no", "range"]).select(
        F.col("key").alias(key), "source", "size", "source_size", "target",
        (F.floor(end) - F.floor(end - F.col("expected"))).cast("long").alias("copies"),
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as `plan_mixture` takes it, with its own columns only.

    Rows that share a key are each taken as often as the one taken most.
    """
    plan = plan_mixture(docs, key, **options).where("copies > 0").groupBy(F.col(key).alias("_key")).agg(F.max("copies").alias("_copies"))
    repeated = docs.join(plan, F.col(key).eqNullSafe(F.col("_key")))
    return repeated.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")


def report_mixture(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken): words of every document, and how many of them the mix takes."""
    plan = plan_mixture(docs)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
