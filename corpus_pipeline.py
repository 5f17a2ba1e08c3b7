"""Prepares stored documents for training: filter, deduplicate, decontaminate, mask, tokenize.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm import byte_bpe, decontamination, personal_data, simhash_dedup, toxicity
from pricetrail.session import scratch_path, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score rejects go; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.toxicity(model, "text") < toxicity.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays. All texts without words are one group."""
    return simhash_dedup.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go; null and empty texts contain none."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by its kind in brackets, and n_chars follows the new text. A null text stays null."""
    masked = docs.withColumn("text", personal_data.masked("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, text): the token ids, and the text decoded from them. A null text becomes an empty one."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_vocabulary(), with_text=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table. Each stage's rows are stored before the next reads
    them, so a lost executor repeats one stage at most. Repeated rows count as near-duplicates,
    other columns pass through to the last stage, and an empty table gives an empty result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
