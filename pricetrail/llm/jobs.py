"""The text jobs over stored tables: each takes (spark, root) and returns one row per record.

`root` is the folder that holds the tables as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.llm import (
    byte_bpe, decontamination, html_text, language_id, lm_scoring, personal_data, quality_rules,
    repeated_passages, simhash_dedup, source_mixing, spelling_variants, toxicity, whitening,
)
from pricetrail.session import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language_id.identify_languages(_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is under a model of the others."""
    return lm_scoring.score_documents(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    return html_text.extract_pages(_table(spark, root, "pages"))


def contained_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.find_contained_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether it is good enough to train on."""
    return quality_rules.filter_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.report_personal_data(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return simhash_dedup.find_near_duplicates(_table(spark, root, "documents"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return repeated_passages.remove_repeated_passages(_table(spark, root, "documents")).drop("kept")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded into token ids and decoded again."""
    return byte_bpe.encode_documents(_table(spark, root, "documents"), byte_bpe.default_vocabulary())


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return source_mixing.report_mixture(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first components of every embedding, uncorrelated and of equal variance."""
    return whitening.whiten_embeddings(_table(spark, root, "embeddings"))


def spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents, each with the frequent word it is a variant of."""
    return spelling_variants.group_spellings(_table(spark, root, "documents"))
