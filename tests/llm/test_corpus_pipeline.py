"""The corpus pipeline over the odd tables with further rows, all made up for the test."""

import os

import pytest
import tiktoken

import corpus_pipeline
from pricetrail.llm import byte_bpe
from pricetrail.session import table_path

ADDED = 10**9
CLEAN = (
    "Morning fog lay over the harbour while two ferries waited for the tide, and the baker on the quay "
    "counted warm loaves into wooden trays for the sailors who came up the steps one after another."
)


@pytest.fixture(scope="module")
def corpus(spark, odd, tmp_path_factory):
    """The odd tables, with rows for each stage added; `fingerprint` and `score` are names that stages use themselves."""
    root = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.read.parquet(table_path(odd, "documents"))
    item = next(r["text"] for r in spark.read.parquet(table_path(odd, "benchmark")).collect() if r["text"] and len(r["text"].split()) > 12)
    texts = {
        0: CLEAN, 1: CLEAN, 2: CLEAN + " " + CLEAN.upper() + " " + item, 3: None, 4: "",
        5: "Write to the made-up address anna.berg@example.org before the lantern festival begins in the old town square.",
    }
    rows = [(ADDED + i, text, "en", "added", len(text or "")) for i, text in texts.items()]
    added = spark.createDataFrame([*rows, rows[5], rows[5]], "doc_id long, text string, lang string, source string, n_chars long")
    added = added.select(*[added[f.name].cast(f.dataType) for f in documents.schema])
    both = documents.unionByName(added)
    both.selectExpr("*", "'x' AS fingerprint", "0.5D AS score").write.parquet(table_path(root, "documents"))
    for name in ("labels", "benchmark"):
        os.symlink(table_path(odd, name), table_path(root, name))
    return root


def test_each_stage_decides_and_the_rest_is_encoded(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows) > 500
    assert ADDED in found and ADDED + 1 not in found, "one of two equal documents stays"
    assert ADDED + 2 not in found, "a document with a benchmark item goes"
    assert "anna.berg" not in found[ADDED + 5]["text"] and "lantern festival" in found[ADDED + 5]["text"]
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_vocabulary()), special_tokens={}
    )
    for row in rows:
        assert row["ids"] == encoding.encode_ordinary(row["text"])
    assert found[ADDED]["text"] == CLEAN


def test_stages_keep_the_columns_of_documents(spark, corpus):
    docs = spark.read.parquet(table_path(corpus, "documents"))
    few = docs.where(f"doc_id >= {ADDED} OR doc_id IS NULL")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus).columns == docs.columns, name
        if name != "toxicity":
            assert stage(spark, few.limit(0), corpus).collect() == []
    assert corpus_pipeline.STAGES[-1][1](spark, few.limit(0), corpus).collect() == []
