"""End-to-end tests for the corpus pipeline stages."""

import random

import corpus_pipeline
from skillsift.llm.plans import read_corpus_table
from skillsift.llm.runtime import checkpoint_and_cleanup
from tests.llm import corpus


def test_pipeline_applies_every_stage(spark, market_dir):
    # The injected documents, including the email address, are synthetic.
    first, second, third = (
        corpus.generate_prose(random.Random(seed), 900) for seed in range(3)
    )
    spam = "BUY!! " * 200
    partial_duplicate = f"{second} {first[:400]}"
    injected_rows = enumerate(
        [first, f"{first} More.", spam, partial_duplicate, f"a@b.cc {third}"], 10_000
    )
    edge_case_rows = [(None, text) for text in corpus.EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in (*injected_rows, *edge_case_rows)
    ]
    docs = read_corpus_table(spark, market_dir, "documents")
    docs = corpus.with_conflicting_columns(
        docs.union(spark.createDataFrame(rows * 2, docs.schema))
    )

    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_and_cleanup(stage(spark, docs, market_dir))
        assert docs.columns == columns
    assert sorted(
        docs.filter("doc_id >= 10000").select("doc_id", "text").collect()
    ) == [
        (10_000, first),
        (10_003, f"{second} "),
        (10_004, f"[EMAIL] {third}"),
    ]
    assert docs.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert (
        corpus_pipeline.pack(spark, docs, market_dir).filter("start = 0").count()
        == docs.count()
    )


def test_stages_handle_empty_input(spark, market_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus.documents(spark, []), market_dir).collect() == []
