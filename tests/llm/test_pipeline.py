"""The corpus pipeline on small, odd and empty tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm.texts import stored


def folder_with(spark, source, change):
    """The tables of ``source`` with ``change`` applied to its documents."""
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name in ("labels", "benchmark"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    change(spark.read.parquet(f"{source}/documents.parquet")).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_the_columns_and_take_effect(spark, odd):
    # Extra columns with names that stages use themselves.
    extra = {c: F.lit("x") for c in ("_id", "score", "copies", "toxicity", "simhash", "words")}
    folder = folder_with(spark, odd, lambda docs: docs.withColumns(extra))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    got = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert got.count() == docs.count() and got.where("n_tokens < 1").count() == 0


def test_an_empty_table_passes_through(spark, small):
    folder = folder_with(spark, small, lambda docs: docs.limit(0))
    assert corpus_pipeline.run(spark, folder).count() == 0
