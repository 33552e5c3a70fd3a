"""From raw documents to token files: a corpus pipeline of five stages.

Toxic documents go, one document of each group of near duplicates stays, documents that repeat
benchmark passages go, sources are mixed to their target weights, and what remains is written as token
ids. Each stage takes ``(spark, docs, folder)`` and returns a frame; all but the last keep the columns
of ``documents``. An empty table passes through every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.leak_filter import drop_leaks
from tarmac.llm.queries import tokens_of
from tarmac.llm.simhash_links import keep_one_per_group
from tarmac.llm.source_mix import mixed
from tarmac.llm.toxicity import drop_toxic, learn
from tarmac.sources.tables import read_table, scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model, trained on the labelled ones, rejects."""
    return drop_toxic(docs, learn(docs, read_table(spark, folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return keep_one_per_group(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat passages of the benchmark."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def in_proportion(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target size."""
    return mixed(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files, and return what they hold for each document."""
    return tokens_of(spark, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark leaks", without_leaks),
    ("source mix", in_proportion),
    ("token files", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Each result is written to the shared working
    folder and read again, so that no stage depends on the ones before it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
