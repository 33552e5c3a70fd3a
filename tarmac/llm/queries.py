"""Corpus queries: each takes ``(spark, folder)`` and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.host_reputation import Rule, judge_urls
from tarmac.llm.leak_filter import mark_leaks
from tarmac.llm.maxent_lm import score_texts
from tarmac.llm.packing import pack
from tarmac.llm.shard_table import with_shard
from tarmac.llm.simhash_links import simhash_groups
from tarmac.llm.source_mix import mix
from tarmac.llm.target_sample import rank_by_target
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.toxicity import DEFAULT_THRESHOLD, learn, with_toxicity
from tarmac.llm.vector_links import vector_groups
from tarmac.sources.tables import read_table, scratch_path

URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"),
             Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"),
             Rule("block", "com", "/de/")]
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary, the word-level one by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from its id's digits; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by url rules, else by its host's reputation. A page is labelled by the
    document made from it, whose number ends the url's path: good if of quality and not toxic."""
    labels = read_table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int"))
        .alias("good"))
    number = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^?#]*?://[^?#]*/(\d{1,18})(?:\D|$)", 1)
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", F.when(number != "", number).cast("long").alias("doc_id"))
    return judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document. A third of the labels, by a hash of the id, is kept from
    training so that ``held_out`` rows tell the accuracy."""
    docs, held = read_table(spark, folder, "documents"), _fold(3)
    model = learn(docs, read_table(spark, folder, "labels").where(held != 1), thresholds=False)
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"))


def tokens_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents' token ids into files and read the files back: ``doc_id``, ``start``,
    ``n_tokens`` and a checksum of the ids."""
    path = scratch_path(spark, "tokens")
    files = write_token_files(docs, path, tokenizer_file())
    return read_token_files(spark, files, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token files of all documents, as read back."""
    return tokens_of(spark, read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, by its id, or by its text if it has none."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.col("doc_id"))
    return with_shard(docs, key, SHARDS).select("doc_id", "slot", "shard")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and groups of near-duplicate embeddings with the same label."""
    return vector_groups(read_table(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix with target weights per source takes."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and group of near duplicates of every document."""
    return simhash_groups(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document repeats a passage of the benchmark."""
    return mark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language model's log10 probability of every document. A tenth of the documents, by a hash
    of the id, is kept from training."""
    docs, held = read_table(spark, folder, "documents"), _fold(10)
    return score_texts(docs.select("doc_id", "text"), held != 0).select(
        "doc_id", F.coalesce(held == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The rank of every document in a sample that resembles the benchmark's texts."""
    return rank_by_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
                          ).select("doc_id", "n_features", "weight", "score", "rank")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
