"""Benchmark decontamination with spaced-seed hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.texts import free_name, stored
from tarmac.sources.tables import broadcast_if_small

# Positions of a window that must agree; the others may hold substituted words.
MASKS = ("1101101", "1110011", "1010111")
# Words of the stretches that are compared around a hit, and the share of them that must be equal.
OVERLAP_WORDS = 15
LEAST_SHARE = 0.8


def word_list(text: Column) -> Column:
    """The words of a text without case and punctuation; a text without any has one empty word."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+",
                                    " "))
    return F.split(plain, " ")


def seeds(texts: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """A row for each mask at each position ``at`` of ``texts``: the columns beside ``words``, and
    ``seed``, the hash of the words that the mask selects. A text shorter than the longest mask has one
    seed, of all its words, which only equal texts share. Texts without words have none."""
    longest = max(map(len, masks))
    hashes = [F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + i) for i, c in enumerate(mask)
                                     if c == "1"]) for n, mask in enumerate(masks)]
    kept = [c for c in texts.columns if c != "words"]
    last = F.greatest(F.size("words") - longest, F.lit(0))
    return (texts.where(F.get("words", F.lit(0)) != "")
            .select(*kept, "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
            .select(*kept, "at", F.explode(F.when(F.size("words") >= longest, F.array(*hashes))
                                           .otherwise(F.array(F.xxhash64(F.lit(-1), "words"))))
                    .alias("seed")))


def _best_stretch(equal: Column, size: Column) -> Column:
    """The most true values among any ``size`` neighbours of ``equal``. The last of them are the bits of
    a number, so each value is looked at once."""
    def step(so_far: Column, x: Column) -> Column:
        bits = F.shiftleft(so_far["bits"], 1).bitwiseOR(x.cast("long")).bitwiseAND(
            F.expr("shiftleft(1L, size)") - 1)
        return F.struct(bits.alias("bits"), F.greatest(so_far["best"], F.bit_count(bits)).alias("best"))

    start = F.struct(F.lit(0).cast("long").alias("bits"), F.lit(0).alias("best"))
    return F.aggregate(equal, start, step, lambda x: x["best"])


def leaks(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
          overlap_words: int = OVERLAP_WORDS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that repeat a benchmark passage: ``doc_id``, ``text_hash``, ``item_id`` (smallest
    item found, null if none has an id), ``overlap`` (highest share of equal words) and ``passages``.

    The words that a few fixed masks select at every position of a text are hashed and joined with
    the hashes of the benchmark, so a substituted word at an ignored position does not hide a passage.
    Hits that align a document with an item in the same way become one row, and the aligned words around
    them are compared: a passage counts when at least ``least_share`` of some ``overlap_words`` neighbours
    are equal (of all words, in a shorter item). Words before the document's start or behind its end are
    unequal. Items shorter than the longest mask are found only where they are the whole document.

    Rows equal in id and text give one row. Null and empty texts, an empty benchmark or no documents give
    no rows. Only hashes are broadcast, after counting them; texts with hits are read a second time, and
    split once each."""
    longest = max(map(len, masks))
    items = benchmark.groupBy(word_list(F.col("text")).alias("words")).agg(
        F.min("item_id").alias("item_id")).withColumn("item", F.xxhash64("words"))
    known = stored(seeds(items.drop("item_id"), masks), "seeds")
    near = seeds(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             word_list(F.col("text")).alias("words")), masks)
    hits = near.join(broadcast_if_small(known.select("seed").distinct()), "seed")
    aligned = stored(
        hits.join(known.withColumnRenamed("at", "place"), "seed")
        .groupBy("doc_id", "text_hash", "item", (F.col("at") - F.col("place")).alias("shift"))
        .agg(F.min("place").alias("low"), F.max("place").alias("high")), "alignments")
    found = aligned.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash_here")).join(
        found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash_here") == F.col("hash")), "left_semi")
    texts = texts.select(F.col("doc_id").alias("id"), F.col("hash_here").alias("hash"),
                         word_list(F.col("text")).alias("words")).distinct()
    pairs = aligned.join(texts, F.col("doc_id").eqNullSafe(F.col("id"))
                         & (F.col("text_hash") == F.col("hash")))
    pairs = pairs.join(items.withColumnRenamed("words", "passage"), "item").select(
        "doc_id", "text_hash", "item_id", "shift", "words", "passage",
        F.greatest(F.col("low") - (overlap_words - longest), F.lit(0)).alias("low"),
        F.least(F.col("high") + overlap_words, F.size("passage")).alias("end"),
        F.least(F.size("passage"), F.lit(overlap_words)).alias("size"))
    equal = F.transform(F.sequence(F.col("low"), F.col("end") - 1), lambda i: F.coalesce(
        F.get("words", i + F.col("shift")) == F.get("passage", i), F.lit(False)))
    return (pairs.select("doc_id", "text_hash", "item_id", (_best_stretch(equal, F.col("size"))
                                                            / F.col("size")).alias("overlap"))
            .where(F.col("overlap") >= least_share).groupBy("doc_id", "text_hash")
            .agg(F.min("item_id").alias("item_id"), F.max("overlap").alias("overlap"),
                 F.count("*").alias("passages")))


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``leaked``, and the ``item_id`` and ``overlap`` of the leak
    (null without one)."""
    found = leaks(docs, benchmark).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(
        found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")),
        "left").select("doc_id", F.col("overlap").isNotNull().alias("leaked"), "item_id", "overlap")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark passage. All columns stay."""
    a, b = free_name(docs, "leaked_id"), free_name(docs, "leaked_hash")
    found = leaks(docs, benchmark).select(F.col("doc_id").alias(a), F.col("text_hash").alias(b))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(a)) & (F.xxhash64("text") == F.col(b)),
                     "left_anti")
