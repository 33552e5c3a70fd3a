"""Drawing the documents that resemble a target collection, by importance resampling.

Texts are described by their words and word pairs, hashed into buckets. A bucket's gain tells how much
more frequent it is in the target than in the documents; a document's weight is its mean gain, and random
Gumbel noise on top of the weights turns "the highest scores" into a sample without replacement.

The scores are ranked by a distributed radix sort: stable counting passes over the digits of the key,
from the lowest to the highest. A pass counts the digits of each block of rows, adds the counts up to the
place where each block's share of a digit starts, and moves every row to its place. No pass compares rows
or collects those of one value, so equal scores cost nothing extra."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import column_bytes, free_name, slices, stored

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
# A sorting pass orders by this many bits, in blocks of at most 2 ** BLOCK_BITS rows.
DIGIT_BITS, BLOCK_BITS = 12, 18
# Words are runs of ASCII letters and digits and of everything beyond ASCII; A-Z count as a-z.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                for c in range(256))


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of ``batch`` with the number of words of each text and the buckets of all its features."""
    for part in slices(batch, "text", 4 << 20):
        sizes, found = [], []
        for text in column_bytes(part, "text"):
            words = text.translate(_FOLDED).split() if text else []
            single = list(map(crc32, words))
            sizes.append(len(words))
            # A checksum goes on from that of the text before it: here the first word and a space.
            found += single, map(crc32, words[1:], map(crc32, repeat(b" "), single))
        yield part, np.array(sizes, np.int64), np.fromiter(chain.from_iterable(found),
                                                           np.int64) % BUCKETS


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in _hashed(batch):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in (texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket")
                .agg(F.sum("n").alias("n")).collect()):  # a row per bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share of the target to its share of the
    documents, both smoothed by one feature per bucket, rounded down."""
    all_docs, all_target = int(docs.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_docs / ((s + 1) * all_target)))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def _noise(doc_id: int | None, seed: int) -> int | None:
    """A document's Gumbel noise in thousandths; none without an id."""
    if doc_id is None:
        return None
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_words``, ``n_features``, ``weight`` (the
    mean gain of its features, rounded down; 0 without any) and ``score`` (null without an id)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, buckets in _hashed(batch):
                n = np.maximum(2 * words - 1, 0)
                ends = np.cumsum(n)
                sums = np.concatenate([[0], np.cumsum(gains[buckets])])
                weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
                noise = [_noise(i, seed) for i in part.column(0).to_pylist()]
                scores = [None if x is None else w + x for w, x in zip(weight.tolist(), noise)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(words), pa.array(n), pa.array(weight),
                     pa.array(scores, pa.int64())],
                    ["doc_id", "text_hash", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       "text").mapInArrow(
        score, "doc_id long, text_hash long, n_words long, n_features long, weight long, score long")


def _digit(low: Column, low_bits: int, high: Column, at: int) -> Column:
    """The ``DIGIT_BITS`` bits from ``at`` on of the key whose lowest ``low_bits`` bits are ``low`` and
    whose other bits are ``high``."""
    if at >= low_bits:
        bits = F.shiftrightunsigned(high, at - low_bits)
    else:
        bits = F.shiftrightunsigned(low, at)
        if at + DIGIT_BITS > low_bits:
            bits = bits.bitwiseOR(F.shiftleft(high, low_bits - at))
    return bits.bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")


def _move(rows: pa.Table, starts: pa.Table) -> pa.Table:
    """The rows of a block with the places, ``at``, that a stable sort by ``digit`` gives them."""
    rows = rows.sort_by("at")
    digit = rows.column("digit").to_numpy()
    start = np.zeros(1 << DIGIT_BITS, np.int64)
    start[starts.column("digit").to_numpy()] = starts.column("start").to_numpy()
    order = np.argsort(digit, kind="stable")
    first = np.searchsorted(digit[order], digit[order], "left")
    place = np.empty(len(digit), np.int64)
    place[order] = start[digit[order]] + np.arange(len(digit)) - first
    rows = rows.drop_columns(["block", "digit"])
    return rows.set_column(rows.schema.get_field_index("at"), "at", pa.array(place))


def ranked(rows: DataFrame, descending: str, ascending: str) -> DataFrame:
    """``rows`` with their ``rank`` (from 1) by the long column ``descending``, then by ``ascending``.
    Rows equal in both get ranks of their own, in the order in which they are stored. Neither column
    may hold nulls; the names ``at``, ``block``, ``digit`` and ``rank`` must be free."""
    high, low = F.col(descending), F.col(ascending)
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "unsorted")
    n, least, most, bottom, top = rows.agg(F.count("*"), F.min(low), F.max(low), F.min(high),
                                           F.max(high)).first()
    if not n:
        return rows.withColumnRenamed("at", "rank")
    if most - least < 1 << 63:
        low, low_bits = low - F.lit(least), (most - least).bit_length()
    else:  # as unsigned numbers, in the same order
        low, low_bits = low.bitwiseXOR(F.lit(-(1 << 63))), 64
    high, kind = F.lit(top) - high, rows.schema
    for at in range(0, low_bits + (top - bottom).bit_length(), DIGIT_BITS):
        rows = rows.withColumns({"block": F.shiftright("at", BLOCK_BITS),
                                 "digit": _digit(low, low_bits, high, at)})
        counts = stored(rows.groupBy("digit", "block").agg(F.count("*").alias("n")), "digits")
        total, starts = 0, []
        for d, m in sorted(map(tuple, counts.groupBy("digit").agg(F.sum("n")).collect())):
            starts.append((d, total))  # a row per digit
            total += m
        firsts = rows.sparkSession.createDataFrame(starts, "digit int, first long")
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1)
        places = counts.join(F.broadcast(firsts), "digit").select("block", "digit", (
            F.col("first") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("start"))
        rows = stored(rows.groupBy("block").cogroup(places.groupBy("block"))
                      .applyInArrow(_move, kind), "sorted")
    return rows.withColumn("at", F.col("at") + 1).withColumnRenamed("at", "rank")


def rank_by_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT,
                   least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Rank ``docs`` (``doc_id``, ``text``) for a sample that resembles the texts of ``target``.

    Returns one row per document: the columns of ``weigh``, and ``rank``, its turn in the sample, for the
    ``percent`` per cent (rounded down) of highest scores among documents of at least ``least_words``
    words; null for the others. Equal scores go to the smaller id. The noise is a hash of the id, so
    reruns draw the same documents. Null texts have no words. Rows without an id have no score and are
    never drawn. Each row of a repeated id counts. Empty tables give an empty result; an empty target
    prefers texts of rare features."""
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    rows = stored(weigh(docs, gains, seed), "scores")
    fit = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    drawn = rows.where(fit).count() * percent // 100
    best = ranked(rows.where(fit), "score", "doc_id")
    return best.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        rows.where(~fit).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """The drawn documents of ``docs`` with all their columns. Rows alike in id and text are drawn
    together if one of them is."""
    a, b = free_name(docs, "drawn_id"), free_name(docs, "drawn_hash")
    drawn = rank_by_target(docs, target, percent, least_words, seed).where("rank is not null")
    return docs.join(drawn.select(F.col("doc_id").alias(a), F.col("text_hash").alias(b)),
                     (docs["doc_id"] == F.col(a)) & (F.xxhash64(docs["text"]) == F.col(b)), "left_semi")
