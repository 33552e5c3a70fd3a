"""Near duplicates by SimHash fingerprints, linked through a pigeonring filter."""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from tarmac.llm.components import connected_components
from tarmac.llm.texts import column_bytes, words
from tarmac.sources.tables import durable

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 2
# Widths of the ring's segments, from the lowest bit up. With five segments and two bits the
# proportional budgets of chains of 1 to 5 segments are 0, 0, 1, 1 and 2 differing bits.
SEGMENTS = (13, 13, 13, 13, 12)
# Groups of up to this many fingerprints are compared pair by pair; larger ones meet at midpoints.
PAIRED_GROUP = 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set where over half of the hashes of its word
    shingles, repeats included, have it. A text shorter than a shingle is one shingle; a text
    without words has fingerprint 0."""
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(map(len, found), lambda end, n: end + 1 + n))
    width = min(shingle_words, len(found))
    starts = [0, *(e + 1 for e in ends[:len(ends) - width])]
    pieces = map(joined.__getitem__, map(slice, starts, ends[width - 1:]))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(HASH_SEED)), "<u8", len(starts))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, name: str = "simhash", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a long column ``name``: the fingerprint's 64 bits as a signed number."""
    schema = StructType([*docs.schema.fields, StructField(name, LongType())])

    def mark(batches):
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in column_bytes(batch, text)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.array(found, "u8").view("i8"))],
                names=[*batch.schema.names, name])

    return docs.mapInArrow(mark, schema)


def _segments(code: Column) -> list[Column]:
    """The segments of a 64-bit code, lowest bits first."""
    starts = [0, *accumulate(SEGMENTS)]
    return [F.shiftrightunsigned(code, s).bitwiseAND((1 << n) - 1)
            for s, n in zip(starts, SEGMENTS)]


def _chains(codes: DataFrame) -> DataFrame:
    """Each code once per place of the ring where a chain can start, keyed by the place and the
    first two segments there, in which a linked partner must agree."""
    parts = _segments(F.col("code"))
    keys = [F.lit(i << 26) + F.shiftleft(part, 13) + parts[(i + 1) % len(parts)]
            for i, part in enumerate(parts)]
    return codes.select("code", F.explode(F.array(*keys)).alias("chain"))


def _within_budget(a: Column, b: Column, start: Column) -> Column:
    """Whether the differences of two codes stay within the budget of every chain from ``start``
    on, ending with the full distance."""
    bits = F.array(*[F.bit_count(s) for s in _segments(a.bitwiseXOR(b))])
    m = len(SEGMENTS)
    total, held = F.lit(0), F.lit(True)
    for length in range(1, m + 1):
        total = total + F.get(bits, (start + length - 1) % m)
        held = held & (total <= length * MOST_BITS // m)
    return held


def fingerprint_links(codes: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly the codes (distinct longs in ``code``) whose bits
    differ in two places or fewer, directly or through other edges.

    If two codes differ in at most two bits, then somewhere on the ring of segments a chain starts
    whose running differences stay within its proportional budget at every length. The first two
    segments of that chain have a budget of zero, so such codes share a key there. Small groups of
    a key are compared pair by pair, against the longer chains and then the whole distance. In a
    large group each code is sent to its midpoints, the codes one bit away; two codes
    share a midpoint if and only if they differ in at most two bits, so an edge to the smallest code
    at each midpoint keeps every connection without listing pairs."""
    chains = _chains(codes)
    sizes = chains.groupBy("chain").agg(F.count("*").alias("n")).where("n > 1")
    shared = durable(chains.join(sizes, "chain"))
    start = F.shiftright("chain", 26).cast("int")

    groups = (shared.where(F.col("n") <= PAIRED_GROUP).groupBy("chain")
              .agg(F.sort_array(F.collect_list("code")).alias("codes")))
    pairs = (groups.select("chain", "codes", F.posexplode("codes").alias("i", "a"))
             .select("chain", "a", F.explode(F.slice("codes", F.col("i") + 2, PAIRED_GROUP))
                     .alias("b"))
             .where(_within_budget(F.col("a"), F.col("b"), start)).select("a", "b"))

    flips = [F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long")
                                      for b in range(64)]]
    crowded = shared.where(F.col("n") > PAIRED_GROUP).select("code").distinct()
    met = crowded.select("code", F.explode(F.array(*flips)).alias("flip")).select(
        "code", F.col("code").bitwiseXOR(F.col("flip")).alias("midpoint"))
    nearest = met.groupBy("midpoint").agg(F.min("code").alias("b"), F.max("code").alias("top"))
    stars = (met.join(nearest.where("b <> top").drop("top"), "midpoint")
             .where("code <> b").select(F.col("code").alias("a"), "b"))
    return pairs.union(stars)


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id among all documents it is linked to, itself included.

    Documents are linked when their fingerprints differ in two bits or fewer. Texts that are null,
    empty or white space have fingerprint 0 and are linked like any other. Repeated rows each
    return a row. A null id never becomes a component's id unless no member has one. Other columns
    of ``docs`` are ignored; an empty table gives an empty result."""
    marked = durable(with_fingerprint(docs.select(F.col(doc_id).alias("doc"),
                                                  F.col(text).alias("body")),
                                      "code", "body", shingle_words).select("doc", "code"))
    roots = component_of_codes(marked)
    return marked.join(roots, "code", "left").select(
        F.col("doc").alias(doc_id), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        "component_id")


def _roots(codes: DataFrame) -> DataFrame:
    """``codes`` (one row per distinct ``code``) with ``root``, the smallest code it reaches."""
    linked = connected_components(fingerprint_links(codes.select("code")))
    return codes.join(linked.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "root", F.coalesce("root", "code"))


def component_of_codes(marked: DataFrame) -> DataFrame:
    """Each distinct ``code`` with ``component_id``, the smallest ``doc`` of its component."""
    placed = durable(_roots(durable(marked.groupBy("code").agg(F.min("doc").alias("first")))))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return placed.join(least, "root").select("code", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.
    All columns stay. Rows without an id stand behind all others, and of repeated rows one stays;
    rows that share the id but not the text are told apart by a hash of the text."""
    body = F.xxhash64(F.col(text))
    marked = durable(with_fingerprint(
        docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body"), body.alias("text_hash")),
        "code", "body", shingle_words).select("doc", "text_hash", "code"))
    best = marked.groupBy("code", "doc", "text_hash").agg(F.count("*").alias("n")).groupBy(
        "code").agg(F.min(F.struct(F.col("doc").isNull().alias("last"), "doc", "text_hash", "n"))
                    .alias("w"))
    winners = durable(_roots(durable(best)).groupBy("root").agg(F.min("w").alias("w"))
                      .select(F.col("w.doc").alias("_kept_doc"), F.col("w.n").alias("_kept_n"),
                              F.col("w.text_hash").alias("_kept_hash")))

    def rows(of: DataFrame) -> DataFrame:
        return docs.join(of, F.col(doc_id).eqNullSafe(F.col("_kept_doc"))
                         & (body == F.col("_kept_hash")), "left_semi")

    repeated = winners.where("_kept_n > 1")
    if repeated.isEmpty():
        return rows(winners)
    one = rows(repeated).withColumn("_kept_hash", body).dropDuplicates([doc_id, "_kept_hash"])
    return rows(winners.where("_kept_n = 1")).unionByName(one.drop("_kept_hash"))
