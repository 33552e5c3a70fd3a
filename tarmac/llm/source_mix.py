"""Mixing sources to target weights with Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import free_name
from tarmac.sources.tables import broadcast_if_small, durable

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
# Ranks are first counted in this many bins per source, then sorted inside one bin only.
BINS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (one row per ``source`` with its ``source_size``) with ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn, repeated as often as needed,
    and share the total of all sizes by weight. A target stops at ``most_copies`` times the source's
    size; what it leaves is shared out again by weight until no target is above its limit.

    The sources that stop are those with the smallest limit for their weight, so running totals
    in that order tell where stopping ends. The table has one row per source."""
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn(
        "stop", F.col("source_size") * float(most_copies))
    by_ratio = everything.orderBy(F.col("stop") / F.col("weight"),
                                  F.col("source").asc_nulls_last())
    before, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(
        0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    # The level rises while sources stop and falls after the last that does.
    highest = F.max("level").over(everything)
    return weighed.withColumn("level", level).withColumn("target", F.least(
        "stop", highest * F.col("weight"))).select("source", "source_size", "target")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
        seed: int = 1) -> DataFrame:
    """How many ``copies`` of each document a mix takes so that every source meets its target.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``source``, ``size`` (words;
    null and empty texts have none), ``source_size``, ``target``, ``copies`` and ``taken`` (copies
    times size). Every document first gets the whole copies that its source's target allows for.
    What then remains is drawn by Pareto order sampling: documents are ranked by their
    random odds divided by their inclusion odds, and one more copy of each is taken in this order up
    to the remaining number of words, to the nearest document. A document's chance grows with its
    size, as if each average-sized part of it were drawn by itself. The random numbers are hashes
    of the id and the text, so reruns agree. Rows alike in both rank together, in any order.

    No source is ranked as a whole: its words are summed by bins of the ranking, and only the bin
    that holds the last document taken is sorted. An empty table gives an empty result."""
    rows = durable(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(
        F.when(F.col("size") > 0, F.col("size"))).alias("mean_size"))
    means = sums.select(F.col("source").alias("_s"), "mean_size")
    plan = source_targets(sums.drop("mean_size"), weights, most_copies)
    plan = plan.join(means, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = durable(plan.withColumn("whole", F.floor(ratio + 1e-12)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))))

    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 11) + 0.5) / 2.0**53
    share = F.col("rest") / F.col("source_size")
    parts = -F.log1p(-share) * F.col("size") / F.col("mean_size")
    # ln of u / (1 - u) over p / (1 - p), with p = 1 - exp(-parts)
    rank = F.log(u) - F.log1p(-u) - (parts + F.log(-F.expm1(-parts)))
    drawn = _by_source(rows, plan).withColumn(
        "rank", F.when((F.col("size") > 0) & (F.col("rest") > 0), rank)).withColumn(
        "bin", F.floor(BINS / (1 + F.exp(-F.col("rank")))))

    bins = drawn.where("rank is not null").groupBy("source", "rest", "bin").agg(
        F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bin")
    edge = durable(bins.withColumn("upto", F.sum("words").over(running)).where("upto >= rest")
                   .groupBy("source").agg(F.min(F.struct("bin", "upto", "words")).alias("e"))
                   .select("source", F.col("e.bin").alias("edge"),
                           (F.col("e.upto") - F.col("e.words")).alias("below")))
    near = _by_source(drawn, edge).where("bin = edge")
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "text_hash")
    last = (near.withColumn("upto", F.col("below") + F.sum("size").over(
                order.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max(F.struct("rank", "doc_id", "text_hash")).alias("last")))
    ends = durable(_by_source(edge, last))
    more = (F.col("bin") < F.col("edge")) | ((F.col("bin") == F.col("edge")) & (
        F.struct("rank", "doc_id", "text_hash") <= F.col("last")))
    copies = F.col("whole") + F.when(F.coalesce(more, F.lit(False)), 1).otherwise(0)
    return _by_source(drawn, ends).withColumn("copies", copies.cast("long")).select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def _by_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per source. It is broadcast when
    its counted rows are few."""
    side = table.withColumnRenamed("source", "_source")
    return rows.join(broadcast_if_small(side, limit=100_000),
                     F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
          most_copies: int = MOST_COPIES) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say, rows with none left
    out. Texts without words weigh nothing and stay once. All columns stay."""
    i, text, source, copies = (free_name(docs, n) for n in ("mix_id", "mix_hash", "mix_source", "copies"))
    plan = (mix(docs, weights, most_copies)
            .groupBy(F.col("doc_id").alias(i), F.col("text_hash").alias(text),
                     F.col("source").alias(source))
            .agg(F.max(F.when(F.col("size") > 0, F.col("copies")).otherwise(1)).alias(copies)))
    joined = docs.join(plan.where(F.col(copies) > 0), F.col("doc_id").eqNullSafe(F.col(i))
                       & (F.xxhash64("text") == F.col(text))
                       & F.col("source").eqNullSafe(F.col(source)))
    return joined.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(
        *docs.columns)
