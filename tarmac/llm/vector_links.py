"""Near duplicates among embeddings by PCA-ordered, tiled comparison."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.sources.tables import durable

LEAST_COSINE = 0.98
# Vectors of one tile at most, about; and rows of it that are multiplied at once.
TILE_ROWS = 4096
BLOCK_ROWS = 512
# Leading dimensions after which the bound is looked at.
STEPS = (4, 8, 16, 32)


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors (``label``, ``v``) that can link: a label, and finite components that are
    not all zero; with ``rep``, the smallest id of each, and ``copies``."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", "label", v.alias("v"))
            .where(F.col("label").isNotNull() & F.col("v").isNotNull() & finite
                   & F.exists("v", lambda x: x != 0))
            .withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))
            .groupBy("label", "v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of the unit vectors in ``v`` the axes along which they vary, the strongest
    first. Each task sums the products of its vectors; Spark adds up these sums, whose size depends
    on the vectors' length alone."""
    def products(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, part in batch.groupby(batch["v"].map(len)):
                x = _unit(part["v"])
                sums[n] = sums.get(n, 0) + x.T @ x
        for n, s in sums.items():
            yield pd.DataFrame({"n": n, "at": np.arange(n * n), "s": s.reshape(-1)})

    total = (vectors.select("v").mapInPandas(products, "n int, at int, s double")
             .groupBy("n", "at").agg(F.sum("s").alias("s")).toPandas().sort_values(["n", "at"]))
    return {int(n): np.linalg.eigh(part["s"].to_numpy().reshape(n, n))[1][:, ::-1]
            for n, part in total.groupby("n")}


def _unit(column) -> np.ndarray:
    """Rows of equal length scaled to length 1, without overflow."""
    x = np.stack([np.asarray(v, np.float64) for v in column])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _close_pairs(a: np.ndarray, b: np.ndarray, ra: np.ndarray, rb: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of ``a`` and ``b`` whose cosine reaches ``least``; ``ra`` and ``rb``
    are the same vectors along the principal axes. Products of the leading axes are added up first.
    What the others can still add is at most the product of the two remaining lengths, and a pair is
    dropped as soon as that can't lift it to ``least``."""
    slack = 1e-9  # rotated products may be off by rounding; the last test uses the vectors themselves
    tails = lambda r, k: np.sqrt(np.maximum((r[:, k:] ** 2).sum(axis=1), 0))
    steps = [k for k in STEPS if k < a.shape[1]] or [a.shape[1]]
    k = steps[0]
    sums = ra[:, :k] @ rb[:, :k].T
    i, j = np.nonzero(sums + np.outer(tails(ra, k), tails(rb, k)) >= least - slack)
    sums = sums[i, j]
    for k, more in zip(steps, steps[1:]):
        # Few pairs are left as a rule; their next products are computed pair by pair.
        for s in range(0, len(i), 1 << 18):
            cut = slice(s, s + (1 << 18))
            sums[cut] += np.einsum("ij,ij->i", ra[i[cut], k:more], rb[j[cut], k:more])
        held = sums + tails(ra, more)[i] * tails(rb, more)[j] >= least - slack
        i, j, sums = i[held], j[held], sums[held]
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[s:s + (1 << 18)]], b[j[s:s + (1 << 18)]])
                            for s in range(0, len(i), 1 << 18)] or [np.zeros(0)])
    return i[exact >= least], j[exact >= least]


def _tiles(vectors: DataFrame, axes: dict[int, np.ndarray], least: float) -> DataFrame:
    """``vectors`` with their tile: the slab of the first principal axis they lie in, and a part of
    the slab if it has more rows than a tile. Vectors that reach ``least`` are at most a slab's width
    apart, so they lie in the same or in adjacent slabs."""
    width = float(np.sqrt(max(2 - 2 * least, 1e-12))) * (1 + 1e-9)

    def place(batches):
        for batch in batches:
            slab = np.zeros(len(batch), np.int64)
            sizes = batch["v"].map(len).to_numpy()
            for n in np.unique(sizes):
                first = _unit(batch["v"][sizes == n]) @ axes[int(n)][:, 0]
                slab[sizes == n] = np.floor(first / width)
            yield batch.assign(slab=slab)

    placed = durable(vectors.mapInPandas(
        place, "label int, v array<double>, rep long, copies long, slab long"))
    parts = placed.groupBy("label", F.size("v").alias("n"), "slab").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    keyed = placed.withColumn("n", F.size("v")).join(parts, ["label", "n", "slab"]).withColumn(
        "part", F.pmod(F.xxhash64("rep"), F.col("parts")))
    after = parts.select("label", "n", (F.col("slab") - 1).alias("slab"),
                         F.col("parts").alias("parts_after"))
    before = parts.select("label", "n", (F.col("slab") + 1).alias("slab"),
                          F.col("parts").alias("parts_before"))
    return keyed.join(after, ["label", "n", "slab"], "left").join(
        before, ["label", "n", "slab"], "left")


def vector_links(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links between the rows of ``_usable``: pairs are compared tile by tile and not returned; the
    result has, for each ``rep`` and tile pair, the number of ``links`` (copies counted) and ``near``,
    a representative of the vectors it is connected with there."""
    axes = principal_axes(vectors)

    def pairs(own, others, side):
        return F.transform(others, lambda o: F.struct(own.alias("x"), o.alias("y"),
                                                      F.lit(side).alias("side")))

    def upto(n):
        return F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(
            F.array().cast("array<long>"))

    part, one = F.col("part"), F.lit(0)
    keys = lambda slab, x, y, side: F.struct(slab.alias("at"), x.alias("x"), y.alias("y"),
                                             F.lit(side).alias("side"))
    parts, slab = F.col("parts"), F.col("slab")
    # A pair of tiles is named by the lower slab and the two parts; y counts on into the next slab.
    same_left = F.transform(F.filter(upto(parts), lambda o: o >= part),
                            lambda o: keys(slab, part, o, 0))
    same_right = F.transform(F.filter(upto(parts), lambda o: o < part),
                             lambda o: keys(slab, o, part, 1))
    next_left = F.transform(upto(F.coalesce("parts_after", one)),
                            lambda o: keys(slab, part, parts + o, 0))
    next_right = F.transform(upto(F.coalesce("parts_before", one)), lambda o: keys(
        slab - 1, o, F.col("parts_before") + part, 1))
    dealt = _tiles(vectors, axes, least).select(
        "label", "n", "v", "rep", "copies",
        F.explode(F.concat(same_left, same_right, next_left, next_right)).alias("pair")).select(
        "label", "n", "v", "rep", "copies", "pair.*")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
        alone = rows["x"].iloc[0] == rows["y"].iloc[0]  # a tile with itself
        right = left if alone else right
        empty = pd.DataFrame({"rep": [], "links": [], "near": []}).astype("int64")
        if not len(left) or not len(right):
            return empty
        turn = axes[int(rows["n"].iloc[0])]
        a, b = _unit(left["v"]), _unit(right["v"])
        ra, rb = a @ turn, b @ turn
        found = []
        for s in range(0, len(a), BLOCK_ROWS):
            i, j = _close_pairs(a[s:s + BLOCK_ROWS], b, ra[s:s + BLOCK_ROWS], rb, least)
            i += s
            found.append((i[i != j], j[i != j]) if alone else (i, j))
        i, j = (np.concatenate(x) for x in zip(*found))
        ids_a, ids_b = left["rep"].to_numpy(), right["rep"].to_numpy()
        links_a = np.bincount(i, right["copies"].to_numpy()[j], len(a)).astype(np.int64)
        ids, links = ids_a, links_a
        if not alone:
            links_b = np.bincount(j, left["copies"].to_numpy()[i], len(b)).astype(np.int64)
            ids, links = np.concatenate([ids_a, ids_b]), np.concatenate([links_a, links_b])
            j = j + len(a)
        near = ids.copy()  # the smallest id within reach in these tiles
        while True:
            old = near.copy()
            np.minimum.at(near, i, old[j])
            np.minimum.at(near, j, old[i])
            if (near == old).all():
                break
        return pd.DataFrame({"rep": ids, "links": links, "near": near})[links > 0]

    return dealt.groupBy("label", "n", "at", "x", "y").applyInPandas(
        compare, "rep long, links long, near long")


def vector_groups(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links``,
    the number of other vectors with the same label whose cosine reaches ``least``, ``component_id``,
    the smallest id among all it is connected with, itself included, and ``kept``, whether that is its
    own id.

    Vectors that are null, zero, or hold null or non-finite components, vectors without a label, and
    vectors of different length link with nothing. Equal vectors are compared once. Repeated rows
    count as vectors of their own. A row without an id can link, but names no component unless
    nothing else does. An empty table gives an empty result."""
    # Rows without an id stand last: a component is named by them only if it has no other.
    known = durable(_usable(vectors.withColumn("vec_id", F.coalesce(
        "vec_id", F.lit((1 << 63) - 1)))).withColumn("key", F.xxhash64("label", "v")))
    keyed = known.select("label", "v", F.col("key").alias("rep"), "copies")
    links = durable(vector_links(keyed, least))
    counts = links.groupBy(F.col("rep").alias("key")).agg(F.sum("links").alias("more"))
    roots = connected_components(links.select(F.col("rep").alias("a"), F.col("near").alias("b")))
    placed = (known.select("key", "rep", "copies").join(counts, "key", "left")
              .join(roots.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("root", F.coalesce("root", "key")))
    least_id = placed.groupBy("root").agg(F.min("rep").alias("first"))
    table = placed.join(least_id, "root").select(
        F.col("key").alias("_key"), "first",
        (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("links"))
    v = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    out = vectors.select("vec_id", F.when(F.col("label").isNotNull(), F.xxhash64("label", v))
                         .alias("_k")).join(table, F.col("_k") == F.col("_key"), "left")
    component = F.when(F.col("first") < (1 << 63) - 1, F.col("first")).otherwise(F.col("vec_id"))
    return out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                      component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
