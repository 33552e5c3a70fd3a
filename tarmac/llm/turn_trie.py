"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a distinct sequence of first turns; its members are the conversations that start with
it. Conversations are sorted by their turns and cut into shards of bounded size, so that a node's members
lie together. Inside a shard the turns become numbers in a padded matrix, sorted by numpy. A cell starts a
node when it or one before it in its row differs from the row above; sums between these starts give every
node of a depth at once.

Everything summed belongs to a single row and its neighbours, so a node that spans shards is the sum of its
parts: only the nodes on a shard's first and last row, at most one per turn, are added up across shards."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.texts import stored
from tarmac.sources.tables import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
# Turns per shard, about, and the columns of the matrix that are sorted at once.
SHARD_TURNS = 1_000_000
BAND = 64
# Conversation ids written into one piece of a list that is hashed across shards.
LIST_PIECE = 500
NOTHING = sha256(b"").hexdigest()
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, first long, ids string")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (a digest of each turn, in order) and ``sizes``
    (the turns' words). Texts are reduced to these before rows are shuffled."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", digest.alias("digest"),
                            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"),
                                allowMissingColumns=True)
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.col("t.digest").alias("path"), F.col("t.size").alias("sizes")))


def _shared(a: Column, b: Column) -> Column:
    """How many turns two paths share from their start; -1 if one of them is missing."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    differ = F.array_position(F.transform(pairs, lambda p: ~p["a"].eqNullSafe(p["b"])), True)
    return F.when(a.isNull() | b.isNull(), -1).when(differ == 0, F.size(a)).otherwise(
        differ - 1).cast("int")


def _order(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
           ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in order of their turns, then ids, and which cells start a node in that order. The matrix
    of turns is padded to the longest row and sorted in bands of columns, so that a very long row does not
    widen it for the others."""
    order, new = np.arange(len(ids)), np.zeros(len(turns), bool)
    group = np.zeros(len(ids), np.int64)  # rows alike in all bands so far, by place
    for low in range(0, max(int(sizes.max(initial=0)), 1), BAND):
        # Rows that ended stand before the others of their group, so the rest stay within their places.
        places = np.flatnonzero((sizes[order] > low) | (low == 0))
        rows, above = order[places], group[places]
        width = min(int(sizes[rows].max(initial=0)) - low, BAND)
        columns = np.arange(low, low + width)
        held = columns < sizes[rows][:, None]
        matrix = np.zeros((len(rows), width), np.int64)
        matrix[held] = turns[(starts[rows][:, None] + columns)[held]] + 1
        sort = np.lexsort((ids[rows], sizes[rows] > low + width, *matrix.T[::-1], above))
        order[places], rows, matrix, held = rows[sort], rows[sort], matrix[sort], held[sort]
        changed = np.ones((len(rows), width + 1), bool)
        changed[1:, 0] = above[1:] != above[:-1]
        changed[1:, 1:] = matrix[1:] != matrix[:-1]
        changed = np.logical_or.accumulate(changed, axis=1)
        new[(starts[rows][:, None] + columns)[held]] = changed[:, 1:][held]
        group[places] = np.cumsum(changed[:, -1])
    return order, new


def _keys(path: list[bytes], depth: int) -> list[bytes]:
    """The keys of the nodes on ``path``, from the root to ``depth``."""
    out, state = [], sha256()
    for turn in [b"", *path[:depth]]:
        state.update(turn)
        out.append(state.digest())
    return out[:depth + 1]


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of the conversations in a shard. Nodes that reach into another shard have a ``key``, and
    their lists of conversations that end there follow in pieces, on rows without a depth."""
    ids, before, after = (shard.column(c).to_numpy() for c in ("conv_id", "before", "after"))
    before, after = int(before[0]), int(after[0])
    paths = shard.column("path").combine_chunks()
    lengths = pa.compute.list_value_length(paths).to_numpy()
    starts = np.cumsum(lengths) - lengths
    digests = np.frombuffer(b"".join(paths.flatten().to_pylist()), "S16")
    # A fixed-width text ignores zero bytes at its end, which can't make two digests of 16 bytes alike.
    _, turns = np.unique(digests, return_inverse=True)
    order, new = _order(turns, starts, lengths, ids)
    sizes = shard.column("sizes").combine_chunks().flatten().to_numpy()
    ids, starts, lengths = ids[order], starts[order], lengths[order]
    held = [paths[int(i)].as_py() for i in (order[0], order[-1])]
    first, last = _keys(held[0], before), _keys(held[1], after)
    new[starts[0]:starts[0] + max(before, 0)] = False

    # Words that a row repeats from the rows above it, summed from each turn to the row's end.
    repeated = np.concatenate([[0], np.cumsum(np.where(new, 0, sizes))])
    shared = np.bincount(np.repeat(np.arange(len(lengths)), lengths),
                         ~new[np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
                              + np.arange(len(new))], len(lengths)).astype(np.int64)
    leaf = np.append(shared[1:], after) < lengths

    out: dict[str, list] = {name: [] for name in ("key", "parent_key", "conv_id", "depth",
                                                  "parent_conv_id", *_SUMS, "ends_sha256", "first", "ids")}

    def add(**columns) -> None:
        n = len(columns["key"])
        for name, values in out.items():
            values.extend(columns.get(name, [None] * n))

    on, parent, parents, parent_keys = np.arange(len(ids)), None, None, None
    for depth in range(int(lengths.max(initial=0)) + 1):
        if depth:
            parent = parent[lengths[on] >= depth]
            on = on[lengths[on] >= depth]
            begins = new[starts[on] + depth - 1].copy()
        else:
            begins = np.zeros(len(on), bool)
        begins[0] = True
        at = np.flatnonzero(begins)
        node = np.cumsum(begins) - 1
        n = np.diff(np.append(at, len(on)))
        least = np.minimum.reduceat(ids[on], at)
        longer = lengths[on] > depth
        child = np.zeros(len(on), np.int64)
        child[longer] = new[starts[on][longer] + depth]
        rest = starts[on] + max(depth - 1, 0)
        saved = np.add.reduceat(repeated[(starts + lengths)[on]] - repeated[rest], at)
        keys: list[bytes | None] = [None] * len(at)
        if depth <= before and on[0] == 0:
            keys[0] = first[depth]
        if depth <= after and on[-1] == len(ids) - 1:
            keys[-1] = last[depth]
        above = parent[at] if depth else None
        ends = [NOTHING] * len(at)
        done, where = on[~longer], node[~longer]
        for i, members in zip(np.unique(where).tolist(), np.split(
                ids[done], np.flatnonzero(np.diff(where)) + 1)):
            if keys[i] is None:
                ends[i] = sha256(",".join(map(str, members.tolist())).encode()).hexdigest()
                continue
            pieces = [members[j:j + LIST_PIECE].tolist() for j in range(0, len(members), LIST_PIECE)]
            add(key=[keys[i]] * len(pieces), first=[p[0] for p in pieces],
                ids=[",".join(map(str, p)) for p in pieces])
        add(key=keys, conv_id=least.tolist(), depth=[depth] * len(at), n_convs=n.tolist(),
            n_children=np.add.reduceat(child, at).tolist(),
            n_leaves=np.add.reduceat(leaf[on].astype(np.int64), at).tolist(),
            saved_tokens=saved.tolist(), ends_sha256=ends,
            parent_key=[parent_keys[i] for i in above] if depth else [None] * len(at),
            parent_conv_id=parents[above].tolist() if depth else [None] * len(at))
        parent, parents, parent_keys = node, least, keys
    kinds = {"key": pa.binary(), "parent_key": pa.binary(), "ends_sha256": pa.string(),
             "ids": pa.string()}
    return pa.Table.from_pydict({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()})


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per ``key`` over its ``ids``, which arrive in order, piece by piece."""
    key, state = None, None
    for batch in batches:
        done = []
        for k, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if k != key:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = k, sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                          pa.array([d[1] for d in done], pa.string())], ["k", "sha"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()),
                                          pa.array([state.hexdigest()])], ["k", "sha"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (``role``, ``text``) of the conversations in
    ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), from the root, which has no turn, to the longest.

    ``conv_id`` is the smallest member, ``depth`` the number of turns and ``parent_conv_id`` the parent's
    ``conv_id`` (null for the root); ``conv_id`` and ``depth`` tell nodes apart. ``n_convs`` counts the
    members, ``n_children`` the children, and ``n_leaves`` the childless nodes at or below the node.
    ``saved_tokens`` is what a cache of shared openings saves at or below it: the words of each node's last
    turn times its members but one. ``ends_sha256`` is the SHA-256 of the ids of members that end at the
    node, ascending and comma-joined.

    ``conversations`` (``conv_id``) names conversations that may have no turns. Turns are ordered with
    null first; turns of equal number, in the order of a digest of their content. A null role or text is
    an empty one. Turns without a ``conv_id`` belong to no conversation and are left out. Without
    conversations there is no node.

    The digests of one conversation's turns must fit into a task; texts and members of a node need not."""
    paths = _paths(turns, conversations)
    cells = turns.count() + (conversations.count() if conversations is not None else 0)
    sharded = stored(paths.repartitionByRange(cells // SHARD_TURNS + 6, "path", "conv_id")
                     .withColumn("shard", F.spark_partition_id()), "conversations")
    shards = Window.orderBy("shard")  # a row per shard
    edges = sharded.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    edges = edges.select("shard", _shared(F.lag("high").over(shards), F.col("low")).alias("before"),
                         _shared(F.col("high"), F.lead("low").over(shards)).alias("after"))
    rows = stored(sharded.join(F.broadcast(stored(edges, "edges")), "shard").groupBy("shard")
                  .applyInArrow(shard_nodes, _NODES), "nodes")

    lists = (rows.where("ids is not null").select("key", "ids", "first").repartition("key")
             .sortWithinPartitions("key", "first").select("key", "ids")
             .mapInArrow(_hash_lists, "k binary, sha string"))
    parts = rows.where("depth is not null and key is not null").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_key", True).alias("parent_key"),
        *[F.sum(c).alias(c) for c in _SUMS])
    whole = stored(parts.join(lists, F.col("key") == F.col("k"), "left").select(
        "key", "parent_key", "conv_id", "depth", *_SUMS,
        F.coalesce("sha", F.lit(NOTHING)).alias("ends_sha256")), "spanning")
    nodes = rows.where("depth is not null and key is null").drop("key", "first", "ids").unionByName(
        whole.drop("key"), allowMissingColumns=True)
    spanning = broadcast_if_small(whole.select(F.col("key").alias("parent_key"),
                                               F.col("conv_id").alias("spanning_conv_id")))
    return nodes.join(spanning, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("spanning_conv_id", "parent_conv_id").alias("parent_conv_id"),
        *_SUMS, "ends_sha256")
