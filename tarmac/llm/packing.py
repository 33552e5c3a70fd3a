"""Packing documents into training sequences of fixed length with a grouping genetic algorithm.

Documents become token ids; those longer than a sequence are cut into whole sequences and a shorter rest.
The rests are dealt into blocks of bounded size, and each block's packing evolves on several islands. An
individual is a whole packing, and its genes are sequences: crossover takes over well-filled sequences of
one parent, keeps those of the other that need no document twice, and fits the displaced documents anew. Between
epochs each island's best packing moves on to the next. Only lengths matter for this, so documents stay
where they are until their block's best packing is known."""

from __future__ import annotations

import os
import random
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.texts import column_bytes, slices, stored

SEQUENCE_TOKENS = 1024
END_ID = 2
# Rests packed together, islands per block, packings per island, epochs and children in each.
BLOCK_PIECES, ISLANDS, PACKINGS, EPOCHS, CHILDREN = 8192, 3, 4, 3, 30
# An island rests until the next epoch after this many children without a shorter packing.
PATIENCE = 8
# Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
# A byte-level tokenizer never joins a space, tab or line break with what stands before it.
_WORDS = re.compile(rb"\s*\S+|\s+")
# It always cuts between an ASCII letter or digit and these.
MARKS = b".,;:!?%&*#"
# White space beyond ASCII, which may join such a space.
_WIDE_SPACES = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f"
                          rb"|\xe3\x80\x80")

Packing = list[list[int]]


class ByteEncoder:
    """Token ids of texts under a byte-level tokenizer that splits at white space, encoding each distinct
    word once. Texts with special tokens or rare white space are encoded whole."""

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end = np.array([end_id], "<u4").tobytes()
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts],
                                                 add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian unsigned 32-bit integers."""
        whole = [t is not None and (any(s in t for s in self.special)
                                    or not t.isascii() and bool(_WIDE_SPACES.search(t))) for t in texts]
        split = [[] if w else _WORDS.findall(t or b"") for t, w in zip(texts, whole)]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = set().union(*split) - self.known.keys()
        marked = {w: len(core) for w in new if (core := w.rstrip(MARKS)) != w and core[-1:].isalnum()}
        plain = list(((new - marked.keys()) | {p for w, n in marked.items() for p in (w[:n], w[n:])})
                     - self.known.keys())
        self.known.update(zip(plain, self._ids(plain)))
        self.known.update((w, self.known[w[:n]] + self.known[w[n:]]) for w, n in marked.items())
        return [(self._ids([t])[0] if w else b"".join(map(self.known.__getitem__, s))) + self.end
                for t, s, w in zip(texts, split, whole)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int) -> ByteEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return ByteEncoder(tokenizer_file, end_id)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of ``docs`` (``doc_id``, ``text``), in pieces of ``capacity`` tokens of which a
    document's first may be shorter: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, end_id)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                rows = []
                for i, ids in zip(part.column(0).to_pylist(), encoder.encode(column_bytes(part, "text"))):
                    start, n = 0, len(ids) // 4
                    for piece, end in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                        rows.append((i, piece, start, end - start, ids[4 * start:4 * end]))
                        start = end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(),
                                                                 pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fit(counts: dict[int, int], capacity: int, rng: random.Random | None) -> Packing:
    """Sequences for ``counts`` documents of each length. The longest document left opens a sequence, and
    the room behind it goes to one document or two that fill it exactly, else to the longest that fits, and
    so on. ``rng`` varies which of the fitting ones is taken.

    The lengths at hand are bits of an integer, and so are their differences to ``capacity``, so one shift
    and one "and" find all pairs that fill a room."""
    counts, packing = dict(counts), []
    here = sum(1 << s for s in counts)
    mirrored = sum(1 << capacity - s for s in counts)
    while here:
        sequence, room, wanted = [], capacity, [here.bit_length() - 1]
        while wanted:
            for s in wanted:
                sequence.append(s)
                room -= s
                counts[s] -= 1
                if not counts[s]:
                    here ^= 1 << s
                    mirrored ^= 1 << capacity - s
            fits = here & (1 << room + 1) - 1
            if not room or not fits:
                break
            if fits >> room:
                wanted = [room]
                continue
            pairs = fits & mirrored >> capacity - room
            if not room % 2 and pairs >> room // 2 & 1 and counts[room // 2] < 2:
                pairs ^= 1 << room // 2
            if rng:
                pairs = pairs & (1 << rng.randint(room // 2, room)) - 1 or pairs
            if pairs:
                s = pairs.bit_length() - 1
                wanted = [s, room - s]
                continue
            if rng:
                fits = fits & (1 << rng.randint(1, room + 1)) - 1 or fits
            wanted = [fits.bit_length() - 1]
        packing.append(sequence)
    return packing


def _count(packing: Packing) -> dict[int, int]:
    counts: dict[int, int] = {}
    for sequence in packing:
        for s in sequence:
            counts[s] = counts.get(s, 0) + 1
    return counts


def fitness(packing: Packing) -> tuple[int, int]:
    """Fewer sequences are better; among equals, those filled less evenly, whose rest is easier to fill."""
    return -len(packing), sum(sum(s) ** 2 for s in packing)


def cross(one: Packing, other: Packing, capacity: int, rng: random.Random) -> Packing:
    """A child of two packings of the same documents: some of the full sequences of ``other``, those of
    ``one`` whose documents are then still free, and the displaced documents fitted anew. A few full
    sequences are given up as well, so that the open ones have something to exchange with; every other
    child, about, changes by this alone."""
    left, child = _count(one), []
    injected, lost = rng.choice([0, rng.uniform(0, 0.2)]), rng.uniform(0, 0.15)
    full = [s for s in other if sum(s) == capacity and rng.random() < injected]
    for sequence in full + [s for s in one if sum(s) == capacity and rng.random() >= lost]:
        for i, s in enumerate(sequence):
            if not left[s]:
                for taken in sequence[:i]:
                    left[taken] += 1
                break
            left[s] -= 1
        else:
            child.append(sequence)
    return child + fit({s: n for s, n in left.items() if n}, capacity, rng)


def evolve(packings: list[Packing], capacity: int, children: int, rng: random.Random) -> list[Packing]:
    """The best of ``packings`` and up to ``children`` descendants, as many as there were, best first. It
    ends early with a packing that no other can beat, or when children bring no shorter one."""
    tokens = sum(map(sum, packings[0]))
    keep, packings = len(packings), sorted(packings, key=fitness, reverse=True)
    shortest, since = len(packings[0]), 0
    for _ in range(children):
        since = since + 1 if len(packings[0]) == shortest else 0
        shortest = len(packings[0])
        if shortest * capacity - tokens < capacity or since > PATIENCE:
            break
        child = cross(packings[0] if rng.random() < 0.5 else rng.choice(packings), rng.choice(packings),
                      capacity, rng)
        packings = sorted([*packings, child], key=fitness, reverse=True)[:keep]
    return packings


def _packed(packing: Packing) -> bytes:
    """Lengths of one sequence after the other, each behind a zero."""
    return np.array([x for s in packing for x in (0, *s)], "<u4").tobytes()


def _unpacked(data: bytes) -> Packing:
    lengths = np.frombuffer(data, "<u4")
    return [s[1:].tolist() for s in np.split(lengths, np.flatnonzero(lengths == 0)[1:])]


def _place(pieces: pa.Table, best: pa.Table) -> pa.Table:
    """The pieces of a block with the sequence and offset that the packing has for their lengths."""
    pieces = pieces.sort_by("uid")
    plan = np.frombuffer(best.column("packing")[0].as_py(), "<u4").astype(np.int64)
    sequence, ends = np.cumsum(plan == 0) - 1, np.cumsum(plan)
    offset = ends - plan - ends[np.flatnonzero(plan == 0)][sequence]
    held = np.flatnonzero(plan)
    places = held[np.argsort(plan[held], kind="stable")]
    order = np.argsort(pieces.column("length").to_numpy(), kind="stable")
    back = np.empty_like(places)
    back[order] = places
    number = pieces.column("block").to_numpy() << 32 | sequence[back]
    return (pieces.drop_columns(["uid", "block"]).append_column("sequence_id", pa.array(number))
            .append_column("offset", pa.array(offset[back])))


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS,
         seed: int = 1) -> DataFrame:
    """Pack the token ids of ``docs`` (``doc_id``, ``text``) into few sequences of at most ``capacity``
    tokens. Returns the rows of ``token_pieces`` with ``sequence_id`` and ``offset``, a piece's place in its
    sequence; sequences have no gaps.

    A null or empty text is its end id alone. Rows that share an id, or have none, are packed one by one. An
    empty table gives an empty result. The same rows are packed alike if a task runs again."""
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, capacity).withColumn(
        "uid", F.monotonically_increasing_id()), "pieces")
    rests = pieces.where(F.col("length") < capacity)
    blocks = rests.count() // BLOCK_PIECES + 1
    rests = rests.withColumn("block", F.pmod(F.xxhash64("uid"), F.lit(blocks)))

    def rows(block: int, packings: list[tuple[int, Packing]]) -> pa.Table:
        return pa.Table.from_pydict({
            "block": [block] * len(packings), "island": [i for i, _ in packings],
            "sequences": [len(p) for _, p in packings], "packing": [_packed(p) for _, p in packings]})

    def begin(lengths: pa.Table) -> pa.Table:
        block = lengths.column("block")[0].as_py()
        counts = dict(zip(lengths.column("length").to_pylist(), lengths.column("n").to_pylist()))
        return rows(block, [(i, fit(dict(sorted(counts.items())), capacity, random.Random(
            f"{seed} {block} {i} {k}") if i + k else None)) for i in range(ISLANDS)
            for k in range(PACKINGS)])

    def epoch(number: int) -> Callable[[pa.Table], pa.Table]:
        def live(island: pa.Table) -> pa.Table:
            block, i = (island.column(c)[0].as_py() for c in ("block", "island"))
            found = evolve([_unpacked(x) for x in sorted(island.column("packing").to_pylist())], capacity,
                           CHILDREN, random.Random(f"{seed} {block} {i} {number}"))[:PACKINGS]
            return rows(block, [(i, p) for p in found] + [((i + 1) % ISLANDS, found[0])])
        return live

    kind = "block long, island long, sequences long, packing binary"
    state = rests.groupBy("block", "length").agg(F.count("*").alias("n")).groupBy("block").applyInArrow(
        begin, kind)
    for number in range(EPOCHS):
        state = state.groupBy("block", "island").applyInArrow(epoch(number), kind)
    best = state.groupBy("block").agg(F.min(F.struct("sequences", "packing")).alias("b")).select(
        "block", "b.packing")
    placed = rests.groupBy("block").cogroup(best.groupBy("block")).applyInArrow(
        _place, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
    # A whole sequence of one document is numbered below zero, apart from those of the blocks.
    return placed.unionByName(pieces.where(F.col("length") == capacity).select(
        "doc_id", "piece", "start", "length", "ids", (-1 - F.col("uid")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset")))
