"""Scoring texts with a hashed maximum-entropy language model.

A word is predicted from the word before it, the one before that (a skip feature) and both together.
The softmax is factored: words of similar frequency form a class, the classes cover the whole
vocabulary, and both the class and the word inside it are found by two-way choices down a tree. Every
choice has weights for its features, found by a hash. Without features a word has its class's share of the
text, divided evenly inside the class.

Skip features help to choose the class. Any task may meet any of them, so they share one table of weights,
trained in rounds: every task computes the gradients of its tokens, Spark adds them up by weight, and the next
round starts with the new weights. The other features hold the near word. Tokens behind one word meet in
one task, which keeps those weights to itself; there are as many as the text needs.

Words that training did not meet share one place, which has the weight of all words met once; it is divided
among them by their spelling. The probabilities of all words sum to one."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.texts import column_bytes, slices, words
from tarmac.sources.tables import delete, scratch_path

# Numbers of the end of a text and of all words that training did not meet; the others follow.
END, UNKNOWN = 0, 1
SMOOTHING = 0.1
# How many occurrences the expected share of a choice weighs: after the far word, the near one, both.
FAR_PRIOR, NEAR_PRIOR, BOTH_PRIOR = 8.0, 2.0, 2.0
# Rounds of gradients for the skip features, each over its part of the texts, and the bits that number their
# weights: half a MB of them, whatever the size of the text.
ROUNDS, SKIP_BITS = 3, 17
# Text that is split and numbered at once, with the counts of its words beside it.
PIECE_BYTES = 12 << 20
# Tokens that one task adds up gradients for before they are shuffled; tokens scored in one task.
TASK_TOKENS, SHARE_TOKENS = 8_000_000, 500_000
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@dataclass
class Vocabulary:
    """The classes, in the order of their words' numbers: the first number of each (and the end of the
    last), and how many tokens each has in training."""

    starts: np.ndarray
    tokens: np.ndarray

    @cached_property
    def choices(self) -> tuple[np.ndarray, np.ndarray]:
        """The choices that lead to each class: the number from which words lie on the right, which
        also names the choice, and the right side's share. Rows are filled up with zeros."""
        paths = [[] for _ in self.tokens]
        sums = np.concatenate([[0], np.cumsum(self.tokens)])
        open_now = [(0, len(self.tokens))]
        while open_now:
            a, b = open_now.pop()
            if b - a > 1:
                half = (sums[a] + sums[b]) / 2
                cut = a + 1 + int(np.argmin(np.abs(sums[a + 1:b] - half)))
                for k in range(a, b):
                    paths[k].append((self.starts[cut], (sums[b] - sums[cut]) / (sums[b] - sums[a])))
                open_now += [(a, cut), (cut, b)]
        out = np.zeros((2, len(paths), max(map(len, paths))))
        for k, path in enumerate(paths):
            if path:
                out[:, k, :len(path)] = np.array(path).T
        return out[0].astype(np.int64), out[1]


def _slots(feature: np.ndarray, name: np.ndarray, bits: int) -> np.ndarray:
    """The weight that a feature has at the choice called ``name``."""
    return (((feature ^ name.astype(np.uint64) * _ODD[2]) * _ODD[0]) >> np.uint64(64 - bits)).astype(np.int64)


def _step(n: np.ndarray, expected: np.ndarray, gradient: np.ndarray, prior: float | np.ndarray) -> np.ndarray:
    """How far weights move along their gradients, which are the right turns taken less those expected among
    ``n``: up to where the two would meet, held back as by ``prior`` more choices that went as expected."""
    mean = np.clip(expected / np.maximum(n, 1), 1e-6, 1 - 1e-6)
    goal = np.clip(mean + gradient / (n + prior), 1e-6, 1 - 1e-6)
    return np.log(goal * (1 - mean) / ((1 - goal) * mean)).astype(np.float32)


def _class_choices(vocabulary: Vocabulary, word: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The choices that lead to each word's class, level by level: the tokens that have one, its name, the
    side taken (True is right) and the log odds of the right side."""
    kind = np.searchsorted(vocabulary.starts, word, "right") - 1
    cuts, shares = vocabulary.choices
    for level in range(cuts.shape[1]):
        on = np.flatnonzero(cuts[kind, level])
        at, share = cuts[kind[on], level], shares[kind[on], level]
        yield on, at, word[on] >= at, np.log(share / (1 - share)).astype(np.float32)


def _skips(far: np.ndarray) -> np.ndarray:
    """The skip feature of each token, by its far word."""
    return far.astype(np.uint64) * _ODD[1] + np.uint64(1)


def skip_gradients(vocabulary: Vocabulary, skip: np.ndarray, far: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each weight in ``skip``: its choices among these tokens, the right turns expected there, and the
    gradient of the log probability."""
    slots, expected, rest = [], [], []
    for on, at, right, odds in _class_choices(vocabulary, word):
        slots.append(_slots(_skips(far[on]), at, SKIP_BITS))
        expected.append(1 / (1 + np.exp(-odds - skip[slots[-1]])))
        rest.append(right - expected[-1])
    slot = np.concatenate(slots)
    return np.stack([np.bincount(slot, x, 1 << SKIP_BITS)
                     for x in (None, np.concatenate(expected), np.concatenate(rest))])


def _choose(features: list[np.ndarray], at: np.ndarray, right: np.ndarray, odds: np.ndarray,
            learn: np.ndarray) -> np.ndarray:
    """The natural log of the probability of the side that each token takes at choice ``at``. The weights
    of one feature after the other follow the gradients of the tokens where ``learn`` is 1."""
    bits = max(int(len(at)).bit_length(), 10)
    for feature, prior in zip(features, (NEAR_PRIOR, BOTH_PRIOR)):
        slot = _slots(feature, at, bits)
        expected = learn / (1 + np.exp(-odds))
        n, mean, seen = (np.bincount(slot, x, 1 << bits).astype(np.float32)
                         for x in (learn, expected, learn * right))
        odds = odds + _step(n, mean, seen - mean, prior)[slot]
    against = np.where(right, -odds, odds)
    return -np.maximum(against, 0) - np.log(1 + np.exp(-np.abs(against)))


def log_probabilities(vocabulary: Vocabulary, skip: np.ndarray, far: np.ndarray, near: np.ndarray,
                      word: np.ndarray, learn: np.ndarray) -> np.ndarray:
    """The natural log of the probability of each ``word`` behind ``far`` and ``near`` (all numbers), by the
    weights ``skip`` and others that are learnt from the tokens where ``learn`` is 1."""
    a, b, learn = near.astype(np.uint64) * _ODD[0], _skips(far), learn.astype(np.float32)
    features = [a, (a ^ (b >> np.uint64(29))) * _ODD[1] + b]
    total = np.zeros(len(word))
    for on, at, right, odds in _class_choices(vocabulary, word):
        odds = odds + skip[_slots(b[on], at, SKIP_BITS)]
        total[on] += _choose([f[on] for f in features], at, right, odds, learn[on])
    kind = np.searchsorted(vocabulary.starts, word, "right") - 1
    on, low, high = np.arange(len(word)), vocabulary.starts[kind], vocabulary.starts[kind + 1]
    while True:
        more = high - low > 1
        on, low, high = on[more], low[more], high[more]
        if not len(on):
            return total
        features = [f[more] for f in features]
        at = (low + high) // 2
        right = word[on] >= at
        total[on] += _choose(features, at, right, np.log((high - at) / (at - low)).astype(np.float32), learn[on])
        low, high = np.where(right, at, low), np.where(right, high, at)


def _pairs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all pairs of neighbouring bytes in ``words``, a line break before and behind each
    word included, and the place of each word's first pair."""
    text = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", np.uint8).astype(np.int64)
    return text[:-1] << 8 | text[1:], np.flatnonzero(text[:-1] == 10)


def _spelling(totals: DataFrame) -> np.ndarray:
    """The log10 probability of each byte behind another, as in the words that training met once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << 16, np.int64)
        for batch in batches:
            if batch.num_rows:
                n += np.bincount(_pairs(batch.column(0).to_pylist())[0], minlength=1 << 16)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["pair", "n"])

    n = np.full(1 << 16, SMOOTHING)
    for row in (totals.where("c = 1").select("word").mapInArrow(count, "pair long, n long").groupBy("pair")
                .agg(F.sum("n").alias("n")).collect()):  # a row per pair of bytes
        n[row["pair"]] += row["n"]
    n = n.reshape(256, 256)
    return np.log10(n / n.sum(axis=1, keepdims=True)).ravel()


def _before(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The second and the first word before each, in a run of texts that each close with ``END``. A text's
    first words stand behind ends."""
    near = np.concatenate([[END], word[:-1]]).astype(word.dtype)
    return np.where(near == END, END, np.concatenate([[END], near[:-1]])).astype(word.dtype), near


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    """The numbers of all tokens in ``batch``, text after text."""
    return np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint32)


def _learn_skips(encoded: DataFrame, vocabulary: Vocabulary, tokens: int) -> np.ndarray:
    """The weights of the skip features. Each round adds up the gradients of its part of the texts over all
    tasks; what earlier rounds have seen holds back the steps of later ones."""
    context = encoded.sparkSession.sparkContext
    skip, before = np.zeros(1 << SKIP_BITS, np.float32), np.zeros(1 << SKIP_BITS)
    for turn in range(ROUNDS):
        model = context.broadcast((vocabulary, skip))

        def add(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((3, 1 << SKIP_BITS))
            for batch in batches:
                for part in slices(batch, "ids", 1 << 20):
                    word = _numbers(part)
                    far = _before(word)[0]
                    for i in range(0, len(word), 1 << 18):
                        total += skip_gradients(*model.value, far[i:i + (1 << 18)],
                                                word[i:i + (1 << 18)].astype(np.int64))
            slot = np.flatnonzero(total[0])
            for at in np.array_split(slot, len(slot) // 65_536 + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at.astype(np.int32)), *(pa.array(x[at].astype(np.float32)) for x in total)],
                    ["slot", "n", "expected", "gradient"])

        found = (encoded.where(F.col("train") & (F.col("doc") % ROUNDS == turn)).select("ids")
                 .coalesce(tokens // ROUNDS // TASK_TOKENS + 6)
                 .mapInArrow(add, "slot int, n float, expected float, gradient float").groupBy("slot")
                 .agg(*(F.sum(c).alias(c) for c in ("n", "expected", "gradient"))).toArrow())
        slot, n, expected, gradient = (c.to_numpy() for c in found.columns)  # a row per weight at most
        skip = skip.copy()
        skip[slot] += _step(n, expected, gradient, FAR_PRIOR + before[slot])
        before[slot] += n
        model.unpersist()
    return skip


def _shares(vocabulary: Vocabulary, far: np.ndarray, near: np.ndarray, doc: np.ndarray,
            shares: int) -> np.ndarray:
    """The share that each token is learnt and scored in: by its near word; behind frequent words by
    both words, and in several shares where both are frequent, so that no share outgrows its task."""
    most = SHARE_TOKENS // 16
    # Words of one class are about equally frequent.
    usual = vocabulary.tokens / np.diff(vocabulary.starts)
    c, d = (usual[np.searchsorted(vocabulary.starts, w, "right") - 1] for w in (far, near))
    parts = 1 + np.minimum(c, d).astype(np.int64) // most
    x = near.astype(np.uint64) * _ODD[0]
    x = np.where(d > most, (x ^ far.astype(np.uint64)) * _ODD[1] + (doc % parts).astype(np.uint64), x)
    return ((x * _ODD[2] >> np.uint64(33)) % np.uint64(shares)).astype(np.int32)


def _number(totals: DataFrame, ends: int) -> tuple[DataFrame, Vocabulary, int]:
    """``totals`` with the ``number`` of each word, the classes, and how many words training has."""
    place = F.shiftright("id", 33)  # the partition that wrote the word
    parts = (totals.where("c > 0").groupBy("class", place.alias("part"))
             .agg(F.count("*").alias("v"), F.sum("c").alias("c"), F.min("id").alias("id"))
             .orderBy("class", "part").collect())  # a row per partition and class
    single = sum(r["v"] for r in parts if r["class"] == 0)
    starts, tokens, shifts, n = [END, UNKNOWN], [ends + SMOOTHING, single + SMOOTHING], [], 2
    last = None
    for r in parts:
        if r["class"] != last:
            starts.append(n)
            tokens.append(0)
            last = r["class"]
        tokens[-1] += r["c"]
        shifts.append((r["class"], r["part"], n - r["id"]))
        n += r["v"]
    found = totals.sparkSession.createDataFrame(shifts, "class int, part long, shift long")
    numbered = totals.withColumn("part", place).join(F.broadcast(found), ["class", "part"], "left")
    return (numbered.withColumn("number", F.coalesce(F.col("id") + F.col("shift"), F.lit(UNKNOWN))),
            Vocabulary(np.array([*starts, n], np.int64), np.array(tokens, float)), n - 2)


def score_texts(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """``docs`` with the log10 probability of each text, learning from the rows where ``train`` holds.

    Texts are cut into words at white space, A-Z lower-cased, and each closes with an end, which is a
    token too; a null text is an empty one. All columns but ``text`` stay, and these follow:
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (by each
    token's smoothed frequency alone) and ``score`` (by the model). Without training rows every word is
    unknown. An empty table gives an empty result.

    Texts are split once, in pieces of bounded size that number their own words. The counts are added up by
    word, and each piece gets back those of its words alone, so that no task or broadcast holds the whole
    vocabulary, which may have up to four billion words. The tokens are then dealt out anew by the words before
    them: all that follows a word is learnt and scored in one place, and the number of places grows with the
    text. Texts as numbers stay in the shared working folder, as the result is computed from them."""
    spark, kept = docs.sparkSession, [c for c in docs.columns if c != text]
    placed = docs.select(F.struct(*kept).alias("kept") if kept else F.lit(0).alias("kept"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                         F.coalesce(train, F.lit(False)).alias("train"))
    kind = placed.schema["kept"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", PIECE_BYTES):
                place = defaultdict()
                place.default_factory = place.__len__  # a new word gets the next number
                place[None]  # the end of a text
                ids, learn = [], part.column("train").to_pylist()
                n = np.zeros(0, np.int64)
                for t, use in zip(column_bytes(part, "text"), learn):
                    cut = words(t)
                    ids.append(np.fromiter(chain(map(place.__getitem__, cut), (0,)), np.uint32, len(cut) + 1))
                used = [x for x, use in zip(ids, learn) if use]
                if used:
                    n = np.bincount(np.concatenate(used))
                n = np.concatenate([n, np.zeros(len(place) - len(n), np.int64)])
                size, found = part.num_rows, len(place) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([piece] * size, pa.int64()), pa.array(np.arange(size)), part.column("kept"),
                     part.column("train"), pa.array([x.tobytes() for x in ids], pa.binary()),
                     pa.nulls(size, pa.binary()), pa.nulls(size, pa.int64())], names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([piece] * found, pa.int64()), pa.array(np.arange(1, found + 1)),
                     pa.nulls(found, part.column("kept").type), pa.nulls(found, pa.bool_()),
                     pa.nulls(found, pa.binary()), pa.array(list(place)[1:], pa.binary()), pa.array(n[1:])], names)
                piece += 1

    # Rows of texts have ids; rows of words have a word, with its number in the piece as ``doc``.
    names = ["piece", "doc", "kept", "train", "ids", "word", "n"]
    pieces, path = scratch_path(spark, "pieces"), scratch_path(spark, "words")
    placed.mapInArrow(split, f"piece long, doc long, kept {kind}, train boolean, ids binary, word binary, n long"
                      ).write.parquet(pieces)
    texts = spark.read.parquet(pieces).where("ids is not null")
    # A word's list has each piece once, so it is far smaller than the texts it stands for.
    (spark.read.parquet(pieces).where("word is not null").groupBy("word")
     .agg(F.sum("n").alias("c"), F.collect_list(F.struct("piece", "doc")).alias("places"))
     .withColumn("class", F.when(F.col("c") > 0, F.floor(2 * F.log2("c"))).otherwise(-1).cast("int"))
     .repartitionByRange("class", "word").sortWithinPartitions("class", "word")
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(path))
    ends = texts.where("train").count()
    totals, vocabulary, distinct = _number(spark.read.parquet(path), ends)
    tokens = int(totals.agg(F.sum("c")).first()[0] or 0) + ends
    distinct += ends > 0
    mine = totals.select(F.explode("places").alias("place"), "c", "number",
                         F.when(F.col("c") == 0, F.col("word")).alias("word")).select(
        "place.piece", F.col("place.doc").alias("at"), "c", "number", "word")
    letters = spark.sparkContext.broadcast(_spelling(spark.read.parquet(path)))
    figures = f"kept {kind}, n_tokens long, n_known long, base_score double"

    def number(texts: pa.Table, counts: pa.Table) -> pa.Table:
        at = counts.column("at").to_numpy()
        c, to, spelled = (np.full(len(at) + 1, x) for x in (float(ends), np.uint32(END), 0.0))
        c[at], to[at] = counts.column("c").to_numpy(), counts.column("number").to_numpy()
        new = counts.filter(pa.compute.is_valid(counts.column("word")))
        if new.num_rows:
            pairs, firsts = _pairs(new.column("word").to_pylist())
            spelled[new.column("at").to_numpy()] = np.add.reduceat(letters.value[pairs], firsts)
        base = np.log10((c + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))
        rows = []
        for x in texts.column("ids").to_pylist():
            ids = np.frombuffer(x, np.uint32)
            rows.append((len(ids), np.count_nonzero(c[ids]), base[ids].sum(), spelled[ids].sum(),
                         to[ids].tobytes()))
        return pa.Table.from_arrays(
            [*(texts.column(x) for x in ("piece", "doc", "train", "kept")), *map(pa.array, zip(*rows))],
            names=["piece", "doc", "train", "kept", "n_tokens", "n_known", "base_score", "spelled", "ids"])

    numbers = scratch_path(spark, "numbers")
    (texts.select("piece", "doc", "train", "kept", "ids").groupBy("piece").cogroup(mine.groupBy("piece"))
     .applyInArrow(number, f"piece long, doc long, train boolean, {figures}, spelled double, ids binary")
     .write.parquet(numbers))
    encoded = spark.read.parquet(numbers)
    for done in (pieces, path):
        delete(spark, done)
    shares = tokens // SHARE_TOKENS + 6
    model = spark.sparkContext.broadcast(
        (vocabulary, _learn_skips(encoded, vocabulary, tokens)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pa.compute.unique(batch.column("piece")):
                own = batch.filter(pa.compute.equal(batch.column("piece"), piece))
                for part in slices(own, "ids", 2 << 20):
                    word, n = _numbers(part), part.column("n_tokens").to_numpy()
                    doc, learn = (np.repeat(part.column(c).to_numpy(zero_copy_only=False), n)
                                  for c in ("doc", "train"))
                    far, near = _before(word)
                    to = _shares(model.value[0], far, near, doc, shares)
                    order = np.argsort(to, kind="stable")
                    sent = np.stack([x.astype(np.uint32)[order] for x in (far, near, word, 2 * doc + learn)])
                    used, starts = np.unique(to[order], return_index=True)
                    data = [pa.compress(x.tobytes(), "zstd", asbytes=True)
                            for x in np.split(sent, starts[1:], axis=1)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(used), pa.array([piece.as_py()] * len(used), pa.int64()),
                         pa.array(np.diff(starts, append=len(to))), pa.array(data, pa.binary())],
                        ["share", "piece", "n", "data"])

    def score(part: pa.Table) -> pa.Table:
        part = part.sort_by("piece")  # the same sums if a task runs again
        n = part.column("n").to_numpy()
        sent = [np.frombuffer(pa.decompress(x, 16 * int(k), "zstd"), np.uint32).reshape(4, -1)
                for x, k in zip(part.column("data").to_pylist(), n)]
        far, near, word, doc = np.concatenate(sent, axis=1)
        found = log_probabilities(*model.value, far, near, word.astype(np.int64), doc & 1) / np.log(10)
        sums, start = [], 0
        for k in n:  # a row for each one that came, with the texts' numbers and their scores
            texts, row = np.unique(doc[start:start + k] >> 1, return_inverse=True)
            sums.append(texts.astype(np.uint32).tobytes() + np.bincount(row, found[start:start + k]).tobytes())
            start += k
        return pa.Table.from_arrays([part.column("piece"), pa.array(sums, pa.binary())], names=["piece", "sums"])

    def gather(texts: pa.Table, parts: pa.Table) -> pa.Table:
        doc = texts.column("doc").to_numpy()  # every number below their count, in any order
        total = np.zeros(len(doc))
        for x in parts.column("sums").to_pylist():
            k = len(x) // 12
            total[np.frombuffer(x, np.uint32, k)] += np.frombuffer(x, np.float64, k, 4 * k)
        total = total[doc]
        return texts.select(["kept", "n_tokens", "n_known", "base_score"]).append_column(
            "score", pa.array(total + texts.column("spelled").to_numpy()))

    scored = (encoded.select("piece", "doc", "n_tokens", "train", "ids")
              .mapInArrow(deal, "share int, piece long, n long, data binary").groupBy("share")
              .applyInArrow(score, "piece long, sums binary"))
    return (encoded.drop("train", "ids").groupBy("piece").cogroup(scored.groupBy("piece"))
            .applyInArrow(gather, f"{figures}, score double")
            .select(*(["kept.*"] if kept else []), "n_tokens", "n_known",
                    F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))
