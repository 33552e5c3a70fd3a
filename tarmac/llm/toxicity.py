"""Toxicity by a small convolutional network over hashed word embeddings.

A word's embedding is the mean of the hashed embeddings of the word, and of its first four and five
letters, so that inflected forms share evidence. Filters one, two and three words wide slide
over the text, the highest response of each filter is kept, and a logistic layer turns these into
a probability. The network is trained with numpy on a bounded sample of labelled documents;
Spark applies it to every text. Scores depend on the text alone."""

from __future__ import annotations

import string
from dataclasses import dataclass, field
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm.texts import column_bytes, free_name, slices, words

BUCKETS = 1 << 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
# Most labelled documents of each class that training takes.
SAMPLE_PER_CLASS = 4000
EPOCHS = 5
BATCH = 32
# A small sample is passed over again until training has taken this many steps.
LEAST_STEPS = 600
DEFAULT_THRESHOLD = 0.7
# A language needs this many toxic and this many clean calibration rows for its own threshold.
CALIBRATION_ROWS = 20
SCORE_BINS = 1000
# Words whose pieces a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
_MARKS = string.punctuation + "«»„“”‚‘’…–—¡¿"
_ASCII_MARKS = string.punctuation.encode()
# Checksums so far of the prefixes that keep the rows of four and of five letters apart.
_FOUR, _FIVE = crc32(b"4 "), crc32(b"5 ")


def pieces(word: bytes) -> tuple[int, int, int]:
    """The embedding rows of a word: of all its letters, the first four and the first five."""
    if word.isascii():  # the same rows without decoding
        letters = word.lower().strip(_ASCII_MARKS)
        if not letters:
            return 0, 0, 0
        return (1 + crc32(letters) % (BUCKETS - 1), 1 + crc32(letters[:4], _FOUR) % (BUCKETS - 1),
                1 + crc32(letters[:5], _FIVE) % (BUCKETS - 1))
    letters = word.decode("utf-8", "replace").lower().strip(_MARKS)
    if not letters:
        return 0, 0, 0
    return tuple(1 + crc32(x.encode("utf-8", "replace")) % (BUCKETS - 1)
                 for x in (letters, f"4 {letters[:4]}", f"5 {letters[:5]}"))


class Lexicon(dict):
    """Numbers words as they come and remembers their pieces; number 0 pads between texts."""

    def __init__(self):
        super().__init__()
        self.rows = [(0, 0, 0)]

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.rows)
        self.rows.append(pieces(word))
        return n

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """All texts as one run of word numbers, each followed by padding, and their starts."""
        gap = [0] * max(WIDTHS)
        ids = np.fromiter(chain.from_iterable(chain(map(self.__getitem__, t), gap)
                                              for t in texts), np.int32)
        lengths = np.array([len(t) + len(gap) for t in texts], np.int64)
        return ids, np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


def packed(lexicon: Lexicon, text: list[bytes]) -> np.ndarray:
    """The pieces of a text's words, one number for each word."""
    rows = np.array([lexicon.rows[lexicon[w]] for w in text], np.int64).reshape(-1, 3)
    return rows[:, 0] << 40 | rows[:, 1] << 20 | rows[:, 2]


@dataclass
class ToxicityModel:
    """Weights of the network, and the score from which each language rejects a text."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    offsets: dict[int, np.ndarray]
    output: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, ids: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
        """Each filter's response at each position of ``ids``; ``rows`` has the words' pieces."""
        vectors = self.embeddings[rows].mean(axis=1)
        padded = np.concatenate([ids, np.zeros(max(WIDTHS), ids.dtype)])
        out = {}
        for k, f in self.filters.items():
            total = np.tile(self.offsets[k], (len(ids), 1))
            for j in range(k):
                total += (vectors @ f[j])[padded[j:j + len(ids)]]
            out[k] = total
        return out

    def scores(self, lexicon: Lexicon, texts: list[list[bytes]]) -> np.ndarray:
        """The probability that each text is toxic."""
        if not texts:
            return np.zeros(0)
        ids, starts = lexicon.read(texts)
        used, ids = np.unique(ids, return_inverse=True)
        found = self.responses(ids, np.array(lexicon.rows, np.int32)[used])
        pooled = np.concatenate([np.maximum.reduceat(found[k], starts) for k in WIDTHS], axis=1)
        z = np.maximum(pooled, 0).astype(np.float64) @ self.output + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _start(rows: np.ndarray, docs: list[np.ndarray], y: np.ndarray,
           rng: np.random.Generator) -> ToxicityModel:
    """A network whose first filter already answers to the log odds of single words."""
    seen = np.zeros((2, BUCKETS))
    for d, label in zip(docs, y):
        seen[int(label), np.unique(rows[np.unique(d)])] += 1
    rates = (seen + 1) / (np.array([[np.sum(y == 0)], [np.sum(y == 1)]]) + 2)
    odds = np.log(rates[1]) - np.log(rates[0])
    known = seen.sum(axis=0) > 0
    odds[~known] = 0
    e = (rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)) * known[:, None]).astype(np.float32)
    e[:, 0] = odds
    e[0] = 0
    filters = {k: rng.normal(0, 0.1, (k, DIMENSIONS, FILTERS)).astype(np.float32) for k in WIDTHS}
    for k in WIDTHS:
        filters[k][0, 0, 0] = 1
    output = np.full(FILTERS * len(WIDTHS), 0.05)
    return ToxicityModel(e, filters, {k: np.zeros(FILTERS, np.float32) for k in WIDTHS},
                         output, -1.0)


def train(texts: list[np.ndarray], labels: list[int], seed: int = 7,
          prior: float | None = None) -> ToxicityModel:
    """Fit the network to ``packed`` texts. ``prior`` is the share of toxic texts where it will be used, if it differs
    from the sample's. Without texts of both classes every text scores ``prior`` (or the sample's
    share, or 0)."""
    rng, y = np.random.default_rng(seed), np.array(labels, int)
    # Number 0 pads between texts and stands for words without letters.
    known, ids = np.unique(np.concatenate([[0], *texts]).astype(np.int64), return_inverse=True)
    docs = np.split(ids[1:].astype(np.int32), np.cumsum([len(t) for t in texts])[:-1]) if texts else []
    rows = np.stack([known >> 40, known >> 20 & 0xFFFFF, known & 0xFFFFF], axis=1).astype(np.int32)
    share = float(y.mean()) if len(y) else 0.0
    prior = share if prior is None else prior
    logit = lambda p: float(np.log(p / (1 - p)))
    model = _start(rows, docs, y, rng)
    if share in (0.0, 1.0):
        model.output[:] = 0
        model.bias = logit(min(max(prior, 1e-6), 1 - 1e-6))
        return model
    weights = {("f", k): model.filters[k] for k in WIDTHS} | {
        ("o", k): model.offsets[k] for k in WIDTHS} | {"v": model.output}
    squares = {k: np.full(w.shape, 1e-3) for k, w in weights.items()}
    row_squares = np.full(BUCKETS, 1e-2)
    bias_square, rate = 1e-3, 0.05
    gap = np.zeros(max(WIDTHS), np.int32)
    steps_each = -(-len(docs) // BATCH)
    for _ in range(max(EPOCHS, -(-LEAST_STEPS // steps_each))):
        order = rng.permutation(len(docs))
        for at in range(0, len(order), BATCH):
            part = order[at:at + BATCH]
            ids = np.concatenate([np.concatenate([docs[i], gap]) for i in part])
            bounds = np.concatenate([[0], np.cumsum([len(docs[i]) + len(gap) for i in part])])
            used, local = np.unique(ids, return_inverse=True)
            found = model.responses(local, rows[used])
            best = {k: np.array([r[s:e].argmax(axis=0) + s for s, e in
                                 zip(bounds[:-1], bounds[1:])]) for k, r in found.items()}
            tops = {k: np.take_along_axis(found[k], best[k], axis=0) for k in WIDTHS}
            pooled = np.maximum(np.concatenate([tops[k] for k in WIDTHS], axis=1), 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30)))
            error = (p - y[part]) / len(part)
            grads = {"v": pooled.T @ error + 1e-5 * model.output}
            back = error[:, None] * model.output * (pooled > 0)
            touched, pulls = [], []
            for n, k in enumerate(WIDTHS):
                g = back[:, n * FILTERS:(n + 1) * FILTERS]
                grads["o", k], grads["f", k] = g.sum(axis=0), np.zeros_like(model.filters[k])
                for j in range(k):
                    at_word = ids[np.minimum(best[k] + j, len(ids) - 1)]
                    x = model.embeddings[rows[at_word]].mean(axis=2)
                    grads["f", k][j] = np.einsum("dfe,df->ef", x, g)
                    pull = g[:, :, None] * model.filters[k][j].T[None] / rows.shape[1]
                    touched.append(rows[at_word].reshape(-1))
                    pulls.append(np.repeat(pull.reshape(-1, DIMENSIONS), rows.shape[1], axis=0))
            for name, g in grads.items():
                squares[name] += g * g
                weights[name] -= (rate * g / np.sqrt(squares[name])).astype(weights[name].dtype)
            bias_square += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(bias_square)
            hit, where = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(hit), DIMENSIONS))
            np.add.at(total, where, np.concatenate(pulls))
            total[hit == 0] = 0
            row_squares[hit] += (total ** 2).mean(axis=1)
            model.embeddings[hit] -= (rate * total / np.sqrt(row_squares[hit])[:, None]).astype(
                np.float32)
    model.bias += logit(min(max(prior, 1e-6), 1 - 1e-6)) - logit(share)
    return model


def calibrate(counts: dict[str, np.ndarray]) -> dict[str, float]:
    """For each language the threshold with the best F1, the middle of the gap where several are
    equally good. ``counts`` has a language's clean and toxic texts by score, in ``SCORE_BINS`` equal
    steps. Languages with too few rows of a class have none."""
    out = {}
    for lang, n in counts.items():
        if n.sum(axis=1).min() < CALIBRATION_ROWS:
            continue
        rejected = n[:, ::-1].cumsum(axis=1)[:, ::-1]  # from each step upwards
        f1 = 2 * rejected[1] / (rejected.sum(axis=0) + n[1].sum())
        high = low = int(np.flatnonzero(f1 == f1.max())[-1])
        while low and f1[low - 1] == f1[high]:
            low -= 1
        out[lang] = (low + high) / 2 / SCORE_BINS
    return out


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
          thresholds: bool = True) -> ToxicityModel:
    """Train on documents (``doc_id``, ``text``, ``lang``) that ``labels`` (``doc_id``, ``toxic``)
    marks 0 or 1, at most about ``per_class`` of each class, chosen by a hash of the id. A fifth of
    them is set aside. With ``thresholds``, all labelled documents that training did not take are scored
    to choose the languages' thresholds. Rows without an id or a
    label are not used; of differing labels for one id the higher counts."""
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")))
    n = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, per_class / max(n.get(1, 0), 1)).otherwise(
        per_class / max(n.get(0, 0), 1))
    picked = known.where(place < share)  # about 2 * per_class rows, so they fit a broadcast

    def pack(batches):
        lexicon = Lexicon()
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                found = [packed(lexicon, words(t)).tobytes() for t in column_bytes(part, "text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(found, pa.binary())],
                    names=["doc_id", "toxic", "words"])

    # The driver gets a number per word of the sample, never the texts.
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
              .select("doc_id", "toxic", "text")
              .mapInArrow(pack, "doc_id long, toxic int, words binary").toArrow())
    rows = sorted({i: k for k, i in enumerate(sample.column("doc_id").to_pylist())}.items())
    texts = [np.frombuffer(sample.column("words")[k].as_buffer(), np.int64) for _, k in rows]
    y = sample.column("toxic").to_numpy()[np.array([k for _, k in rows], int)].astype(int)
    aside = np.array([crc32(b"calibrate %d" % i) % 5 == 0 for i, _ in rows], bool)
    prior = n.get(1, 0) / max(sum(n.values()), 1)
    model = train([t for t, a in zip(texts, aside) if not a], y[~aside], prior=prior)
    if thresholds:
        fifth = F.crc32(F.concat(F.lit("calibrate "), F.col("doc_id").cast("string"))) % 5 == 0
        rest = docs.select("doc_id", "text", "lang").where("lang is not null").join(
            known.where((place >= share) | fifth), "doc_id")
        step = F.least(F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1)).cast("int")
        counts: dict[str, np.ndarray] = {}
        for r in with_toxicity(rest, model).groupBy("lang", "toxic", step.alias("step")).count().collect():
            counts.setdefault(r["lang"], np.zeros((2, SCORE_BINS), np.int64))[
                r["toxic"], r["step"]] = r["count"]
        model.thresholds = calibrate(counts)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score",
                  text: str = "text") -> DataFrame:
    """``docs`` with a double column ``name``: the probability that the text is toxic. Every text
    has one; a null text scores as an empty one. All other columns and rows stay as they are, but for a
    column that is called ``name`` already: it is replaced."""
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])

    def mark(batches):
        lexicon = Lexicon()
        for batch in batches:
            for part in slices(batch, text, 2 << 20):
                if len(lexicon) > REMEMBERED_WORDS:
                    lexicon = Lexicon()
                texts = [words(t) for t in column_bytes(part, text)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(shared.value.scores(lexicon, texts))],
                    names=[*part.schema.names, name])

    return docs.mapInArrow(mark, schema)


def threshold_column(model: ToxicityModel, lang: str = "lang"):
    """The score from which a text of the row's language counts as toxic."""
    out = F.lit(DEFAULT_THRESHOLD)
    for k, v in sorted(model.thresholds.items()):
        out = F.when(F.col(lang) == k, v).otherwise(out)
    return out


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents whose score reaches their language's threshold."""
    name = free_name(docs, "toxicity")
    return with_toxicity(docs, model, name).where(
        F.col(name) < threshold_column(model)).drop(name)
