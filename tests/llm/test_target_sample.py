"""The sample that resembles a target, against a plain version of it, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.target_sample import BUCKETS, rank_by_target, ranked, resample

ODD_TEXTS = [None, "", "  ", "É é ÀB c", "a-b_c 1.5", "x" * 3000, "the same " * 30]


def features(text):
    folded = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, [crc32(f.encode()) % BUCKETS for f in
                   words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_ranks(docs, target):
    """``(doc_id, n_features, weight, score, rank)`` of each document, one by one."""
    s, t = (np.bincount(sum((features(x)[1] for x in texts), [0]), minlength=BUCKETS) for texts in (
        [x for _, x in docs], target))
    s[0] -= 1
    t[0] -= 1
    gains = [math.floor(1000 * math.log((int(b) + 1) * (int(s.sum()) + BUCKETS)
                                        / ((int(a) + 1) * (int(t.sum()) + BUCKETS)))) for a, b in zip(s, t)]
    rows, long_enough = [], []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gains[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, len(found), weight, None if i is None else weight + noise, None])
        if len(words) >= 20 and i is not None:
            long_enough.append(rows[-1])
    best = sorted(long_enough, key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(best[:len(best) * 25 // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def test_ranks_equal_those_of_a_plain_version(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.5, rng.integers(1, 60)) % 300) for _ in range(300)]
    rows = list(enumerate(texts + ODD_TEXTS)) + [(5, texts[5]), (None, texts[6]), (-1 << 62, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    target = spark.createDataFrame([(x,) for x in texts[:20] + ODD_TEXTS], "text string")
    found = rank_by_target(docs, target)
    got = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, got), key=str) == plain_ranks(rows, [r[0] for r in target.collect()])
    drawn = resample(docs.withColumn("drawn_id", F.lit(1)), target)
    assert drawn.columns == ["doc_id", "text", "score", "drawn_id"]
    assert drawn.count() == sum(r["rank"] is not None for r in got)
    assert rank_by_target(docs.limit(0), target).count() == 0
    assert rank_by_target(docs, target.limit(0)).count() == len(rows)


@pytest.mark.parametrize("low, high", [(-(1 << 63), (1 << 63) - 1), (-5, 5), (1 << 40, (1 << 40) + 9000)])
def test_radix_sort_orders_any_numbers_and_ties(spark, low, high):
    rng = np.random.default_rng(2)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(-9000, 9000, 3000) // 100,
                                             rng.integers(low, high, 3000, endpoint=True))]
    rows += rows[:50]
    got = ranked(spark.createDataFrame(rows, "score long, id long").repartition(5), "score", "id")
    got = sorted((r["rank"], r["score"], r["id"]) for r in got.collect())
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))
    assert [r[1:] for r in got] == sorted(rows, key=lambda r: (-r[0], r[1]))
