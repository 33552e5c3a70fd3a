"""Packed sequences, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tarmac.llm.packing import cross, evolve, fit, fitness, pack
from tarmac.llm.queries import tokenizer_file


def counted(packing):
    return Counter(x for sequence in packing for x in sequence)


def test_packed_pieces_hold_all_tokens_without_gaps(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"Word{i}'s" for i in rng.integers(0, 500, n)) for n in rng.integers(0, 900, 80)]
    # Odd white space, a special token and a word longer than a sequence.
    texts += [None, "", " ", "a  b\n\n c\t d ", "  x   y", "é　 ü", "one<|endoftext|> two",
              "ab1" * 3000, " \n"]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    got = pack(docs, path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        start, end = 0, (len(ids) - 1) % 256 + 1
        for piece in range(-(-len(ids) // 256)):
            want[i, piece, start, tuple(ids[start:end])] += 1
            start, end = end, end + 256
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["ids"], "<u4").tolist()))
                   for r in got) == want
    ends = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]] and r["length"] == len(r["ids"]) // 4
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.03 * sum(ends.values()) / 256 + 1
    assert pack(docs.limit(0), path).count() == 0


def test_children_hold_the_documents_of_their_parents():
    rng = random.Random(4)
    lengths = Counter(rng.randint(1, 100) for _ in range(1000))
    parents = [fit(lengths, 100, None), fit(lengths, 100, rng)]
    for _ in range(20):
        child = cross(*parents, 100, rng)
        assert counted(child) == lengths and max(map(sum, child)) <= 100
        parents = [parents[1], child]


def test_evolution_never_worsens_a_packing_and_stops_at_the_best():
    # Three documents fill each sequence in one way only.
    rng = random.Random(5)
    filled = [sorted(rng.sample(range(1, 500), 2)) for _ in range(300)]
    packing = [[a, b, 1000 - a - b] for a, b in filled]
    start = [fit(counted(packing), 1000, random.Random(i)) for i in range(4)]
    found = evolve(start, 1000, 60, rng)
    assert fitness(found[0]) >= max(map(fitness, start)) and counted(found[0]) == counted(packing)
    assert evolve([packing, start[0]], 1000, 60, None)[0] == packing
    assert fit({}, 10, None) == [] and fit({10: 2, 1: 3}, 10, None) == [[10], [10], [1, 1, 1]]
