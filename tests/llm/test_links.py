"""Near duplicates among texts and vectors, against comparisons of all pairs."""

from __future__ import annotations

import numpy as np

from tarmac.llm.components import connected_components
from tarmac.llm.simhash_links import fingerprint, keep_one_per_group, simhash_groups
from tarmac.llm.vector_links import vector_groups


def groups(n, linked):
    """The smallest member that each of ``n`` reaches through ``linked`` pairs."""
    root = list(range(n))
    for _ in range(n):
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
    return root


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 95), (95, 90), (7, 7)],
                                  "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {90: 90, 95: 90}


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(500)]
    base = " ".join(rng.choice(vocabulary, 400))
    texts = [None, "", "  \n", "one", "One", "é È two"] + [
        " ".join(rng.choice(vocabulary, n)) for n in (2, 3, 4, 50, 5000)]
    # Near copies of one text: a crowded group, in which codes meet at midpoints.
    for i in range(60):
        words = base.split()
        words[i * 6] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(3, "one", "again"), (None, "one", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    codes = [fingerprint(t.encode() if t else None) for _, t, _ in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i)
              if (codes[i] ^ codes[j]).bit_count() <= 2]
    root = groups(len(rows), linked)
    want = sorted((str(r[0]), f"{c:016x}", root[i]) for i, (r, c) in enumerate(zip(rows, codes)))
    got = simhash_groups(docs).collect()
    assert sorted((str(a), b, c) for a, b, c in got) == want
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))
    assert simhash_groups(docs.limit(0)).count() == 0


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6, 64))
    x = [base[i % 6] + rng.normal(size=64) * (i % 5) * 0.05 for i in range(120)]
    rows = [(i, [float(v) for v in np.float32(x[i])], i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, [2 * v for v in rows[0][1]], 0), (202, rows[0][1], None),
             (203, None, 0), (204, [0.0] * 64, 0), (205, [float("nan")] + [1.0] * 63, 0),
             (206, [None] + [1.0] * 63, 0), (207, [1.0, 2.0], 0), (208, [], 0)]
    usable = [r[0] < 202 for r in rows]
    unit = [np.array(r[1]) / np.linalg.norm(r[1]) if ok else None for r, ok in zip(rows, usable)]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if usable[i] and usable[j]
              and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98]
    assert len(linked) > 100
    root = groups(len(rows), linked)
    want = [(r[0], sum(i in p for p in linked), rows[root[i]][0], root[i] == i)
            for i, r in enumerate(rows)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, vector_groups(frame).collect())) == want
    assert vector_groups(frame.limit(0)).count() == 0
