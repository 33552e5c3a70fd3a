"""The prefix trie of made-up conversations, against a trie built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tarmac.llm import turn_trie


def plain_trie(conversations):
    """``conversations`` maps ids to tuples of (role, text)."""
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = []
    for node in sorted(members, key=len, reverse=True):
        inside = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(inside) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(i) for i in sorted(inside) if conversations[i] == node)
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                    len(children[node]), leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def check(spark, conversations):
    rows = [(i, n, *turn) for i, turns in conversations.items() for n, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert sorted(map(tuple, turn_trie.prefix_trie(turns, ids).collect())) == plain_trie(conversations)


def test_trie_equals_one_built_node_by_node(spark):
    rng = random.Random(2)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no  it is", "why not"]))
    conversations = {i: tuple(say() for _ in range(rng.randint(0, 5))) for i in range(400)}
    # A third are copies of one conversation, and two alike are longer than a band of the matrix.
    conversations |= {i: (("user", "hello there"),) for i in range(1000, 1200)}
    deep = tuple(("user", f"turn {n}") for n in range(150))
    conversations |= {2000: deep, 2001: deep, 1999: deep[:100], 2004: deep[:64], 2003: deep[:149] + (("user", "else"),)}
    check(spark, conversations)


def test_many_copies_are_listed_in_order_across_shards(spark):
    check(spark, {i: (("user", "hello"), ("assistant", "hi")) for i in range(3000)})


def test_odd_turns(spark):
    turns = spark.createDataFrame([(1, None, "user", None), (1, 0, None, "b"), (None, 1, "user", "lost"),
                                   (2, 5, "user", ""), (2, 5, "user", "")],
                                  "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in turn_trie.prefix_trie(turns).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (2, 2): 1}
    assert turn_trie.prefix_trie(turns.limit(0)).count() == 0
