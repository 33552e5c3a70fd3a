"""Filters, mixing, files and models, on small rows made up for the tests."""

from __future__ import annotations

import io
import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import host_reputation as H
from tarmac.llm.leak_filter import drop_leaks, mark_leaks
from tarmac.llm.maxent_lm import score_texts
from tarmac.llm.queries import URL_RULES, tokenizer_file
from tarmac.llm.shard_table import fill_table, with_shard
from tarmac.llm.source_mix import mix, mixed, source_targets
from tarmac.llm.token_files import Encoder, TokenFileReader, TokenFileWriter, read_token_files
from tarmac.llm.token_files import write_token_files
from tarmac.llm.tool_calls import link_tool_calls
from tarmac.llm.toxicity import Lexicon, learn, train, with_toxicity
from tarmac.llm.texts import words
from tarmac.sources.tables import scratch_path

ODD_TEXTS = [None, "", " \t", "word", "Word word", "x" * 5000]


def texts(n, seed=1, size=40):
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{i}" for i in rng.zipf(1.5, size) % 400) for _ in range(n)]


def test_urls_follow_the_longest_rule_else_the_host(spark):
    urls = ["http://A.Example.org/en/1?x", "http://example.org/en/2", "http://x.com/de/1",
            "http://x.com/fr/", "http://x.com", "no scheme", None] + ["http://bad.net/1#y"] * 30
    pages = spark.createDataFrame([(i, u, 0 if u and "bad" in u else None)
                                   for i, u in enumerate(urls)], "page_id int, url string, good int")
    got = [tuple(r)[1:5] for r in H.judge_urls(pages, URL_RULES).orderBy("page_id").collect()]
    assert got[:7] == [
        ("a.example.org", "/en/1", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("x.com", "/de/1", "com/de/", "block"),
        ("x.com", "/fr/", "com/fr/", "allow"), ("x.com", "", None, got[4][3]),
        ("", "", None, got[5][3]), ("", "", None, got[6][3])]
    assert set(got[7:]) == {("bad.net", "/1", None, "block")}
    assert H.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_a_host_with_few_labels_stays_near_its_domain(spark):
    rows = [("a.good.net", 1)] * 200 + [("b.good.net", 0)] + [("c.bad.net", 0)] * 200 + [
        ("d.bad.net", None)]
    means = {r["host"]: r["mean"] for r in H.reputations(
        spark.createDataFrame(rows, "host string, good int")).collect()}
    assert means["a.good.net"] > means["b.good.net"] > means["d.bad.net"] >= means["c.bad.net"]


def test_toxicity_finds_held_out_words_in_context(spark):
    plain = texts(600)
    rows = [(i, t + " vile" + "xyz"[i % 3] if i % 3 == 0 else t, "en", i) for i, t in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int")
                                               .alias("toxic"))
    got = with_toxicity(docs.drop("score"), learn(docs, labels)).where("doc_id >= 400").collect()
    assert np.mean([(r["score"] >= 0.7) == (r["doc_id"] % 3 == 0) for r in got]) > 0.97
    scores = train([], []).scores(Lexicon(), [words(t.encode() if t else None) for t in ODD_TEXTS])
    assert ((scores >= 0) & (scores <= 1)).all()


def test_thresholds_come_from_all_labels(spark):
    rows = [(i, t + " vile" if i % 3 == 0 else t, "de" if i % 10 < 2 else "en", int(i % 3 == 0))
            for i, t in enumerate(texts(900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = learn(docs.drop("toxic"), docs.select("doc_id", "toxic"), per_class=100)
    assert set(model.thresholds) == {"de", "en"}


def test_token_files_hold_what_the_tokenizer_says(spark):
    marked = "it's 3<|endoftext|>x y \x1c z it's. Don't, é. a.b?! 3.5% x's;: <|endoftext|>."
    rows = list(enumerate(ODD_TEXTS + texts(50) + [marked])) + [
        (3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = scratch_path(spark, "tokens")
    got = read_token_files(spark, write_token_files(docs, path, tokenizer_file()), path).collect()
    encoder, total = Tokenizer.from_file(tokenizer_file()), 0
    want = Counter((i, tuple(encoder.encode(t or "", add_special_tokens=False).ids) + (1,))
                   for i, t in rows)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == want
    got.sort(key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted(i for i, _ in rows if i is not None) + [None]
    for r in got:
        assert r["start"] == total
        total += len(r["ids"]) // 4


def test_many_words_are_encoded_at_once():
    encoder, given = Encoder(tokenizer_file()), []
    # Words made up for the test, some with marks that join others, rare white space or special tokens.
    found = [f"w{i}x" for i in range(500)] + ["\u0301", "a\u00a0b", "\u2003x", "x\u2003", "<|endoftext|>", "it's", "'s",
                                              "\u0130stanbul", "\u6f22\u5b57123", "\u200b", "\u1100\u1161", "\x1cq"]
    plain = encoder.tokenizer

    class Counting:
        def __getattr__(self, name):
            def call(texts, **options):
                given.extend(texts)
                return getattr(plain, name)(texts, **options)
            return call
    encoder.tokenizer = Counting()
    got = encoder.encode([w.encode() for w in found] + [None])
    assert [np.frombuffer(x, encoder.kind).tolist() for x in got] == [
        plain.encode(w, add_special_tokens=False).ids + [1] for w in found] + [[1]]
    assert len(given) < len(found) / 50


def test_damage_to_one_document_leaves_the_others_readable():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 2)
    for i in range(3):
        writer.add(i, np.arange(i * 100, dtype="<u2").tobytes())
    writer.finish()
    data = bytearray(stream.getvalue())
    data[int(TokenFileReader(stream).starts[2]) - 3] ^= 255  # deliberately corrupted
    reader = TokenFileReader(io.BytesIO(bytes(data)))
    assert reader.tokens(2).tolist() == list(range(200)) and reader.places(2).tolist() == [2]
    with pytest.raises(Exception):
        reader.tokens(1)


def test_shards_are_even_and_stay_when_one_leaves(spark):
    shards = [f"s{i}" for i in range(10)]
    before, after = fill_table(shards), fill_table(shards[:-1])
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert np.mean([a == b for a, b in zip(before, after) if b != 9 and a != 9]) > 0.85
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, shard string")
    got = with_shard(docs, F.col("doc_id"), shards).collect()
    assert len(got) == 3 and len({r["shard"] for r in got if r["doc_id"] == 1}) == 1


def test_targets_stop_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 10), ("c", 100), (None, 290)],
                                  "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1: b stops at 30 and c at 300; a and the unnamed source share 670.
    assert got == pytest.approx({"a": 335, "b": 30, "c": 300, None: 335})


def test_mix_meets_the_targets(spark):
    rows = [(i, t, "abc"[min(i % 7, 2)]) for i, t in enumerate(texts(700) + ODD_TEXTS)]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, "no id", None)],
                                 "doc_id long, text string, source string")
    got = mix(docs).toPandas()
    assert len(got) == len(rows) + 4 and (got["taken"] <= 3 * got["size"]).all()
    for _, part in got.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= part["size"].max()
    assert sorted(mix(docs).toPandas()["taken"]) == sorted(got["taken"])
    assert mixed(docs).columns == docs.columns and mix(docs.limit(0)).count() == 0


def test_leaks_survive_a_substituted_word(spark):
    passage = [f"term{i}" for i in range(30)]
    changed = passage[:12] + ["other"] + passage[13:]
    filler = texts(1)[0]
    rows = [(0, filler), (1, f"{filler} {' '.join(passage).upper()}, {filler}"),
            (2, f"{' '.join(changed)}. {filler}"), (3, " ".join(passage[:6])), (3, filler),
            (3, " ".join(passage)), *enumerate(ODD_TEXTS, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(passage)), (8, None), (9, "short")],
                                  "item_id long, text string")
    got = mark_leaks(docs, tests).collect()
    assert len(got) == len(rows)
    assert sorted((r["doc_id"], r["item_id"]) for r in got if r["leaked"]) == [(1, 7), (2, 7), (3, 7)]
    assert drop_leaks(docs, tests).count() == len(rows) - 3
    assert drop_leaks(docs, tests.limit(0)).count() == len(rows)


def test_leaks_are_found_around_a_hit(spark):
    passage = [f"term{i}" for i in range(50)]
    changed = [f"other{i}" if i in (11, 13, 19) else w for i, w in enumerate(passage)]
    rows = [(1, " ".join(["before"] * 9 + changed[10:25] + ["after"] * 9)), (2, " ".join(passage[36:])),
            (3, " ".join(passage[:10] + ["after"] * 9))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    got = {r["doc_id"]: r["overlap"] for r in mark_leaks(docs, tests).collect()}
    assert got == {1: pytest.approx(12 / 15), 2: pytest.approx(14 / 15), 3: None}


def test_leaks_equal_those_of_comparing_everything(spark):
    rng = np.random.default_rng(6)
    say = lambda n: [f"w{i}" for i in rng.integers(0, 300, n)]
    items = [say(n) for n in rng.integers(15, 60, 30)]
    rows = []
    for i in range(300):
        item = items[i % 30]
        start = rng.integers(0, len(item) - 14)
        copied = [w if rng.random() > 0.12 else "other" for w in item[start:start + rng.integers(15, 40)]]
        rows.append((i, " ".join(say(rng.integers(0, 50)) + copied * (i % 3 > 0) + say(20))))

    def repeats(words, item):
        return any(sum(a == b for a, b in zip(words[at:at + 15], item[i:i + 15])) >= 12
                   for at in range(len(words) - 14) for i in range(len(item) - 14))

    want = {i for i, text in rows if repeats(text.split(), items[i % 30])}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(" ".join(x), i) for i, x in enumerate(items)], "text string, item_id int")
    got = {r["doc_id"] for r in mark_leaks(docs, tests).collect() if r["leaked"]}
    # A few passages have no place where a mask fits between the substituted words.
    assert got <= want and len(got) > 0.97 * len(want) > 150


def test_short_items_leak_only_as_whole_documents(spark):
    docs = spark.createDataFrame([(1, "Name the capital."), (2, "name the capital of x"), (None, "name THE capital"),
                                  (3, "")], "doc_id long, text string").withColumn("leaked_id", F.lit(1))
    tests = spark.createDataFrame([(None, "name the capital"), (4, ""), (5, None)],
                                  "item_id long, text string")
    assert sorted((r["doc_id"] or 0, r["leaked"]) for r in mark_leaks(docs, tests).collect()) == [
        (0, True), (1, True), (2, False), (3, False)]
    assert drop_leaks(docs, tests).columns == docs.columns and drop_leaks(docs, tests).count() == 2


def test_tool_calls_are_linked_checked_and_ordered(spark):
    tools = {"f": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    use = lambda i: json.dumps({"x": {"$result": i}})
    calls = spark.createDataFrame([
        (1, 5, "a", "f", use("b")), (1, 6, "b", "f", '{"x": 1}'), (1, 7, "c", "f", '{"x": "1"}'),
        (1, 8, "d", "f", "{"), (1, 9, "e", "g", "{}"), (2, 1, "p", "f", use("q")),
        (2, 2, "q", "f", use("p")), (2, 3, "r", "f", '{"x": 2}'), (2, 3, None, "f", "{}")],
        "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 9, i, "ü") for i in "abcd"] + [(3, 1, "z", None)],
                                    "conv_id long, turn long, call_id string, content string")
    got = {r["call_id"]: r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: r["status"] for k, r in got.items()} == {
        "a": "linked", "b": "linked", "c": "invalid_arguments", "d": "invalid_arguments",
        "e": "unknown_tool", "p": "cycle", "q": "cycle", "r": "no_result", "z": "no_call",
        None: "no_identifier"}
    assert got["b"]["level"] == 0 and got["a"]["level"] == 1
    assert got["a"]["result_message"] == '{"content":"ü","role":"tool","tool_call_id":"a"}'


def test_repeated_identifiers_are_linked_in_turn(spark):
    # Made-up calls of a log that numbers them anew in each turn.
    tools = {"f": {"type": "object"}}
    calls = spark.createDataFrame(
        [(1, 1, "call_0", "f", "{}"), (1, 3, "call_0", "f", '{"x":{"$result":"call_0"}}'),
         (1, 5, "call_0", "f", "{}")],
        "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 2, "call_0", "one"), (1, 4, "call_0", "two"),
                                     (None, 4, "call_0", "lost")],
                                    "conv_id long, turn long, call_id string, content string")
    got = link_tool_calls(calls, results, tools).collect()
    assert sorted((r["turn"], r["status"], r["level"], json.loads(r["result_message"] or "{}").get(
        "content")) for r in got if r["conv_id"]) == [
        (1, "linked", 0, "one"), (3, "linked", 1, "two"), (5, "no_result", 0, None)]
    assert [r["status"] for r in got if r["conv_id"] is None] == ["no_identifier"]


def test_language_model_beats_frequencies_on_held_out_texts(spark):
    # Two made-up languages: what came before tells which words can follow.
    rows = [(i, " ".join(("ab"[i % 2]) + w for w in t.split())) for i, t in enumerate(texts(400))]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 10 != 0).collect()}
    counts = Counter(w for i, t in rows if i % 10 for w in words((t or "").encode()) + [None])
    n, v = sum(counts.values()), len(counts)
    for i, t in rows:
        tokens = words((t or "").encode()) + [None]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(tokens), n)
    held = [r for i, r in got.items() if i % 10 == 0 and i < 1000]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 2 * len(held)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_tells_rare_words_with_one_ending_apart(spark):
    # Made-up phrases: "york" follows "new" and "fork" follows "old", equally often.
    filler = texts(300)
    rows = [(i, f"{t} {('new york', 'old fork')[i % 2]} {t}" if i < 40 else t)
            for i, t in enumerate(filler)]
    rows += [(1000, "new york"), (1001, "new fork"), (1002, "old fork"), (1003, "old york")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert got[1000] > got[1001] + 1 and got[1002] > got[1003] + 1


def test_gibberish_scores_below_text(spark):
    # Made-up texts of common words, of rare ones, and of letters without sense.
    rows = list(enumerate(texts(300, size=20)))
    rng = np.random.default_rng(7)
    rows += [(1000, " ".join("".join(rng.choice(list("qxzjkv"), 7)) for _ in range(20))),
             (1001, " ".join(f"w{i}" for i in range(20))), (1002, " ".join(f"w{i}" for i in range(900, 920)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert got[1000] < got[1002] - 20 and got[1002] < got[1001]
