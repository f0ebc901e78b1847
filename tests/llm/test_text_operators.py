"""Quality rules, fingerprints, URL rules, chat format and source mixing."""

import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.llm.chat_format import canonical_turns, format_conversations, loss_text, read_turns
from eventlake.llm.fingerprints import add, as_text, likeness, remove, vector
from eventlake.llm.mixing import mix, source_rates
from eventlake.llm.quality_rules import judge
from eventlake.llm.url_rules import judge_urls
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_quality_counts_equal_a_plain_count(spark):
    text = prose(1, 60)
    texts = [*ODD_TEXTS, text, text + " " + text, "#a\nb\n#a\n\n\n b\nb", text + "\r\n" + " ".join(text.split()[:9])]
    rows = {r.doc_id: r for r in judge(documents(spark, texts), "source").collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = len({j + k for j, w in enumerate(windows) if seen[w] > 1 for k in range(8)})
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated,
            len(words) < 20 or 100 * repeated > 30 * len(words))


def test_a_failing_host_takes_its_documents_with_it(spark):
    texts = ["bad"] * 60 + [prose(i, 50) for i in range(70)]
    rows = judge(documents(spark, texts, ["bad"] * 61 + ["good"] * 68 + [None]), "source").collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert kept == set(range(61, 130))


def test_fingerprints_ignore_order_and_add_up(spark):
    docs = documents(spark, [*ODD_TEXTS, "one line\nother line\nthird", "third\none line\nother line", "one line", "other line\nthird"])
    vectors = {r.doc_id: r.v for r in docs.select("doc_id", vector(F.col("text")).alias("v")).collect()}
    n = len(ODD_TEXTS)
    assert vectors[n] == vectors[n + 1] and vectors[0] == vectors[1]
    assert len({tuple(v) for v in vectors.values()}) == len(vectors) - 2
    whole, part, rest = (F.array(*[F.lit(x) for x in vectors[i]]) for i in (n, n + 2, n + 3))
    row = spark.range(1).select((add(part, rest) == whole).alias("added"), (remove(whole, part) == rest).alias("removed"),
                                likeness(whole, whole).alias("same"), as_text(whole).alias("hex")).first()
    assert row.added and row.removed and row.same == 1 and re.fullmatch("[0-9a-f]+", row.hex)


def test_likeness_tells_edited_from_other_texts(spark):
    one, two = prose(1, 400), prose(2, 400)
    a, b, c = (vector(F.lit(t)) for t in (one, one[:len(one) * 2 // 3] + two[:len(one) // 3], two))
    row = spark.range(1).select(likeness(a, b).alias("edited"), likeness(a, c).alias("other")).first()
    assert row.edited > 0.4 > row.other


def test_likeness_needs_no_certain_letter_or_space(spark):
    changes = {
        "capitals": str.upper, "commas": lambda text: text.replace(" ", ", "), "dots for spaces": lambda text: text.replace(" ", "."),
        "Cyrillic": lambda text: text.translate({ord(c): 0x430 + i for i, c in enumerate("aeinorst")}),
        "Chinese": lambda text: "".join(chr(0x4E00 + sum(map(ord, word)) % 997) for word in text.split())}
    rows = []
    for name, change in changes.items():
        one, two = change(prose(1, 400)), change(prose(2, 400))
        rows.append((name, one, one[:len(one) * 2 // 3] + two[:len(one) // 3], two))
    vectors = spark.createDataFrame(rows, "name string, a string, b string, c string").select(
        "name", *[vector(F.col(c)).alias(c) for c in "abc"]).collect()
    found = spark.createDataFrame(vectors, "name string, a array<long>, b array<long>, c array<long>").select(
        "name", likeness(F.col("a"), F.col("b")).alias("edited"), likeness(F.col("a"), F.col("c")).alias("other"))
    assert {r.name for r in found.collect() if r.edited > 0.4 > r.other} == set(changes)


def test_fingerprints_count_every_different_word_pair(spark):
    texts = [*(prose(3, n) for n in (1, 127, 128, 1000)), "a b a b a b b c"]
    rows = documents(spark, texts).select("text", vector(F.col("text")).alias("v")).collect()
    for row in rows:
        words = row.text.split()
        pairs = spark.createDataFrame(list(set(zip(words, [*words[1:], None], strict=True))), "a string, b string")
        hashes = [r.h for r in pairs.select(F.xxhash64("a", "b").alias("h")).collect()]
        assert row.v[4] == len(hashes)
        assert sorted(row.v[5:]) == sorted(sum(h >> bit & 1 for h in hashes) for bit in range(64))


def test_longest_rule_decides(spark):
    urls = ["http://a.Shop.test/de/x?q", "http://shop.test/fr/", "http://shop.test/de", "https://notshop.test/de/", "x://u.test#f", "nothing", "", None,
            "http://a.shop.test/de/ok/y", "http://a.shop.test/de/x?q", "http://shop.test"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rules = spark.createDataFrame([("shop.test", "/de/", "block"), ("test", "/", "allow"), ("shop.test", "/de/ok/", "allow")],
                                  "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {
        0: ("a.shop.test", "/de/x", "shop.test/de/", "block"), 1: ("shop.test", "/fr/", "test/", "allow"), 2: ("shop.test", "/de", "test/", "allow"),
        3: ("notshop.test", "/de/", "test/", "allow"), 4: ("u.test", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("a.shop.test", "/de/ok/y", "shop.test/de/ok/", "allow"), 9: ("a.shop.test", "/de/x", "shop.test/de/", "block"),
        10: ("shop.test", "", None, "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_rule_paths_fit_all_paths_that_start_with_them(spark):
    paths = {"/ads": "/ads", "/ads/1": "/ads", "/ads.js": "/ads.js", "/ads.json": "/ads.js", "/adses/": "/ads", "/ad": None, "/x/ads": None, "/é🙂b": "/é🙂"}
    pages = spark.createDataFrame([(p, f"http://a.shop.test{p}?q") for p in paths], "given string, url string")
    rules = spark.createDataFrame([("shop.test", p, "block") for p in ("/ads", "/ads.js", "/é🙂", "/no/")], "host string, path string, verdict string")
    assert {r.given: r.rule for r in judge_urls(pages, rules).collect()} == {p: rule and "shop.test" + rule for p, rule in paths.items()}


# Chat turns made up for the test, some with the template's own control strings.
TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\/s> <\\s>[\INST]"), ("system", ""), ("assistant", None), (None, "é🙂\n"), ("assistant", "end")]


def test_formatted_chats_read_back(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(TURNS)] + [(None, 0, "user", "hi"), (2, None, "user", "a"), (2, None, "user", "a")]
    chats = format_conversations(spark.createDataFrame(rows, "conv long, turn int, role string, text string"), "conv", "turn")
    found = {r.conversation: r for r in chats.select("conversation", read_turns(F.col("formatted")).alias("turns"),
                                                     loss_text(F.col("formatted"), F.col("loss")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [(role or "", text or "") for role, text in TURNS]
    assert found[1].loss == "".join(text or "" for role, text in TURNS if role == "assistant")
    assert len(found[2].turns) == 2 and len(found[None].turns) == 1


def test_records_without_a_layout_are_given_back(spark):
    records = spark.createDataFrame([(1, 0, "a", "x"), (1, 1, "b", "y")], "conv long, turn int, speaker string, said string")
    row = format_conversations(records, "conv", "turn").first()
    assert row.formatted == "" and [json.loads(u.record)["said"] for u in row.unread] == ["x", "y"]
    assert len({u.fingerprint for u in row.unread}) == 1


@pytest.mark.parametrize(("record", "turns"), [
    ('{"prompt": "p", "response": "r", "extra": 1}', [("user", "p"), ("assistant", "r")]),
    ('{"instruction": "i", "input": "x", "output": "o"}', [("system", "i"), ("user", "x"), ("assistant", "o")]),
    ('{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}', [("user", "a"), ("assistant", "b")]),
    ('{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}', [("user", "a"), ("assistant", "b")]),
    ('{"instruction": "i", "input": "x", "output": "o", "text": "all"}', [("system", "i"), ("user", "x"), ("assistant", "o")]),
    ('{"prompt": "a", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}', [("user", "a"), ("assistant", "b")]),
    ('{"prompt": "p", "response": null, "completion": "c", "question": null, "answer": null}', [("user", "p"), ("assistant", "c")]),
    ('{"prompt": "p", "response": null}', [("user", "p"), ("assistant", "")]),
    ('{"unknown": 1}', None),
])
def test_layouts(spark, record, turns):
    found = spark.range(1).select(canonical_turns(F.parse_json(F.lit(record))).alias("turns")).first().turns
    assert (found and [tuple(t) for t in found]) == turns


def test_mixing_meets_its_rates(spark):
    docs = documents(spark, [f"text {i}" for i in range(6000)], ["big"] * 4000 + ["small"] * 1500 + [None] * 400 + ["gone"] * 100)
    rates = spark.createDataFrame([("big", 0.5), ("small", 3.0), (None, 1.0), ("gone", 0.0)], "name string, rate double")
    mixed = mix(docs, rates, copy="copy")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == [*docs.columns, "copy"]
    assert abs(counts["big"] - 2000) < 200 and abs(counts["small"] - 4500) < 300 and abs(counts[None] - 400) < 90 and "gone" not in counts
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").count() == 0
    assert sorted(mixed.collect()) == sorted(mix(docs.repartition(5), rates, copy="copy").collect())
    assert mix(docs.limit(0), source_rates(docs.limit(0))).count() == 0


def test_copies_follow_the_poisson_distribution(spark):
    docs = documents(spark, [f"text {i}" for i in range(500)], ["rare", "frequent"] * 250)
    rates = {"rare": 0.7, "frequent": 40.0}
    mixed = mix(docs, spark.createDataFrame(list(rates.items()), "name string, rate double"), seed=3)
    drawn = docs.select("doc_id", "source", F.xxhash64(F.lit(3), "doc_id", "text").alias("hash")).collect()
    expected = {}
    for row in drawn:
        share, copies, rate = row.hash % 2**53 / 2**53, 0, rates[row.source]
        while sum(math.exp(-rate) * rate**k / math.factorial(k) for k in range(copies + 1)) <= share:
            copies += 1
        expected[row.doc_id] = copies
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: n for i, n in expected.items() if n}


def test_columns_named_like_results_are_replaced(spark):
    docs = documents(spark, [prose(1, 30), "few words", None], ["a", "a", None])
    names = ["n_words", "kept", "host_rate", "base_failed", "best", "best_rule", "copy", "judged_url", "host", "verdict"]
    clashing = docs.select("*", *[F.lit("given").alias(n) for n in names])
    judged = judge(clashing, "source")
    assert {r.doc_id: (r.n_words, r.base_failed, r.best, r.host) for r in judged.collect()} == {
        0: (30, False, "given", "given"), 1: (2, True, "given", "given"), 2: (0, True, "given", "given")}
    assert judge(clashing.limit(0), "source").count() == 0
    rules = spark.createDataFrame([("test", "/", "block")], "host string, path string, verdict string")
    row = judge_urls(clashing.limit(1).withColumn("url", F.lit("http://a.test/x")), rules).first()
    assert (row.host, row.verdict, row.best, row.best_rule, row.judged_url) == ("a.test", "block", "given", "given", "given")
    mixed = mix(clashing, source_rates(clashing), copy="copy")
    assert mixed.columns.count("copy") == 1 and mixed.where("copy < 1").count() == 0
