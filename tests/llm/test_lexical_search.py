import math
import re
from collections import Counter

import pytest

from eventlake.llm import lexical_search
from eventlake.llm.lexical_search import benchmark_matches, search
from tests.conftest import tables
from tests.llm.rows import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    """Every document scored for every query."""
    counted = [(key, Counter(plain(text))) for key, text in docs]
    n_documents, n_terms = sum(1 for _, tf in counted if tf), sum(tf.total() for _, tf in counted)
    df = Counter(t for _, tf in counted for t in tf)
    rows = []
    for name, text in queries:
        scores = []
        for key, tf in counted:
            m = 50 + 50 * tf.total() * n_documents // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m))
                        for t in set(plain(text)) if t in tf)
            scores += [(-score, key)] if score else []
        rows += [(name, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize(("k", "query_chars", "block"), [(3, 2**20, 2048), (50, 40, 8), (1, 100, 1)])
def test_results_equal_scoring_everything(spark, monkeypatch, k, query_chars, block):
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", query_chars)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    # Copies, one word very often, one in nearly all texts, and one very long text.
    texts = [*ODD_TEXTS, *[f"the {prose(i % 40, 5 + i)} the ÉCOLE École x1" for i in range(120)], "the " * 3000, prose(7, 9000), *["the same copy"] * 9]
    queries = [("a", "THE same, copy!"), ("b", prose(7, 30)), ("c", "École"), ("d", ""), ("e", None), ("f", "missing"), (None, "x1 the the the"), ("g", texts[40])]
    asked = spark.createDataFrame([(*q, "kept") for q in queries], "item_id string, text string, query string")
    found = search(documents(spark, texts), asked, k=k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(enumerate(texts), queries, k)


def test_repeated_query_ids_are_one_query_and_empty_tables_give_nothing(spark):
    docs = documents(spark, ["one two", "two three", "four"])
    asked = spark.createDataFrame([(1, "one"), (1, "three"), (1, "one")], "item_id int, text string")
    assert [(r.rank, r.doc_id) for r in search(docs, asked).orderBy("rank").collect()] == [(1, 0), (2, 1)]
    assert search(docs.limit(0), asked).count() == search(docs, asked.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_whole_tables_equal_scoring_everything(spark, scale):
    docs, queries = ([tuple(r) for r in spark.read.parquet(f"{tables(scale)}/{name}.parquet").select(key, "text").collect()]
                     for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_matches(spark, tables(scale)).collect()), key=str) == expected(docs, queries, 50)
