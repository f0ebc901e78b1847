from itertools import combinations

import pandas as pd

from eventlake.llm.similarity_join import _describe, _shingles, first_of_each_group, link_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}


def test_components_equal_comparing_all_pairs(spark):
    texts = [t for t in ODD_TEXTS if t is None or t.isascii()]
    for seed, words in [(1, 40), (2, 200), (3, 900), (4, 7), (5, 3000)]:
        base = prose(seed, words).split()
        for changes in range(0, 12):
            copy = list(base)
            for i in range(changes):
                copy[(i + 1) * len(copy) // (changes + 1) - 1] = f"new{seed}{changes}{i}"
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
        texts.append(" ".join(base[: int(0.8 * words)]))
    texts += texts[20:25]
    assert {tuple(r) for r in link_documents(documents(spark, texts)).collect()} == components(texts)


def test_one_of_each_group_stays_with_its_columns(spark):
    text = prose(9, 50)
    docs = documents(spark, [text, None, text + " end", "", "other", text.upper(), "Other"])
    docs = docs.unionByName(docs.where("doc_id = 0").selectExpr("null doc_id", "* except (doc_id)"))
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "1", "3", "4", "None"]
    assert first_of_each_group(docs.limit(0)).count() == 0


def test_shingles_leave_a_large_batch_in_small_frames():
    batch = pd.DataFrame({"id": range(1200), "text": [f"one two three four {i}" for i in range(1200)]})
    for step in (_describe, _shingles):
        frames = list(step(iter([batch])))
        assert max(map(len, frames)) <= 500
        assert [i for frame in frames for i in frame["id"]] == list(range(1200))
