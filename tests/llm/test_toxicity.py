import numpy as np

from eventlake.llm.toxicity import Examples, keep_clean, scored_documents, toxicity_scorer
from tests.conftest import tables
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_nearest_examples_equal_a_full_search():
    made = np.random.default_rng(3)
    vectors = []
    for _ in range(1500):
        ids = np.sort(made.choice(39, made.integers(0, 9), replace=False))
        ids = ids if not len(ids) or ids[-1] >= 30 else np.append(ids, 39)
        vectors.append((ids, made.integers(1, 4, len(ids))))
    index = Examples(vectors, made.integers(0, 2, 1500).tolist(), list(range(1500)), made.uniform(1, 5, 40), 30)
    whole = np.zeros((len(index.n), 40))
    for row, key in enumerate(index.keys):
        whole[row, vectors[key][0]] = index.weigh(*vectors[key])
    for ids, counts in [v for v in vectors if len(v[0])][:200]:
        weights = index.weigh(ids, counts)
        cosines = np.sort(whole[:, ids] @ weights)[::-1][:15]
        np.testing.assert_allclose(index.nearest(ids, weights)[1], cosines[cosines > 0], atol=1e-8)


def test_copies_of_examples_have_them_as_evidence(spark):
    docs = documents(spark, [prose(i % 60, 40) for i in range(120)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, toxic int")
    found = docs.select("doc_id", toxicity_scorer(docs, labels)("text")["evidence"].alias("evidence")).collect()
    assert all(r.evidence[0] == r.doc_id % 60 for r in found)


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(tables("sf0.1") + "/labels.parquet")
    rows = scored_documents(spark, tables("sf0.1")).join(labels, "doc_id").where("held_out").toPandas()
    hits = ((rows.predicted == 1) & (rows.toxic == 1)).sum()
    assert hits >= 0.8 * rows.toxic.sum() and hits >= 0.8 * rows.predicted.sum()
    assert rows.score.between(0, 1).all()
    assert abs(rows.score.mean() - rows.toxic.mean()) < 0.03  # calibrated


def test_odd_rows_stay_and_toxic_ones_go(spark):
    # Insults are made up for the test.
    texts = [*ODD_TEXTS, *(prose(i, 30) + (" grumblefool" if i % 3 == 0 else "") for i in range(90))]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 1").selectExpr("null doc_id", "* except (doc_id)"))
    labels = spark.createDataFrame([(len(ODD_TEXTS) + i, int(i % 3 == 0)) for i in range(60)] + [(None, 1), (3, None), (11, 0), (11, 0)],
                                   "doc_id long, toxic int")
    kept = keep_clean(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(
        [str(i) for i, t in enumerate(texts) if "grumblefool" not in (t or "")] + ["None"])
    assert keep_clean(docs, labels.limit(0)).count() == docs.count()
    assert keep_clean(docs.limit(0), labels).count() == 0
