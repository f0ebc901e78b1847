"""Score documents for toxicity by their nearest labelled examples.

A document's vector has two parts, each of a fixed share of its length. One is
the TF-IDF vector of its whole text over the words of the examples. The other
weights up what tells toxic texts apart: words and word beginnings, which stand
in for stems in any language, that toxic examples hold significantly more often
than others. Documents without such a feature share one mark in its place.
Document frequencies come from the whole corpus. The nearest examples by exact
cosine vote, the closer the more, and a small prior pulls thin evidence towards
the overall rate, so that a score is an estimated probability. An exact copy of an example has that example as its evidence.

The examples lie in an inverted index in blocks. Each feature knows its highest
weight in every block, which bounds the cosine of all examples there. The
blocks of the highest bounds are scored first, then all others that can still
matter.

The telling features are learned from a sample of the labelled rows,
`max_examples` on average, and `max_indexed` of these are searched. Null and
empty texts, and all others without a known word, get the toxic share of the
examples without a telling feature and no evidence. Without any examples every
score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read_table, staged

MAX_EXAMPLES = 20_000
MAX_INDEXED = 2_000
MAX_FEATURES = 5_000
MIN_EXAMPLES_WITH_FEATURE = 5
MIN_G2 = 25.0  # of the log-likelihood ratio test: chance gives less than one such feature in a million
BEGINNINGS = (4, 5, 6)
TELLING_SHARE = 0.75  # of a vector's squared length
NEIGHBOURS = 15
BLOCK = 128
FIRST_BLOCKS = 4
PRIOR = 0.3  # votes for the overall rate; an exact neighbour has one
SOFTEN = 0.1  # added to a neighbour's distance before it divides its vote
MIN_TOXIC = 0.3

_WORD = re.compile(r"\w+")


def word_counts(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


def beginnings(word: str) -> list[str]:
    return [word[:n] + "-" for n in BEGINNINGS if len(word) > n]


class Vocabulary:
    """Numbers of the known words, then of the telling features, then of the mark of texts without any of these."""

    def __init__(self, words: list[str], telling: list[str]) -> None:
        self.words = {word: i for i, word in enumerate(words)}
        self.telling = {feature: len(words) + i for i, feature in enumerate(telling)}
        self.mark = len(words) + len(telling)
        self.stems = {feature[:min(BEGINNINGS)] for feature in telling}
        # Most words need no further look.
        self.plain = {word for word in words if not self._telling_in(word)}

    def _telling_in(self, word: str) -> list[int]:
        if word[:min(BEGINNINGS)] not in self.stems:
            return []
        return [self.telling[f] for f in (word, *beginnings(word)) if f in self.telling]

    def count_texts(self, texts: pd.Series) -> np.ndarray:
        """In how many of the texts each feature occurs."""
        total, seen = np.zeros(self.mark + 1, np.int64), Counter()
        for text in texts:
            words = set(_WORD.findall((text or "").lower()))
            seen.update(words)
            telling = {i for word in words.difference(self.plain) for i in self._telling_in(word)}
            total[list(telling) or [self.mark]] += 1
        for word, n in seen.items():
            if word in self.words:
                total[self.words[word]] += n
        return total

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Sorted numbers of the features of `text` and how often each occurs; none for a text without known words."""
        counts = word_counts(text)
        found = dict(zip(map(self.words.get, counts), counts.values(), strict=True))
        found.pop(None, None)
        telling: dict[int, int] = {}
        for word in set(counts).difference(self.plain):
            for i in self._telling_in(word):
                telling[i] = telling.get(i, 0) + counts[word]
        if found or telling:
            found |= telling or {self.mark: 1}
        ids = np.fromiter(found, np.int64, len(found))
        order = np.argsort(ids)
        return ids[order], np.fromiter(found.values(), np.int64, len(found))[order]


def _count_by_label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = word_counts(text)
            counts[toxic].update(set(words).union(*map(beginnings, words)))
        both = set(counts[0]) | set(counts[1])
        yield pd.DataFrame({"feature": list(both), "clean": [counts[0][f] for f in both], "toxic": [counts[1][f] for f in both]})


def choose_examples(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_examples: int) -> DataFrame:
    """About `max_examples` labelled texts (text, toxic), chosen by a hash of their key, one for each key."""
    known = staged(labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
                   .groupBy(F.col(key).alias("example")).agg(F.max(label).cast("int").alias("toxic")), "labels")
    share = max_examples / max(known.count(), max_examples)
    chosen = known.where(F.pmod(F.xxhash64("example"), F.lit(2**20)) < share * 2**20)
    # At most about max_examples rows, so always small enough to send to every task.
    texts = docs.select(F.col(key).alias("example"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "example")
    return staged(texts.groupBy("example").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")), "examples")


def toxic_features(examples: DataFrame) -> list[str]:
    """Features that toxic examples hold significantly more often than clean ones, the most telling first."""
    sizes = examples.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not all(sizes):
        return []
    share = sizes[0] / sum(sizes)
    counts = examples.select("text", "toxic").mapInPandas(_count_by_label, "feature string, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n = F.col("clean") + F.col("toxic")
    g2 = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0.0))
    telling = counts.where((n >= MIN_EXAMPLES_WITH_FEATURE) & (F.col("toxic") > share * n)).withColumn("g2", g2).where(F.col("g2") >= MIN_G2)
    return [row.feature for row in telling.orderBy(F.desc("g2"), "feature").limit(MAX_FEATURES).select("feature").collect()]


def words_of(examples: DataFrame) -> list[str]:
    """The different words of the examples' texts."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"word": list(set().union(*map(word_counts, batch["text"])))}, dtype=object)

    return sorted(examples.select("text").mapInPandas(find, "word string").distinct().toArrow()["word"].to_pylist())


def inverse_frequencies(docs: DataFrame, text: str, known) -> np.ndarray:
    """Inverse document frequency over all of `docs` of every feature of `known`, a broadcast vocabulary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(known.value.mark + 1, np.int64), 0
        for batch in batches:
            n += len(batch)
            total += known.value.count_texts(batch["text"])
        found = np.flatnonzero(total)
        yield pd.DataFrame({"feature": np.append(found, -1), "n": np.append(total[found], n)})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())  # at most one row for each feature
    frequency = np.zeros(known.value.mark + 2)
    frequency[rows["feature"].to_numpy()] = rows["n"].to_numpy()  # the number of documents comes last
    return np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from `starts` to before `ends`, one range after the other."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Examples:
    """Block-max inverted index of labelled vectors; examples with equal vectors are one entry.

    `vectors` are sorted feature numbers with their counts, `idf` the weight of each
    feature. Those from `first_telling` on, the last of which is the mark of vectors
    without any other of them, make up `TELLING_SHARE` of a vector's squared length.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], toxic: list[int], keys: list, idf: np.ndarray,
                 first_telling: int) -> None:
        self.idf, self.first_telling = idf, first_telling
        self.rate = sum(toxic) / max(len(toxic), 1)
        plain = [label for (ids, _), label in zip(vectors, toxic, strict=True) if not len(ids) or ids[-1] == len(idf) - 1]
        # The share of examples without telling features, with one example's worth of the overall rate.
        self.without = (sum(plain) + self.rate) / (len(plain) + 1)
        entries: dict[tuple, list] = {}
        for (ids, counts), label, key in zip(vectors, toxic, keys, strict=True):
            if len(ids):
                entry = entries.setdefault((ids.tobytes(), counts.tobytes()), [0, 0, key, ids, counts])
                entry[0] += 1
                entry[1] += label
                entry[2] = min(entry[2], key)
        # Entries with the same telling features and the same most frequent word lie together, which keeps the bounds tight.
        order = sorted(entries.values(), key=lambda e: (*self._leading(e[3], e[4]), e[2]))
        self.n, self.toxic = np.array([e[0] for e in order], float), np.array([e[1] for e in order], float)
        self.keys = [e[2] for e in order]

        weighted = [self.weigh(e[3], e[4]) for e in order]
        feature = np.concatenate([np.empty(0, np.int64), *(e[3] for e in order)])
        entry = np.repeat(np.arange(len(order)), [len(e[3]) for e in order])
        by_feature = np.argsort(feature, kind="stable")
        feature, self.entry = feature[by_feature], entry[by_feature]
        self.weight = np.concatenate([np.empty(0), *weighted])[by_feature]
        # One part for each feature and block that holds it: where its postings begin, and the highest weight there.
        block = self.entry // BLOCK
        begins = np.flatnonzero(np.diff(feature, prepend=-1) | np.diff(block, prepend=-1))
        self.block, self.postings_from = block[begins], np.append(begins, len(feature))
        self.most = np.maximum.reduceat(self.weight, begins) if len(begins) else np.empty(0)
        self.parts_from = np.searchsorted(feature[begins], np.arange(len(idf) + 1))

    def _leading(self, ids: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
        """The rarest telling feature and the most frequent word of a vector."""
        at = np.searchsorted(ids, self.first_telling)
        return (int(ids[at:][np.argmax(self.idf[ids[at:]])]) if at < len(ids) else -1), (int(ids[:at][np.argmax(counts[:at])]) if at else -1)

    def weigh(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weights of a vector's features, of length 1."""
        weights = (1 + np.log(counts)) * self.idf[ids]
        at = np.searchsorted(ids, self.first_telling)
        for part, share in ((weights[:at], 1 - TELLING_SHARE), (weights[at:], TELLING_SHARE)):
            if len(part):
                part *= np.sqrt(share) / np.linalg.norm(part)
        return weights / np.linalg.norm(weights)

    def nearest(self, ids: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Entries with the `k` highest cosines above 0, and these; of equal ones those that come first."""
        starts, ends = self.parts_from[ids], self.parts_from[ids + 1]
        parts, weights = _ranges(starts, ends), np.repeat(weights, ends - starts)
        blocks = self.block[parts]
        bounds = np.bincount(blocks, weights * self.most[parts], minlength=-(-len(self.n) // BLOCK))

        def cosines_in(chosen: np.ndarray) -> np.ndarray:
            here = chosen[blocks]
            starts, ends = self.postings_from[parts[here]], self.postings_from[parts[here] + 1]
            postings = _ranges(starts, ends)
            return np.bincount(self.entry[postings], np.repeat(weights[here], ends - starts) * self.weight[postings], minlength=len(self.n))

        def kth(cosines: np.ndarray) -> float:
            return np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0

        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        cosines = cosines_in(first)
        cosines += cosines_in(~first & (bounds > 0) & (bounds >= kth(cosines) - 1e-8))
        entries = np.flatnonzero((cosines > 0) & (cosines >= kth(cosines) - 1e-8))
        best = entries[np.lexsort((entries, -cosines[entries].round(9)))][:k]
        return best, cosines[best]

    def score(self, ids: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """Estimated probability that a text is toxic, and the keys of the three nearest examples."""
        if not len(ids) or not len(self.n):
            return self.without, []
        entries, cosines = self.nearest(ids, self.weigh(ids, counts))
        votes = self.n[entries] * SOFTEN / (1 - np.minimum(cosines, 1) + SOFTEN)
        share = self.toxic[entries] / self.n[entries]
        return float((votes @ share + PRIOR * self.rate) / (votes.sum() + PRIOR)), [self.keys[e] for e in entries[:3]]


def toxicity_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                    max_examples: int = MAX_EXAMPLES, max_indexed: int = MAX_INDEXED) -> Callable:
    """A function from a text column to a struct of score (0 to 1) and evidence, the keys of the nearest examples."""
    context = docs.sparkSession.sparkContext
    examples = choose_examples(docs, labels, key, text, label, max_examples)
    share = max_indexed / max(examples.count(), max_indexed)
    indexed = examples.where(F.pmod(F.xxhash64("example", F.lit("indexed")), F.lit(2**20)) < share * 2**20)
    # The examples are a sample of bounded size, so their words and vectors are too.
    known = context.broadcast(Vocabulary(words_of(indexed), toxic_features(examples)))
    idf = inverse_frequencies(docs, text, known)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [known.value.features(one) for one in batch["text"]]
            yield pd.DataFrame({"example": batch["example"], "toxic": batch["toxic"], "ids": [f[0] for f in found], "counts": [f[1] for f in found]})

    kind = docs.schema[key].dataType.simpleString()
    rows = indexed.mapInPandas(describe, f"example {kind}, toxic int, ids array<long>, counts array<long>").toArrow()
    vectors = [tuple(np.asarray(part.values, np.int64) for part in pair) for pair in zip(rows["ids"], rows["counts"], strict=True)]
    index = context.broadcast(Examples(vectors, rows["toxic"].to_pylist(), rows["example"].to_pylist(), idf, len(known.value.words)))

    @F.pandas_udf(f"score double, evidence array<{kind}>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.value.score(*known.value.features(one)) for one in texts], columns=["score", "evidence"])

    return score


def keep_clean(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the rows whose text scores `MIN_TOXIC` or more."""
    score = toxicity_scorer(docs, labels, key, text)
    return docs.where(score(F.col(text))["score"] < MIN_TOXIC)


def is_held_out(key: str = "doc_id"):
    """True for the quarter of documents whose labels are kept for evaluation."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    scored = docs.select("doc_id", toxicity_scorer(docs, labels)(F.col("text")).alias("found"))
    return scored.select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "found.score",
        (F.col("found.score") >= MIN_TOXIC).cast("int").alias("predicted"), "found.evidence")
