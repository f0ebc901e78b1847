"""Exact ranked search of texts through bit-sliced Bloom signatures.

The index cuts documents into blocks of similar length. A document's signature
has a few bits set for each of its terms and for each step of a term's
frequency, and a block keeps its signatures sliced: one bitmap over the block's
documents for each signature bit. The bitmaps of a term's bits, joined by AND,
show every document that may hold the term that often, and some more. So the
weighted sum of a query's bitmaps is an upper bound of each document's score.

A search first scores the documents with the highest bounds exactly. Their
scores are a floor that a document must reach to be in the result; whatever has
a lower bound can't and is left out. All others are scored exactly, from their
texts, so the result doesn't depend on the signatures.

Terms are runs of ASCII letters and digits and of all other non-ASCII
characters; only A-Z are lower-cased. With N documents holding any term, L terms
in all of them, df documents holding a term, and n terms in a document, of which
tf are that term, the term's weight is w = floor(1000 ln((2N + 2) / (2df + 1)))
and the document's length factor m = 50 + 50nN div L. A document scores the sum
of w * (10^9 tf div (1000tf + 20m)) over the query's distinct terms.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.common import read_table, staged
from eventlake.operators.topk import top_k_per_group

TOP = 50
STEPS = np.array([1, 2, 3, 4, 5, 6, 8, 11, 16, 23, 32, 64, 128, 256, 1024])  # of a term's frequency that signatures tell apart
BITS_PER_ENTRY, BITS_SET = 12, 4
BLOCK_ENTRIES, BLOCK_DOCUMENTS = 2**20, 2048
BATCH_TERMS, KEPT_TERMS = 2**20, 2**20
QUERY_CHARS = 2**16  # of queries that are searched for at once
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of `text`, in order, as UTF-8."""
    return (text or "").encode().translate(_LETTERS).split()


def length_factor(n, n_documents: int, n_terms: int):
    return 50 + 50 * n * n_documents // max(n_terms, 1)


def term_score(weight, tf, factor):
    return weight * (10**9 * tf // (1000 * tf + 20 * factor))


def _hash(term: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(term) >> 1


def places(hashes: np.ndarray, steps: np.ndarray, width: int) -> np.ndarray:
    """The signature bits of terms at frequency steps, one row of `BITS_SET` for each."""
    mixed = (hashes.astype(np.uint64) + steps.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    low, high = mixed >> np.uint64(40), (mixed >> np.uint64(8)) & np.uint64(0xFFFFFFFF) | np.uint64(1)
    return ((low[:, None] + np.arange(BITS_SET, dtype=np.uint64) * high[:, None]) % np.uint64(width)).astype(np.int64)


class Waiting(NamedTuple):
    """Documents of similar length that wait for their block."""

    keys: list
    lengths: list[int]
    entries: list[np.ndarray]  # of each document: hashes and steps


INDEX_ROW = "lengths array<long>, width int, slices binary, term binary, documents long"


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write and read back the index of `docs`: blocks of signatures, and how many documents hold each term.

    Documents without terms aren't in it. Null keys are kept.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["keys", *(column.split()[0] for column in INDEX_ROW.split(", "))]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = pa.null()
        classes: dict[int, Waiting] = defaultdict(lambda: Waiting([], [], []))
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        hashes, holders = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def row_types() -> list:
            return [pa.list_(key_type), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.int64()]

        def block(size: int) -> pa.RecordBatch:
            held, width = classes.pop(size), size * BITS_PER_ENTRY
            bits = np.zeros((width, -(-len(held.keys) // 8) * 8), bool)
            entries = np.concatenate(held.entries, axis=1)
            document = np.repeat(np.arange(len(held.keys)), [e.shape[1] for e in held.entries])
            bits[places(*entries, width), document[:, None]] = True
            values = [[held.keys], [held.lengths], [width], [np.packbits(bits, axis=1).tobytes()], [None], [None]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, row_types(), strict=True)], names)

        def counts() -> pa.RecordBatch:
            none = [None] * len(numbers)
            values = [none, none, none, none, list(numbers), holders[:len(numbers)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, row_types(), strict=True)], names)

        def add(keys: list, sizes: list[int], found: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal hashes, holders, numbers
            known = len(numbers)
            number = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
            new = list(numbers)[known:] if len(numbers) > known else []
            hashes = np.append(hashes, np.array([_hash(t) for t in new], np.int64))
            holders = np.append(holders, np.zeros(len(new), np.int64))
            held, tf = np.unique(np.repeat(np.arange(len(keys)), sizes) * len(numbers) + number, return_counts=True)
            document, number = np.divmod(held, len(numbers))
            holders += np.bincount(number, minlength=len(holders))
            n_steps = np.searchsorted(STEPS, tf, side="right")
            step = np.arange(n_steps.sum()) - np.repeat(np.cumsum(n_steps) - n_steps, n_steps)
            entries = np.stack([np.repeat(hashes[number], n_steps), step])
            ends = np.cumsum(np.bincount(document, n_steps, len(keys)).astype(np.int64))
            for name, n, lo, hi in zip(keys, sizes, np.append(0, ends), ends):
                size = 1 << max(4, int(hi - lo - 1).bit_length())
                waiting = classes[size]
                waiting.keys.append(name)
                waiting.lengths.append(n)
                waiting.entries.append(entries[:, lo:hi].copy())
                if len(waiting.keys) >= min(BLOCK_DOCUMENTS, max(1, BLOCK_ENTRIES // size)):
                    yield block(size)
            if len(numbers) > KEPT_TERMS:
                yield counts()
                numbers = defaultdict(count().__next__)
                hashes, holders = np.zeros(0, np.int64), np.zeros(0, np.int64)

        keys, sizes, found = [], [], []
        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if held := terms(body.as_py()):
                    keys.append(name)
                    sizes.append(len(held))
                    found += held
                if len(found) > BATCH_TERMS:
                    yield from add(keys, sizes, found)
                    keys, sizes, found = [], [], []
        if keys:
            yield from add(keys, sizes, found)
        for size in list(classes):
            yield block(size)
        if numbers:
            yield counts()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return staged(rows.mapInArrow(index, f"keys array<{kind}>, {INDEX_ROW}"), "signature-index")


class Queries(NamedTuple):
    """A bounded set of queries and what the corpus says of their terms."""

    ids: list
    terms: list[list[int]]  # places in `words` of each query's distinct terms
    words: list[bytes]
    weights: np.ndarray
    n_documents: int
    n_terms: int


def weigh(rows: list, index: DataFrame) -> Queries:
    """Queries of (id, text) rows; those that repeat an id are one query with the terms of all."""
    held = defaultdict(dict)
    for name, text in rows:
        held[name].update(dict.fromkeys(terms(text)))
    words = list({t for of_query in held.values() for t in of_query})
    spark = index.sparkSession
    total = index.where("term IS NULL").agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n))).first()
    n_documents, n_terms = total[0] or 0, total[1] or 0
    wanted = spark.createDataFrame([(bytearray(w),) for w in words], "term binary")
    df = {bytes(r[0]): r[1] for r in index.where("term IS NOT NULL").select("term", "documents").join(F.broadcast(wanted), "term")
          .groupBy("term").agg(F.sum("documents")).collect()}
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[w] + 1))) if w in df else 0 for w in words]
    place = {w: i for i, w in enumerate(words)}
    return Queries(list(held), [[place[t] for t in of_query] for of_query in held.values()], words, np.array(weights, np.int64), n_documents, n_terms)


def upper_bounds(queries: Queries, hashes: np.ndarray, lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
    """No document of a block scores more than this: one row for each query, one column for each document."""
    bitmaps = np.frombuffer(slices, np.uint8).reshape(width, -1)
    factor = length_factor(lengths, queries.n_documents, queries.n_terms)
    # The most a term can give a document whose frequency is below the next step.
    most = [term_score(1, np.minimum(top, lengths), factor) for top in [*(STEPS[1:] - 1), np.iinfo(np.int32).max]]
    bounds = np.zeros((len(queries.ids), len(lengths)), np.int64)
    of_term = np.zeros((len(hashes), len(lengths)), np.int64)
    rows, holding = np.arange(len(hashes)), None
    for step in range(len(STEPS)):
        found = np.bitwise_and.reduce(bitmaps[places(hashes[rows], np.full(len(rows), step), width)], axis=1)
        holding = found if holding is None else found & holding
        some = holding.any(axis=1)
        rows, holding = rows[some], holding[some]
        if not len(rows):
            break
        more = most[step] - (most[step - 1] if step else 0)
        of_term[rows] += np.unpackbits(holding, axis=1, count=len(lengths)) * more
    of_term *= queries.weights[:, None]
    for i, held in enumerate(queries.terms):
        bounds[i] = of_term[held].sum(axis=0)
    return bounds


def _bounded(index: DataFrame, queries: Queries, floors: np.ndarray | None, k: int) -> DataFrame:
    """Rows (query, key, bound) of documents whose bound reaches the query's floor.

    Without floors, each task gives at least its `k` highest bounds of each query.
    """
    kind = index.schema["keys"].dataType.elementType.simpleString()
    hashes = np.array([_hash(w) for w in queries.words], np.int64)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest = np.zeros((len(queries.ids), k), np.int64)  # that this task has seen, if there are no floors
        for batch in batches:
            for i in range(batch.num_rows):
                keys, lengths, width, slices = (batch.column(c)[i] for c in range(4))
                bounds = upper_bounds(queries, hashes, np.array(lengths.as_py()), width.as_py(), slices.as_py())
                if floors is None:
                    highest = np.sort(np.concatenate([highest, bounds], axis=1), axis=1)[:, -k:]
                    keep = bounds >= np.maximum(highest[:, :1], 1)
                else:
                    keep = bounds >= floors[:, None]
                query, document = np.nonzero(keep)
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), keys.values.take(pa.array(document)), pa.array(bounds[keep])],
                                                 ["query", "key", "bound"])

    return index.where("term IS NULL").select("keys", "lengths", "width", "slices").mapInArrow(bound, f"query int, key {kind}, bound long")


def _scored(docs: DataFrame, wanted: DataFrame, queries: Queries, key: str, text: str) -> DataFrame:
    """Exact scores above 0 of the wanted pairs (query, key)."""
    kind = docs.schema[key].dataType.simpleString()
    weights = queries.weights.tolist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, body, asked in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tf = Counter(terms(body))
                factor = length_factor(tf.total(), queries.n_documents, queries.n_terms)
                for query in asked:
                    total = sum(term_score(weights[t], tf[queries.words[t]], factor) for t in queries.terms[query] if queries.words[t] in tf)
                    if total > 0:
                        found.append((query, name, total))
            if found:
                columns = zip(zip(*found, strict=True), [pa.int32(), batch.schema.field(0).type, pa.int64()], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["query", "key", "score"])

    by_key = staged(wanted.groupBy("key").agg(F.collect_set("query").alias("asked")), "search-candidates")
    rows = docs.select(F.col(key).alias("found_key"), F.col(text).alias("text"))
    rows = rows.join(by_key, F.col("found_key").eqNullSafe(F.col("key"))).select("found_key", "text", "asked")
    return staged(rows.mapInArrow(score, f"query int, key {kind}, score long"), "search-scores")


def search(docs: DataFrame, queries: DataFrame, index: DataFrame | None = None, k: int = TOP, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The `k` documents with the highest scores above 0 for each query: `query_key`, rank, `key`, score.

    Equal scores rank by ascending key. Queries are taken in groups of bounded
    size. Rows that repeat a query's id are one query with the terms of all of
    them. Documents that repeat a key are ranked each on their own. `index` is
    what `build_index` gives for `docs`; by default it is built here.
    """
    spark = docs.sparkSession
    if index is None:
        index = build_index(docs, key, text)
    query_type, key_type = queries.schema[query_key], docs.schema[key].dataType
    asked = queries.select(F.col(query_key).alias("id"), F.col(query_text).alias("text"))
    groups = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    best = [F.desc("score"), F.asc("key")]
    results = []
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        known = weigh(rows, index)
        hopeful = top_k_per_group(_bounded(index, known, None, k), ["query"], [F.desc("bound"), F.asc("key")], "key", k)
        scored = top_k_per_group(_scored(docs, hopeful, known, key, text), ["query"], best, "key", k)
        floors = np.ones(len(known.ids), np.int64)
        for row in scored.where(F.col("rank") == k).collect():
            floors[row["query"]] = row["score"]
        found = top_k_per_group(_scored(docs, _bounded(index, known, floors, k), known, key, text), ["query"], best, "key", k)
        names = spark.createDataFrame(list(enumerate(known.ids)), T.StructType([T.StructField("query", T.IntegerType()), query_type]))
        results.append(found.join(F.broadcast(names), "query").select(query_key, F.col("rank").cast("int").alias("rank"), F.col("key").alias(key), "score"))
    if not results:
        return spark.createDataFrame([], T.StructType([query_type, T.StructField("rank", T.IntegerType()), T.StructField(key, key_type),
                                                       T.StructField("score", T.LongType())]))
    every = results[0]
    for result in results[1:]:
        every = every.unionByName(result)
    return every


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that are most like each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
