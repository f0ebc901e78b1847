"""Pack tokenized documents into training sequences of a fixed length.

Every task packs the documents of its own input split, so nothing is shuffled,
a hot source or key makes no task larger, and a lost task is simply run again.
Only documents longer than a sequence are cut. Pieces are placed from the
longest to the shortest. Each goes to the sequence that stays with the smallest
norm of what is left of its three capacities: tokens, documents, and attention
cost, which is the sum of the squared lengths.

Null and empty texts are one end-of-document token. Rows that repeat a key are
packed as often as they come; null keys are kept.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read_table
from eventlake.llm.encoding import bpe_encoder

MAX_TOKENS = 2048
MAX_DOCUMENTS = 1024
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# A task packs about 8,000 sequences at a time and takes what it can't fill well on to the next ones.
BLOCK_TOKENS = 2**24
WELL_FILLED = 0.99
WEIGHTS = np.array([1.0, 0.01, 0.01])  # of the capacities in the norm: first of all, fill up with tokens


class Piece(NamedTuple):
    key: object
    piece: int
    start: int
    length: int
    tokens: bytes
    document: int


def cut(key: object, tokens: bytes, max_tokens: int, document: int) -> Iterator[Piece]:
    """Pieces of one document; all but the first are of full length."""
    n = len(tokens) // 4
    start, length = 0, (n - 1) % max_tokens + 1
    for i in range(-(-n // max_tokens)):
        yield Piece(key, i, start, length, tokens[4 * start:4 * (start + length)], document)
        start, length = start + length, max_tokens


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: float) -> np.ndarray:
    """The sequence number, from 0, of each piece; pieces are taken from the longest to the shortest.

    Pieces of one length need the same of every sequence. So the norms are
    computed once for each length, and then only anew for sequences that took a piece.
    """
    left = np.empty((len(lengths), 3))
    placed, used = np.empty(len(lengths), np.int64), 0
    slack = 1e-9
    order = np.argsort(-lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        length = int(lengths[same[0]])
        need = np.array([length / max_tokens, 1 / max_documents, length**2 / max_attention])
        after = left[:used] - need
        fits = np.flatnonzero(after.min(axis=1) >= -slack)
        norms = after[fits]**2 @ WEIGHTS
        # No more sequences than pieces can be chosen. Sorted, the list is a heap.
        heap = [(norms[i], fits[i]) for i in np.argsort(norms, kind="stable")[:len(same)]]
        for piece in same:
            if heap:
                at = heap[0][1]
            else:
                at, used = used, used + 1
                left[at] = 1
                heap.append((0.0, at))
            placed[piece] = at
            left[at] -= need
            rest = left[at] - need
            if rest.min() >= -slack:
                heapq.heapreplace(heap, (rest**2 @ WEIGHTS, at))
            else:
                heapq.heappop(heap)
    return placed


def _packer(vocabulary: str, max_tokens: int, max_documents: int, max_attention: float):
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = bpe_encoder(vocabulary)
        next_id = next_document = TaskContext.get().partitionId() << 40
        waiting: list[Piece] = []
        size = 0
        kind = None

        def settle(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, next_id
            lengths = np.array([p.length for p in waiting], np.int64)
            placed = best_fit(lengths, max_tokens, max_documents, max_attention)
            filled = np.bincount(placed, lengths)
            done = (filled >= WELL_FILLED * max_tokens) | last
            # Pieces that hardly fit together would pile up, so at most half a block waits, the worst filled.
            worst = np.argsort(filled, kind="stable")
            done[worst[np.cumsum(filled[worst]) > BLOCK_TOKENS / 2]] = True
            order = np.argsort(placed, kind="stable")
            order = order[done[placed[order]]]
            sequence = placed[order]
            before = np.cumsum(lengths[order]) - lengths[order]
            starts = np.flatnonzero(np.diff(sequence, prepend=-1))
            offset = before - np.repeat(before[starts], np.diff(np.append(starts, len(order))))
            for i in range(0, len(order), 2000):
                some = [waiting[j] for j in order[i:i + 2000]]
                keys, pieces, begins, sizes, tokens, documents = zip(*some, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, kind), pa.array(pieces, pa.int32()), pa.array(begins, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(tokens, pa.binary()), pa.array(next_id + sequence[i:i + 2000]), pa.array(offset[i:i + 2000]),
                     pa.array(documents, pa.int64())],
                    ["key", "piece", "start", "length", "tokens", "sequence_id", "offset", "document"])
            next_id += len(filled)
            waiting = [p for p, at in zip(waiting, placed, strict=True) if not done[at]]

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = encode(text.as_py() or "") + end
                waiting.extend(cut(key, tokens, max_tokens, next_document))
                next_document += 1
                size += len(tokens) // 4
                if size >= BLOCK_TOKENS:
                    yield from settle(last=False)
                    size = sum(p.length for p in waiting)
        if waiting:
            yield from settle(last=True)

    return pack


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", max_tokens: int = MAX_TOKENS,
                   max_documents: int = MAX_DOCUMENTS, max_attention: float | None = None) -> DataFrame:
    """One row for each piece of a document: `key`, piece, start, length, tokens, sequence_id, offset, document.

    `tokens` holds the piece's ids as unsigned 32-bit little-endian numbers. A
    sequence is its pieces' tokens by offset, without gaps. `document` numbers
    the rows of `docs`, so that pieces of rows with the same key can be told apart. `vocabulary` is a
    file of BPE ranks that every executor can open. `max_attention` bounds the
    sum of squared piece lengths, by default to that of one full piece.
    """
    kind = docs.schema[key].dataType.simpleString()
    pack = _packer(vocabulary, max_tokens, max_documents, max_attention or float(max_tokens)**2)
    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        pack, f"key {kind}, piece int, start long, length long, tokens binary, sequence_id long, offset long, document long")
    return packed.withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
