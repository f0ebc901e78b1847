"""Align the tokens that two tokenizers cut the same texts into, and count which ids meet.

Where a token of each tokenizer ends at the same byte, a group of tokens ends.
Tokens whose byte ranges overlap are linked. How many documents hold a pair of
ids linked is counted over the whole corpus, by sorted runs on shared storage:

1. Every task encodes its documents. After each few million characters it writes
   a run: the distinct pairs of ids, cut by the first id into radix parts and
   sorted, with the number of documents that hold them, compressed by
   Zstandard. What each document holds is written beside it.
2. The runs of each radix part are merged through a heap, a bounded number at a
   time. Equal pairs meet there and are added up. As pairs are in order of the
   first id, the highest count of each first id is known when its pairs end.
3. The parts of each run stream past the merged counts and take theirs, and each
   run's documents stream past what their run took.

A frequent pair is one entry in each run, so no id, source or group of copies
makes a task larger. Merged counts are bounded by the vocabularies, all else by
the size of a run.

Both tokenizers are taken to never join text across a single space between two
other characters, which holds for byte-level BPE and for pieces that have their
space mark in front. So parts of text that have been met before needn't be
encoded again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read_table, staged

RADIX_PARTS = 256
RUN_CHARS = 2**23
KEPT_CHARS = 2**25  # of parts of text that a task keeps the tokens of
NEW_CHARS = 2**18  # of parts of text that are encoded together
FAN_IN = 128
_CUT = re.compile(r"(?<=\S)(?= \S)")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how byte-level BPE splits text first


class Aligned(NamedTuple):
    """The tokens of some parts of text, by both tokenizers; a part whose bytes a tokenizer doesn't keep has none."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes | None]  # a1,a2|b1;a3|b2,b3; with None for a part without tokens
    links: np.ndarray  # pairs of ids, the first id in the upper 32 bits, part after part


def align(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, part_ends: np.ndarray) -> Aligned:
    """Groups and links of two token lists that cover the same bytes, and where tokens of both end with each part."""
    # Between two neighbouring token ends, whichever side they are of, lies one link.
    ends = np.union1d(a_ends, b_ends)
    links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
    group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)

    # Tokens in the order they are written: by group, those of a first.
    group = np.concatenate([np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)])
    order = np.argsort(group, kind="stable")
    last = np.concatenate([np.isin(a_ends, group_ends), np.isin(b_ends, group_ends)])[order]
    of_b = order >= len(a)
    marks = np.where(last, np.where(of_b, ";", "|"), ",").tolist()
    written = "".join([f"{i}{mark}" for i, mark in zip(np.concatenate([a, b])[order].tolist(), marks, strict=True)])

    n_a, n_b, n_groups, n_links = (np.diff(np.searchsorted(e, part_ends, "right"), prepend=0) for e in (a_ends, b_ends, group_ends, ends))
    groups, at = written.encode().split(b";"), 0
    of_part = []
    for n in n_groups.tolist():
        of_part.append(b";".join(groups[at:at + n]) + b";")
        at += n
    return Aligned(n_a, n_b, n_groups, n_links, of_part, links)


class Tokenizers:
    """A byte-level BPE vocabulary of ranks (a) and a piece model (b), over a text with a space before it."""

    def __init__(self, ranks: str, model: str) -> None:
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ids, special_tokens={})
        self.a_bytes = {rank: token for token, rank in ids.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=model)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)

    def align(self, parts: list[str]) -> Aligned:
        """The tokens of each part, which starts with a space."""
        a = [self.a.encode_ordinary(part) for part in parts]
        b = self.b.encode([part[1:] for part in parts], num_threads=1)
        kept = [b"".join([self.a_bytes[i] for i in x]) == part.encode() == b"".join([self.b_bytes[i] for i in y])
                for part, x, y in zip(parts, a, b, strict=True)]
        a_ids, b_ids = (np.array([i for ids, k in zip(side, kept, strict=True) if k for i in ids], np.int64) for side in (a, b))
        sizes = np.array([len(part.encode()) for part, k in zip(parts, kept, strict=True) if k], np.int64)
        found = align(a_ids, b_ids, np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]), np.cumsum(sizes))
        if all(kept):
            return found
        groups, at = iter(found.groups), np.flatnonzero(kept)
        numbers = np.zeros((4, len(parts)), np.int64)
        numbers[:, at] = found[:4]
        return Aligned(*numbers, [next(groups) if k else None for k in kept], found.links)


@cache
def tokenizers(ranks: str, model: str) -> Tokenizers:
    """One for each Python worker."""
    return Tokenizers(ranks, model)


def _pack(*arrays: np.ndarray) -> bytes:
    import zstandard

    return zstandard.compress(b"".join(len(a).to_bytes(8, "little") + a.astype("<i8").tobytes() for a in arrays), 1)


def _unpack(data: bytes) -> list[np.ndarray]:
    import zstandard

    body, at, arrays = zstandard.decompress(data), 0, []
    while at < len(body):
        end = at + 8 + 8 * int.from_bytes(body[at:at + 8], "little")
        arrays.append(np.frombuffer(body[at + 8:end], "<i8"))
        at = end
    return arrays


class Run:
    """Documents whose pairs are sorted and written together."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.tokenizers = tokenizers
        self.forget()
        self.clear()

    def forget(self) -> None:
        """Drop the parts of text met so far; only between runs."""
        self.numbers: dict[str, int] = {}
        self.new: list[str] = []  # the last parts met, not encoded yet
        self.new_chars = self.kept_chars = 0
        self.groups: list[bytes | None] = []
        self.counts = [array("q") for _ in range(4)]  # n_a, n_b, n_groups and n_links of each part
        self.links = array("q")

    def clear(self) -> None:
        self.keys, self.places, self.chars = [], [], 0

    def add(self, key: object, text: str | None) -> None:
        parts = _CUT.split(" " + text) if text else []
        if new := list(set(parts).difference(self.numbers)):
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            self.new += new
            self.new_chars += sum(map(len, new))
            if self.new_chars >= NEW_CHARS:
                self.encode()
        self.keys.append(key)
        self.places.append(np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts)))
        self.chars += len(text or "")

    def encode(self) -> None:
        """Encode the new parts, many in one call, as each call costs as much as hundreds of words."""
        if self.new:
            found = self.tokenizers.align(self.new)
            for kept, some in zip([*self.counts, self.links], [*found[:4], found.links], strict=True):
                kept.frombytes(some.astype(np.int64).tobytes())
            self.groups += found.groups
        self.kept_chars += self.new_chars
        self.new, self.new_chars = [], 0

    def finish(self, radix_parts: int) -> tuple[dict[int, bytes], dict[str, list], list[str], bytes]:
        """Sorted pairs by radix part; the documents' numbers and digests; and which pairs each document holds how often."""
        self.encode()
        digests = []
        for i, place in enumerate(self.places):
            groups = [self.groups[p] for p in place.tolist()]
            if None in groups:
                self.places[i], groups = place[:0], []
            digests.append(hashlib.sha256(b"".join(groups)[:-1]).hexdigest() if groups else "")

        sizes = np.array([len(p) for p in self.places])
        used, place = np.unique(np.concatenate(self.places), return_inverse=True)
        document = np.repeat(np.arange(len(sizes)), sizes)
        counts = [np.array(c, np.int64) for c in self.counts]

        def total(of_part: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(of_part[used][place]))
            ends = np.cumsum(sizes)
            return sums[ends] - sums[ends - sizes]

        numbers = dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(total, counts), strict=True))

        # Pairs by radix part, then by first and second id.
        link_counts = counts[3][used]
        firsts = np.cumsum(link_counts) - link_counts
        starts = (np.cumsum(counts[3]) - counts[3])[used]
        links = np.array(self.links, np.int64)[np.repeat(starts - firsts, link_counts) + np.arange(link_counts.sum())]
        pairs, link = np.unique(links, return_inverse=True)
        part = (pairs >> 32) % radix_parts
        order = np.lexsort((pairs, part))
        pairs, part, link = pairs[order], part[order], np.argsort(order)[link]

        # Every document's distinct pairs, with how many links each has there.
        repeats = link_counts[place]
        inside = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        held = np.repeat(document, repeats) * (len(pairs) + 1) + link[np.repeat(firsts[place], repeats) + inside]
        held, n_links = np.unique(held, return_counts=True)
        holder, pair = np.divmod(held, len(pairs) + 1)
        documents = np.bincount(pair, minlength=len(pairs))
        cuts = np.searchsorted(part, np.arange(radix_parts + 1))
        runs = {p: _pack(pairs[lo:hi], documents[lo:hi]) for p, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if lo < hi}
        return runs, numbers, digests, _pack(np.bincount(holder, minlength=len(sizes)), pair, n_links)


def merge(runs: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of sorted runs, in order, with the sums of their counts."""
    pairs, counts = array("q"), array("q")
    for some in batched(runs, FAN_IN):
        sorted_runs = [zip(*(a.tolist() for a in _unpack(run)), strict=True) for run in some] + [zip(pairs, counts, strict=True)]
        pairs, counts = array("q"), array("q")
        for pair, n in heapq.merge(*sorted_runs):
            if pairs and pairs[-1] == pair:
                counts[-1] += n
            else:
                pairs.append(pair)
                counts.append(n)
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def highest(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pair's count is the highest of its first id."""
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    return counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(pairs))))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows of sorted batches by their first column; one batch is held at a time."""
    from itertools import groupby

    rows = (row for batch in batches for row in batch.to_pylist())
    yield from groupby(rows, lambda row: next(iter(row.values())))


RUN_ROW = "run long, radix int, data binary"


def written_runs(docs: DataFrame, ranks: str, model: str, key: str = "doc_id", text: str = "text", radix_parts: int = RADIX_PARTS,
                 run_chars: int = RUN_CHARS) -> DataFrame:
    """Encode all documents and write their runs. A row with a radix holds pairs, one without holds documents."""
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, number, key_type = Run(tokenizers(ranks, model)), TaskContext.get().partitionId() << 32, pa.null()

        def finish() -> pa.RecordBatch:
            nonlocal number
            runs, numbers, digests, held = run.finish(radix_parts)
            empty = [None] * len(runs)
            made = pa.RecordBatch.from_arrays(
                [pa.array([number] * (len(runs) + 1), pa.int64()), pa.array([*runs, None], pa.int32()), pa.array([*runs.values(), held], pa.binary()),
                 pa.array([*empty, run.keys], pa.list_(key_type)), *[pa.array([*empty, n.tolist()], pa.list_(pa.int64())) for n in numbers.values()],
                 pa.array([*empty, digests], pa.list_(pa.string()))],
                ["run", "radix", "data", "keys", *numbers, "groups_sha256"])
            number += 1
            run.clear()
            if run.kept_chars > KEPT_CHARS:
                run.forget()
            return made

        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                run.add(name, body.as_py())
                if run.chars >= run_chars:
                    yield finish()
        if run.keys:
            yield finish()

    lists = ", ".join(f"{n} array<long>" for n in ("n_a", "n_b", "n_groups", "n_links"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return staged(rows.mapInArrow(encode, f"{RUN_ROW}, keys array<{kind}>, {lists}, groups_sha256 array<string>"), "token-runs")


def merged_pairs(runs: DataFrame) -> DataFrame:
    """One row for each radix part of `runs`: all its pairs in order, their counts, and whether these are the highest."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for radix, rows in _groups(batches):
            pairs, counts = merge(row["data"] for row in rows)
            data = _pack(pairs, counts, highest(pairs, counts))
            yield pa.RecordBatch.from_pylist([{"radix": radix, "data": data}], pa.schema([("radix", pa.int32()), ("data", pa.binary())]))

    pairs = runs.where("radix IS NOT NULL").select("radix", "data")
    return staged(pairs.repartition("radix").sortWithinPartitions("radix").mapInArrow(count, "radix int, data binary"), "token-pairs")


def pair_counts(merged: DataFrame) -> DataFrame:
    """The table of linked ids: a, b, documents that hold them linked, and whether no other b has more with that a."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                pairs, counts, best = _unpack(data)
                yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(counts), pa.array(best == 1)],
                                                 ["a", "b", "documents", "is_best"])

    return merged.select("data").mapInArrow(rows, "a long, b long, documents long, is_best boolean")


def align_documents(runs: DataFrame, merged: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document: `key`, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    `n_best` counts links whose pair no other second id beats in documents, and
    `count_sum` adds up the documents of all links' pairs. Documents whose bytes
    a tokenizer doesn't keep, null and empty ones have no tokens. Repeated rows
    count as documents of their own.
    """
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("run", pa.int64()), ("radix", pa.int32()), ("data", pa.binary())])
        for radix, rows in _groups(batches):
            pairs, counts, best = _unpack(next(rows)["data"])  # the merged pairs sort first
            for some in batched(rows, FAN_IN):
                taken = []
                for row in some:
                    at = np.searchsorted(pairs, _unpack(row["data"])[0])
                    taken.append({"run": row["run"], "radix": radix, "data": _pack(counts[at], best[at])})
                yield pa.RecordBatch.from_pylist(taken, schema)

    parts = runs.where("radix IS NOT NULL").select("radix", "run", "data").unionByName(merged.select("radix", F.lit(None).cast("long").alias("run"), "data"))
    taken = parts.repartition("radix").sortWithinPartitions("radix", F.asc_nulls_first("run")).mapInArrow(take, RUN_ROW)

    kind = runs.schema["keys"].dataType.elementType.simpleString()
    given = ["n_a", "n_b", "n_groups", "n_links"]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        key_type = pa.null()

        def noted() -> Iterator[pa.RecordBatch]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field("keys").type.value_type
                yield batch

        for _, rows in _groups(noted()):
            contributions = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for row in rows:
                if row["radix"] is not None:
                    contributions.append(_unpack(row["data"]))
                    continue
                counts, best = (np.concatenate(c) for c in zip(*contributions, strict=True))
                sizes, pair, n_links = _unpack(row["data"])
                ends = np.cumsum(sizes)
                sums = [np.append(0, np.cumsum(of_pair[pair] * n_links)) for of_pair in (best, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], key_type), *[pa.array(row[c], pa.int64()) for c in given],
                     *[pa.array(s[ends] - s[ends - sizes]) for s in sums], pa.array(row["groups_sha256"], pa.string())],
                    ["key", *given, "n_best", "count_sum", "groups_sha256"])

    # What a run took comes before its documents.
    rows = taken.unionByName(runs.where("radix IS NULL"), allowMissingColumns=True)
    rows = rows.repartition("run").sortWithinPartitions("run", F.asc_nulls_last("radix"))
    columns = ", ".join(f"{c} long" for c in [*given, "n_best", "count_sum"])
    return rows.mapInArrow(finish, f"key {kind}, {columns}, groups_sha256 string").withColumnRenamed("key", key)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a 50k byte-level vocabulary and a 32k piece model meet in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    runs = written_runs(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                        os.path.join(folder, "piece_bpe_32k.model"))
    return align_documents(runs, merged_pairs(runs))
