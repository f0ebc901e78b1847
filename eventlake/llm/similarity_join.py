"""Link documents whose sets of five-word shingles overlap by 75 percent or more.

Texts with equal sets are one class and are compared once. To find the classes
worth comparing, the shingles' hash domain is cut into partitions, four to a
group, and every three partitions of a group give one signature: two sets that
differ in at most one partition of a group share it. Only sets of about equal
size meet, as signatures also name a size band. A partition enters with its
smallest hash, so a long text has no more signatures than a short one. Sets
that overlap by exactly 75 percent then miss each other with a probability of
about one in ten million, and closer ones with far less.

Signature groups can be large, so their pairs are not listed. First each document
is compared with the smallest one it shares a signature with. What belongs
together by then is one component, and only members of different components
still need comparing. Two such documents can only overlap enough if they share
one of their rarest shingles, which unrelated edits of one text don't. A sketch
of 192 four-bit minima, far cheaper than the sets, then drops most pairs whose
overlap doesn't come near the limit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import components, free_name, in_slices, read_table, staged

WORDS = 5
MIN_PERCENT = 75
GROUPS, PER_GROUP = 12, 4
PARTITIONS = GROUPS * PER_GROUP
# Below this size band (sets of 512 shingles) partitions of the domain would be
# nearly empty. There each takes the minimum of the whole set under its own hash.
FIRST_LARGE_BAND = 9
# A sketch holds the minima of each quarter of the hash domain under 48 hashes.
# Pairs at the limit agree in 147 of these 192 places on average, and in fewer
# than 117 with a probability of about one in a million. Quarters of small sets
# hold so few shingles that their agreement varies much more.
QUARTERS = 4
SKETCH = tuple(f"sketch{i}" for i in range(PARTITIONS * QUARTERS // 16))
MIN_AGREEING, MIN_AGREEING_SMALL, SMALL = 117, 60, 64

_random = np.random.default_rng(5)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A to Z as a to z
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACES = _random.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_OWN_HASH = _random.integers(1, 2**63, PARTITIONS, dtype=np.uint64) | np.uint64(1)
_SLOT = _random.integers(1, 2**63, (GROUPS, PER_GROUP), dtype=np.uint64)
_QUARTER_BOUNDS = np.array([i * 2**64 // QUARTERS for i in range(1, QUARTERS)], dtype=np.uint64)
_BOUNDS = np.array([i * 2**64 // PARTITIONS for i in range(PARTITIONS)], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, b, np.uint64))))
                                  for b in (_BASE, _BASE_INVERSE))
        return self.up[:n], self.down


def shingle_set(text: str | None, powers: _Powers) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of `text`, A to Z in lower case.

    Fewer than five words make one shingle; no words, or a null text, none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers.upto(len(raw))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[raw] * up, dtype=np.uint64)))
    words = _mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    n = max(len(words) - WORDS + 1, 1)
    mixed = sum(words[i:i + n] * _PLACES[i] for i in range(min(WORDS, len(words))))
    return np.unique(_mix(mixed + np.uint64(min(WORDS, len(words)))))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hashes of a sorted nonempty set under each of 48 hash functions, by quarter of the hash domain.

    An empty quarter has the highest hash. Hashes are taken in blocks to bound memory.
    """
    least = np.full((PARTITIONS, QUARTERS), 2**64 - 1, np.uint64)
    edges = [0, *np.searchsorted(shingles, _QUARTER_BOUNDS), len(shingles)]
    for quarter, (low, high) in enumerate(pairwise(edges)):
        for i in range(low, high, 4096):
            found = np.multiply.outer(_OWN_HASH, shingles[i:min(i + 4096, high)]).min(axis=1)
            least[:, quarter] = np.minimum(least[:, quarter], found)
    return least


def sketch(least: np.ndarray) -> np.ndarray:
    """Four mixed bits of each minimum, sixteen to a number."""
    bits = (_mix(least) >> np.uint64(60)).reshape(len(SKETCH), 16)
    return np.bitwise_or.reduce(bits << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=1).view(np.int64)


def signatures(shingles: np.ndarray, least_by_hash: np.ndarray) -> np.ndarray:
    """The signatures of a nonempty set of shingles, for each size band a partner may stand for."""
    n = len(shingles)
    band = n.bit_length() - 1
    out = []
    for b in [band, band - 1] if band and 3 * n <= 4 * 2**band else [band]:
        if b >= FIRST_LARGE_BAND:
            at = np.searchsorted(shingles, _BOUNDS)
            filled = at < np.append(at[1:], n)
            least = np.where(filled, shingles[np.minimum(at, n - 1)], np.uint64(0))
        else:
            least = least_by_hash
        each = _mix(least.reshape(GROUPS, PER_GROUP) ^ _SLOT)
        but_one = each.sum(axis=1, keepdims=True, dtype=np.uint64) - each
        out.append(_mix((but_one ^ _SLOT) + np.uint64(b)).ravel())
    return np.concatenate(out).view(np.int64)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    powers = _Powers()
    for batch in in_slices(batches):
        rows = []
        for i, text in zip(batch["id"], batch["text"], strict=True):
            found = shingle_set(text, powers)
            set_key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
            if len(found):
                least = minima(found)
                rows.append((i, len(found), set_key, *sketch(least), signatures(found, least.min(axis=1))))
            else:
                rows.append((i, 0, set_key, *[0] * len(SKETCH), []))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_key", *SKETCH, "signatures"]).astype({"id": batch["id"].dtype})


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    powers = _Powers()
    for batch in in_slices(batches):
        yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t, powers).view(np.int64) for t in batch["text"]]})


def _may_overlap(one: str = "", other: str = "other_") -> Column:
    """True for two documents that agree in size and in enough sketch places."""
    sizes = [F.col(f"{side}n_shingles") for side in (one, other)]
    agreeing = F.lit(16 * len(SKETCH))
    for name in SKETCH:
        differ = F.col(f"{one}{name}").bitwiseXOR(F.col(f"{other}{name}"))
        for shift in (1, 2):  # brings any bit of a place to its lowest
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, shift))
        agreeing = agreeing - F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))
    enough = F.when(F.least(*sizes) >= SMALL, MIN_AGREEING).otherwise(MIN_AGREEING_SMALL)
    return (100 * F.least(*sizes) >= MIN_PERCENT * F.greatest(*sizes)) & (agreeing >= enough)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets really overlap enough; only texts of members of a pair are read into sets."""
    members = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-members")
    sets = staged(texts.join(members, "id", "left_semi").mapInPandas(_shingles, "id long, shingles array<long>"), "pair-sets")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= MIN_PERCENT * (F.size("a_set") + F.size("b_set") - F.col("common")))
            .select("a", "b"))


def _sharing_rare(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (id, other_id) of `members` (id, root) with different roots that may overlap enough.

    With shingles sorted from rare to common, the first shingle two similar
    sets have in common stands among the first quarter of the larger set and
    the first seventh of the smaller one. Shingles of one member match nothing;
    they are only counted. In each shingle's group, members of the most common
    root are compared with the others, never with each other.
    """
    sets = texts.join(members.select("id"), "id", "left_semi").mapInPandas(_shingles, "id long, shingles array<long>")
    listed = staged(sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "shingles")
    common = listed.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    n = F.col("n")
    first = n - F.ceil(n * MIN_PERCENT / 100) + 1
    core = n - F.ceil(n * 2 * MIN_PERCENT / (100 + MIN_PERCENT)) + 1
    rare = (listed.join(common, "shingle").groupBy("id", "n")
            .agg(F.array_sort(F.collect_list(F.struct("documents", "shingle"))).alias("shared"))
            .select("id", "n", (n - F.size("shared")).alias("alone"), F.posexplode("shared").alias("at", "shared"))
            .withColumn("place", F.col("alone") + F.col("at") + 1).where(F.col("place") <= first)
            .select("id", "n", F.col("shared.shingle").alias("shingle"), (F.col("place") <= core).alias("core"))
            .join(members, "id"))
    rare = staged(rare, "rare-shingles")
    main = (rare.groupBy("shingle", "root").agg(F.count("*").alias("size")).groupBy("shingle")
            .agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1"))
    rare = staged(rare.join(main.drop("roots"), "shingle").withColumn("minor", F.col("root") != F.col("main")), "rare-shingles")
    other = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "core", "root", "minor")])
    return rare.where("minor").join(other, "shingle").where(
        (F.col("root") != F.col("other_root")) & (~F.col("other_minor") | (F.col("id") > F.col("other_id")))
        & (100 * F.least("n", "other_n") >= MIN_PERCENT * F.greatest("n", "other_n"))
        & F.when(n <= F.col("other_n"), F.col("core")).otherwise(F.col("other_core"))).select("id", "other_id").distinct()


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (`key`, n_shingles, component_id) for each row of `docs`.

    `component_id` is the smallest key reachable by links. Rows whose text has
    no words link with nothing. Rows with a null key link with nothing either,
    and have a null component. Rows that repeat a key count as one document.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = staged(texts.mapInPandas(
        _describe, f"id long, n_shingles long, set_key binary, {', '.join(f'{c} long' for c in SKETCH)}, signatures array<long>"),
        "shingle-sets")
    usable = described.where("n_shingles > 0 and id is not null")
    classes = staged(usable.groupBy("set_key").agg(F.min("id").alias("first")), "set-classes")

    firsts = usable.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    sketches = staged(firsts.select("id", "n_shingles", *SKETCH), "sketches")
    others = sketches.select(*[F.col(c).alias(f"other_{c}") for c in sketches.columns])

    # Signatures of each class's first document, in groups of two or more.
    listed = firsts.select("id", F.explode("signatures").alias("signature"))
    shared = (listed.groupBy("signature").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
              .where("hub < last").select("signature", "hub"))
    groups = staged(listed.join(shared, "signature"), "signature-groups")

    def linked(pairs: DataFrame) -> DataFrame:
        near = pairs.join(sketches, "id").join(others, "other_id").where(_may_overlap())
        return _similar(staged(near.select(F.col("id").alias("a"), F.col("other_id").alias("b")), "pairs"), texts)

    to_first = groups.where("id > hub").groupBy("id").agg(F.min("hub").alias("other_id"))
    links = staged(linked(to_first), "links")

    # Members of groups that this leaves in several components.
    found = staged(components(links).withColumnRenamed("node", "id"), "components")
    rooted = groups.join(found, "id", "left").withColumn("root", F.coalesce("root", "id"))
    several = rooted.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = staged(groups.join(several, "signature", "left_semi").select("id").distinct()
                   .join(found, "id", "left").select("id", F.coalesce("root", "id").alias("root")), "apart")
    links = links.unionByName(linked(_sharing_rare(apart, texts)))

    # Every document links to its class's first one, so that keys with several texts join their classes.
    members = usable.join(classes, "set_key").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    roots = staged(components(links.unionByName(members)), "components")
    return (described.join(roots, described["id"] == roots["node"], "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("root", "id").alias("component_id")))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the shingle set and component of every document."""
    return link_documents(read_table(spark, tables_dir, "documents"))


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row for each group of linked documents: that with the smallest key. Rows with a null key stay."""
    name = free_name(docs, "linked_key")
    later = (link_documents(docs, key, text).where(F.col(key) != F.col("component_id")).select(F.col(key).alias(name)).distinct())
    known = docs.where(F.col(key).isNotNull()).join(staged(later, "later-copies"), F.col(key) == F.col(name), "left_anti")
    return known.dropDuplicates([key]).unionByName(docs.where(F.col(key).isNull()))
