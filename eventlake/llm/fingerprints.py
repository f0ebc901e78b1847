"""Order-free fingerprints of documents that add up over paragraphs.

Each paragraph is hashed to a wide vector and a document's vector is the sum of
its paragraphs' vectors, each lane modulo a power of two. So two documents with
the same paragraphs in any order have equal fingerprints, and a paragraph can
be added to or taken from a fingerprint without reading the rest of the text.

The first lanes are plain hashes of the whole paragraph and decide equality.
The others count, for each of 64 hash bits, the different word pairs of the
paragraph whose hash has that bit set. Their deviations from a half are random
projections of the pair counts, so the cosine of two documents' deviations
estimates how much text they share. A pair counts once in each paragraph, or a
long run of one symbol would outweigh all the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_LANES = 4
HASH_MODULUS_BITS = 62
COUNT_MODULUS_BITS = 32
# Words end at spaces and after every character that isn't a letter or digit of a
# script written with spaces. So marks end words, and each character of Chinese,
# Japanese, Thai, Lao, Tibetan, Burmese and Khmer is a word.
WORD_BREAK = (r"\s+|(?<![a-zA-Z0-9\s\u00AA-\u0DFF\u10A0-\u177F\u1800-\u1FFF\u2C00-\u2DFF"
              r"\uA4D0-\uA9DF\uAA80-\uD7FF\uFB00-\uFDFF\uFE70-\uFEFF])")

_HASH_MASK = 2**HASH_MODULUS_BITS - 1
_COUNT_MASK = 2**COUNT_MODULUS_BITS - 1
_LOW_BITS = 0x0101010101010101  # the lowest bit of each byte
_TWO_LOW_BYTES = 0xFF * (2**32 + 1)  # the lowest byte of each 32-bit half
_PART = 127  # ones that a byte can count, the sign's byte too


def _once(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _pair_hashes(paragraph: Column) -> Column:
    """Distinct hashes of each word of `paragraph` together with the next; the last word stands alone."""
    return _once(F.split(paragraph, WORD_BREAK), lambda words: F.array_distinct(F.transform(
        words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))))


def _bit_counts(hashes: Column) -> Column:
    """For each of 64 bits, how many of `hashes`, one at least, have it set."""
    def tally(part: Column, bit: int) -> Column:
        # One sum counts eight bits, each in a byte of its own, which no part overflows.
        return F.aggregate(part, F.lit(0).cast("long"), lambda total, h: total + F.shiftrightunsigned(
            h, bit).bitwiseAND(F.lit(_LOW_BITS)))

    def count_pair(tallies: Column, bit: int, byte: int) -> Column:
        # The low half counts bit `bit` of byte `byte`, the high half that of `byte + 4`.
        return F.aggregate(tallies, F.lit(0).cast("long"), lambda total, t: total + F.shiftrightunsigned(
            t[bit], 8 * byte).bitwiseAND(F.lit(_TWO_LOW_BYTES)))

    parts = F.transform(F.sequence(F.lit(1), F.size(hashes), F.lit(_PART)), lambda i: F.slice(hashes, i, _PART))
    tallies = F.transform(parts, lambda part: F.array(*[tally(part, bit) for bit in range(8)]))
    return _once(tallies, lambda t: F.flatten(F.transform(
        F.array(*[count_pair(t, bit, byte) for byte in range(4) for bit in range(8)]),
        lambda pair: F.array(pair.bitwiseAND(F.lit(_COUNT_MASK)), F.shiftrightunsigned(pair, 32)))))


def vector(text: Column) -> Column:
    """The wide vector of `text`, an array of 4 hash lanes, the number of word pairs and 64 bit counts.

    A null text counts as empty. An empty text is one empty paragraph.
    """
    def hash_lane(paras: Column, lane: int) -> Column:
        return F.aggregate(paras, F.lit(0).cast("long"), lambda total, p: (
            total + F.xxhash64(F.lit(lane), p).bitwiseAND(F.lit(_HASH_MASK))).bitwiseAND(F.lit(_HASH_MASK)))

    def lanes(paragraphs: Column) -> Column:
        hashes = F.flatten(F.transform(paragraphs, _pair_hashes))
        return F.concat(F.array(*[hash_lane(paragraphs, i) for i in range(HASH_LANES)]), _once(
            hashes, lambda h: F.concat(F.array(F.size(h).cast("long")), _bit_counts(h))))

    return _once(F.split(F.coalesce(text, F.lit("")), "\n"), lanes)


def add(a: Column, b: Column) -> Column:
    """The vector of a document holding the paragraphs of both."""
    return F.zip_with(F.transform(a, lambda x, i: F.struct(x.alias("x"), i.alias("i"))), b, lambda p, y: (
        p["x"] + y).bitwiseAND(F.when(p["i"] < HASH_LANES, F.lit(_HASH_MASK)).otherwise(F.lit(_COUNT_MASK))))


def remove(a: Column, b: Column) -> Column:
    """The vector of what is left of `a` when the paragraphs of `b`, all in `a`, are taken out."""
    return F.zip_with(F.transform(a, lambda x, i: F.struct(x.alias("x"), i.alias("i"))), b, lambda p, y: (
        p["x"] - y).bitwiseAND(F.when(p["i"] < HASH_LANES, F.lit(_HASH_MASK)).otherwise(F.lit(_COUNT_MASK))))


def as_text(vec: Column) -> Column:
    """A vector as lowercase hex: 16 digits for each hash lane, 8 for each count."""
    return F.array_join(F.transform(vec, lambda x, i: F.lower(F.lpad(
        F.hex(x), F.when(i < HASH_LANES, 16).otherwise(8), F.lit("0")))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common word pairs of two vectors, 0 to 1; its standard error is about 1/8.

    Equal vectors give 1.
    """
    def deviations(vec: Column) -> Column:
        n = F.element_at(vec, HASH_LANES + 1)
        return F.transform(F.slice(vec, HASH_LANES + 2, 64), lambda c: (2 * c - n).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    def cosine(pair: Column) -> Column:
        norms = F.sqrt(dot(pair["a"], pair["a"]) * dot(pair["b"], pair["b"]))
        return F.when(norms > 0, F.greatest(F.least(dot(pair["a"], pair["b"]) / norms, F.lit(1.0)), F.lit(0.0))).otherwise(0.0)

    pair = F.array(F.struct(deviations(a).alias("a"), deviations(b).alias("b")))
    return F.when(a == b, 1.0).otherwise(F.transform(pair, cosine)[0])
