"""Token ids of texts, encoding common words once.

Words repeat a lot and encoding is slow, so every Python worker keeps the ids
of words it has met. A text is cut before its spaces; byte-level BPE never
joins text across such a place, so the parts' ids together are those of the
whole text. Only a space inside a longer run of white space may not be cut
there; texts with such runs are cut at single spaces alone.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

MAX_KEPT_WORDS = 400_000
_INSIDE_RUN = re.compile(r" (?<=\s )(?=\s|\Z)")
_CUT = re.compile(r"(?<=\S)(?= \S)")
# How byte-level BPE splits text before it joins bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_END_OF_TEXT = "<|endoftext|>"


def parts(text: str) -> list[str]:
    """`text` in parts that can be encoded one by one."""
    if "\0" in text or _INSIDE_RUN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


class WordEncoder:
    """Encodes texts to arrays of ids, through a function that encodes words; `width` is an array type code."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], width: str, cut: Callable[[str], list[str]] = parts) -> None:
        self.encode, self.width, self.cut = encode, width, cut
        self.kept: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        words = self.cut(text)
        new = list(set(words).difference(self.kept))
        if not new:
            return b"".join(map(self.kept.__getitem__, words))
        found = dict(zip(new, (array(self.width, ids).tobytes() for ids in self.encode(new)), strict=True))
        if len(self.kept) < MAX_KEPT_WORDS:
            self.kept.update(found)
            return b"".join(map(self.kept.__getitem__, words))
        return b"".join([found[w] if w in found else self.kept[w] for w in words])


@cache
def bpe_encoder(ranks: str) -> WordEncoder:
    """Encoder to unsigned 32-bit ids by a file of byte-level BPE ranks, one for each Python worker."""
    import tiktoken

    with Path(ranks).open("rb") as lines:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ids, special_tokens={_END_OF_TEXT: len(ids)})
    special = {_END_OF_TEXT}
    return WordEncoder(lambda words: [encoding.encode(w, allowed_special=special) if _END_OF_TEXT in w
                                      else encoding.encode_ordinary(w) for w in words], "I")


@cache
def piece_encoder(model: str) -> WordEncoder:
    """Encoder to unsigned 16-bit ids by a piece model that puts a space before each text, one for each Python worker.

    Its pieces have their space in front, so no piece spans a place where a text
    is cut. Each part brings its own space, which the model would add again.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    return WordEncoder(lambda words: processor.encode([w[1:] for w in words], num_threads=1), "H",
                       lambda text: _CUT.split(" " + text) if text else [])
