"""Small made-up documents that tests share: odd texts, near copies, extra columns with names operators use themselves."""

from __future__ import annotations

import random

CLASHING = ["row", "body", "found", "score", "id", "name", "copy_no", "place", "key", "example"]
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b   c ", "\t x \n y", "ß É ひ 🙂 e\u0301", "same words " * 40, "x" * 5000]


def documents(spark, texts, sources=None):
    """doc_id, text, source and columns with clashing names; ids count from 0."""
    rows = [(i, t, sources[i] if sources else "s", *["kept"] * len(CLASHING)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING))


def prose(seed: int, words: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices("aeinorst", k=made.randint(2, 7))) for _ in range(words))
