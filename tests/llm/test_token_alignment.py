import hashlib
import os
from collections import Counter, defaultdict, deque
from itertools import accumulate, takewhile

import pytest

from eventlake.llm.token_alignment import Run, Tokenizers, align_documents, aligned_documents, merged_pairs, pair_counts, written_runs
from tests.conftest import tables
from tests.llm.rows import ODD_TEXTS, documents, prose

# Made up for the test, control strings of tokenizers included.
TEXTS = [*ODD_TEXTS, " leading", "trailing ", "two  spaces   three", "tab\t x\x85 y z", "<|endoftext|> </s><unk> <s>", "▁mark", "日本語 と 英語",
         "same words " * 7, "can't we'll 1234567", *[prose(i, 60) for i in range(8)]]


@pytest.fixture(scope="module")
def encoders():
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    # Byte-level vocabularies write each byte as one character: printable ones as themselves, the others from 256 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    assert set(letters) == set(ByteLevel.alphabet())
    return a, letters, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def expected(texts, encoders):
    """Whole texts encoded at once, all pairs of tokens compared by range."""
    a, letters, b = encoders
    found = []
    for text in texts:
        body = (" " + (text or "")).encode()
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        a_tokens = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_ids = b.encode(text or "")
        b_tokens = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(a_tokens) != body or b"".join(b_tokens) != body:
            found.append(([], [], []))
            continue
        ranges = []
        for tokens in (a_tokens, b_tokens):
            ends = list(accumulate(map(len, tokens)))
            ranges.append([(end - len(t), end) for end, t in zip(ends, tokens, strict=True)])
        ends = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
        groups, links = [], []
        sorted_sides = [deque(zip(ids, side, strict=True)) for ids, side in zip((a_ids, b_ids), ranges, strict=True)]
        for end in ends:
            sides = [[side.popleft() for _ in range(sum(1 for _ in takewhile(lambda t: t[1][1] <= end, side)))] for side in sorted_sides]
            groups.append("|".join(",".join(str(i) for i, _ in side) for side in sides))
            links += [(x, y) for x, r in sides[0] for y, s in sides[1] if r[0] < s[1] and s[0] < r[1]]
        found.append((groups, links, (len(a_ids), len(b_ids))))
    counts = Counter(pair for _, links, _ in found for pair in set(links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    rows = [(*(size or (0, 0)), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for groups, links, size in found]
    return rows, {(x, y, n, n == highest[x]) for (x, y), n in counts.items()}


@pytest.mark.parametrize(("run_chars", "radix_parts"), [(1, 3), (500, 7), (2**23, 256)])
def test_counts_equal_comparing_all_tokens(spark, encoders, run_chars, radix_parts):
    folder = os.environ["TOKENIZER_DIR"]
    runs = written_runs(documents(spark, TEXTS), folder + "/byte_bpe_50k.tiktoken", folder + "/piece_bpe_32k.model",
                        radix_parts=radix_parts, run_chars=run_chars)
    merged = merged_pairs(runs)
    rows, pairs = expected(TEXTS, encoders)
    assert [tuple(r)[1:] for r in align_documents(runs, merged).orderBy("doc_id").collect()] == rows
    assert {tuple(r) for r in pair_counts(merged).collect()} == pairs


def test_whole_table_equals_comparing_all_tokens(spark, encoders):
    given = spark.read.parquet(tables("odd") + "/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in aligned_documents(spark, tables("odd")).orderBy("doc_id").collect()] == expected([r.text for r in given], encoders)[0]


def test_no_documents_give_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    runs = written_runs(documents(spark, ["a"]).limit(0), folder + "/byte_bpe_50k.tiktoken", folder + "/piece_bpe_32k.model")
    assert align_documents(runs, merged_pairs(runs)).count() == 0


def test_new_words_of_many_documents_are_encoded_together():
    calls = []

    class Counted(Tokenizers):
        def align(self, parts):
            calls.append(len(parts))
            return super().align(parts)

    folder = os.environ["TOKENIZER_DIR"]
    run = Run(Counted(folder + "/byte_bpe_50k.tiktoken", folder + "/piece_bpe_32k.model"))
    for i in range(50):
        run.add(i, prose(i, 60))
    run.finish(7)
    assert len(calls) == 1
