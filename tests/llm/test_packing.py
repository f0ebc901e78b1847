import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from eventlake.llm.encoding import bpe_encoder
from eventlake.llm.packing import VOCABULARY, WEIGHTS, best_fit, pack_documents
from tests.llm.rows import ODD_TEXTS, documents, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def expected_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_encoding_equals_encoding_whole_texts():
    texts = [*ODD_TEXTS, "don't  's 's", "a <|endoftext|> b", "a\x00 b  c", "\x85 b\xa0 c", "a\n  b  ", prose(1, 300)]
    for text in texts:
        assert np.frombuffer(bpe_encoder(RANKS)(text or ""), "<u4").tolist() == expected_ids(text)


def test_pieces_hold_every_token_and_sequences_are_gapless(spark):
    texts = [*ODD_TEXTS, *(prose(i, 30 * i) for i in range(30)), "same", "same"]
    docs = documents(spark, texts)
    rows = pack_documents(docs.unionByName(docs.limit(1).selectExpr("null doc_id", "* except (doc_id)")), RANKS, max_tokens=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == {None, *range(len(texts))}
    for key, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        tokens = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert tokens == [*expected_ids(None if key is None else texts[key]), 0]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.length == 256 for r in pieces[1:]) and pieces[0].length <= 256
    assert len({r.document for r in rows}) == len(texts) + 1
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) <= 256


def test_best_fit_keeps_every_capacity_and_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 1500, 2000)
    placed = best_fit(lengths, 2048, 1000, 2048.0**2)
    assert np.bincount(placed, lengths).max() <= 2048
    assert placed.max() + 1 <= 1.02 * lengths.sum() / 2048
    few = best_fit(np.full(100, 10), 2048, 7, 2048.0**2)
    assert np.bincount(few).max() == 7
    cheap = best_fit(np.full(100, 10), 2048, 1000, 500.0)
    assert np.bincount(cheap).max() == 5


def test_each_piece_goes_to_the_fitting_sequence_with_the_least_left():
    made = np.random.default_rng(4)
    for limits in [(100, 9, 100.0**2), (100, 5, 3000.0)]:
        lengths = made.integers(1, 55, 400)
        placed = best_fit(lengths, *limits)
        sequences = []
        for piece in np.argsort(-lengths, kind="stable"):
            need = np.array([lengths[piece], 1, lengths[piece]**2]) / limits
            norms = [((left - need)**2 @ WEIGHTS).round(12) if (left - need).min() >= -1e-9 else np.inf for left in sequences]
            if min(norms, default=np.inf) == np.inf:
                sequences.append(np.ones(3))
                norms.append(0.0)
                assert placed[piece] == len(sequences) - 1
            assert norms[placed[piece]] <= min(norms) + 1e-9
            sequences[placed[piece]] = sequences[placed[piece]] - need


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), RANKS).count() == 0
