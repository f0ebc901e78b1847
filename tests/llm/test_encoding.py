import os
from array import array

import pytest

from eventlake.llm.encoding import piece_encoder
from tests.conftest import tables
from tests.llm.rows import ODD_TEXTS


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_piece_ids_equal_those_of_whole_texts(spark, scale):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode, whole = piece_encoder(model), sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [r.text for r in spark.read.parquet(tables(scale) + "/documents.parquet").select("text").collect()]
    for text in [*texts, *ODD_TEXTS, "ab cd", " ab", "ab ", "a  b   c ", "a\t b\x85 c", "▁ a▁ b"]:
        assert array("H", encode(text or "")).tolist() == whole.encode(text or ""), text
