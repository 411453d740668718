from __future__ import annotations

import os
import random

import pytest

from autotrail.llm.piece_model import PieceModel
from autotrail.llm.pieces import decode_pieces, encode_pieces, piece_model


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(spark, path):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["th", "e", "ing", "a", "on", "s", "é", "漢", "😀", ".", "A", "er", "0", "\n"], k=rng.randrange(1, 9)))
    texts = [rng.choice([" ", "  ", "   ", "\n", " ▁"]).join(word() for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    texts += [None, "", " ", "\t", "a" * 3000, "  leading and trailing  ", "international understanding, undeniably"]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    model = piece_model(docs, path)
    found = decode_pieces(encode_pieces(docs, model), model).collect()
    library = SentencePieceProcessor(model_file=path)
    assert len(found) == len(rows)
    for row in found:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert encode_pieces(docs.limit(0), model).collect() == []


def test_shared_prefixes_give_the_same_as_single_words(path):
    model = PieceModel.load(path)
    words = ["▁under", "▁understand", "▁understanding", "▁unde", "▁underst", "und"]
    together = model.segment(words)
    assert together == {w: p for word in words for w, p in model.segment([word]).items()}
    assert all("".join(p) == w for w, p in together.items())
