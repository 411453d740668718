from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from autotrail.llm.packing import PackingSettings, closest_fill, pack_documents

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


@pytest.mark.parametrize("settings", [PackingSettings(capacity=64), PackingSettings(capacity=64, pool_tokens=500, cached_words=9),
                                      PackingSettings()])
def test_round_trip_without_padding(spark, tokenizer, settings):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    word = lambda: rng.choice(["the", "Thing,", "naïve", "été", "don't", "..!?", "42", " x", "\t", "\x1c", "ΣΑΣ", "漢字"])
    rows = [(i, rng.choice([" ", "\n", "  "]).join(word() for _ in range(rng.choice([1, 5, 30, 300]))), "x")
            for i in range(300)]
    rows += [(400, None, "x"), (401, "", None), (402, "a" * 30_000, "x"), (403, "<|endoftext|> a<|endoftext|>b", "x")]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer, settings).collect()

    reference = Tokenizer.from_str(tokenizer)
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert docs.keys() == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        own = sorted(docs[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        total = sum(p.length for p in own)
        assert total <= settings.capacity and total & (total - 1) == 0


def test_no_key_and_repeated_rows(spark, tokenizer):
    rows = [(None, "a b", "x"), (1, "a b", "x"), (1, "a b", "x")]
    assert sum(p.length for p in pack_documents(spark.createDataFrame(rows, SCHEMA), tokenizer).collect()) == 9
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).collect() == []


def test_closest_fill_equals_trying_every_subset():
    rng = random.Random(5)
    for _ in range(200):
        items = [rng.randrange(1, 40) for _ in range(9)]
        room = rng.randrange(0, 120)
        best = max(sum(c) for n in range(10) for c in combinations(items, n) if sum(c) <= room)
        taken = closest_fill(Counter(items), sorted(set(items)), room)
        assert sum(taken) == best and not Counter(taken) - Counter(items)
