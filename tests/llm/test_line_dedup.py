from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from autotrail.llm.line_dedup import LineDedupSettings, drop_shared_lines
from autotrail.llm.perfect_hash import CountIndex

SCHEMA = "doc_id long, text string, n_lines string"


def brute_force(texts, min_docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    docs = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    kept = [[line for line in (text or "").split("\n") if docs[key(line)] < min_docs] for text in texts]
    return [("\n".join(k), len((t or "").split("\n")), len((t or "").split("\n")) - len(k)) for k, t in zip(kept, texts)]


@pytest.mark.parametrize("settings", [LineDedupSettings(min_docs=3),
                                      LineDedupSettings(min_docs=3, shard_lines=4, broadcast_bytes=1)])
def test_equals_brute_force(spark, settings):
    rng = random.Random(4)
    line = lambda: rng.choice(["", " ", "Menu", " menu\t", "É", "é", "a b", "\x0bA B\r", " menu"] +
                              [f"only {rng.random()}"] * 6 + [f"some {rng.randrange(40)}"] * 8)
    texts = ["\n".join(line() for _ in range(rng.randrange(1, 12))) for _ in range(150)]
    texts += [None, "", "\n", "menu", "menu\nmenu", "long " * 50_000 + "\nmenu"]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped)
             for r in drop_shared_lines(spark.createDataFrame(rows, SCHEMA), settings).collect()}
    expected = brute_force(texts, 3)
    assert found[150] == (None, 1, 0)
    assert all(found[i] == expected[i] for i in found if i != 150)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_index_gives_every_key_its_count_and_rejects_others():
    rng = np.random.default_rng(2)
    high, low = (rng.integers(0, 2**63, 20_000).astype(np.uint64) for _ in range(2))
    high[5] = high[6]
    index = CountIndex.build(high[:10_000], low[:10_000], np.arange(1, 10_001))
    assert sorted(index._find(high[:10_000], low[:10_000])) == list(range(10_000))
    assert index.count(high[:10_000], low[:10_000]).tolist() == list(range(1, 10_001))
    assert not index.count(high[10_000:], low[10_000:]).any()
