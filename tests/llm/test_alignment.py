from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from autotrail.llm.alignment import AlignmentSettings, align_tokenizers
from autotrail.llm.pair_runs import blocks, merged, packed, unpacked, with_maxima
from autotrail.llm.token_links import TokenLinks

SCHEMA = "doc_id long, text string, groups string"


@pytest.fixture(scope="module")
def tokenizers():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


def token_bytes(tokenizers):
    """Bytes of every token, each decoded on its own by its library."""
    links = TokenLinks(*tokenizers, parts=1)
    return links._a_bytes, links._b_bytes, links._a, links._b


def plain_alignment(texts, tokenizers):
    a_bytes, b_bytes, a_model, b_model = token_bytes(tokenizers)
    out, counts = [], Counter()
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        whole = f" {text}".encode()
        if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            out.append(([], ""))
            continue
        # One entry per byte: the tokens that hold it. Links and groups follow from it.
        own = [[k for k, i in enumerate(ids) for _ in table[i]] for ids, table in ((a, a_bytes), (b, b_bytes))]
        pairs = sorted(set(zip(*own)))
        groups, last = [], None
        for i, j in pairs:
            if last is None or (i != last[0] and j != last[1]):
                groups.append(([], []))
            groups[-1][0].append(i)
            groups[-1][1].append(j)
            last = i, j
        text_of = lambda ids, places: ",".join(str(ids[k]) for k in sorted(set(places)))
        out.append(([(a[i], b[j]) for i, j in pairs], ";".join(f"{text_of(a, x)}|{text_of(b, y)}" for x, y in groups)))
        counts.update(out[-1][0])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), groups) for links, groups in out]


@pytest.mark.parametrize("settings", [AlignmentSettings(), AlignmentSettings(parts=3, run_links=50, run_docs=4, fan_in=2, cached_words=40)])
def test_equals_plain_alignment(spark, tokenizers, settings):
    rng = random.Random(3)
    # Invented fragments that the two tokenizers cut in different places.
    parts = ["hello", "Threatingha", " ", "  ", "\n", "\n ", "\t", "é", "😀", "…", "don't", "<|endoftext|>", "</s>", "12345", "ß.", "\x85", "\xa0", ","]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(150)]
    texts += [None, "", " ", "a▁b", "same text"] + ["same text"] * 20 + ["x" * 3000, "\x00"]
    rows = [(i if i % 7 else None, t, "extra") for i, t in enumerate(texts)]
    got = align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3), *tokenizers, settings=settings).collect()
    want = plain_alignment(texts, tokenizers)
    assert sorted((r.n_links, r.n_best, r.count_sum, r.groups) for r in got) == sorted(want)
    assert all(r.n_links == r.n_a + r.n_b - r.n_groups for r in got)


def test_empty_table(spark, tokenizers):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *tokenizers).collect() == []


def test_runs_merge_to_sums_and_maxima():
    rng = np.random.default_rng(2)
    runs, total = [], Counter()
    for size in (0, 1, 90_000, 200_000):
        keys = np.unique(rng.integers(0, 300_000, size))
        counts = rng.integers(1, 9, len(keys))
        runs.append(blocks(keys, counts))
        total.update(dict(zip(keys.tolist(), counts.tolist())))
    most = defaultdict(int)
    for key, n in total.items():
        most[key // 100] = max(most[key // 100], n)
    found = [row for columns in with_maxima(merged(runs), 100) for row in zip(*(c.tolist() for c in columns))]
    assert found == [(k, total[k], total[k] == most[k // 100]) for k in sorted(total)]
    assert unpacked(packed(np.array([0, 2**40, 7]))).tolist() == [0, 2**40, 7]
