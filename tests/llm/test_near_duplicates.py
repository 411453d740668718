from __future__ import annotations

import random

import numpy as np
import pytest

from autotrail.llm.near_duplicates import (NearDuplicateSettings, drop_near_duplicates, near_duplicate_groups,
                                           shared_elements)
from autotrail.llm.shingles import shingle_set, signatures

SCHEMA = "doc_id long, text string, kept string"


def brute_force(rows, percent):
    """Smallest reachable doc_id by comparing every two documents."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\x0b\x0c\r":
            words = words.replace(space, " ")
        words = [w for w in words.split(" ") if w]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and root[a] < root[b]:
                    root[b], changed = root[a], True
    return {i: (len(sets[i]), root[i]) for i in sets}


def corpus(seed):
    # Invented words; copies change a few of them so that similarities lie on both sides of the limit.
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=6))
    bases = [[word() for _ in range(rng.choice([3, 8, 60, 200]))] for _ in range(12)]
    rows = []
    for i in range(160):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = word()
        text = rng.choice([" ", "\n", "\t "]).join(words)
        rows.append((1000 - 3 * i, text.upper() if rng.random() < 0.1 and "é" not in text else text, "x"))
    return rows + [(5, None, "x"), (6, "", "x"), (7, " \n\t", "x"), (8, "one", None), (9, "One", None)]


@pytest.mark.parametrize("block_rows", [500, 5])
def test_groups_equal_brute_force(spark, block_rows):
    rows = corpus(block_rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA),
                                  NearDuplicateSettings(percent=85, block_rows=block_rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_drop_keeps_one_of_each_group_and_every_column(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a"), (2, text + " more", "b"), (2, text + " more", "b"), (9, None, "c"), (None, text, "d"),
            (None, None, "e")]
    left = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.kept for r in left) == ["b", "c", "d", "e"]


def test_different_texts_with_one_id_are_different_documents(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, a, "a"), (2, a + " more", "near a"), (2, b, "b"), (3, c, "c"), (3, "other", "other"), (3, c, "c"),
            (3, c.upper(), "c"), (4, b + " more", "near b"), (3, None, "none")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.kept for r in drop_near_duplicates(docs).collect()) == ["a", "b", "c", "none", "other"]
    groups = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert groups == {(1, 46, 1), (2, 47, 1), (2, 46, 2), (3, 46, 3), (3, 1, 3), (4, 47, 2), (3, 0, 3)}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    new = lambda n: rng.integers(0, 2**63, n).astype(np.uint64)
    for size in (10, 300):
        left = [np.sort(new(size)) for _ in range(200)]
        right = [np.sort(np.concatenate([s[: size * 8 // 10], new(size // 5)])) for s in left]
        agree = (signatures(left, 64) == signatures(right, 64)).mean()
        assert abs(agree - 0.8 / 1.2) < 0.02


def test_shared_elements_equal_set_intersections():
    sets = [shingle_set(" ".join(str(x) for x in range(a, a + 30)), 2) for a in (0, 3, 10, 90)]
    expected = [[len(set(a) & set(b)) for b in sets] for a in sets]
    assert shared_elements(sets).tolist() == expected
