from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from autotrail.llm.fingerprints import GROUPS, SLOTS_PER_GROUP, fingerprint_documents, fingerprint_text, likeness, weighted_words

SCHEMA = "doc_id long, text string, fingerprint string"


def test_words_are_counted(spark):
    texts = ["a b a\tc\n\nb a ", None, "", " \n", "é", "x " * 3000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = weighted_words(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).groupBy("doc_id").agg(F.sort_array(F.collect_list("weight"))).collect()
    assert dict(map(tuple, got)) == {0: [1, 2, 3], 1: [1], 2: [1], 3: [1], 4: [1], 5: [3000]}


def test_likeness_estimates_generalised_jaccard(spark):
    # Invented words; the second text of a pair repeats a part of the first, some words more often.
    rng = random.Random(9)
    pairs = []
    for i in range(300):
        a = [f"w{rng.randrange(80)}" for _ in range(rng.choice([5, 60, 400]))]
        cut = rng.randrange(len(a) + 1)
        pairs.append((i, " ".join(a), " ".join(a[:cut] * rng.choice([1, 2]) + [f"v{rng.randrange(80)}" for _ in a[cut:]])))
    docs = spark.createDataFrame([(2 * i + k, t, None) for i, *both in pairs for k, t in enumerate(both)], SCHEMA)
    prints = fingerprint_documents(docs, ["doc_id"])
    left = prints.where("doc_id % 2 = 0").selectExpr("doc_id div 2 as i", "fingerprint a")
    right = prints.where("doc_id % 2 = 1").selectExpr("doc_id div 2 as i", "fingerprint b")
    got = {r.i: r.near for r in left.join(right, "i").select("i", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    misses = []
    for i, a, b in pairs:
        a, b = Counter(a.split()), Counter(b.split())
        misses.append(got[i] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(misses) / len(misses)) < 0.02
    assert sum(m * m for m in misses) / len(misses) < 0.12 ** 2


def test_equal_missing_and_repeated_texts(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (2, "one  two\n", "y"), (None, "one two", None), (3, None, None), (4, "", None), (1, "other", None)]
    got = fingerprint_documents(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).select("doc_id", fingerprint_text(F.col("fingerprint")).alias("f")).collect()
    prints = {(r.doc_id, r.f) for r in got}
    assert len(got) == 6 and len({f for _, f in prints}) == 3
    assert {len(f) for _, f in prints} == {4 * GROUPS * SLOTS_PER_GROUP}
    assert fingerprint_documents(spark.createDataFrame([], SCHEMA), ["doc_id"]).collect() == []
