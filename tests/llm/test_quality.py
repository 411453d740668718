from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from autotrail.llm.byte_network import ByteNetwork
from autotrail.llm.quality import QualitySettings, is_held_out, score_quality, train_quality_model


def made_up_texts(n, seed):
    """Prose-like rows (label 1) and rows of shouted or repeated words (label 0)."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeioustrnlé", k=rng.randrange(2, 9)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(20, 200))]
        junk = i % 3
        text = " ".join(words) + "." if junk else " ".join(w.upper() + "!!" for w in words)
        if i % 6 == 0:
            text = " ".join(w for w in words for _ in range(8))
        rows.append((i, text, int(junk > 0)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_texts(900, 1)
    docs = spark.createDataFrame([(i, t, "old") for i, t, _ in rows] + [(9001, None, "x"), (9002, "", None)],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    model = train_quality_model(docs, labels, QualitySettings(rows_per_label=300))
    scored = {r.doc_id: r for r in score_quality(docs, model).withColumn("held_out", is_held_out(F.col("doc_id"))).collect()}
    assert len(scored) == 902 and all(0 <= r.score <= 1 for r in scored.values())
    assert scored[9001].score == scored[9002].score
    held_out = [(scored[i].score >= 0.3) == q for i, _, q in rows if scored[i].held_out]
    assert np.mean(held_out) > 0.97
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in scored.items())


def test_without_labels_every_score_is_even(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model is None and score_quality(docs, model).first().score == 0.5


def test_a_very_long_text_is_scored_whole():
    texts = [t for _, t, _ in made_up_texts(300, 2)]
    model = ByteNetwork.start().fit(texts, np.array([q for *_, q in made_up_texts(300, 2)], np.float32), epochs=4)
    good = " ".join(t for t, (*_, q) in zip(texts, made_up_texts(300, 2)) if q)
    good = good * (600_000 // len(good) + 1)
    junk_at_the_end = good + " ANATRE!! INOST!! RERO!! LOST!! " * 20
    alone, marred = model.score([good, junk_at_the_end])
    assert alone > marred
    assert np.allclose(model.score([texts[0], good, texts[1]])[[0, 2]], model.score(texts[:2]))
