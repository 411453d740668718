from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from autotrail.llm.personal_data import find_personal_data, mask_personal_data
from autotrail.llm.secrets import find_secrets
from autotrail.llm.spans import masked, with_matches

SPANS = "spans array<struct<start:int,stop:int,kind:string>>"


def test_matches_equal_a_plain_search(spark):
    texts = ["", None, "none", "a1b22", "1 2 3", "é12€3456 😀7", "".join(f"{i}," for i in range(200))]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in with_matches(df, {"digits": "[0-9]+"}).collect():
        want = [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", row.text or "")]
        assert [(m.start, m.stop, m.hit) for m in row.digits] == want


def test_masking_overlapping_spans(spark):
    rows = [("0123456789", [(0, 2, "a"), (1, 5, "b"), (3, 4, "c"), (5, 6, "d")]), ("é😀x", [(1, 2, "a")]), ("ab", [(0, 2, "a")]),
            ("ab", [])]
    df = spark.createDataFrame(rows, f"text string, {SPANS}")
    got = [r[0] for r in df.select(masked(F.col("text"), F.col("spans"))).collect()]
    assert got == ["[A]" + "[D]6789", "é[A]x", "[A]", "ab"]


def test_many_matches_in_one_text(spark):
    # Addresses and keys made up for the test.
    text = " ".join(f"10.0.{i % 250}.7" for i in range(100_000)) + " " + " ".join(["AKIA" + "X" * 16] * 20_000)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string").repartition(1)
    start = time.monotonic()
    assert find_personal_data(docs).select(F.size(F.filter("spans", lambda s: s["kind"] == "ip"))).first()[0] == 100_000
    assert find_secrets(docs).select(F.size("spans")).first()[0] == 20_000
    assert mask_personal_data(docs).first().text.startswith("[IP] [IP]")
    assert time.monotonic() - start < 90
