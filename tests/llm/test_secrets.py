from __future__ import annotations

import random
import re

from autotrail.llm.secrets import CERTAIN, NEEDED, RULES, find_secrets
from autotrail.llm.trigram_queries import required_trigrams

SCHEMA = "doc_id long, text string, spans string"


def certain_spans(text):
    keyword = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(keyword, lambda m: len(m[1]) >= 6), ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
             ("[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    found = [(m.start(), order, m.end()) for order, (pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if valid(m)]
    return [(CERTAIN[order], start, end) for start, order, end in sorted(found)]


def test_certain_kinds_equal_plain_regular_expressions(spark):
    # Made-up fragments and keys, glued together at random; none is a real credential.
    rng = random.Random(8)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", "=", ":", " ", "  ", '"', "'", "abc", "x/y+z=", "é",
             "AKIA" + "Q7" * 8, "AKIAQ", "0f" * 12, "0f" * 5, "😀", "\n", "==", "pass", "word"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 14))), "x") for i in range(1500)]
    rows += [(2001, None, "x"), (2002, "", "x"), (2003, "token=" + "a" * 50_000, None), (None, "secret: abcdefg", "x"),
             (7, "token = abcdefg", "x"), (7, "token = abcdefg", "x")]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("spans", "note")).collect()
    assert len(found) == len(rows)
    by_row = sorted(((r.doc_id is None, r.doc_id, r.text or ""), [tuple(s) for s in r.spans if s.kind in CERTAIN]) for r in found)
    expected = sorted(((i is None, i, text or ""), certain_spans(text)) for i, text, _ in rows)
    assert by_row == expected


def test_further_rules_and_empty_table(spark):
    # Made-up keys in the public formats.
    text = "a ghp_" + "Zq1" * 12 + " -----BEGIN EC PRIVATE KEY----- xoxb-0123456789-x"
    row = find_secrets(spark.createDataFrame([(1, text, "x")], SCHEMA)).first()
    assert [s.kind for s in row.spans] == ["code_host", "private_key", "chat"]
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []


def test_columns_named_like_helpers_are_kept(spark):
    docs = spark.createDataFrame([(1, "secret: abcdefg", "r", "a", "d")], "doc_id long, text string, _rules string, _assign string, __doc string")
    row = find_secrets(docs).first()  # a made-up secret
    assert (row["_rules"], row["_assign"], row["__doc"], [tuple(s) for s in row.spans]) == ("r", "a", "d", [("assign", 0, 15)])


def test_required_trigrams():
    assert required_trigrams("abcd?e") == [frozenset({"abc", "bcd", "cde"}), frozenset({"abc", "bce"})]
    assert required_trigrams("(?:foo|barn)x*") == [frozenset({"arn", "bar"}), frozenset({"foo"})]
    assert required_trigrams("[0-9a-f]+") == [] and required_trigrams("abc|d") == []
    assert required_trigrams("xAB[12]") == [frozenset({"ab1", "xab"}), frozenset({"ab2", "xab"})]
    assert not NEEDED["hex"] and all(NEEDED[name] for name in RULES if name != "hex")
