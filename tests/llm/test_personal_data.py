from __future__ import annotations

import random
import re

from autotrail.llm.personal_data import CERTAIN, find_personal_data, mask_personal_data
from autotrail.llm.weak_labels import Pattern, posteriors

SCHEMA = "doc_id long, text string, spans string"


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def certain_spans(text):
    number = lambda hit: re.sub("[^0-9]", "", hit)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(p) <= 255 for p in h.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda h: 13 <= len(number(h)) <= 19 and luhn(number(h))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: 9 <= len(number(h)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items()
            for m in re.finditer(pattern, text or "") if valid(m[0])]


def test_certain_kinds_equal_plain_regular_expressions(spark):
    # Made-up fragments, glued together at random to hit the edges of the patterns.
    rng = random.Random(7)
    parts = ["a.b@c.de", "@", "x@y", ".", " ", "é", "😀", "-", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
             "10.0.0.1", "999.1.1.1", "0001.2.3.4", "1.2.3.4.5.6.7.8", "+", "12", "(", ")", "_", "b@c.d_e@f.g", "\n", "%"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 14))), "x") for i in range(1500)]
    rows += [(2001, None, "x"), (2002, "", "x"), (2003, "7" * 6_000 + " a" + "b" * 6_000, None),
             (2004, "1.2.3.4 " * 2000, None), (2005, "a@" + "b." * 20_000 + "c", None)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for row in found:
        assert [tuple(s) for s in row.spans if s.kind in CERTAIN] == certain_spans(texts[row.doc_id]), texts[row.doc_id][:200]


def test_agreeing_labelers_add_spans_and_masking_hides_them(spark):
    # Made-up contact lines.
    rows = [(i, f"Call me: phone (555) 555-{i:04d} now, mail a{i}@b.com", "s") for i in range(100, 160)]
    rows += [(1, "version 123.456.78 é of it", "s"), (2, None, "s"), (3, "nothing", "s"), (3, "nothing", "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert masked[100].text == "Call me: phone [LOCAL_PHONE] now, mail [EMAIL]"
    assert masked[1].text == rows[60][1] and masked[2].text is None and masked[3].text == "nothing"
    assert masked[3].spans == "s"


def test_columns_named_like_helpers_are_kept(spark):
    row = find_personal_data(spark.createDataFrame([(1, "a@b.cd", "e", "i")], "doc_id long, text string, _email string, _cut__ip string")).first()
    assert (row["_email"], row["_cut__ip"], [tuple(s) for s in row.spans]) == ("e", "i", [("email", 0, 6)])


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []


def test_posteriors_trust_the_reliable_labelers():
    # Two labelers agree with each other; the third votes at random.
    patterns = [Pattern("k", (1, 1, v), (1,), 100) for v in (-1, 1)] + [Pattern("k", (-1, -1, v), (0,), 100) for v in (-1, 1)]
    belief = posteriors(patterns)
    assert min(belief[:2]) > 0.9 and max(belief[2:]) < 0.1
