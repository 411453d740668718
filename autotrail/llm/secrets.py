"""Find leaked secrets with a trigram index.

Most rules only match texts that hold certain trigrams (``trigram_queries.py``).
An inverted index lists, for each of these trigrams, the documents that hold
it. Intersecting the lists as each rule asks gives its candidates, and only those
are searched with the rule's regular expression. Rules that need no
trigram search every document. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autotrail.llm.spans import run_start, with_matches
from autotrail.llm.tables import free_prefix
from autotrail.llm.trigram_queries import required_trigrams


@dataclass(frozen=True)
class Rule:
    """``start`` is put before the pattern for the search only."""

    pattern: str
    start: str = ""
    valid: Callable[[Column], Column] | None = None
    certain: bool = False


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda hit: F.length(hit) >= length


_ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"

RULES: dict[str, Rule] = {
    "assign": Rule(_ASSIGN + _VALUE + "++", certain=True,
                   valid=lambda hit: F.length(F.regexp_replace(hit, "^" + _ASSIGN, "")) >= 6),
    "access": Rule("AKIA[A-Z0-9]++", valid=_at_least(20), certain=True),
    "hex": Rule("[0-9a-f]{24,}+", start=run_start("0-9a-f"), certain=True),
    "private_key": Rule("-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"),
    "code_host": Rule("gh[opsu]_[A-Za-z0-9]{36,}+"),
    "chat": Rule("xox[abprs]-[A-Za-z0-9-]{10,}+"),
    "map_key": Rule("AIza[A-Za-z0-9_-]{35}"),
    "payment": Rule("[rs]k_live_[A-Za-z0-9]{24,}+"),
    "web_token": Rule(r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", start=run_start("A-Za-z0-9_-")),
}
CERTAIN = [name for name, rule in RULES.items() if rule.certain]
NEEDED = {name: required_trigrams(rule.pattern) for name, rule in RULES.items()}


def trigram_postings(docs: DataFrame) -> DataFrame:
    """``(trigram, doc_id)``: the documents that hold each trigram some rule needs, in any case."""
    wanted = sorted({t for alternatives in NEEDED.values() for needed in alternatives for t in needed})
    lower = docs.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in wanted]))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def rule_candidates(postings: DataFrame) -> DataFrame:
    """``(doc_id, rules)``: the indexed rules whose trigram lists intersect in a document."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    asked = {name: reduce(or_, (reduce(and_, (F.array_contains("held", t) for t in sorted(needed))) for needed in alternatives))
             for name, alternatives in NEEDED.items() if alternatives}
    rules = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in asked.items()]))
    return held.select("doc_id", rules.alias("rules")).where(F.size("rules") > 0)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start and stop of the secrets in ``text``.

    Spans ascend by start, then by the order of ``RULES``; of each kind they
    don't overlap. A null or empty text has none. Repeated rows and rows without a
    ``doc_id`` are searched like any other. A column named ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    own_name = free_prefix(docs)
    doc, rules = f"{own_name}doc", f"{own_name}rules"
    candidates = rule_candidates(trigram_postings(docs)).select(F.col("doc_id").alias(doc), F.col("rules").alias(rules))
    found = docs.join(candidates, docs["doc_id"].eqNullSafe(candidates[doc]), "left").drop(doc)
    found = with_matches(found, {own_name + name: rule.start + rule.pattern for name, rule in RULES.items()},
                         {own_name + name: F.array_contains(rules, name) for name, needed in NEEDED.items() if needed})
    lists = []
    for order, (name, rule) in enumerate(RULES.items()):
        own = F.filter(own_name + name, lambda m: rule.valid(m["hit"])) if rule.valid else F.col(own_name + name)
        lists.append(F.transform(own, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"),
                                                         m["stop"].alias("stop"), F.lit(name).alias("kind"))))
    spans = F.transform(F.array_sort(F.concat(*lists)),
                        lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))
    return found.withColumn("spans", spans).select(*docs.columns, "spans")
