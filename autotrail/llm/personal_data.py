"""Personal data in documents: certain patterns, and others that labelers agree on.

E-mail and IP addresses, card and phone numbers that pass their checks always
count. Further candidates (phone numbers without a country code, hidden e-mail
addresses, national ids, names after a title) are ambiguous. On every candidate
three labelers vote: its shape, lists of known values, and cue words before it.
Expectation-maximisation over all votes estimates how far each labeler can be
trusted, and its verdicts train a classifier that decides on the candidates.

Everything that touches documents is a Spark function; the driver sees counts
of vote patterns only, at most a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autotrail.llm.spans import masked, run_start, with_matches
from autotrail.llm.tables import free_prefix, staged
from autotrail.llm.weak_labels import Pattern, posteriors, train_classifier

_DIGITS = tuple("0123456789")
_LOCAL = "A-Za-z0-9._%+-"
_PART = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _is_card(hit: Column) -> Column:
    digits = _digits(hit)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, twice).otherwise(digit)

    sum_of_digits = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return F.when(F.length(digits).between(13, 19), sum_of_digits % 10 == 0).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """``shape``, ``known`` and ``cue`` are what the labelers look for, ``against`` speaks against a span.

    A text without any character sequence in ``needs`` can't hold the pattern;
    a plain search for these is much faster than trying the pattern.
    """

    needs: tuple[str, ...]
    pattern: str
    shape: str
    known: str
    cue: str
    against: str = r"(?i)\b(version|figure|page|isbn|order|model|section)\b\W*$"
    valid: Callable[[Column], Column] | None = None
    certain: bool = False


_PHONE_CUE = r"(?i)\b(phone|call|tel|telephone|mobile|fax|contact|whatsapp|sms)\b"
_MAIL_CUE = r"(?i)\b(e-?mail|mail|contact|write|reach|address)\b"
_TOP_DOMAINS = "(?i)(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ae|us|ca|au|in|jp|ch|at|nl)$"

KINDS: dict[str, Kind] = {
    "email": Kind(("@",), rf"{run_start(_LOCAL)}[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  r"^[A-Za-z0-9]\S*@[^.]\S*\.[A-Za-z]{2,}$", _TOP_DOMAINS, _MAIL_CUE, certain=True),
    "ip": Kind(_DIGITS, rf"{run_start('0-9')}[0-9]++(?:\.[0-9]++){{3}}+", rf"^{_PART}(\.{_PART}){{3}}$",
               r"^(10|127|172|192)\.", r"(?i)\b(ip|host|server|address|from|login)\b",
               valid=lambda hit: hit.rlike(rf"^0*{_PART}(?:\.0*{_PART}){{3}}$"), certain=True),
    "card": Kind(_DIGITS, r"[0-9](?:[\x20-]?[0-9])++", r"^([0-9]{13,19}|[0-9]{4}([ -][0-9]{4}){3})$", r"^(4|5[1-5]|3[47]|6)",
                 r"(?i)\b(card|visa|mastercard|amex|payment|credit|debit)\b", valid=_is_card, certain=True),
    "phone": Kind(("+",), r"\+[0-9][\x20().0-9-]+[0-9]", r"^\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?([ .-]?[0-9]{2,4}){2,4}$",
                  r"^\+(1|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]|971)", _PHONE_CUE,
                  valid=lambda hit: F.length(_digits(hit)).between(9, 15), certain=True),
    "local_phone": Kind(_DIGITS, r"(?<![0-9+().-]|[0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
                        r"^(\([2-9][0-9]{2}\) |[2-9][0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}$", r"^\(?(2|3|4|5|6|7|8|9)[0-9]{2}\)? ?.?555",
                        _PHONE_CUE),
    "hidden_email": Kind(("at]", "at)"), r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{2,64}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{2,24}){1,4}",
                         r"^[A-Za-z]", _TOP_DOMAINS, _MAIL_CUE),
    "national_id": Kind(_DIGITS, r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
                        r"^[0-7]", r"(?i)\b(ssn|social security|national id|identity|id number)\b"),
    "person": Kind(("Mr", "Ms", "Dr", "Prof"), r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.? [A-Z][a-z]{1,30}(?: [A-Z][a-z]{1,30})?\b", r" [A-Z][a-z]+ [A-Z][a-z]+$",
                   r" (Anna|David|James|John|Maria|Mary|Michael|Mohammed|Peter|Sarah|Thomas)\b",
                   r"(?i)\b(name|contact|dear|signed|by|from|regards)\b"),
}
CERTAIN = [name for name, kind in KINDS.items() if kind.certain]


def _candidate(name: str, kind: Kind) -> Callable[[Column], Column]:
    def build(m: Column) -> Column:
        vote = lambda yes, no=F.lit(False): F.when(yes, 1).when(no, -1).otherwise(0)
        shape, known = vote(m["hit"].rlike(kind.shape), ~m["hit"].rlike(kind.shape)), vote(m["hit"].rlike(kind.known))
        context = vote(m["before"].rlike(kind.cue), m["before"].rlike(kind.against))
        embedded = m["before"].rlike(r"\w$") | m["after"].rlike(r"^\w")
        return F.struct(F.lit(name).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop"),
                        F.array(shape, known, context).alias("votes"),
                        F.array(*[(v == k).cast("int") for v, k in
                                  ((shape, 1), (known, 1), (context, 1), (context, -1))],
                                embedded.cast("int"), F.lit(int(kind.certain))).alias("features"))

    return build


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``candidates``: valid spans of every kind, in the order of ``KINDS``, then by start."""
    docs = docs.drop("candidates")
    columns = {name: free_prefix(docs) + name for name in KINDS}
    has = lambda needs: F.col("text").rlike("[0-9]") if needs is _DIGITS else reduce(or_, map(F.col("text").contains, needs))
    docs = with_matches(docs, {columns[n]: k.pattern for n, k in KINDS.items()},
                        {columns[n]: has(k.needs) for n, k in KINDS.items()})
    lists = []
    for name, kind in KINDS.items():
        own = F.col(columns[name])
        if kind.valid:
            own = F.filter(own, lambda m: kind.valid(m["hit"]))
        lists.append(F.transform(own, _candidate(name, kind)))
    return docs.withColumn("candidates", F.concat(*lists)).drop(*columns.values())


def find_personal_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``spans``: kind, start and stop of all personal data in ``text``.

    Spans are listed by kind as in ``KINDS``, then by start; of each kind they
    don't overlap. A null or empty text has none. Columns named ``spans`` or
    ``candidates`` are replaced; the others are kept, ``text`` only if ``keep_text``.
    """
    found = with_candidates(docs.drop("spans"))
    found = staged(found if keep_text else found.drop("text"), "personal-data")
    # At most 8 kinds x 27 votes x 2: all that leaves the executors.
    counts = (found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes", "c.features")
              .count().collect())
    patterns = [Pattern(r.kind, tuple(r.votes), tuple(r.features), r["count"]) for r in counts]
    patterns.sort(key=lambda p: (p.kind, p.votes, p.features))
    weights = train_classifier(patterns, posteriors(patterns))

    def accepted(c: Column) -> Column:
        score = F.lit(weights[0])
        for i, weight in enumerate(weights[1:]):
            score = score + F.lit(weight) * c["features"][i]
        return c["kind"].isin(CERTAIN) | (score > 0)

    spans = F.transform(F.filter("candidates", accepted),
                        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["stop"].alias("stop")))
    return found.withColumn("spans", spans).drop("candidates")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in brackets.

    A null text stays null; all other columns stay as they are.
    """
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    found = find_personal_data(docs.select("text", others.alias("others")))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"),
                                                                   s["kind"].alias("kind"))))
    return (found.withColumn("spans", ordered).withColumn("text", masked(F.col("text"), F.col("spans")))
            .select("text", "others.*").select(*docs.columns))
