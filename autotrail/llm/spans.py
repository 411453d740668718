"""Where regular expressions match in a text column, in Spark functions only.

Positions count code points, from 0; the end is exclusive. Patterns use Java's
syntax. Those over open-ended runs should be possessive, and start at the start
of a run or where the last match ended (``run_start``): that keeps the time
linear in the length of a run.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH = "array<struct<start:int,stop:int,hit:string,before:string,after:string>>"
CONTEXT = 40


def run_start(characters: str) -> str:
    """Pattern prefix: not inside a run of ``characters``, unless the last match ended here."""
    return rf"(?:\G|(?<![{characters}]))"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of a non-empty array of whole numbers the combination (sum, maximum) of those before it; 0 first.

    Appending to an array copies it. So blocks of about the root of its size are
    taken one by one, then the blocks' totals: n elements take n * sqrt(n) copies.
    """
    nothing = F.array(F.lit(0))
    add = lambda done, value: F.concat(done, F.array(combine(F.element_at(done, -1), value)))
    size = F.ceil(F.sqrt(F.size(values))).cast("int")
    starts = lambda n: F.sequence(F.lit(0), F.size(values) - 1, n)
    blocks = let(size, lambda n: F.transform(starts(n), lambda i: F.aggregate(F.slice(values, i + 1, n), nothing, add)))
    with_totals = lambda done: F.struct(done.alias("done"), F.aggregate(
        F.transform(done, lambda b: F.element_at(b, -1)), nothing, add).alias("before"))
    return let(let(blocks, with_totals), lambda both: F.flatten(F.transform(
        both["done"], lambda block, i: F.transform(F.slice(block, 1, F.size(block) - 1),
                                                   lambda value: combine(F.get(both["before"], i), value)))))


def with_matches(df: DataFrame, patterns: Mapping[str, str], only_if: Mapping[str, Column] | None = None) -> DataFrame:
    """Add for each pattern a column of its leftmost non-overlapping matches in ``text`` (type ``MATCH``).

    ``before`` and ``after`` are up to ``CONTEXT`` characters beside a match, not
    reaching into other matches. Where ``only_if`` is false a pattern isn't tried.
    """
    text, only_if = F.coalesce("text", F.lit("")), only_if or {}
    cut = {name: F.split(text, pattern, -1) for name, pattern in patterns.items()}
    df = df.withColumns({f"_cut_{n}": F.when(only_if[n], c) if n in only_if else c for n, c in cut.items()})
    df = df.withColumns({f"_hit_{n}": F.when(F.size(f"_cut_{n}") > 1, F.regexp_extract_all(text, F.lit(p), F.lit(0)))
                         for n, p in patterns.items()})

    def found(name: str) -> Column:
        pieces, hits = F.col(f"_cut_{name}"), F.col(f"_hit_{name}")

        def match(hit: Column, i: Column, before: Column) -> Column:
            start = F.get(before, i) + F.length(F.get(pieces, i))
            return F.struct(start.alias("start"), (start + F.length(hit)).alias("stop"), hit.alias("hit"),
                            F.right(F.get(pieces, i), F.lit(CONTEXT)).alias("before"),
                            F.left(F.get(pieces, i + 1), F.lit(CONTEXT)).alias("after"))

        lengths = F.transform(hits, lambda hit, i: F.length(F.get(pieces, i)) + F.length(hit))
        every = let(let(lengths, lambda n: running(n, operator.add)),
                    lambda before: F.transform(hits, lambda hit, i: match(hit, i, before)))
        return F.when(F.size(hits) > 0, every.cast(MATCH)).otherwise(F.array().cast(MATCH))

    return (df.withColumns({n: found(n) for n in patterns})
            .drop(*[f"_{part}_{n}" for n in patterns for part in ("cut", "hit")]))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; ``spans`` ascend by start and may overlap."""
    cut = lambda letters, start, stop: F.array_join(F.slice(letters, start + 1, stop - start), "")

    def build(parts: Column) -> Column:
        letters, before = parts["letters"], parts["before"]
        shown = F.transform(spans, lambda s, i: F.when(
            s["start"] >= F.get(before, i), F.concat(cut(letters, F.get(before, i), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
            .otherwise(""))
        end = F.greatest(F.element_at(before, -1), F.element_at(spans, -1)["stop"])
        return F.concat(F.array_join(shown, ""), cut(letters, end, F.size(letters)))

    stops = F.transform(spans, lambda s: s["stop"])
    parts = F.struct(F.split(text, "").alias("letters"), let(stops, lambda n: running(n, F.greatest)).alias("before"))
    return F.when(F.size(spans) > 0, let(parts, build)).otherwise(text)
