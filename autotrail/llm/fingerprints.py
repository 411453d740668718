"""Document fingerprints by consistent weighted sampling, in Spark functions only.

A document is its words, each weighted by how often it occurs. For each slot a word
draws two gamma variables and a uniform one from its own hash. They turn its weight
into a rank, and the word of the smallest rank, with the step its weight fell on, is
the slot's sample. Two documents agree in a slot with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of the
larger ones.

Words are dealt out to ``GROUPS`` groups, each with slots of its own. A word is thus
tried in few slots while a fingerprint has many; slots that neither of two documents
fills say nothing about their likeness and are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 4
SLOTS_PER_GROUP = 8
_SPACE = r" \t\n\u000b\u000c\r"
_SAMPLE_BITS = 26


def _uniform(bits: str) -> str:
    """A number between 0 and 1 from 31 random bits."""
    return f"(({bits}) + 0.5D) * {2.0 ** -31!r}D"


def _sample(slot: int) -> str:
    """SQL: a word's rank in a slot, as a fixed-point number in the high bits, and its sample in the low ones."""
    first, second = f"xxhash64(word, {2 * slot})", f"xxhash64(word, {2 * slot + 1})"
    gamma = lambda h: f"(-ln({_uniform(f'{h} & 2147483647L')} * {_uniform(f'shiftrightunsigned({h}, 33)')}))"
    shift = f"((({first} ^ {second}) & 65535L) * {2.0 ** -16!r}D)"
    step = f"floor(log_weight / {gamma(first)} + {shift})"
    rank = f"ln({gamma(second)}) - {gamma(first)} * ({step} - {shift} + 1)"
    return (f"shiftleft(cast(({rank}) * 1e8D as bigint), {_SAMPLE_BITS})"
            f" | (xxhash64(word, {step}) & {2 ** _SAMPLE_BITS - 1}L)")


def weighted_words(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``word`` (a hash) and ``weight``: the distinct words of each ``text`` with their counts.

    White space (ASCII) parts words, and a text without words has one empty word.
    """
    words = f"split(trim(BOTH '{_SPACE}' FROM coalesce(text, '')), '[{_SPACE}]+')"
    # Equal hashes lie together once sorted. An outer explode, since Spark would repeat the steps
    # before an inner one for every element.
    return (docs.select(*keys, F.expr(f"sort_array(transform({words}, w -> xxhash64(w)))").alias("_words"))
            .withColumn("_starts", F.expr("filter(transform(_words, (w, i) -> if(i = 0 or w <> get(_words, i - 1), i, null)),"
                                          " i -> i is not null)"))
            .select(*keys, F.expr("transform(_starts, (i, n) -> struct(get(_words, i) as word,"
                                  " coalesce(get(_starts, n + 1), size(_words)) - i as weight))").alias("_words"))
            .select(*keys, F.explode_outer("_words").alias("_word")).select(*keys, "_word.word", "_word.weight"))


def fingerprint_documents(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` of every whole ``text``; one row for rows that agree in keys and text.

    A fingerprint lists 16 bits of each slot's sample, null where a slot has no word.
    Equal texts have equal fingerprints; null, empty and blank ones share one. Other
    columns are ignored; ``keys`` may be null.
    """
    docs = docs.select(*keys, "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"))
    keys = [*keys, "_text"]
    words = weighted_words(docs, keys).select(*keys, "word", F.expr("ln(weight)").alias("log_weight"),
                                              F.expr(f"pmod(word, {GROUPS})").alias("_group"))
    samples = (words.groupBy(*keys, "_group")
               .agg(*[F.min(F.expr(_sample(slot))).alias(f"_s{slot}") for slot in range(SLOTS_PER_GROUP)])
               .select(*keys, "_group", F.array(*[F.expr(f"cast(_s{slot} & 65535L as int)") for slot in range(SLOTS_PER_GROUP)])
                       .alias("_samples")))
    own = [F.coalesce(F.max(F.when(F.col("_group") == g, F.col("_samples"))),
                      F.array_repeat(F.lit(None).cast("int"), SLOTS_PER_GROUP)) for g in range(GROUPS)]
    return samples.groupBy(*keys).agg(F.concat(*own).alias("fingerprint")).drop("_text")


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two documents from their fingerprints, 0 to 1."""
    filled = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.isNotNull() | y.isNotNull()), lambda x: x))
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), lambda x: x)) / filled


def fingerprint_text(fingerprint: Column) -> Column:
    """Four hexadecimal digits a slot, four dots for an empty one."""
    return F.array_join(F.transform(fingerprint, lambda s: F.coalesce(F.lpad(F.lower(F.hex(s)), 4, "0"), F.lit("...."))), "")
