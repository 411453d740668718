"""Align two tokenizers over a corpus: which tokens of one stand for which of the other.

1. Tasks align their documents (``token_links.py``) and spill what each document
   adds to each pair of tokens as sorted runs, cut into ranges of pairs
   (``pair_runs.py``). The runs stay in the shared checkpoint folder.
2. Merging the runs of a range counts its pairs over the whole corpus. The pairs of
   one B token lie together, so the same pass finds the largest count of each.
   Only distinct pairs take part, and runs are merged ``fan_in`` at a time, so a
   pair found in every document is no larger than any other.
3. The counts go back to the runs, and from them to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autotrail.llm.pair_runs import blocks, merged, packed, read_block, unpacked, with_maxima
from autotrail.llm.tables import staged
from autotrail.llm.token_links import Aligned, TokenLinks
from autotrail.session import ship_package


@dataclass(frozen=True)
class AlignmentSettings:
    """None of these changes a result; they bound what a task holds.

    ``parts``: ranges of pairs. ``run_links`` and ``run_docs``: what a task gathers
    before it spills. ``fan_in``: runs of a range that meet in one task.
    """

    parts: int = 32
    run_links: int = 4_000_000
    run_docs: int = 50_000
    fan_in: int = 64
    cached_words: int = 400_000


_CHARS_PER_STEP = 1_000_000
_DOC_BITS = 20
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_OUT = pa.schema([("part", pa.int32()), ("run", pa.int64()), ("doc", pa.int64()), ("doc_id", pa.int64()),
                  *[(name, pa.int64()) for name in _COUNTS], ("groups", pa.string()),
                  ("pairs", pa.list_(pa.binary())), ("records", pa.list_(pa.binary()))])
_OUT_SQL = ("part int, run long, doc long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
            "groups string, pairs array<binary>, records array<binary>")


@lru_cache(maxsize=1)
def _tokenizers(a: str, b: bytes, parts: int, cached_words: int) -> TokenLinks:
    """One cache of words for all tasks of a worker process."""
    return TokenLinks(a, b, parts, cached_words)


def _steps(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
    """A batch's ids and texts, a bounded number of characters at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        ids.append(doc_id)
        texts.append(text)
        size += len(text or "")
        if size > _CHARS_PER_STEP:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _rows(columns: Mapping[str, list]) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * size), f.type) for f in _OUT], schema=_OUT)


def _spilled(run: int, links: list[np.ndarray], links_by_part: int, parts: int) -> pa.RecordBatch:
    """The runs of all ranges: ``links`` are pair numbers with the document in the last bits."""
    keys, counts = np.unique(np.concatenate(links), return_counts=True)
    pairs, docs = keys >> _DOC_BITS, keys & ((1 << _DOC_BITS) - 1)
    cuts = np.searchsorted(pairs, np.arange(parts + 1) * links_by_part)
    out = {"part": [], "run": [], "pairs": [], "records": []}
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        if low == high:
            continue
        own, n = pairs[low:high], counts[low:high]
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        out["part"].append(part)
        out["run"].append(run)
        out["pairs"].append(blocks(own[starts], np.add.reduceat(n, starts)))
        out["records"].append([packed(np.diff(np.append(starts, len(own)))), packed(docs[low:high]), packed(n)])
    return _rows(out)


def _spill(tokenizers: Broadcast, s: AlignmentSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _tokenizers(*tokenizers.value, s.parts, s.cached_words)
        number, links, size, doc = TaskContext.get().partitionId() << 40, [], 0, 0
        by_part = aligner.width * aligner.a_ids
        for batch in batches:
            for ids, texts in _steps(batch):
                found: list[tuple[int, int, int | None, Aligned]] = []
                full = []
                for doc_id, aligned in zip(ids, aligner.align(texts)):
                    if size > s.run_links or doc >= s.run_docs:
                        full.append(_spilled(number, links, by_part, s.parts))
                        number, links, size, doc = number + 1, [], 0, 0
                    found.append((number, doc, doc_id, aligned))
                    links.append(aligned.links << _DOC_BITS | doc)
                    size, doc = size + len(aligned.links), doc + 1
                yield _rows({"run": [n for n, *_ in found], "doc": [d for _, d, *_ in found],
                             "doc_id": [i for *_, i, _ in found],
                             "n_a": [t.n_a for *_, t in found], "n_b": [t.n_b for *_, t in found],
                             "n_groups": [t.n_groups for *_, t in found], "n_links": [len(t.links) for *_, t in found],
                             "groups": [t.groups for *_, t in found]})
                yield from full
        if links:
            yield _spilled(number, links, by_part, s.parts)

    return run


def _merge(judge_by: int | None):
    """Merge a group's runs; with ``judge_by`` (pairs of a side) each pair also gets whether it has the largest count."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        stretches = merged(group["pairs"].to_pylist())
        if judge_by:
            stretches = with_maxima(stretches, judge_by)
        found = [block for columns in stretches for block in blocks(*columns)]
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "slot": pa.array([key[1].as_py()], pa.int64()),
                         "pairs": pa.array([found], pa.list_(pa.binary()))})

    return run


def _pair_counts(runs: DataFrame, slots: int, fan_in: int, width: int) -> DataFrame:
    """``(part, pairs)``: blocks of pair, corpus-wide count, and whether no pair of its B token has more."""
    while True:
        runs = (runs.groupBy("part", "slot")
                .applyInArrow(_merge(width if slots == 1 else None), "part int, slot long, pairs array<binary>"))
        if slots == 1:
            return runs.drop("slot")
        slots = -(-slots // fan_in)
        runs = runs.withColumn("slot", F.col("slot") % slots)


def _give_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """For each run, what its links add to its documents: links with the largest count, and the sum of counts."""
    known = [np.concatenate(c) for c in zip(*(read_block(b) for row in counts["pairs"].to_pylist() for b in row))]
    out = {"run": [], "best": [], "total": []}
    for row in runs.select(["run", "pairs", "records"]).to_pylist():
        pairs = np.concatenate([read_block(b)[0] for b in row["pairs"]])
        sizes, docs, n = map(unpacked, row["records"])
        at = np.repeat(np.searchsorted(known[0], pairs), sizes)
        best, total = np.zeros((2, int(docs.max()) + 1), np.int64)
        np.add.at(best, docs, n * known[2][at])
        np.add.at(total, docs, n * known[1][at])
        out["run"].append(row["run"])
        out["best"].append(packed(best))
        out["total"].append(packed(total))
    return pa.table(out, schema=pa.schema([("run", pa.int64()), ("best", pa.binary()), ("total", pa.binary())]))


def _add_up(docs: pa.Table, shares: pa.Table) -> pa.Table:
    """The documents of one run with the sums over all ranges of pairs."""
    place = docs["doc"].to_numpy()
    sums = np.zeros((2, int(place.max(initial=0)) + 1), np.int64)
    for i, name in enumerate(("best", "total")):
        for data in shares[name]:
            part = unpacked(data.as_py())
            sums[i, :len(part)] += part
    docs = docs.drop_columns(["run", "doc"])
    return docs.append_column("n_best", pa.array(sums[0][place])).append_column("count_sum", pa.array(sums[1][place]))


def align_tokenizers(docs: DataFrame, a: str, b: bytes, from_groups: Mapping[str, Column] | None = None,
                     settings: AlignmentSettings = AlignmentSettings()) -> DataFrame:
    """Align the tokens of tokenizer ``a`` (JSON definition) and ``b`` (SentencePiece model) in ``docs(doc_id, text)``.

    A text is read with a space in front. Where tokens of both end at one byte, a
    group ends. Two tokens are linked if their bytes overlap. One row per input
    row: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``; ``n_best``, its links whose pair is the most frequent one of the
    B token in the corpus (ties included); ``count_sum``, the sum over its links of
    how often their pair is linked in the corpus. Then the columns ``from_groups``,
    computed from ``groups`` (``a1,a2|b1;a3|b2,b3``); by default ``groups`` itself.

    Null and empty texts, and texts that a tokenizer doesn't give back byte for
    byte, have no tokens: zeros and empty ``groups``. Repeated rows count as often
    as they occur, rows without a ``doc_id`` like any other. Other columns are
    ignored. An empty table gives an empty one.
    """
    s, spark = settings, docs.sparkSession
    ship_package(spark)
    derived = dict(from_groups or {"groups": F.col("groups")})
    aligned = (docs.selectExpr("cast(doc_id as long) doc_id", "text")
               .mapInArrow(_spill(spark.sparkContext.broadcast((a, b)), s), _OUT_SQL))
    spilled = staged(aligned.select(*[c for c in aligned.columns if c != "groups"],
                                    *[F.when(F.col("part").isNull(), c).alias(f"out_{name}") for name, c in derived.items()]),
                     "token-links")
    runs = spilled.where("part is not null").select("part", "run", "pairs", "records")
    slots = max(1, -(-runs.select("run").distinct().count() // s.fan_in))
    runs = runs.withColumn("slot", F.expr(f"pmod(xxhash64(run), {slots}L)"))
    a_ids = 1 + max(_vocabulary_ids(a))
    counts = (_pair_counts(runs.select("part", "slot", "pairs"), slots, s.fan_in, a_ids)
              .withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")))))
    shares = (runs.groupBy("part", "slot").cogroup(counts.groupBy("part", "slot"))
              .applyInArrow(_give_back, "run long, best binary, total binary"))
    rows = spilled.where("part is null").drop("part", "pairs", "records")
    names = [c for c in rows.columns if c not in ("run", "doc")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in names)
    summed = (rows.groupBy("run").cogroup(shares.groupBy("run"))
              .applyInArrow(_add_up, f"{schema}, n_best long, count_sum long"))
    return summed.select("doc_id", *_COUNTS, "n_best", "count_sum", *[F.col(f"out_{name}").alias(name) for name in derived])


def _vocabulary_ids(definition: str) -> list[int]:
    from tokenizers import Tokenizer

    return list(Tokenizer.from_str(definition).get_vocab().values())
