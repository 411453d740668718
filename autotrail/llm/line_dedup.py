"""Drop lines that many documents share.

A first pass counts, for every distinct line, the documents that hold it. The
lines to drop go into shards of a minimal perfect hash with compact fingerprint
and count arrays (``perfect_hash.py``). A second pass over the documents probes
these arrays, so no line is shuffled to or joined with its document.

The shards are broadcast in groups of at most ``broadcast_bytes``; the documents
pass once for each group. At about 13 bytes a shared line one group holds some
5 million lines, and memory stays bounded however many there are.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from autotrail.llm.perfect_hash import CountIndex
from autotrail.llm.tables import staged
from autotrail.session import ship_package


@dataclass(frozen=True)
class LineDedupSettings:
    """A line found in at least ``min_docs`` documents goes, from all of them."""

    min_docs: int = 10
    shard_lines: int = 250_000
    broadcast_bytes: int = 64_000_000


_DOCS_PER_STEP = 500
_BLANK = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes]:
    """Hash of every line's key: ASCII white space stripped, A-Z in lower case; b"" for an empty key."""
    keys = (line.strip(_BLANK).lower() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"))
    return [xxh3_128_digest(key) if key else b"" for key in keys]


def _halves(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return pairs[:, 0].copy(), pairs[:, 1].copy()


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter[bytes] = Counter()
        for at in range(0, len(batch), _DOCS_PER_STEP):
            for text in batch["text"].slice(at, _DOCS_PER_STEP).to_pylist():
                found.update(set(line_keys(text)))
            if len(found) > 200_000 or at + _DOCS_PER_STEP >= len(batch):
                found.pop(b"", None)
                high, low = _halves(list(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                     pa.array(list(found.values()), pa.int64())], names=["high", "low", "docs"])
                found.clear()


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low = (lines[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    index = pickle.dumps(CountIndex.build(high, low, lines["docs"].to_numpy()))
    return pa.table({"shard": lines["shard"][:1], "bytes": pa.array([len(index)], pa.int64()),
                     "index": pa.array([index], pa.binary())})


def shared_line_index(docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()) -> DataFrame:
    """``(shard, bytes, index)``: the pickled hash arrays of every line found in ``min_docs`` documents."""
    ship_package(docs.sparkSession)
    lines = staged(docs.select("text").mapInArrow(_count_lines, "high long, low long, docs long")
                   .groupBy("high", "low").agg(F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= settings.min_docs), "shared-lines")
    shards = max(1, -(-lines.count() // settings.shard_lines))
    return staged(lines.withColumn("shard", F.expr(f"cast(pmod(high, {shards}) as int)"))
                  .groupBy("shard").applyInArrow(_build_shard, "shard int, bytes long, index binary"), "line-index")


def _groups(index: DataFrame, most: int) -> Iterator[list[int]]:
    """Shards in groups of at most ``most`` bytes, at least one shard each."""
    group, total = [], 0
    for row in index.select("shard", "bytes").orderBy("shard").toLocalIterator():
        if group and total + row.bytes > most:
            yield group
            group, total = [], 0
        group.append(row.shard)
        total += row.bytes
    yield group


def _drop_lines(shards, n_shards: int, min_docs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _DOCS_PER_STEP):
                batch = whole.slice(at, _DOCS_PER_STEP)
                texts = batch["text"].to_pylist()
                keys = [line_keys(text) for text in texts]
                flat = [key or bytes(16) for doc in keys for key in doc]
                high, low = _halves(flat)
                shard = high.view(np.int64) % n_shards
                drop = np.zeros(len(flat), bool)
                for number, index in shards.value.items():
                    own = np.flatnonzero(shard == number)
                    drop[own] = index.count(high[own], low[own]) >= min_docs
                drop &= np.array([key != b"" for doc in keys for key in doc], bool)
                ends = np.cumsum([len(doc) for doc in keys])
                dropped = np.add.reduceat(drop, ends - [len(doc) for doc in keys], dtype=np.int64)
                for i in np.flatnonzero(dropped):
                    gone = drop[ends[i] - len(keys[i]):ends[i]]
                    texts[i] = "\n".join(line for line, out in zip(texts[i].split("\n"), gone) if not out)
                new = {"text": pa.array(texts, batch["text"].type),
                       "n_lines": pa.array([n if n is not None else len(doc) for n, doc in
                                            zip(batch["n_lines"].to_pylist(), keys)], pa.int64()),
                       "n_dropped": pa.array(batch["n_dropped"].to_numpy() + dropped, pa.int64())}
                yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in batch.schema.names],
                                                 names=batch.schema.names)

    return run


def drop_shared_lines(docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``; adds ``n_lines`` (before) and ``n_dropped``.

    Lines are what ``\\n`` separates and are compared by ``line_keys``; blank
    lines are never dropped. A null text counts as one empty line and stays
    null. Every row counts as a document of its own, also a repeated one. Other
    columns are kept; columns already named ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    index = shared_line_index(docs, settings)
    n_shards = int(index.agg(F.max("shard")).first()[0] or 0) + 1
    index_shards = index.count()
    out = (docs.drop("n_lines", "n_dropped")
           .withColumn("n_lines", F.lit(None).cast("long")).withColumn("n_dropped", F.lit(0).cast("long")))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in out.schema])
    seen = 0
    for group in _groups(index, settings.broadcast_bytes):
        arrays = {row.shard: pickle.loads(row["index"]) for row in index.where(F.col("shard").isin(group)).collect()}
        out = out.mapInArrow(_drop_lines(spark.sparkContext.broadcast(arrays), n_shards, settings.min_docs), schema)
        seen += len(group)
        if seen < index_shards:
            out = staged(out, "kept-lines")
    return out
