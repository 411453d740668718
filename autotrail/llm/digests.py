"""Digests of long id lists that no task has to hold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CHUNK_BITS = 10


def _hashed(keys: Sequence[str], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(batch[k].to_pylist() for k in keys), batch["_ids"].to_pylist()):
                if key != current:
                    if digest:
                        done.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*current, digest.hexdigest()), schema)],
                                             schema=schema)

    return run


def id_list_digests(df: DataFrame, keys: Sequence[str], ids: str, name: str) -> DataFrame:
    """``keys`` and ``name``: lowercase SHA-256 of each group's distinct ids, ascending, in decimal, comma-joined.

    ``ids`` and ``keys`` are whole numbers and not null. Ids are first joined in short
    ranges; a group's ranges are then hashed one after the other as they stream by.
    """
    parts = (df.groupBy(*keys, F.shiftright(ids, _CHUNK_BITS).alias("_range"))
             .agg(F.array_join(F.sort_array(F.collect_set(ids)), ",").alias("_ids")))
    schema = T.StructType([*[T.StructField(k, T.LongType()) for k in keys], T.StructField(name, T.StringType())])
    arrow = pa.schema([*[(k, pa.int64()) for k in keys], (name, pa.string())])
    ordered = parts.repartition(*keys).sortWithinPartitions(*keys, "_range").drop("_range")
    return ordered.mapInArrow(_hashed(keys, arrow), schema)
