"""Approximate nearest neighbours by cosine, on several shifted Hilbert curves.

A Hilbert curve puts vectors in an order that keeps most neighbours close. Each
of several curves, over its own directions and shift, is cut into ranges of
equally many vectors; a query meets the vectors of its own range and of the two
beside it on every curve. The best of each meeting are merged by exact cosine.

Ranges are a share of the table, so recall doesn't fall as it grows: with 12
curves of 16 ranges, 0.99 of the true neighbours even for directions spread
evenly in 64 dimensions. Tables with more structure allow more and smaller ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autotrail.llm.hilbert import curve_keys
from autotrail.llm.tables import staged
from autotrail.llm.vectors import best, compared, finite_vectors, matrix
from autotrail.session import ship_package


@dataclass(frozen=True)
class NearestSettings:
    """``ranges``: 2 or more. ``block_vectors`` and ``block_queries`` bound what one task compares; they don't change
    the result."""

    neighbours: int = 5
    curves: int = 12
    ranges: int = 16
    axes: int = 12
    bits: int = 5
    block_vectors: int = 8192
    block_queries: int = 2048


def _with_keys(s: NearestSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros((len(batch), s.curves), np.int64)
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                vectors = matrix(pa.table(batch).take(own))
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                keys[own] = curve_keys(vectors, s.curves, s.axes, s.bits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "keys"])

    return run


def _closest(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            rows, asked = matrix(vectors), matrix(queries)
            norms, asked_norms = np.linalg.norm(rows, axis=1), np.linalg.norm(asked, axis=1)
            # Rounded, so that equal vectors tie whatever order the products were summed in.
            near = np.round((asked / asked_norms[:, None]) @ (rows / norms[:, None]).T, 12)
            near[query_ids[:, None] == ids[None, :]] = -np.inf
            repeated = len(np.unique(ids)) < len(ids)
            for i, query in enumerate(query_ids):
                if repeated:  # only the nearest vector of an id takes a place
                    order = np.lexsort((-near[i], ids))
                    near[i, order[1:][np.diff(ids[order]) == 0]] = -np.inf
                at = best(near[i], ids, k)
                exact = (rows[at] * asked[i]).sum(axis=1) / (norms[at] * asked_norms[i])
                found += zip([query] * len(at), ids[at], exact)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return run


def nearest_neighbours(table: DataFrame, is_query: Column, settings: NearestSettings = NearestSettings()) -> DataFrame:
    """Nearest rows of ``table(vec_id, embedding)`` for those where ``is_query`` (of ``vec_id``) holds.

    Returns ``(query_id, rank, vec_id, score)``: rank from 1, largest cosine
    first, ties to the smaller ``vec_id``. A query never finds rows of its own
    id, and any other id once, by its nearest vector. Vectors that are null,
    empty, zero or not finite take no part, and vectors of different lengths
    never meet. Other columns are ignored.
    """
    ship_package(table.sparkSession)
    s = settings
    rows = finite_vectors(table).where(F.exists("vector", lambda x: x != 0))
    keyed = staged(rows.mapInArrow(_with_keys(s), "vec_id long, vector array<double>, length int, keys array<long>"), "keyed")
    # One row for each length and curve: bounds of the ranges, and how many blocks a range needs.
    placed = keyed.select("*", F.posexplode("keys").alias("curve", "key")).drop("keys")
    cuts = F.array(*[F.lit(i / s.ranges) for i in range(1, s.ranges)])
    # A small table has fewer ranges, so that each still holds enough neighbours.
    parts = F.greatest(F.lit(2), F.least(F.lit(s.ranges), F.floor(F.count("*") / (20 * s.neighbours)))).cast("int")
    bounds = (placed.groupBy("length", "curve")
              .agg(F.percentile_approx("key", cuts, F.lit(10_000)).alias("bounds"), parts.alias("parts"),
                   F.ceil(F.count("*") / parts / s.block_vectors).cast("int").alias("blocks"),
                   F.ceil(3 * F.count_if(is_query) / parts / s.block_queries).cast("int").alias("query_blocks")))
    place = F.size(F.filter("bounds", lambda b: b < F.col("key")))
    placed = (placed.join(bounds, ["length", "curve"])
              .withColumn("range", F.floor(place * F.col("parts") / s.ranges).cast("int")))
    group = ["length", "curve", "range", "block", "query_block"]
    own_block = lambda blocks: F.expr(f"cast(pmod(xxhash64(vec_id), greatest({blocks}, 1)) as int)")
    every_block = lambda blocks: F.explode(F.expr(f"sequence(0, greatest({blocks}, 1) - 1)"))
    vectors = placed.withColumn("block", own_block("blocks")).withColumn("query_block", every_block("query_blocks"))
    queries = (placed.where(is_query).withColumn("query_block", own_block("query_blocks"))
               .withColumn("range", F.explode(F.expr("sequence(greatest(range - 1, 0), least(range + 1, parts - 1))")))
               .withColumn("block", every_block("blocks")))
    met = compared(vectors.select(*group, "vec_id", "vector"), queries.select(*group, "vec_id", "vector"), group,
                   _closest(s.neighbours), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= s.neighbours)
            .select("query_id", "rank", "vec_id", "score"))
