from __future__ import annotations

from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from autotrail.llm.hilbert import hilbert_keys
from autotrail.llm.nearest import NearestSettings, nearest_neighbours
from autotrail.llm.top_products import TopProductSettings, top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def rows_with_ties(n, length, seed):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, length)).astype(np.float32) / 4
    vectors[n // 2: n // 2 + n // 5] = vectors[3]
    rows = [(int(i) * 5, v.tolist(), "x") for i, v in zip(rng.permutation(n), vectors)]
    odd = [None, [], [None] * length, [float("nan")] * length, [float("inf")] + [0.0] * (length - 1), [0.0] * length, [1.0, 2.0]]
    return rows + [(100 * (n + i), v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * length, "x"), (100 * n + 900, [3.0, 1.0], "x")]


def expected(rows, score, takes_part, is_query, k):
    rows = [(i, v) for i, v, _ in rows if i is not None and v and takes_part(v)]
    out = set()
    for q, a in rows:
        if is_query(q):
            near = sorted((-score(a, b), i) for i, b in rows if i != q and len(a) == len(b))
            out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(near[:k])}
    return out


def finite(v):
    return all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("settings", [TopProductSettings(k=7), TopProductSettings(k=7, shard_vectors=150, block_queries=9)])
def test_top_products_equal_brute_force(spark, settings):
    rows = rows_with_ties(600, 6, 1)
    found = top_products(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0, settings)
    product = lambda a, b: sum(floor(64 * x) * floor(64 * y) for x, y in zip(a, b))
    exact = [(i, np.float32(v).tolist() if v and finite(v) else v, n) for i, v, n in rows]
    assert {tuple(r) for r in found.collect()} == expected(exact, product, finite, lambda i: i % 20 == 0, 7)


@pytest.mark.parametrize("settings", [TopProductSettings(k=7), TopProductSettings(k=7, shard_vectors=150, block_queries=9)])
def test_repeated_rows_take_one_place_among_top_products(spark, settings):
    # Id 7 has two vectors with equal products: they count as two rows.
    rows = rows_with_ties(600, 6, 3) + [(7, [1.0] * 6, "x"), (7, [1.001] * 6, "x")]
    product = lambda a, b: sum(floor(64 * x) * floor(64 * y) for x, y in zip(a, b))
    longest = sorted((r for r in rows if r[1] and len(r[1]) == 6 and finite(r[1])), key=lambda r: -product(r[1], r[1]))
    docs = spark.createDataFrame(rows + 9 * longest[:60], SCHEMA).repartition(4)
    found = top_products(docs, F.col("vec_id") % 20 == 0, settings).collect()
    truth = expected(rows, product, finite, lambda i: i % 20 == 0, 7)
    assert {tuple(r) for r in found} == truth and len(found) == len(truth)


def test_nearest_neighbours(spark):
    rows = rows_with_ties(900, 24, 2)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    cosine = lambda a, b: round(float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)), 9)
    truth = expected(rows, cosine, lambda v: finite(v) and any(v), lambda i: i % 50 == 0, 5)
    found = {s: [(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest_neighbours(docs, F.col("vec_id") % 50 == 0, s).collect()]
             for s in (NearestSettings(), NearestSettings(block_vectors=20, block_queries=7), NearestSettings(ranges=2))}
    default, blocks, everything = found.values()
    assert set(everything) == truth and len(everything) == len(truth)
    assert set(default) == set(blocks) and len(default) == len(truth)
    pairs = lambda rows: {(q, v) for q, _, v, _ in rows}
    assert len(pairs(default) & pairs(truth)) >= 0.9 * len(truth)


def test_neighbours_found_with_all_ranges_in_use(spark):
    vectors = np.random.default_rng(5).normal(size=(2000, 64)).astype(np.float32)
    found = nearest_neighbours(spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA),
                               F.col("vec_id") % 20 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit[::20] @ unit.T
    near[np.arange(100), np.arange(0, 2000, 20)] = -1
    truth = {(20 * q, int(v)) for q, row in enumerate(near) for v in np.argsort(-row)[:5]}
    assert len(found) == len(truth)
    assert len({(r.query_id, r.vec_id) for r in found} & truth) >= 0.9 * len(truth)


@pytest.mark.parametrize("scales", [[1.0] * 9, [2.0 ** -i for i in range(9)]])
def test_repeated_ids_take_one_place_among_neighbours(spark, scales):
    rows = rows_with_ties(900, 24, 4)
    cosine = lambda a, b: round(float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)), 9)
    truth = expected(rows, cosine, lambda v: finite(v) and any(v), lambda i: i % 50 == 0, 5)
    nearest = {v for _, rank, v, _ in truth if rank == 1}
    again = [(i, [x * scale for x in v], "x") for i, v, _ in rows if i in nearest for scale in scales]
    docs = spark.createDataFrame(rows + again, SCHEMA).repartition(4)
    everything, default = ([(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest_neighbours(docs, F.col("vec_id") % 50 == 0, s).collect()]
                           for s in (NearestSettings(ranges=2), NearestSettings()))
    assert set(everything) == truth and len(everything) == len(default) == len(truth)
    pairs = lambda rows: {(q, v) for q, _, v, _ in rows}
    assert len(pairs(default) & pairs(truth)) >= 0.9 * len(truth)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert top_products(empty, F.col("vec_id") % 20 == 0).collect() == []
    assert nearest_neighbours(empty, F.col("vec_id") % 50 == 0).collect() == []


def test_hilbert_curve_visits_every_cell_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
