"""Exact top-k search by integer inner product, on one ball tree per shard.

Every query first searches one shard. Its k-th best score there is a floor that
its k-th best over all shards can't fall below, and the searches of the other
shards start from it: they skip every ball whose upper bound is lower.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autotrail.llm.ball_tree import BallTree, Search
from autotrail.llm.tables import staged
from autotrail.llm.vectors import compared, finite_vectors, matrix
from autotrail.session import ship_package


@dataclass(frozen=True)
class TopProductSettings:
    """``scale``: components become floor(scale * x). Shards and query blocks bound what one task holds."""

    k: int = 20
    scale: int = 64
    shard_vectors: int = 8192
    block_queries: int = 4096


def _search_shard(s: TopProductSettings):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if len(vectors) and len(queries):
            whole = lambda rows: np.floor(s.scale * matrix(rows))
            floor = queries["floor"].to_numpy()
            search = Search(queries["vec_id"].to_numpy(), whole(queries), floor, s.k)
            BallTree(vectors["vec_id"].to_numpy(), whole(vectors)).search(search, np.arange(len(queries)))
            real = (search.scores > -np.inf) & (search.scores >= floor[:, None])
            columns = [np.broadcast_to(search.query_ids[:, None], real.shape)[real], search.ids[real],
                       search.scores[real].astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    return run


def top_products(table: DataFrame, is_query: Column, settings: TopProductSettings = TopProductSettings()) -> DataFrame:
    """Rows of ``table(vec_id, embedding)`` with the largest inner products with those where ``is_query`` holds.

    Returns ``(query_id, rank, vec_id, score)``: ``k`` rows a query (fewer if
    there are no more), highest score first, ties to the smaller ``vec_id``. A
    query never finds rows of its own id. Rows with equal id and vector count
    once; an id with several vectors counts as several rows. Vectors that are
    null, empty or not finite take no part, and vectors of different lengths
    never meet. Scores are exact below 2**53. Other columns are ignored.
    """
    ship_package(table.sparkSession)
    s = settings
    rows = staged(finite_vectors(table), "vectors")
    # One row for each length of vector.
    sizes = rows.groupBy("length").agg(
        F.ceil(F.count("*") / s.shard_vectors).cast("int").alias("shards"),
        F.greatest(F.lit(1), F.ceil(F.count_if(is_query) / s.block_queries)).cast("int").alias("blocks"))
    # Twice as many tasks as groups, so that few of them get several.
    groups = sizes.agg(F.sum(F.col("shards") * F.col("blocks"))).first()[0] or 1
    rows = rows.join(sizes, "length")
    vectors = (rows.withColumn("shard", F.expr("cast(pmod(xxhash64(vec_id), shards) as int)"))
               .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))))
    queries = rows.where(is_query).withColumn("block", F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)"))
    group = ["length", "shard", "block"]

    def search(vectors: DataFrame, queries: DataFrame) -> DataFrame:
        return compared(vectors.select(*group, "vec_id", "vector"), queries.select(*group, "vec_id", "vector", "floor"),
                        group, _search_shard(s), "query_id long, vec_id long, score long", 2 * groups)

    first = staged(search(vectors.where("shard = 0"), queries.withColumn("shard", F.lit(0))
                          .withColumn("floor", F.lit(float("-inf")))), "first-shard")
    floors = (first.groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.when(F.count("*") >= s.k, F.min("score").cast("double")).alias("floor")))
    others = (queries.where("shards > 1").join(floors, "vec_id", "left")
              .withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
              .withColumn("shard", F.explode(F.expr("sequence(1, shards - 1)"))))
    found = first.unionByName(search(vectors.where("shard > 0"), others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= s.k)
            .select("query_id", "rank", "vec_id", "score"))
