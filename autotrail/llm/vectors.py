"""Vector tables for search: which rows take part, and how tasks see them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, vector, length)`` of the rows with an id and only finite components; repeated rows count once."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("vector") > 0))
            .distinct().withColumn("length", F.size("vector")))


def matrix(rows: pa.Table, column: str = "vector") -> np.ndarray:
    """The equally long vectors of a table as a matrix."""
    return np.array(rows[column].combine_chunks().flatten()).reshape(len(rows), -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids; minus infinity doesn't count."""
    if len(scores) > k:
        rows = np.flatnonzero(scores >= max(np.partition(scores, -k)[-k], np.finfo(float).min))
    else:
        rows = np.flatnonzero(scores > -np.inf)
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def compared(vectors: DataFrame, queries: DataFrame, group: list[str],
             compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str, tasks: int | None = None) -> DataFrame:
    """Apply ``compare(vectors, queries)`` to the rows of both tables that share the ``group`` columns.

    Groups are small for the work they take. With ``tasks`` they are dealt to so
    many; else Spark chooses, by their size.
    """
    both = vectors.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), True)

    def run(rows: pa.Table) -> pa.Table:
        return compare(rows.filter(pc.invert(rows["asks"])), rows.filter(rows["asks"]))

    if tasks:
        both = both.repartition(tasks, *group)
    return both.groupBy(*group).applyInArrow(run, schema)
