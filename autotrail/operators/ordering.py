"""Global positions in a total order without a single-task window over rows.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Here rows are first grouped into coarse, ordered buckets whose key is a
prefix of the order (for example file and position range). Bucket sizes are
summed into offsets over the small bucket table, and rows are numbered only
within their bucket, so no task sees more than one bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autotrail.session import written


def global_position(df: DataFrame, buckets: dict[str, Column], order: Sequence[Column],
                    name: str, weight: Column | None = None) -> DataFrame:
    """Add ``name``: the 1-based end position of each row in the total order.

    ``buckets`` maps helper column names to non-NULL expressions whose ascending
    order agrees with ``order``; rows are ranked by bucket, then by ``order``
    within the bucket. With ``weight`` a row occupies that many positions and
    ``name`` is the last of them; ties get distinct positions.
    """
    cols = list(buckets)
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    tagged = df.withColumns(buckets).withColumn("_pos_w", w)
    totals = tagged.groupBy(*cols).agg(F.sum("_pos_w").alias("_pos_n"))
    running = Window.orderBy(*[F.col(c).asc() for c in cols]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*cols, F.coalesce(F.sum("_pos_n").over(running), F.lit(0))
                            .alias("_pos_off"))
    within = Window.partitionBy(*cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = tagged.withColumn("_pos_in", F.sum("_pos_w").over(within))
    return (ranked.join(offsets, cols)
            .withColumn(name, F.col("_pos_off") + F.col("_pos_in"))
            .drop("_pos_w", "_pos_n", "_pos_off", "_pos_in", *cols))


def with_previous(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                  values: Sequence[str]) -> DataFrame:
    """Add ``_before``: ``values`` of the row before, per ``key`` in ``order``, as a struct.

    It is NULL on a key's first row. ``bucket`` cuts the order into consecutive
    ranges, so that a key with very many rows is worked on range by range; only
    the last row of each range is carried over to the next one.
    """
    row = F.struct(*values)
    parts = df.withColumn("_bucket", bucket)
    before = F.lag(row).over(Window.partitionBy(key, "_bucket").orderBy(*order))
    carried = F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))
    last = parts.groupBy(key, "_bucket").agg(F.max_by(row, F.struct(*order)).alias("_last"))
    return (parts.withColumn("_within", before)
            .join(last.select(key, "_bucket", carried.alias("_carried")), [key, "_bucket"])
            .withColumn("_before", F.coalesce("_within", "_carried"))
            .drop("_bucket", "_within", "_carried"))


def write_ranked(df: DataFrame, order: Sequence[Column], path: str) -> DataFrame:
    """Write ``df`` to ``path`` in order with ``rank``, from 1 without gaps, and read it back.

    Spark sorts by range, so each file holds one stretch of the order. Ranks come
    from a row's place in its partition and the sizes of the partitions before.
    """
    # The id that Spark numbers rows with holds the partition above its 33rd bit.
    rows = (written(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ordered")
            .withColumn("_file", F.shiftright("_place", 33)))
    ahead = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_file").count().select(
        "_file", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_offset"))
    in_file = F.col("_place") - F.shiftleft("_file", 33)
    ranked = (rows.join(F.broadcast(offsets), "_file")  # one row for each partition
              .withColumn("rank", (F.col("_offset") + in_file + 1).cast("int")).drop("_file", "_place", "_offset"))
    ranked.orderBy("rank").write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(ranked.schema).parquet(path)
