"""Clean the price and mileage history of rows that retried loads repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrail.operators.ordering import with_previous
from autotrail.schema import KEY


def label_history(listings: DataFrame, history: DataFrame, bucket_ids: int = 100_000) -> DataFrame:
    """History rows with ``problem``: 'repeated', 'unlinked' or NULL.

    repeated: price and mileage equal those of the listing's row before, by
    history id. unlinked: ``listings`` doesn't hold the listing. Rows without a
    listing have no problem. ``bucket_ids`` is the range of ids compared in one go.
    """
    values = ["price", "mileage"]
    linked = with_previous(history.where(F.col(KEY).isNotNull()), KEY, ["history_id"],
                           F.floor(F.col("history_id") / bucket_ids), values)
    repeated = F.col("_before").isNotNull() & F.col("_before").eqNullSafe(F.struct(*values))
    marked = linked.withColumn("_repeated", repeated).drop("_before")
    known = listings.select(KEY)
    found = marked.join(known, KEY, "left_semi").withColumn("problem", F.when(F.col("_repeated"), "repeated"))
    lost = marked.join(known, KEY, "left_anti").withColumn(
        "problem", F.when(F.col("_repeated"), "repeated").otherwise("unlinked"))
    free = history.where(F.col(KEY).isNull()).withColumn("problem", F.lit(None).cast("string"))
    return free.unionByName(found.drop("_repeated")).unionByName(lost.drop("_repeated"))


def repaired_history(labelled: DataFrame) -> DataFrame:
    """Labelled history without repeated rows, and without links to unknown listings."""
    unlinked = F.coalesce(F.col("problem") == "unlinked", F.lit(False))
    return (labelled.where(F.col("problem").isNull() | (F.col("problem") != "repeated"))
            .withColumn(KEY, F.when(~unlinked, F.col(KEY)))
            .select("history_id", KEY, "price", "mileage", "changed_at"))
