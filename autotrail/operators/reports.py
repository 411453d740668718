"""Inventory and price-change reports over the stored tables.

Every report aggregates before it joins, so the join sees one row per listing
and a listing with a very long history is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autotrail.operators.ordering import with_previous
from autotrail.schema import KEY


def spec_counts(listings: DataFrame) -> DataFrame:
    """Listings per regional spec; NULL is its own group."""
    return listings.groupBy("spec").agg(F.count("*").alias("spec_count"))


def model_counts(listings: DataFrame) -> DataFrame:
    """Listings per model name, pooled across makes; NULL is its own group."""
    return listings.groupBy("model").agg(F.count("*").alias("model_count"))


def models_per_make(listings: DataFrame) -> DataFrame:
    """Distinct non-NULL models under each make; 0 when all are NULL."""
    return listings.groupBy("make").agg(F.count_distinct("model").alias("model_count"))


def count_listings(listings: DataFrame) -> DataFrame:
    """One row: the number of listings."""
    return listings.agg(F.count("*").alias("total"))


def rank_report(counts: DataFrame, count_col: str, key: str) -> DataFrame:
    """Rank a count report: count descending, then key ascending, NULL last.

    The report has one row per distinct key, far fewer than the listings, so a
    single ordered window over it is cheap.
    """
    w = Window.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def ordered_report(counts: DataFrame, count_col: str, key: str) -> DataFrame:
    """A count report sorted for display: largest count first."""
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last())


def _trail(col: str) -> str:
    return f"listagg(cast({col} as string), ',') within group (order by history_id)"


def history_by_listing(history: DataFrame) -> DataFrame:
    """Per listingId: row count, price and mileage trails and price range."""
    return (history.filter(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(
                F.count("*").alias("history_count"),
                F.expr(_trail("price")).alias("history_price"),
                (F.max("price") - F.min("price")).alias("price_difference"),
                F.expr(_trail("mileage")).alias("history_mileage"),
            ))


def price_history_report(listings: DataFrame, history: DataFrame,
                         min_count: int = 2) -> DataFrame:
    """Listings with at least ``min_count`` history rows and their price trail.

    Trails join the non-NULL values in history_id order with ','; they are
    NULL when every value is NULL. price_difference is the range of prices.
    """
    agg = history_by_listing(history).filter(F.col("history_count") >= min_count)
    joined = listings.select(KEY, "make", "model", "price", "mileage", "spec",
                             "detailPageUrl").join(agg, KEY, "inner")
    return joined.select(KEY, "make", "model", "price", "mileage", "spec", "history_price",
                         "price_difference", "detailPageUrl", "history_count",
                         "history_mileage")


def join_history(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Each listing with each of its history rows; listings without any keep one row.

    Written as an inner join plus the listings that have no history, rather
    than one left join: the inner join lets adaptive execution split a listing
    with a very long history across tasks, which it cannot do for the
    non-preserved side of an outer join.
    """
    h = history.filter(F.col(KEY).isNotNull()).select(
        KEY, "history_id", "price", "mileage", "changed_at")
    keys = listings.select(KEY)
    matched = h.join(keys, KEY, "inner")
    alone = (keys.join(h.select(KEY).distinct(), KEY, "left_anti")
             .selectExpr(KEY, "CAST(NULL AS BIGINT) AS history_id", "CAST(NULL AS BIGINT) AS price",
                         "CAST(NULL AS BIGINT) AS mileage", "CAST(NULL AS TIMESTAMP) AS changed_at"))
    return matched.select(KEY, "history_id", "price", "mileage", "changed_at").unionByName(alone)


def price_change_events(history: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per price change in the log: all ``history`` rows, then all ``updates``, by history id.

    A price is compared with the listing's latest non-NULL price before it; the
    first one is no event. ``percent_change`` is NULL after a price of 0.
    """
    columns = ["history_id", "listingId", "changed_at", "price"]
    log = (history.select(*columns, F.lit(0).alias("part")).unionByName(updates.select(*columns, F.lit(1).alias("part")))
           .where("listingId is not null and price is not null"))
    ids = F.struct("part", F.floor(F.col("history_id") / 100_000))
    change = F.col("price") - F.col("previous_price")
    return (with_previous(log, KEY, ["part", "history_id"], ids, ["price"])
            .withColumn("previous_price", F.col("_before.price")).where("price <> previous_price")
            .select("history_id", "listingId", "changed_at", "previous_price", "price", change.alias("price_change"),
                    F.try_divide(100.0 * change, F.col("previous_price").cast("double")).alias("percent_change")))
