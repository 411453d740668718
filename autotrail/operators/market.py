"""Reports for watching the market: price moves, good offers and stale listings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autotrail.operators.ordering import global_position
from autotrail.schema import KEY

# A popular model can hold a large share of all listings: its rows join their
# group's figures in this many parts.
_SPREAD = 32


def price_moves_by_model(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Per make and model of ``listings``: how many dropped or raised their price, and by how much.

    ``events`` are the rows of :func:`reports.price_change_events`. Every change
    counts in the sizes; NULL is a make or model of its own.
    """
    moves = events.join(listings.select(KEY, "make", "model"), KEY).select("make", "model", KEY, "price_change")
    models = listings.select("make", "model", F.lit(None).cast("string").alias(KEY),
                             F.lit(None).cast("long").alias("price_change")).distinct()
    # One row per listing and size first, so a model's group holds no repeated changes.
    sizes = (moves.groupBy("make", "model", KEY, "price_change").agg(F.count("*").alias("times"))
             .unionByName(models.withColumn("times", F.lit(1).cast("long"))))
    drop = F.when(F.col("price_change") < 0, -F.col("price_change"))
    rise = F.when(F.col("price_change") > 0, F.col("price_change"))
    per_listing = sizes.withColumns({"drop": drop, "rise": rise})
    return per_listing.groupBy("make", "model").agg(
        F.count_distinct(F.when(F.col("drop").isNotNull(), F.col(KEY))).alias("listings_dropped"),
        F.percentile("drop", 0.5, F.col("times")).alias("drop_median"),
        F.min("drop").alias("drop_min"), F.max("drop").alias("drop_max"),
        F.count_distinct(F.when(F.col("rise").isNotNull(), F.col(KEY))).alias("listings_raised"),
        F.percentile("rise", 0.5, F.col("times")).alias("raise_median"),
        F.min("rise").alias("raise_min"), F.max("rise").alias("raise_max"))


def price_vs_peers(listings: DataFrame) -> DataFrame:
    """Each priced listing against the median price of its make, model and year.

    Listings without a make, model, year or price are left out.
    """
    group = ["make", "model", "year"]
    priced = listings.select(KEY, *group, "price").dropna(subset=[*group, "price"])
    peers = priced.groupBy(*group).agg(F.count("*").alias("peer_count"), F.median("price").alias("median_price"))
    parts = peers.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    return (priced.withColumn("_part", F.pmod(F.xxhash64(KEY), F.lit(_SPREAD)).cast("int"))
            .join(parts, [*group, "_part"])
            .select(KEY, *group, "price", "peer_count", "median_price",
                    (F.col("price") - F.col("median_price")).alias("price_gap")))


def stale_listings(listings: DataFrame, sightings: DataFrame, days: int = 30) -> DataFrame:
    """Listings unchanged for ``days`` before the latest time in either table.

    ``gone`` tells those not seen for that long either (sold or withdrawn) from
    those still on offer.
    """
    times = listings.select(F.col("last_updated").alias("t")).unionByName(sightings.select(F.col("seen_at").alias("t")))
    limit = times.agg(F.max("t") - F.expr(f"interval {int(days) * 24} hours")).scalar()
    seen = sightings.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max("seen_at").alias("_seen"))
    return (listings.where(F.col("last_updated") <= limit).join(seen, KEY, "left")
            .withColumn("last_seen", F.greatest("last_updated", "_seen"))
            .select(KEY, "make", "model", "price", "last_updated", "last_seen",
                    (F.col("last_seen") <= limit).alias("gone")))


def time_to_sell(listings: DataFrame, sightings: DataFrame, days: int = 30) -> DataFrame:
    """Per make and model: listings still on offer, those gone, and the median days these were on offer.

    Gone is what :func:`stale_listings` says. A listing was posted at the earliest time
    known of it. NULL is a make or model of its own.
    """
    gone = stale_listings(listings, sightings, days).where("gone").select(KEY, "last_seen")
    first = sightings.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("seen_at").alias("_first"))
    posted = F.least("added", "last_updated", "_first")
    offered = (F.unix_micros("last_seen") - F.unix_micros(posted)) / F.lit(86_400_000_000.0)
    sold = (listings.select(KEY, "added", "last_updated").join(gone, KEY).join(first, KEY, "left")
            .select(KEY, offered.alias("_days")))
    return (listings.select(KEY, "make", "model").join(sold, KEY, "left").groupBy("make", "model")
            .agg((F.count("*") - F.count("_days")).alias("on_offer"), F.count("_days").alias("gone"),
                 F.median("_days").alias("median_days")))


@dataclass(frozen=True)
class Search:
    """What a buyer looks for: values that columns equal, and inclusive limits."""

    equal: Mapping[str, str] = field(default_factory=dict)
    least: Mapping[str, int] = field(default_factory=dict)
    most: Mapping[str, int] = field(default_factory=dict)

    def matches(self) -> Column:
        """True for a listing that meets every condition; NULL meets none."""
        return reduce(and_, [*(F.col(c) == v for c, v in self.equal.items()), *(F.col(c) >= v for c, v in self.least.items()),
                             *(F.col(c) <= v for c, v in self.most.items())], F.lit(True))


def search_listings(listings: DataFrame, searches: Mapping[str, Search]) -> DataFrame:
    """The listings that each search finds, with their ``rank`` in it: cheapest first, without a price last.

    One scan answers all searches. Listings are numbered within price ranges, so a
    search that finds very many doesn't order them in one task.
    """
    names = F.array_compact(F.array(*[F.when(s.matches(), F.lit(name)) for name, s in searches.items()]))
    found = listings.select(F.explode(names).alias("search"), KEY, "make", "model", "year", "mileage", "price", "location")
    buckets = {"_found_by": F.col("search"), "_unpriced": F.col("price").isNull(),
               "_range": F.coalesce(F.floor(F.col("price") / 1000), F.lit(0))}
    order = [F.col("price").asc_nulls_last(), F.col(KEY)]
    before = F.coalesce(F.sum("count").over(Window.orderBy("search").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = found.groupBy("search").count().select("search", before.alias("_start"))
    return (global_position(found, buckets, order, "_place").join(starts, "search")
            .select("search", (F.col("_place") - F.col("_start")).cast("int").alias("rank"),
                    KEY, "make", "model", "year", "mileage", "price", "location"))


def changed_listings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before``, with ``is_new`` and the names of the ``changed`` columns.

    For a new listing, these are all columns that have a value. NULL equals only NULL.
    """
    others = [c for c in after.columns if c != KEY]
    old = before.select(KEY, F.struct(*others).alias("_old"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in others]))
    return (after.join(old, KEY, "left").withColumn("is_new", F.col("_old").isNull()).withColumn("changed", changed)
            .where(F.col("is_new") | (F.size("changed") > 0)).drop("_old"))
