"""Table maintenance as Spark jobs: schema evolution, compaction, purge,
storage report and integrity checks.

Rewrites always go to a new folder and are published by switching readers,
never by overwriting the folder being read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrail.plans.store import TableStore
from autotrail.schema import KEY, LISTINGS_COLUMNS

# Column order of the next state schema: spec follows model.
EVOLVED_ORDER = [KEY, "make", "model", "spec"] + [
    c for c in LISTINGS_COLUMNS if c not in (KEY, "make", "model", "spec")]

# Columns the stored state is clustered on (those the reports filter and group by).
CLUSTER_COLUMNS = ["make", "model", "year"]


def evolve_listings_schema(listings: DataFrame) -> DataFrame:
    """Copy by column name into the next schema: spec after model, INT cylinders.

    Cylinder counts outside the 32-bit range become NULL.
    """
    cols = [F.col(c).try_cast("int").alias(c) if c == "cylinders" else F.col(c)
            for c in EVOLVED_ORDER]
    return listings.select(*cols)


def compact_listings(store: TableStore, cluster_by: list[str] = CLUSTER_COLUMNS) -> DataFrame:
    """Rewrite the state into few, large files and switch readers to them.

    Each part is sorted by ``cluster_by``, so Parquet's statistics can skip row
    groups for filters on these columns.
    """
    return store.publish("listings", store.read("listings"), cluster_by)


def purge_tables(store: TableStore, order: list[str]) -> DataFrame:
    """Publish an empty next version of each table, in the given order; return their row counts.

    Children come first (history before state), so no version ever has history
    rows whose listing is gone while the state still exists.
    """
    counts = [store.publish(name, store.read(name).limit(0)).agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in order]
    return reduce(DataFrame.unionByName, counts)


def storage_report(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per table: rows, data files and size in MB (3 decimals), largest first.

    Files are counted from the folder's listing, so those without rows count too.
    """
    parts = []
    for name, path in tables.items():
        rows = spark.read.parquet(path).agg(F.count("*").alias("rows"))
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .agg(F.count("length").alias("files"), F.round(F.coalesce(F.sum("length"), F.lit(0)) / 1048576.0, 3).alias("size_mb")))
        # One row each.
        parts.append(rows.crossJoin(files).select(F.lit(name).alias("table_name"), "rows", "files", "size_mb"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("size_mb").desc(), "table_name")


def check_integrity(listings: DataFrame, history: DataFrame) -> DataFrame:
    """One row per broken rule: (check, item)."""
    dup_key = (listings.filter(F.col(KEY).isNotNull()).groupBy(KEY).count()
               .filter(F.col("count") > 1)
               .select(F.lit("duplicate_key").alias("check"), F.col(KEY).alias("item")))
    null_key = listings.filter(F.col(KEY).isNull()).select(
        F.lit("null_key").alias("check"), F.lit(None).cast("string").alias("item"))
    null_lu = listings.filter(F.col("last_updated").isNull()).select(
        F.lit("null_last_updated").alias("check"), F.col(KEY).alias("item"))
    dup_hid = (history.filter(F.col("history_id").isNotNull()).groupBy("history_id").count()
               .filter(F.col("count") > 1)
               .select(F.lit("duplicate_history_id").alias("check"),
                       F.col("history_id").cast("string").alias("item")))
    null_changed = history.filter(F.col("changed_at").isNull()).select(
        F.lit("null_changed_at").alias("check"), F.col("history_id").cast("string").alias("item"))
    keys = listings.select(KEY).filter(F.col(KEY).isNotNull())
    orphans = (history.filter(F.col(KEY).isNotNull()).join(keys, KEY, "left_anti")
               .select(F.lit("orphan_history").alias("check"),
                       F.col("history_id").cast("string").alias("item")))
    return (dup_key.unionByName(null_key).unionByName(null_lu).unionByName(dup_hid)
            .unionByName(null_changed).unionByName(orphans))


def reclaim_space(store: TableStore, names: list[str]) -> DataFrame:
    """Delete what the store's current version doesn't use, and show what is left.

    Per table: rows after the clean-up, data files still stored but not used,
    and the size in MB of the table's deleted files.
    """
    def unused() -> dict[str, tuple[int, int]]:
        totals = store.unused_files().groupBy("table_name").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        return {r.table_name: (r.files, r.bytes) for r in totals.collect()}

    before = unused()
    store.reclaim()
    left = unused()
    size = lambda found, name: found.get(name, (0, 0))
    return reduce(DataFrame.unionByName, [store.read(n).agg(F.count("*").alias("rows")).select(
        F.lit(n).alias("table_name"), "rows", F.lit(size(left, n)[0]).cast("long").alias("unused_files"),
        F.lit((size(before, n)[1] - size(left, n)[1]) / 1048576).alias("freed_mb")) for n in names])
