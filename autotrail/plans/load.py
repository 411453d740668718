"""Load pending batch files into the listing state, history and ledger.

A file is pending when the ledger does not list its exact name. Pending files
are loaded in batch-time order, then by name; the load stops before the first
pending file that is unreadable (or whose name gives no batch time), so later
files wait for the next load. All files of one load are merged in one set-based
pass and published in one commit, so each file is applied completely or not at
all, and a replay of a committed load finds nothing pending.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from autotrail.functions.time import batch_timestamp
from autotrail.operators import merge
from autotrail.plans.store import TableStore, Version
from autotrail.schema import HISTORY, KEY, LISTINGS
from autotrail.sources.exports import refresh_time, snapshot_documents

# Columns of the fold that the load's outputs need; the rest is dropped before
# the fold is materialised.
_FOLD_KEEP = ["_inc", "_tsk", "batch_file", "pos", "batch_ts", KEY, "action", "_lu",
              "_new", "_changed", "_tracked", "_hot", "_last_in_part", "_part_lu"]


@dataclass
class FilePlan:
    """Which pending files one load applies, in load order."""

    load: list[str]
    stopped_at: str | None


@dataclass
class LoadOutcome:
    version: Version
    loaded: list[str]
    stopped_at: str | None


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inbox files the ledger does not list, with their batch time."""
    done = ledger.select("batch_file").distinct()
    return (files.join(done, "batch_file", "left_anti")
            .withColumn("batch_ts", batch_timestamp("batch_file")))


def inbox_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per inbox file: 'loaded', 'unreadable' or 'pending'."""
    done = ledger.select("batch_file").distinct().withColumn("_done", F.lit(True))
    return (files.join(done, "batch_file", "left")
            .select("batch_file",
                    F.when(F.col("_done"), "loaded")
                    .when(~F.coalesce(F.col("readable"), F.lit(False)), "unreadable")
                    .otherwise("pending").alias("status")))


def plan_files(files: DataFrame, ledger: DataFrame, before: datetime | None = None,
               max_files: int | None = None) -> FilePlan:
    """Order the pending files and apply the stop rule.

    The inbox table has one row per file, so its ordered list is small metadata
    and is brought to the driver to name the files the load reads.
    """
    pending = pending_files(files, ledger)
    if before is not None:
        pending = pending.filter(F.col("batch_ts") < F.lit(before))
    rows = (pending.select("batch_file", "readable", "batch_ts")
            .orderBy(F.col("batch_ts").asc_nulls_last(), "batch_file").collect())
    load: list[str] = []
    stopped = None
    for r in rows:
        if not r["readable"] or r["batch_ts"] is None:
            stopped = r["batch_file"]
            break
        if max_files is not None and len(load) >= max_files:
            break
        load.append(r["batch_file"])
    return FilePlan(load, stopped)


def _typed(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` with the columns of ``schema``; values that don't fit a type become NULL."""
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def load_batches(store: TableStore, files: DataFrame, records: DataFrame,
                 before: datetime | None = None, max_files: int | None = None,
                 settings: merge.FoldSettings = merge.DEFAULT_FOLD,
                 loaded_at: datetime | None = None,
                 always_refresh: bool = False) -> LoadOutcome:
    """Apply the pending files to the store and publish one new version.

    Writes the parts of the state whose listings have records, the appended
    history rows, the ledger rows of the loaded files and their load summary, and,
    when no file stopped the load (or ``always_refresh``), a fresh JSON snapshot;
    then commits them together.
    """
    spark = store.spark
    v = store.current()
    plan = plan_files(files, store.read("load_ledger", v), before, max_files)
    if not plan.load:
        return LoadOutcome(v, [], plan.stopped_at)

    recs = records.filter(F.col("batch_file").isin(plan.load))
    incoming = merge.payload(recs)
    touched = [r.part for r in incoming.select(store.part_of(v).alias("part")).distinct().collect()]
    stored = store.read("listings", v, touched)
    listings = _typed(stored, LISTINGS)
    keep = _FOLD_KEEP + [f"_state_{c}" for c in merge.ATTRIBUTES]
    folded = store.stage(merge.fold(listings, incoming, settings).select(*keep), "fold")

    state = _typed(merge.merge_listings(listings, folded, materialised=True), stored.schema)
    changed = {"listings": v.tables["listings"].with_parts_of(store.write(state, "listings", touched, v))}

    base_id = _max_history_id(store, v)
    appended = store.write(merge.assign_history_ids(merge.build_history(folded), base_id=base_id)
                           .select(*HISTORY.fieldNames()), "listing_history")
    last_id = base_id + store.rows("listing_history", appended, v).count()
    changed["listing_history"] = v.tables["listing_history"].with_rows_of(replace(appended, last_id=last_id))

    when = loaded_at or datetime.now(timezone.utc)
    names = spark.createDataFrame([(n,) for n in plan.load], "batch_file string")
    ledger_rows = names.select("batch_file", F.lit(when).cast("timestamp").alias("loaded_at"))
    changed["load_ledger"] = v.tables["load_ledger"].with_rows_of(store.write(ledger_rows, "load_ledger"))
    changed["load_summary"] = v.tables["load_summary"].with_rows_of(
        store.write(merge.load_summary(recs, names, folded), "load_summary"))

    if plan.stopped_at is None or always_refresh:
        fresh = store.rows("listings", changed["listings"], v)
        changed["snapshot"] = store.write(snapshot_documents(fresh, refresh_time()), "snapshot")
    return LoadOutcome(store.commit(v, changed), plan.load, plan.stopped_at)


def _max_history_id(store: TableStore, version: Version) -> int:
    """Largest stored history id: kept with each load's version, so only the
    first load of a store started from existing tables scans the history."""
    known = version.tables["listing_history"].last_id
    if known is not None:
        return known
    return store.read("listing_history", version).agg(F.max("history_id")).first()[0] or 0


def read_snapshot(store: TableStore, version: Version | None = None) -> DataFrame:
    return store.read("snapshot", version)
