"""The transactional load on a hand-worked sequence of batches.

Listing ids, prices and titles are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from autotrail.operators import maintenance
from autotrail.plans import load as loader
from autotrail.plans.store import TableStore
from autotrail.schema import BATCH_FILES, BATCH_RECORDS, RECORD_FIELDS

A, B, C, D = ("2025-01-01T08-00-00-5.json", "2025-01-02T08-00-00-3.json",
              "2025-01-03T08-00-00-2.json", "2025-01-04T08-00-00-0.json")
TA = dt.datetime(2025, 1, 1, 8, 0, 0, 500000)
TB = dt.datetime(2025, 1, 2, 8, 0, 0, 300000)
TC = dt.datetime(2025, 1, 3, 8, 0, 0, 200000)

RECORDS = [  # batch_file, pos, listingId, price, mileage, title, isPremium, isNegotiable
    (A, 0, "a1", 50000.0, 10000, "Alpha One", True, True),
    (A, 1, "b2", None, None, "Beta", None, False),
    (A, 2, None, 1.0, 1, "Orphan", None, False),
    (A, 3, "a1", 48000.0, None, "Alpha One", None, True),
    (A, 4, "c3", 9000.0, 200000, "Gamma", None, False),
    (B, 0, "a1", 48000.0, 10000, "Alpha One", None, False),
    (B, 1, "b2", None, 500, "Beta", None, False),
    (B, 2, "c3", 0.0, None, "Gamma", None, False),
    (C, 0, "a1", 50000.0, None, "", None, False),
    (C, 1, "c3", 9000.0, 200000, "Gamma", None, False),
]


def _records(spark, rows):
    names = [f.name for f in RECORD_FIELDS.fields]
    full = []
    for f, pos, key, price, mileage, title, prem, neg in rows:
        rec = dict.fromkeys(names)
        rec.update(listingId=key, price=price, mileage=mileage, title=title, isPremium=prem,
                   isNegotiable=neg, badges=[], extras=[], technicalFeatures=[])
        full.append((f, pos, *[rec[n] for n in names]))
    return spark.createDataFrame(full, BATCH_RECORDS)


def _files(spark, names, unreadable=()):
    return spark.createDataFrame(
        [(n, dt.datetime(2025, 1, 5), 10, n not in unreadable) for n in names], BATCH_FILES)


def _store(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.create({})
    return store


def _state(store):
    return {r.listingId: (r.price, r.mileage, r.title, r.isPremium, r.isNegotiable, r.last_updated)
            for r in store.read("listings").collect()}


def _history(store):
    return sorted((r.history_id, r.listingId, r.price, r.mileage, r.changed_at)
                  for r in store.read("listing_history").collect())


WANT_STATE = {"a1": (50000, 10000, "", True, False, TC),
              "b2": (None, 500, "Beta", None, False, TB),
              "c3": (9000, 200000, "Gamma", None, False, TA)}
WANT_HISTORY = [(1, "a1", 50000, 10000, TA), (2, "b2", None, None, TA),
                (3, "a1", 48000, 10000, TA), (4, "c3", 9000, 200000, TA),
                (5, "b2", None, 500, TB), (6, "a1", 50000, 10000, TC)]


@pytest.fixture(scope="module")
def records(spark):
    return _records(spark, RECORDS)


def test_golden_sequence(spark, records):
    store = _store(spark)
    out = loader.load_batches(store, _files(spark, [A, B, C, D]), records)
    assert out.loaded == [A, B, C, D] and out.stopped_at is None
    assert _state(store) == WANT_STATE
    assert _history(store) == WANT_HISTORY
    summary = {r.batch_file: (r.total, r.new, r.updated, r.unchanged, r.skipped)
               for r in store.read("load_summary").collect()}
    assert summary == {A: (5, 3, 1, 0, 1), B: (3, 0, 2, 1, 0), C: (2, 0, 1, 1, 0),
                       D: (0, 0, 0, 0, 0)}
    assert sorted(r.batch_file for r in store.read("load_ledger").collect()) == [A, B, C, D]
    snap = {r.listingId for r in loader.read_snapshot(store).collect()}
    assert snap == {"a1", "b2", "c3"}

    # A replay finds nothing pending and publishes nothing.
    version = store.current().number
    again = loader.load_batches(store, _files(spark, [A, B, C, D]), records)
    assert again.loaded == [] and store.current().number == version

    # A late file applies after the stored state and moves last_updated back.
    late = "2024-12-31T08-00-00-1.json"
    late_rec = _records(spark, [(late, 0, "a1", 51000.0, None, "Alpha One", None, False)])
    loader.load_batches(store, _files(spark, [A, B, C, D, late]), records.unionByName(late_rec))
    a1 = _state(store)["a1"]
    assert a1[0] == 51000 and a1[5] == dt.datetime(2024, 12, 31, 8, 0, 0, 100000)
    assert _history(store)[-1] == (7, "a1", 51000, 10000, dt.datetime(2024, 12, 31, 8, 0, 0, 100000))


def test_resume_and_split_equal_one_load(spark, records):
    files = _files(spark, [A, B, C, D])
    resumed = _store(spark)
    first = loader.load_batches(resumed, files, records, max_files=2)
    assert first.loaded == [A, B]
    loader.load_batches(resumed, files, records)
    assert _state(resumed) == WANT_STATE and _history(resumed) == WANT_HISTORY

    split = _store(spark)
    loader.load_batches(split, files, records, before=dt.datetime(2025, 1, 2, 12))
    loader.load_batches(split, files, records)
    assert _state(split) == WANT_STATE and _history(split) == WANT_HISTORY


def test_stops_before_unreadable_file(spark, records):
    store = _store(spark)
    out = loader.load_batches(store, _files(spark, [A, B, C, D], unreadable={B}), records)
    assert out.loaded == [A] and out.stopped_at == B
    assert "snapshot" not in store.current().tables
    assert set(_state(store)) == {"a1", "b2", "c3"}
    assert _state(store)["a1"][0] == 48000


def test_uncommitted_write_is_invisible(spark, records):
    store = _store(spark)
    loader.load_batches(store, _files(spark, [A]), records)
    before = store.current()
    # A load that dies after writing its state folder but before its commit.
    store.write(store.read("listings").limit(0), "listings")
    assert store.current().number == before.number
    assert _state(store) == _state(store) and len(_state(store)) == 3


def test_load_laws_on_stored_tables(spark, sf_small):
    from autotrail.plans import jobs

    store = jobs.new_store(spark, sf_small, "laws")
    files, records = jobs._t(spark, sf_small, "batch_files"), jobs._records(spark, sf_small)
    out = loader.load_batches(store, files, records)
    assert out.loaded
    summary = store.read("load_summary").collect()
    assert all(r.total == r.new + r.updated + r.unchanged + r.skipped for r in summary)
    before = jobs._listings(spark, sf_small).count()
    assert store.read("listings").count() == before + sum(r.new for r in summary)
    history = store.read("listing_history")
    stored_max = jobs._history(spark, sf_small).agg(F.max("history_id")).collect()[0][0]
    new_rows = history.filter(F.col("history_id") > stored_max)
    last = (new_rows.groupBy("listingId").agg(F.max_by(F.struct("price", "mileage"), "history_id")
                                               .alias("h"))
            .join(store.read("listings"), "listingId")
            .filter(~(F.col("h.price").eqNullSafe(F.col("price"))
                      & F.col("h.mileage").eqNullSafe(F.col("mileage")))))
    assert last.count() == 0
    # A second load right after finds nothing pending.
    again = loader.load_batches(store, files, records)
    assert again.loaded == [] and store.read("listing_history").count() == history.count()


def test_golden_sequence_on_the_chunked_path(spark, records):
    from autotrail.operators import merge

    store = _store(spark)
    settings = merge.FoldSettings(hot_key_rows=2, chunk_rows=1)
    loader.load_batches(store, _files(spark, [A, B, C, D]), records, settings=settings)
    assert _state(store) == WANT_STATE
    assert _history(store) == WANT_HISTORY


def _data_files(store):
    return {os.path.join(folder, f) for folder, _, files in os.walk(store.root) for f in files if f.endswith(".parquet")}


def test_a_load_rewrites_only_the_parts_it_touches(spark, records):
    store = _store(spark)
    loader.load_batches(store, _files(spark, [A, B, C]), records)
    before = {p.part: p.version for p in store.current().tables["listings"].parts}
    late = "2025-02-01T08-00-00-1.json"
    one = records.where(records.listingId == "a1").limit(1).withColumn("batch_file", F.lit(late)).withColumn("price", F.lit(1.0))
    want = _state(store)
    loader.load_batches(store, _files(spark, [A, B, C, late]), records.unionByName(one))
    after = {p.part: p.version for p in store.current().tables["listings"].parts}
    assert len(before) == len(after) == 16
    assert len([p for p in before if before[p] != after[p]]) == 1
    found = _state(store)
    assert found["a1"][0] == 1 and {k: v for k, v in found.items() if k != "a1"} == {k: v for k, v in want.items() if k != "a1"}


def test_reclaimed_space_and_new_columns_leave_loads_right(spark, records):
    store = _store(spark)
    loader.load_batches(store, _files(spark, [A, B]), records)
    maintenance.compact_listings(store)
    store.publish("listings", maintenance.evolve_listings_schema(store.read("listings")))
    stored, read = _data_files(store), _state(store)
    left = {r.table_name: r for r in maintenance.reclaim_space(store, ["listings", "listing_history"]).collect()}
    assert left["listings"].unused_files == 0 and left["listings"].freed_mb > 0 and left["listing_history"].freed_mb == 0
    assert left["listings"].rows == len(read) and _state(store) == read
    assert _data_files(store) < stored
    assert {r.freed_mb for r in maintenance.reclaim_space(store, ["listings", "listing_history"]).collect()} == {0}
    # The state keeps its new columns, also in parts that later loads write.
    loader.load_batches(store, _files(spark, [A, B, C, D]), records)
    assert _state(store) == WANT_STATE and _history(store) == WANT_HISTORY
    assert store.read("listings").columns == maintenance.EVOLVED_ORDER
    assert dict(store.read("listings").dtypes)["cylinders"] == "int"
