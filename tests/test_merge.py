"""The set-based merge against a record-by-record fold of the same input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from autotrail.operators import merge
from autotrail.schema import ATTRIBUTES, BATCH_RECORDS, KEY, LISTINGS
from tests import sequential_fold as seq


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _check(spark, listings, records, settings):
    folded = merge.fold(listings, merge.payload(records), settings)
    state = {r[KEY]: r for r in _rows(merge.merge_listings(listings, folded))}
    actions = sorted((r["batch_file"], r["pos"], r["action"])
                     for r in _rows(merge.classify_changes(records, folded)))
    history = sorted(tuple(r.values()) for r in _rows(
        merge.build_history(folded).drop("_tsk")))
    want_state, want_history, want_actions = seq.fold(_rows(listings), _rows(records))
    assert sorted(actions) == sorted(want_actions)
    assert history == sorted(want_history, key=lambda t: tuple(str(x) for x in t)) or \
        sorted(map(str, history)) == sorted(map(str, want_history))
    assert set(state) == set(want_state)
    for key, row in want_state.items():
        got = state[key]
        for c in [*ATTRIBUTES, "last_updated"]:
            assert got[c] == row[c], (key, c, got[c], row[c])


@pytest.mark.parametrize("settings", [
    merge.FoldSettings(),
    merge.FoldSettings(hot_key_rows=5, chunk_rows=3),
])
def test_fold_matches_sequential_fold(spark, sf_small, settings):
    listings = spark.read.schema(LISTINGS).parquet(os.path.join(sf_small, "listings.parquet"))
    records = spark.read.parquet(os.path.join(sf_small, "batch_records.parquet"))
    _check(spark, listings, records, settings)


def test_fold_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    listings = spark.read.schema(LISTINGS).parquet(os.path.join(odd, "listings.parquet"))
    records = spark.read.parquet(os.path.join(odd, "batch_records.parquet"))
    # Stored keys must be unique for a keyed state; keep the table's own rows otherwise.
    if listings.groupBy(KEY).count().filter(F.col("count") > 1).count():
        pytest.skip("odd listings repeat keys")
    _check(spark, listings, records, merge.FoldSettings(hot_key_rows=20, chunk_rows=50))


def test_hot_listing_is_split_into_bounded_chunks(spark, sf_small):
    listings = spark.read.schema(LISTINGS).parquet(os.path.join(sf_small, "listings.parquet"))
    records = spark.read.parquet(os.path.join(sf_small, "batch_records.parquet"))
    settings = merge.FoldSettings(hot_key_rows=50, chunk_rows=10)
    folded = merge.fold(listings, merge.payload(records), settings)
    parts = (folded.filter(F.col("_hot"))
             .groupBy(KEY, "_chunk").count().collect())
    assert parts, "no listing reached the hot threshold"
    assert len({p[KEY] for p in parts}) <= 2
    per_key = {}
    for p in parts:
        per_key.setdefault(p[KEY], []).append(p["count"])
    for counts in per_key.values():
        assert len(counts) > 1 and max(counts) <= 10


def test_sightings_spread_over_many_files_share_chunks(spark):
    records = spark.range(600).selectExpr(
        "concat('2025-01-', lpad(1 + id div 60, 2, '0'), 'T', lpad(id % 60 div 5, 2, '0'), '-0', id % 5, '-00-1.json') AS batch_file",
        "0L AS pos", "'seen-daily' AS listingId", "id + 1 AS price",
        *[f"CAST(NULL AS {LISTINGS[c].dataType.simpleString()}) AS {c}" for c in ATTRIBUTES if c != "price"])
    stored = spark.createDataFrame(
        [tuple({KEY: k, "price": 5}.get(c) for c in LISTINGS.fieldNames()) for k in ("seen-daily", "unseen")], LISTINGS)
    folded = merge.fold(stored, records, merge.FoldSettings(hot_key_rows=50, chunk_rows=40)).cache()
    sizes = [r["count"] for r in folded.groupBy("_chunk").count().collect()]
    assert max(sizes) <= 40 and len(sizes) <= 31
    assert {r[KEY] for r in folded.select(KEY).distinct().collect()} == {"seen-daily"}
    state = {r[KEY]: r["price"] for r in merge.merge_listings(stored, folded).collect()}
    assert state == {"seen-daily": 600, "unseen": 5}


def test_repeated_keys_are_not_broadcast(spark, capsys):
    """Joins that ask which listings have records get each key once, however many records it has."""
    listings = spark.createDataFrame([], LISTINGS)
    records = merge.payload(spark.createDataFrame([], BATCH_RECORDS))
    untouched = merge.merge_listings(listings, merge.fold(listings, records), records)
    capsys.readouterr()
    untouched.explain(extended=True)
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
    for kind in ("LeftSemi", "LeftAnti"):
        lines = plan[plan.index(f"Join {kind}"):].splitlines()
        # The side that is only looked up stands below the join, one level deeper.
        depth = len(plan[:plan.index(f"Join {kind}")].splitlines()[-1])
        looked_up = next(x for x in lines[1:] if x[depth:].startswith("+- "))
        assert looked_up[depth:].startswith(f"+- Aggregate [{KEY}"), looked_up
