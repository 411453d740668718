"""Randomised inputs: the set-based merge equals a record-by-record fold.

Values come from tiny domains so that NULLs, repeats and returns to earlier
values are frequent; some files share a batch time and order by name. All
listings and values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from autotrail.operators import merge
from autotrail.schema import ATTRIBUTES, BATCH_RECORDS, KEY, LISTINGS, RECORD_FIELDS
from tests import sequential_fold as seq

FILES = ["2025-01-01T00-00-00-1.json", "2025-01-01T00-00-00-12.json",
         "2025-01-01T00-00-00-120.json", "2025-01-02T00-00-00-7.json",
         "2024-12-31T00-00-00-3.json"]


def _value(rng, name):
    if rng.random() < 0.45:
        return None
    if name in ("year", "mileage"):
        return rng.choice([0, 2019, 2020])
    if name == "price":
        return rng.choice([0.0, 100.0, 100.9, 250.0])
    if name in ("isPremium", "isNegotiable", "isVerifiedUser"):
        return rng.choice([True, False])
    if name in ("createdAt", "added"):
        return rng.choice(["", "2025-01-01T00:00:00.000Z", "2025-01-01T00:00:00Z", "bad"])
    if name == "cylinders":
        return rng.choice(["6", "4.0", "six", "", "0"])
    return rng.choice(["", "a", "b", "A"])


def _inputs(spark, seed):
    rng = random.Random(seed)
    keys = [f"k{i}" for i in range(5)] + [""]
    names = [f.name for f in RECORD_FIELDS.fields]
    records = []
    for f in FILES:
        for pos in range(rng.randint(0, 12)):
            rec = {n: _value(rng, n) for n in names if n not in ("badges", "extras", "technicalFeatures")}
            rec.update(listingId=rng.choice(keys + [None]), badges=[], extras=[], technicalFeatures=[])
            records.append((f, pos, *[rec[n] for n in names]))
    stored = []
    for k in ("k0", "k1"):
        row = {c: None for c in LISTINGS.fieldNames()}
        row.update(listingId=k, price=100, title="a", last_updated=dt.datetime(2024, 1, 1))
        stored.append(tuple(row[c] for c in LISTINGS.fieldNames()))
    return (spark.createDataFrame(stored, LISTINGS), spark.createDataFrame(records, BATCH_RECORDS))


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("settings", [merge.FoldSettings(),
                                      merge.FoldSettings(hot_key_rows=3, chunk_rows=2)])
def test_random_fold_equals_sequential(spark, seed, settings):
    listings, records = _inputs(spark, seed)
    folded = merge.fold(listings, merge.payload(records), settings)
    got = {r[KEY]: r.asDict() for r in merge.merge_listings(listings, folded).collect()}
    actions = sorted((r.batch_file, r.pos, r.action)
                     for r in merge.classify_changes(records, folded).collect())
    history = sorted(map(str, [tuple(r) for r in merge.build_history(folded).drop("_tsk").collect()]))
    want_state, want_history, want_actions = seq.fold([r.asDict() for r in listings.collect()],
                                                      [r.asDict() for r in records.collect()])
    assert actions == sorted(want_actions)
    assert history == sorted(map(str, want_history))
    assert set(got) == set(want_state)
    for key, row in want_state.items():
        for c in [*ATTRIBUTES, "last_updated"]:
            assert got[key][c] == row[c], (seed, key, c)
