from __future__ import annotations

import os
from collections import defaultdict

from autotrail.operators.reports import price_change_events
from autotrail.plans import jobs

SCHEMA = "history_id long, listingId string, price long, mileage long, changed_at timestamp"


def test_hand_worked_changes(spark):
    rows = [(1, "a", 100, 1, None), (2, "a", None, 2, None), (3, "a", 100, 3, None), (4, "b", 0, 1, None), (5, None, 7, 1, None)]
    later = [(6, "a", 90, 3, None), (7, "a", 90, 3, None), (8, "b", 5, 1, None)]
    found = price_change_events(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(later, SCHEMA)).collect()
    assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in found) == [(6, 100, 90, -10, -10.0), (8, 0, 5, 5, None)]


def test_changes_sum_to_last_minus_first_price(spark, sf_small):
    prices, changes = defaultdict(list), defaultdict(int)
    for name in ("listing_history", "history_updates"):
        table = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).orderBy("history_id")
        for row in table.where("listingId is not null and price is not null").collect():
            prices[row.listingId].append(row.price)
    for row in jobs.price_change_events(spark, sf_small).collect():
        changes[row.listingId] += row.price_change
    assert all(changes[i] == p[-1] - p[0] for i, p in prices.items())
