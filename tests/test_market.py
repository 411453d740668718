"""Market reports and history repair on small hand-worked tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from autotrail.operators import market, repair
from autotrail.operators.ordering import write_ranked

HISTORY = "history_id long, listingId string, price long, mileage long, changed_at timestamp"


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_price_moves_count_every_change(spark):
    cars = spark.createDataFrame([("a", "M", "x"), ("b", "M", "x"), ("c", None, None)],
                                 "listingId string, make string, model string")
    events = spark.createDataFrame([("a", -10), ("a", -10), ("b", -40), ("b", 5), ("gone", -1)],
                                   "listingId string, price_change long")
    assert _tuples(market.price_moves_by_model(cars, events)) == [
        ("M", "x", 2, 10.0, 10, 40, 1, 5.0, 5, 5), (None, None, 0, None, None, None, 0, None, None, None)]


def test_peers_share_make_model_and_year(spark):
    cars = spark.createDataFrame(
        [("a", "M", "x", 2020, 10), ("b", "M", "x", 2020, 20), ("c", "M", "x", 2021, 7), ("d", "M", None, 2020, 1)],
        "listingId string, make string, model string, year long, price long")
    got = _tuples(market.price_vs_peers(cars).select("listingId", "peer_count", "median_price", "price_gap"))
    assert got == [("a", 2, 15.0, -5.0), ("b", 2, 15.0, 5.0), ("c", 1, 7.0, 0.0)]


def test_stale_listings_are_gone_or_still_on_offer(spark):
    day = [datetime(2025, 1, 1), datetime(2025, 2, 20), datetime(2025, 3, 1)]
    cars = spark.createDataFrame([(k, "M", "x", 1, t) for k, t in zip("abc", [day[0], day[0], day[1]])],
                                 "listingId string, make string, model string, price long, last_updated timestamp")
    seen = spark.createDataFrame([(day[1], "b"), (day[2], None)], "seen_at timestamp, listingId string")
    got = _tuples(market.stale_listings(cars, seen).select("listingId", "gone"))
    assert got == [("a", True), ("b", False)]


def test_repair_drops_repeats_across_id_ranges(spark):
    rows = [(1, "a", 5, None), (2, "a", 5, None), (3, None, 5, None), (7, "a", 5, None), (8, "a", 6, None),
            (9, "lost", 1, 1), (10, "lost", 1, 1)]
    history = spark.createDataFrame([(*r, datetime(2025, 1, 1)) for r in rows], HISTORY)
    cars = spark.createDataFrame([("a",)], "listingId string")
    fixed = repair.repaired_history(repair.label_history(cars, history, bucket_ids=3))
    assert _tuples(fixed.select("history_id", "listingId")) == [(1, "a"), (3, None), (8, "a"), (9, None)]
    assert _tuples(repair.repaired_history(repair.label_history(cars, fixed))) == _tuples(fixed)


def test_changed_listings_name_what_differs(spark):
    schema = "listingId string, price long, title string"
    before = spark.createDataFrame([("a", 1, "x"), ("b", None, "y"), ("c", 3, None)], schema)
    after = spark.createDataFrame([("a", 2, "x"), ("b", None, "y"), ("c", None, "z"), ("d", 4, None)], schema)
    assert _tuples(market.changed_listings(before, after)) == [
        ("a", 2, "x", False, ["price"]), ("c", None, "z", False, ["price", "title"]), ("d", 4, None, True, ["price"])]


def test_written_reports_hold_their_ranks_in_order(spark, tmp_path):
    rows = [(f"m{i}", i % 7) for i in range(200)] + [(None, 3)]
    order = [F.col("n").desc(), F.col("item").asc_nulls_last()]
    df = spark.createDataFrame(rows, "item string, n int").repartition(5)
    returned = write_ranked(df, order, f"{tmp_path}/ranked")
    truth = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert sorted((r.rank, r.item, r.n) for r in returned.collect()) == [(i + 1, *r) for i, r in enumerate(truth)]
    for file in sorted((tmp_path / "ranked").glob("*.parquet")):
        ranks = [r.rank for r in spark.read.parquet(str(file)).coalesce(1).collect()]
        assert ranks == list(range(ranks[0], ranks[0] + len(ranks)))
