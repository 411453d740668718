"""Snapshot, export, batch files, page files and maintenance jobs.

Listings, pages and batch contents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from autotrail.operators import maintenance
from autotrail.plans.store import TableStore
from autotrail.schema import HISTORY, LISTINGS
from autotrail.sources import  pages


def _listings(spark):
    base = dict.fromkeys(LISTINGS.fieldNames())
    a = {**base, "listingId": "a1", "make": "Älpha", "model": "One", "year": 2019, "price": 50000,
         "title": "", "isPremium": True, "isNegotiable": False, "cylinders": 6,
         "createdAt": dt.datetime(2025, 1, 1), "last_updated": dt.datetime(2026, 4, 1)}
    b = {**base, "listingId": "b2", "make": "Beta", "model": "One", "year": 2020,
         "cylinders": 2**40, "last_updated": dt.datetime(2026, 4, 2, 3, 4, 5, 678000)}
    return spark.createDataFrame([tuple(r[n] for n in LISTINGS.fieldNames()) for r in (a, b)],
                                 LISTINGS)


def test_scan_pages_top_level_html_only(spark):
    folder = tempfile.mkdtemp()
    text = "<html><body> Ü\r\nline</body></html>"
    with open(os.path.join(folder, "1.html"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("x")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "2.html"), "w") as fh:
        fh.write("<html></html>")
    got = [(r.file_name, r.html) for r in pages.scan_pages(spark, folder).collect()]
    assert got == [("1.html", text)]


def test_evolve_compact_integrity_purge(spark):
    listings = _listings(spark)
    evolved = maintenance.evolve_listings_schema(listings)
    assert evolved.columns[:4] == ["listingId", "make", "model", "spec"]
    cyl = {r.listingId: r.cylinders for r in evolved.collect()}
    assert cyl == {"a1": 6, "b2": None}

    dup = listings.unionByName(listings.limit(1))
    history = spark.createDataFrame(
        [(1, "a1", 1, 1, dt.datetime(2026, 1, 1)), (1, "zz", 1, 1, dt.datetime(2026, 1, 1)),
         (2, None, 1, 1, None)], HISTORY)
    found = sorted((r.check, r.item) for r in maintenance.check_integrity(dup, history).collect())
    assert found == [("duplicate_history_id", "1"), ("duplicate_key", "a1"),
                     ("null_changed_at", "2"), ("orphan_history", "1")]

    root = tempfile.mkdtemp()
    store = TableStore(spark, root)
    lpath, hpath = os.path.join(root, "l0"), os.path.join(root, "h0")
    listings.write.parquet(lpath)
    history.write.parquet(hpath)
    store.create({"listings": lpath, "listing_history": hpath})
    compacted = maintenance.compact_listings(store)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, listings.collect()))
    purged = {r.table_name: r.rows for r in maintenance.purge_tables(
        store, ["listing_history", "listings"]).collect()}
    assert purged == {"listing_history": 0, "listings": 0}
    assert store.read("listings").schema == LISTINGS


def test_archive_and_dead_letters(spark):
    rows = [(1, 0, 1, "https://example.test/a", dt.datetime(2026, 4, 1, 23, 59), "<html>a</html>"),
            (2, 0, 2, "https://example.test/b", dt.datetime(2026, 4, 2, 0, 1), None)]
    result_pages = spark.createDataFrame(
        rows, "page_id bigint, feed_pos int, page_num int, url string, fetched_at timestamp, html string")
    folder = os.path.join(tempfile.mkdtemp(), "archive")
    back = {r.page_id: (r.run_date, r.url, r.html) for r in pages.archive_pages(result_pages, folder).collect()}
    assert back == {1: (dt.date(2026, 4, 1), "https://example.test/a", "<html>a</html>"),
                    2: (dt.date(2026, 4, 2), "https://example.test/b", None)}
    parts = {d for d in os.listdir(folder) if d.startswith("run_date=")}
    assert parts == {"run_date=2026-04-01", "run_date=2026-04-02"}

    dead = os.path.join(tempfile.mkdtemp(), "dead")
    failed = result_pages.filter(F.col("html").isNull()).select(
        "page_id", "url", "fetched_at", "html", F.lit("fetch_failed").alias("status"))
    pages.quarantine_pages(failed, dead)
    assert pages.quarantine_pages(failed, dead).count() == 2


def test_storage_report_counts_files_without_rows(spark, tmp_path):
    from autotrail.operators.maintenance import storage_report

    small, large = str(tmp_path / "small"), str(tmp_path / "large")
    spark.range(0, 3, 1, 1).write.parquet(small)
    spark.range(0, 3, 1, 1).where("id < 0").write.mode("append").parquet(small)
    spark.range(0, 100_000, 1, 2).write.parquet(large)
    size = lambda folder: round(sum(f.stat().st_size for f in (tmp_path / folder).glob("*.parquet")) / 1048576, 3)
    assert [tuple(r) for r in storage_report(spark, {"small": small, "large": large}).collect()] == [
        ("large", 100_000, 2, size("large")), ("small", 3, 2, size("small"))]
