"""Values at the edge of what sites and files deliver. All page content is made up for the tests."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from autotrail.functions.time import batch_timestamp, iso_to_timestamp
from autotrail.operators import extract, html
from autotrail.operators.frontier import page_frontier
from autotrail.plans.store import TableStore
from autotrail.session import work_folder
from autotrail.sources.pages import archive_pages


def test_times_need_a_full_date_and_a_real_second(spark):
    texts = ["12:30", "2026-05-01T10:00:00.000Z", "2026-13-01", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_to_timestamp("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [False, True, False, False, False]
    names = spark.createDataFrame([("2026-05-01T10-00-60-5.json",), ("2026-05-01T10-00-59-5.json",)], "n string")
    assert [r[0] for r in names.select(batch_timestamp("n").isNotNull()).collect()] == [False, True]


def test_reversed_page_range_has_no_pages(spark):
    feeds = spark.createDataFrame([(1, "http://x.example/", 5, 3), (2, "http://x.example/", 2, 3)],
                                  "feed_pos int, feed_url string, first_page int, last_page int")
    assert sorted(r.page_num for r in page_frontier(feeds).collect()) == [2, 3]


def test_a_list_inside_a_card_inside_a_list_stays_in_the_card():
    page = "<ul><li><a data-testid='listing-1'><ul><li>one<li>two</ul><p>2020</p></a></li><li>next</li></ul>"
    card = next(n for n in html.parse(page).root.descendants() if n.attrs.get("data-testid"))
    assert card.text() == "onetwo2020"


def test_half_an_emoji_and_an_oversized_number_do_not_stop_a_page():
    hit = html.load_json('{"uuid": "a\\\\ud83d", "price": 1' + "0" * 400 + "}".replace("\\\\", "\\"))
    read = html._hit(0, hit, frozenset())
    json.dumps(read).encode("utf-8")
    read["uuid"].encode("utf-8")
    assert read["price"] is None


def test_summary_of_no_pages_counts_zero_records(spark, sf_small):
    pages = spark.read.parquet(os.path.join(sf_small, "result_pages.parquet")).limit(0)
    assert extract.extraction_summary(extract.classified_pages(pages)).first().records == 0


def test_archive_takes_later_runs_and_can_be_extracted(spark, sf_small):
    pages = spark.read.parquet(os.path.join(sf_small, "result_pages.parquet"))
    folder = work_folder(spark, "archive-test")
    archive_pages(pages.where("page_id % 2 = 0"), folder)
    archived = archive_pages(pages.where("page_id % 2 = 1"), folder)
    records = lambda source: extract.records(extract.classified_pages(source)).select("page_id", "card_pos", "pos", "listingId")
    assert archived.count() == pages.count()
    assert records(archived).exceptAll(records(pages)).isEmpty()


def test_a_commit_that_died_does_not_block_the_next(spark):
    store = TableStore(spark, work_folder(spark, "store-test"))
    first = store.create({})
    # What a crash during the commit of version 1 leaves behind.
    os.makedirs(store.root.removeprefix("file:") + "/commits/_temporary/0")
    assert store.commit(first, {"listings": first.tables["listings"]}).number == 1
    assert store.current().number == 1


def test_literal_times_do_not_depend_on_the_machine_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Dubai")
    time.tzset()
    try:
        when = datetime(2026, 5, 15, tzinfo=timezone.utc)
        assert spark.range(1).select(F.unix_seconds(F.lit(when))).first()[0] == when.timestamp()
    finally:
        monkeypatch.undo()
        time.tzset()
