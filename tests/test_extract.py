"""Extraction from hand-built pages: one case per page variant.

All listings, prices and texts in these pages are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest

from autotrail.operators import extract
from autotrail.operators.html import batches_parser

FULFILLED = extract.FULFILLED_ACTION


def _card(pos, href, headings=("Alpha", "One"), year="2019", kms="10,000 km",
          location=" North Quarter ", badges=(), extra_text="", img=True):
    parts = [f'<a data-testid="listing-{pos}"' + (f' href="{href}"' if href is not None else "") + ">"]
    if img:
        parts.append(f'<img src="https://img.example.com/{pos}.jpg">')
    for i, h in enumerate(headings, 1):
        parts.append(f'<h2 data-testid="heading-text-{i}">{h}</h2>')
    parts.append(f'<span data-testid="listing-year">{year}</span>')
    parts.append(f'<span data-testid="listing-kms">{kms}</span>')
    parts.append(f'<span class="x mui-style-t0mppt">{location}</span>')
    for b in badges:
        parts.append(f'<span data-testid="{b[0]}-badge">{b[1]}</span>')
    parts.append(f"<span>{extra_text}</span></a>")
    return "".join(parts)


def _hit(uuid, price=50000, details=None, **extra):
    h = {"uuid": uuid, "price": price, "is_premium": True, "is_verified_user": False,
         "created_at": 1704067200, "added": 1735689600, "neighbourhood": {"en": "Harbour"},
         "details": details if details is not None else {
             "Make": {"en": {"value": "Alpha"}}, "Model": {"en": {"value": "One"}},
             "Regional Specs": {"en": {"value": "GCC Specs"}},
             "No. of Cylinders": {"en": {"value": "6"}},
             "Extras": {"en": {"value": ["Sunroof", "Camera"]}}}}
    h.update(extra)
    return h


def _state(hits, actions=None):
    if actions is None:
        actions = [{"type": "other", "payload": 1},
                   {"type": FULFILLED, "payload": {"hits": hits}}]
    return json.dumps({"props": {"pageProps": {"reduxWrapperActionsGIPP": actions}}})


def _page(cards, state=None, head=""):
    script = "" if state is None else f'<script id="__NEXT_DATA__" type="application/json">{state}</script>'
    return (f"<html><head>{head}</head><body><header><a href='/'>Home<a href='/m'>M</a></header>"
            f"<main>{''.join(cards)}</main>{script}</body></html>")


PAGES = {
    1: _page([_card(0, "/cars/alpha-one---a1/", badges=[("inspected", "Inspectedundefined")],
                    extra_text="Negotiable"),
              _card(1, "/cars/beta---b2/", headings=(" Beta ", "", "X"), kms="0 km", year="N/A",
                    location=" Old Town﻿\n")],
             _state([_hit("a1"), _hit("zz"), _hit("b2", price=0), _hit("a1", price=48000)])),
    2: _page([_card(0, "/cars/x---a1/")]),                              # no state script
    3: _page([_card(0, "/cars/x---a1/")], state='{"props": '),          # truncated JSON
    4: _page([_card(0, "/cars/x---a1/")], state=json.dumps({"props": {}})),  # no action list
    5: _page([_card(0, "/cars/x---a1/")], state=_state([], actions=[{"type": "other"}])),
    6: _page([], state=_state([_hit("a1")])),                           # no cards
    7: _page([_card(0, "/cars/x---a1/"), _card(1, "/cars/y---b2/")],
             state=_state([_hit("a1"), _hit("b2", details={"Make": {}})])),
    8: _page([_card(0, "/cars/x---a1/")],
             state=_state(None, actions=[{"type": FULFILLED, "payload": {"nohits": 1}}])),
    9: _page([_card(0, "/cars/no-id/"), _card(1, "/cars/x---AB12/"), _card(2, None)],
             state=_state([_hit(None)])),
    10: None,
    11: _page([_card(0, "/cars/x---a1/")],
              state=None, head='<script id="__NEXT_DATA__">{}</script>'),  # state only in head
}


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(pid, 0, pid, f"https://example.test/p{pid}", dt.datetime(2026, 1, 1, 0, 0, pid), html)
            for pid, html in PAGES.items()]
    pages = spark.createDataFrame(
        rows, "page_id bigint, feed_pos int, page_num int, url string, fetched_at timestamp, html string")
    return extract.classified_pages(pages).cache()


def test_status(classified):
    got = {r.page_id: r.status for r in classified.select("page_id", "status").collect()}
    assert got == {1: "ok", 2: "no_state", 3: "bad_json", 4: "bad_shape", 5: "ok", 6: "no_cards",
                   7: "bad_shape", 8: "bad_shape", 9: "ok", 10: "fetch_failed", 11: "no_state"}


def test_cards_and_numbers(classified):
    cards = {(r.page_id, r.card_pos): r for r in extract.cards(classified).collect()}
    a = cards[(1, 0)]
    assert a.href == "/cars/alpha-one---a1/"
    assert a.title == "Alpha One" and a.year_text == "2019" and a.kms_text == "10,000 km"
    assert a.location == "North Quarter" and a.thumbnail == "https://img.example.com/0.jpg"
    assert a.badges == ["Inspected"] and a.negotiable is True
    b = cards[(1, 1)]
    assert b.title == "Beta  X" and b.location == "Old Town" and b.negotiable is False
    nums = {(r.page_id, r.card_pos): (r.year, r.mileage)
            for r in extract.card_numbers(extract.cards(classified)).collect()}
    assert nums[(1, 0)] == (2019, 10000) and nums[(1, 1)] == (None, None)


def test_hits_dedupe_and_join(classified):
    dd = {(r.page_id, r.uuid): (r.hit_pos, r.price) for r in extract.dedupe_hits(classified).collect()}
    assert dd[(1, "a1")] == (3, 48000.0) and dd[(1, "zz")] == (1, 50000.0)
    assert (9, None) not in dd
    joined = {(r.page_id, r.card_pos): (r.listingId, r.hit_pos)
              for r in extract.join_cards_hits(classified).collect()}
    assert joined[(1, 0)] == ("a1", 3) and joined[(1, 1)] == ("b2", 2)
    assert joined[(9, 0)] == (None, None) and joined[(9, 1)] == (None, None)
    assert joined[(9, 2)] == (None, None)


def test_pivot_and_times(classified):
    hits = extract.deduped_hits(classified)
    piv = {(r.page_id, r.uuid): r for r in extract.pivot_details(hits).collect()}
    r = piv[(1, "a1")]
    assert (r.make, r.model, r.spec, r.cylinders) == ("Alpha", "One", "GCC", "6")
    assert r.extras == ["Sunroof", "Camera"] and r.technicalFeatures == []
    assert r.neighbourhood == "Harbour" and r.bodyType is None
    times = {(t.page_id, t.uuid): (t.createdAt, t.added) for t in extract.hit_times(hits).collect()}
    assert times[(1, "a1")] == ("2024-01-01T00:00:00.000Z", "2025-01-01T00:00:00.000Z")


def test_records_and_union(classified):
    recs = {(r.page_id, r.card_pos): r for r in extract.records(classified).collect()}
    a = recs[(1, 0)]
    assert a.listingId == "a1" and a.price == 48000.0 and a.isPremium is True
    assert a.isVerifiedUser is None and a.detailPageUrl.endswith("/cars/alpha-one---a1/")
    b = recs[(1, 1)]
    assert b.price is None and b.year is None and b.mileage is None
    order = sorted((r.pos, r.page_id, r.card_pos) for r in extract.union_feeds(classified).collect())
    assert [p for p, _, _ in order] == list(range(len(order)))
    assert {(pid, cp) for _, pid, cp in order} == {(1, 0), (1, 1), (5, 0), (9, 0), (9, 1), (9, 2)}


def test_summary(classified):
    s = extract.extraction_summary(classified).collect()[0]
    assert s.records == 6 and s.good_pages == 3 and s.failed_pages == 8
    assert s.failed_urls[0] == "https://example.test/p2" and len(s.failed_urls) == 8


def test_offline_mode_keeps_cards_before_a_broken_one(spark):
    rows = [(pid, 0, pid, f"https://example.test/p{pid}", dt.datetime(2026, 1, 1, 0, 0, pid), PAGES[pid])
            for pid in (1, 6, 7)]
    pages = spark.createDataFrame(
        rows, "page_id bigint, feed_pos int, page_num int, url string, fetched_at timestamp, html string")
    offline = extract.classified_pages(pages, strict=False)
    status = {r.page_id: r.status for r in offline.select("page_id", "status").collect()}
    assert status == {1: "ok", 6: "ok", 7: "bad_shape"}
    kept = sorted((r.page_id, r.card_pos) for r in extract.union_feeds(offline).collect())
    assert kept == [(1, 0), (1, 1), (7, 0)]
    summary = extract.extraction_summary(offline).collect()[0]
    assert summary.records == 3 and summary.good_pages == 2


def test_pages_are_parsed_and_handed_back_a_few_at_a_time():
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(100)), "html": [PAGES[1]] * 100})
    parsed = batches_parser("html", False, "place", extract.FULFILLED_ACTION, ["Make"])([pages])
    sizes = [batch.num_rows for batch in parsed]
    assert sum(sizes) == 100 and max(sizes) <= 10
