from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from autotrail.llm import warc
from autotrail.llm.web_archive import index_captures, read_pages, write_archive

SCHEMA = "page_id long, url string, html string, payload string"


def made_up_pages():
    pages = [(i, f"http://www.site{i % 7}.example/p/{i % 40}?q=é {i}", f"<p>{i % 90}</p>" if i % 3 else "same", "x") for i in range(300)]
    return pages + [(900, None, None, "x"), (901, "http://[bad", "", None), (902, "no url\n", "ü" * 200_000, "x"),
                    (903, "http://a.example/", "same\r\n\r\n", "x")]


@pytest.mark.parametrize("block_lines", [1000, 3])
def test_round_trip(spark, tmp_path, monkeypatch, block_lines):
    monkeypatch.setattr(warc, "BLOCK_LINES", block_lines)
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    index = index_captures(write_archive(pages, f"{tmp_path}/warc"), f"{tmp_path}/index")
    found = {r.page_id: r for r in read_pages(pages, index).collect()}
    full = {}
    for page_id, _, html, _ in rows:
        full[html or ""] = max(page_id, full.get(html or "", -1))
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        row, payload, response = found[page_id], (html or "").encode(), full[html or ""] == page_id
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if response else ("revisit", full[html or ""]))
        assert row.payload == (payload if response else None)
    unknown = spark.createDataFrame([(5000, "http://zz.example/", "", ""), (1, "http://other.example/", "", "")], SCHEMA)
    assert read_pages(unknown, index).collect() == []
    # The files are ordinary gzip files of records.
    text = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path, "warc").iterdir())
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)


def test_repeated_rows_missing_ids_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "x", ""), (1, "http://a.example/", "x", ""), (None, None, "x", "")], SCHEMA)
    index = index_captures(write_archive(pages, f"{tmp_path}/warc"), f"{tmp_path}/index")
    assert sorted((r.page_id or 0, r.record_type) for r in read_pages(pages, index).collect()) == [(0, "response"), (1, "response"), (1, "response")]
    empty = pages.limit(0)
    assert read_pages(pages, index_captures(write_archive(empty, f"{tmp_path}/none"), f"{tmp_path}/none")).collect() == []


def test_key_orders_by_domain():
    keys = [warc.capture_key(u, 1) for u in ("http://b.example.com/z", "http://a.example.com/", "http://example.com/x")]
    assert keys == ["com,example,b)/z 1", "com,example,a)/ 1", "com,example)/x 1"]
