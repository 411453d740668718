"""Archive web pages as WARC files, index the captures, and read pages back."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrail.llm import warc
from autotrail.llm.tables import staged
from autotrail.session import ship_package

_RECORD = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
           "refers_to": pa.int64(), "payload": pa.binary()}


def _write_records(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = out = None
        offset = 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None:
                    file, out = warc.new_file(folder, ".warc.gz")
                data = warc.record(page["url"], page["page_id"], (page["html"] or "").encode("utf-8", "replace"),
                                   page["refers_to"], date)
                out.write(data)
                rows.append((warc.capture_key(page["url"], page["page_id"]), file, offset, len(data)))
                offset += len(data)
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    return run


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files to ``folder``; returns ``(key, file, offset, length)``.

    Of pages with equal content the one with the largest ``page_id`` is written in
    full; the others become revisit records that refer to it. A null page counts
    as empty. Pages without a ``page_id`` are written in full. Every executor
    must reach ``folder``. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    content = staged(pages.where("page_id is not null")
                     .select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("content")), "page-content")
    full = content.groupBy("content").agg(F.max("page_id").alias("full"))
    revisits = (content.join(full, "content").where("page_id < full").select("page_id", "content", F.col("full").alias("refers_to"))
                .distinct())
    same = ["page_id", "content"]
    marked = pages.withColumn("content", F.sha1(F.coalesce("html", F.lit("")))).join(revisits, same, "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(marked.select("page_id", "url", "html", "refers_to")
                  .mapInArrow(_write_records(folder, date), "key string, file string, offset long, length long"), "captures")


def _write_shard(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        if row is None:
            return
        last_key, size = row[0], row[3]

        def entries() -> Iterator[tuple]:
            nonlocal last_key, size
            yield row
            for entry in rows:
                last_key, size = entry[0], size + entry[3]
                yield entry

        shard, out = warc.new_file(folder, ".idx")
        warc.write_index(entries(), out)
        out.close()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "last_key": [last_key], "bytes": [size]})

    return run


def index_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures by key into index shards in ``folder``; returns ``(shard, last_key, bytes)``, with the size of the records listed."""
    ordered = captures.select("key", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions("key")
    return staged(ordered.mapInArrow(_write_shard(folder), "shard string, last_key string, bytes long"), "index-shards")


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [warc.capture_key(url, page_id) for url, page_id in zip(batch["url"].to_pylist(), batch["page_id"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(keys, pa.string())], names=["page_id", "key"])


def _read_records(shards: list[str], last_keys: list[str], payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(_RECORD.items()))
        for whole in batches:
            for start in range(0, len(whole), 500):
                rows = []
                for page in whole.slice(start, 500).to_pylist():
                    at = bisect_left(last_keys, page["key"])
                    for capture in warc.captures(shards[at], page["key"]) if at < len(shards) else ():
                        found = warc.parse_record(warc.read_range(*capture)) | {"page_id": page["page_id"]}
                        rows.append(found if payloads else found | {"payload": None})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def read_pages(wanted: DataFrame, index: DataFrame, payloads: bool = True, task_bytes: int = 4_000_000) -> DataFrame:
    """Read the archived records of ``wanted(page_id, url)``, each distinct pair once; unknown ones give no row.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (both of the full
    payload), ``record_type``, ``refers_to`` and ``payload`` (null for revisits,
    and without ``payloads``). A task reads about ``task_bytes`` if every record is wanted.
    """
    # One row per shard: as many as the index had partitions.
    shards = index.orderBy("last_key").collect()
    # Keys are short and records long, so Spark can't tell from the keys how many tasks the reading needs.
    tasks = 1 + sum(r.bytes for r in shards) // task_bytes
    ordered = (wanted.select(F.col("page_id").cast("long").alias("page_id"), "url").distinct()
               .mapInArrow(_with_keys, "page_id long, key string").repartitionByRange(tasks, "key").sortWithinPartitions("key"))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return ordered.mapInArrow(_read_records([r.shard for r in shards], [r.last_key for r in shards], payloads), schema)
