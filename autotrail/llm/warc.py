"""WARC records and a two-level capture index, as files of any store pyarrow opens.

An index shard holds captures sorted by key, in compressed blocks, and ends with
a directory of each block's first key. A lookup searches the directory, reads
one block, and then just the bytes of its record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

from pyarrow import fs

BLOCK_LINES = 1000
_FOOTER = struct.Struct("<QQ")
_GZIP = 31


def capture_key(url: str | None, page_id: int | None) -> str:
    """Sort key: host labels reversed, so that a domain's captures lie together, then path and page id."""
    parts = urlsplit("")
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        host = ""
    rest = parts.path + ("?" + parts.query if parts.query else "") if host else url or ""
    return quote(f"{host}){rest}", safe="/?=&,)%:") + f" {'' if page_id is None else page_id}"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(url: str | None, page_id: int | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or, with ``refers_to``, a revisit record without the payload; one gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe="/?=&,)(%:#;@!$'*+[]~"),
            "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block))}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(3, wbits=_GZIP)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> dict:
    """Type, reference, full payload size and digest, and the payload (None for a revisit) of a record."""
    head, _, block = zlib.decompress(data, wbits=_GZIP).partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    out = {"record_type": fields["WARC-Type"], "refers_to": None, "payload": payload,
           "payload_bytes": len(payload), "payload_digest": digest(payload)}
    if out["record_type"] == "revisit":
        out |= {"refers_to": int(fields["WARC-Refers-To"][len("<urn:page:"):-1]), "payload": None,
                "payload_bytes": int(_headers(http)["Content-Length"]),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
    return out


def new_file(folder: str, suffix: str):
    """Path and output stream of a new file; a repeated task writes another file, which nothing refers to."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


@lru_cache(maxsize=16)
def _opened(uri: str):
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def read_range(uri: str, offset: int, length: int) -> bytes:
    return _opened(uri).read_at(length, offset)


def write_index(entries: Iterable[tuple[str, str, int, int]], out) -> None:
    """Write sorted ``(key, file, offset, length)`` entries as blocks, then the directory and its place."""
    directory, at, block = [], 0, []

    def close() -> None:
        nonlocal at, block
        if block:
            data = zlib.compress("\n".join(map(json.dumps, block)).encode())
            directory.append((block[0][0], at, len(data)))
            out.write(data)
            at, block = at + len(data), []

    for entry in entries:
        block.append(entry)
        if len(block) == BLOCK_LINES:
            close()
    close()
    data = zlib.compress(json.dumps(directory).encode())
    out.write(data + _FOOTER.pack(at, len(data)))


@lru_cache(maxsize=4)
def _directory(shard: str) -> list:
    size = _opened(shard).size()
    return json.loads(zlib.decompress(read_range(shard, *_FOOTER.unpack(read_range(shard, size - _FOOTER.size, _FOOTER.size)))))


@lru_cache(maxsize=4)
def _block(shard: str, offset: int, length: int) -> list:
    return [json.loads(line) for line in zlib.decompress(read_range(shard, offset, length)).split(b"\n")]


def captures(shard: str, key: str) -> Iterator[tuple[str, int, int]]:
    """``(file, offset, length)`` of every capture with this key in an index shard."""
    directory = _directory(shard)
    at = max(0, bisect_left(directory, key, key=lambda d: d[0]) - 1)
    while at < len(directory) and directory[at][0] <= key:
        lines = _block(shard, *directory[at][1:])
        for i in range(bisect_left(lines, key, key=lambda entry: entry[0]), len(lines)):
            if lines[i][0] != key:
                return
            yield tuple(lines[i][1:])
        at += 1
