"""Sorted, compressed runs of (pair, document, count) records, and their merging.

A run holds what some documents contribute to one range of pairs. Its ``pairs``
side lists the distinct pairs with their totals, in blocks; its ``records`` side
says which documents they come from. Merging reads one block of each run at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

BLOCK = 1 << 16


def packed(values: np.ndarray) -> bytes:
    """Compress whole numbers of up to 64 bits; equal bytes of neighbours lie together."""
    planes = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T
    used = max([i + 1 for i in range(8) if planes[i].any()], default=1)
    return bytes([used]) + zstandard.compress(planes[:used].tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    used = data[0]
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(used, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :used] = planes.T
    return out.view(np.int64).reshape(-1)


def sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sum of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(values[order], starts)


def blocks(keys: np.ndarray, *columns: np.ndarray) -> list[bytes]:
    """Blocks of ascending keys with their columns, as bytes."""
    out = []
    for low in range(0, len(keys), BLOCK):
        part = slice(low, low + BLOCK)
        fields = [packed(np.diff(keys[part], prepend=0)), *(packed(c[part]) for c in columns)]
        sizes = b"".join(len(f).to_bytes(4, "little") for f in fields)
        out.append(bytes([len(fields)]) + sizes + b"".join(fields))
    return out


def read_block(data: bytes) -> list[np.ndarray]:
    """The keys and columns of one block."""
    count, at, out = data[0], 1 + 4 * data[0], []
    for i in range(count):
        size = int.from_bytes(data[1 + 4 * i:5 + 4 * i], "little")
        out.append(unpacked(data[at:at + size]))
        at += size
    out[0] = np.cumsum(out[0])
    return out


def merged(runs: Iterable[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """K-way merge of ascending runs: distinct keys with their totals, in ascending stretches.

    The heap names the run whose current block ends first. Up to that key every
    run's current block is complete, so this stretch can be summed and given out.
    """
    waiting, current, heap = {}, {}, []

    def advance(run: int) -> None:
        block = next(waiting[run], None)
        if block is None:
            current.pop(run, None)
        else:
            current[run] = read_block(block)[:2]
            heapq.heappush(heap, (int(current[run][0][-1]), run))

    for run, data in enumerate(runs):
        waiting[run] = iter(data)
        advance(run)
    while heap:
        last = heap[0][0]
        taken = []
        for run, (keys, totals) in current.items():
            cut = int(np.searchsorted(keys, last, "right"))
            taken.append((keys[:cut], totals[:cut]))
            current[run] = (keys[cut:], totals[cut:])
        yield sums(np.concatenate([k for k, _ in taken]), np.concatenate([t for _, t in taken]))
        while heap and heap[0][0] == last:
            advance(heapq.heappop(heap)[1])


def with_maxima(stretches: Iterable[tuple[np.ndarray, np.ndarray]], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Add whether a pair has its side's largest total; a side is ``width`` neighbouring keys.

    Sides come one after the other, so only the last one of a stretch has to wait.
    """
    keys, totals = np.empty(0, np.int64), np.empty(0, np.int64)

    def judged(keys: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, ...]:
        side = keys // width
        starts = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
        most = np.repeat(np.maximum.reduceat(totals, starts), np.diff(np.append(starts, len(keys))))
        return keys, totals, (totals == most).astype(np.int64)

    for more_keys, more_totals in stretches:
        keys, totals = np.concatenate((keys, more_keys)), np.concatenate((totals, more_totals))
        whole = int(np.searchsorted(keys, keys[-1] // width * width)) if len(keys) else 0
        if whole:
            yield judged(keys[:whole], totals[:whole])
            keys, totals = keys[whole:], totals[whole:]
    if len(keys):
        yield judged(keys, totals)
