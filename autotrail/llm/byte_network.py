"""A byte-level convolutional text classifier in numpy.

A text is a row of symbols: its UTF-8 bytes, each marked if the four bytes from
there on also stand a few places before (which tells repetition from prose).
Learned filters slide over overlapping chunks of ``2 * STRIDE`` symbols that cover the
whole text; each filter's largest response is kept, and a logistic layer
combines these maxima into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

STRIDE = 8
_LAGS = range(4, 25)
_GAP = 32
_SEGMENT = 1 << 18


def _segments(texts: list[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in groups of bounded size; a very long one comes in overlapping parts."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        for at in range(0, max(1, len(data)), _SEGMENT):
            owners.append(i)
            parts.append(data[max(0, at - _GAP):at + _SEGMENT])
            size += len(parts[-1])
            if size >= _SEGMENT:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _symbols(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all parts, each part padded to whole blocks of STRIDE plus a gap, and the first block of each."""
    blocks = np.array([-(-len(p) // STRIDE) + _GAP // STRIDE for p in parts])
    raw = b"".join(p.ljust(n * STRIDE, b"\0") for p, n in zip(parts, blocks.tolist()))
    data = np.frombuffer(raw, np.uint8)
    four = np.zeros(len(data), np.uint32)
    for i in range(4):
        four[:len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
    again = np.zeros(len(data), bool)
    for lag in _LAGS:
        again[lag:] |= four[lag:] == four[:-lag]
    symbols = data.astype(np.int16)
    symbols[again & (data > 0)] += 256
    return symbols, np.cumsum(blocks) - blocks


@dataclass
class ByteNetwork:
    table: np.ndarray
    """Vector of each symbol."""
    filters: np.ndarray
    """For each place in a chunk and each component: the filters' weights."""
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def start(cls, seed: int = 0, components: int = 8, filters: int = 32) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        new = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(new(512, components, scale=0.5), new(2 * STRIDE, components, filters, scale=0.1),
                   np.zeros(filters, np.float32), new(filters, scale=0.1), 0.0)

    def _responses(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Response of every filter to the chunk that starts at each block; a part's last chunk is its gap."""
        blocks = self.table[symbols].reshape(len(symbols) // STRIDE, -1)
        left, right = (half.reshape(-1, half.shape[2]) for half in np.split(self.filters, 2))
        out = blocks @ left
        out[:-1] += (blocks @ right)[1:]
        out[first[1:] - 1] = -np.inf
        out[-1] = -np.inf
        return out

    def _probability(self, largest: np.ndarray) -> np.ndarray:
        value = np.maximum(largest + self.bias, 0) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(value.astype(np.float64), -40, 40)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each whole text; null counts as empty."""
        largest = np.full((len(texts), len(self.bias)), -np.inf, np.float32)
        for owners, parts in _segments(texts):
            symbols, first = _symbols(parts)
            np.maximum.at(largest, owners, np.maximum.reduceat(self._responses(symbols, first), first))
        # The last digits of a matrix product depend on a row's place in it; equal texts score alike.
        return self._probability(largest).round(6)

    def _gradients(self, texts: list[str], labels: np.ndarray) -> list[np.ndarray]:
        symbols, first = _symbols([t.encode("utf-8", "surrogatepass") for t in texts])
        response = self._responses(symbols, first)
        ends = np.append(first[1:], len(response))
        best = np.array([response[a:b].argmax(axis=0) + a for a, b in zip(first, ends)])
        largest = np.take_along_axis(response, best, axis=0)
        miss = ((self._probability(largest) - labels) / len(labels)).astype(np.float32)
        active = np.maximum(largest + self.bias, 0)
        back = miss[:, None] * self.weights * (active > 0)
        seen = symbols[best[:, :, None] * STRIDE + np.arange(2 * STRIDE)]
        table = np.zeros_like(self.table)
        np.add.at(table, seen, back[:, :, None, None] * self.filters.transpose(2, 0, 1))
        return [table, np.einsum("nf,nfpc->pcf", back, self.table[seen], optimize=True), back.sum(axis=0),
                miss @ active, miss.sum()]

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01,
            seed: int = 0) -> ByteNetwork:
        """Train by Adam on whole texts; only each filter's best chunk passes a gradient back."""
        rng = np.random.default_rng(seed)
        names = ("table", "filters", "bias", "weights", "offset")
        mean, square, step = [0.0] * 5, [0.0] * 5, 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                step += 1
                pace = rate * 0.7 ** epoch * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
                for i, g in enumerate(self._gradients([texts[r] for r in rows], labels[rows])):
                    mean[i] = 0.9 * mean[i] + 0.1 * g
                    square[i] = 0.999 * square[i] + 0.001 * g * g
                    setattr(self, names[i], getattr(self, names[i]) - pace * mean[i] / (np.sqrt(square[i]) + 1e-8))
        return self
