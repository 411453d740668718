"""Word shingles, their SuperMinHash signatures and band keys, in numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
of at least ``width`` words is the set of its distinct ``width``-word
sequences; a shorter one is its whole word sequence as a single element; a
text without words is the empty set. Elements are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        total = total * _GOLDEN + hashes[i:len(hashes) - span + 1 + i]
        total ^= total >> np.uint64(29)
    total = np.sort(mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values per set.

    Each element walks a random permutation of the slots; its value in the
    j-th slot it visits lies in [j, j + 1). A slot filled in an earlier step can
    thus never be improved later, so all elements take one step at a time, and
    a set stops as soon as its slots are full: after one or two steps unless
    the set is small. Rows of empty sets stay unset.
    """
    out = np.full((len(sets), slots), _UNSET, np.uint64)
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return out
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = out.reshape(-1)
    order = None
    for step in range(slots):
        draw = mix(elements + np.uint64((step + 1) * int(_GOLDEN) % 2**64))
        pick = (((draw & _LOW) * np.uint64(slots - step)) >> _HALF).astype(np.int64) + step
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
            order[:, step] = slot
        np.minimum.at(flat, owner * slots + slot, (np.uint64(step) << _HALF) | (draw >> _HALF))
        open_sets = (out == _UNSET).any(axis=1)
        going_on = open_sets[owner]
        if not going_on.any():
            break
        if order is None:
            elements, owner, pick = elements[going_on], owner[going_on], pick[going_on]
            order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
            order[np.arange(len(elements)), pick] = 0
            order[:, 0] = pick
        elif not going_on.all():
            elements, owner, order = elements[going_on], owner[going_on], order[going_on]
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of equally many slots; the band's number is part of it."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(parts.shape[2]):
        keys = mix(keys * _GOLDEN + parts[:, :, i])
    return keys.view(np.int64)
