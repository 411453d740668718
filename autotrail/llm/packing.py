"""Pack tokenized documents into sequences of a fixed capacity.

Documents are cut at every full window; what remains of each is packed by
minimum bin slack: a window starts with the longest remainder, and a subset-sum
over the multiset of the other lengths, kept as the bits of one integer, finds
the lengths that fill it closest to its capacity. If a gap is left, the next
remainder is cut to close it. A last window that can't be filled is cut into
sequences whose lengths are powers of two, which need no padding.

Each task packs its own documents in pools of ``pool_tokens``, so packing needs
no shuffle, and its memory doesn't depend on the size of the input.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import normalize

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from autotrail.session import ship_package


@dataclass(frozen=True)
class PackingSettings:
    """``end_id`` closes every document. Ids of 4 bytes each."""

    capacity: int = 2048
    end_id: int = 1
    pool_tokens: int = 4_000_000
    cached_words: int = 400_000


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_DOCS_PER_STEP = 200
_ID_BYTES = 4


def _ends_in_letter(word: str) -> bool:
    """Whether a letter is last also in the form that tokenizers see: some letters turn into a letter and a mark there."""
    return word[-1:].isalpha() and (word.isascii() or normalize("NFC", word[-1].lower())[-1].isalpha())


class WordIds(dict):
    """Little-endian 32-bit ids of each word, found when first asked for.

    For tokenizers that ignore case, drop white space, and always cut between a
    letter and a comma or full stop; so most new words follow from a plainer one.
    Words that may hold a special token are taken as they are.
    """

    def __init__(self, definition: str, most: int):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._most = most
        self._before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._most // 2:
            # Words still in use come back from here; the others go next time.
            self._before = dict(self)
            self.clear()
        ids = self._before.get(word)
        if ids is None:
            ids = self._find(word)
        self[word] = ids
        return ids

    def _find(self, word: str) -> bytes:
        plain = word.lower() if word.isascii() and "<" not in word else word
        if plain[-1:] in (",", ".") and _ends_in_letter(plain[:-1]) and "<" not in plain:
            return self[plain[:-1]] + self[plain[-1]]
        if plain != word:
            return self[plain]
        if word.isascii() and word.isalpha():
            # Nothing to normalise or to cut: straight to the merges.
            return array("I", [token.id for token in self._tokenizer.model.tokenize(word)]).tobytes()
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text: spaces and line feeds part words, whose ids don't depend on each other."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(definition: str, cached_words: int) -> WordIds:
    """One vocabulary for all tasks of a worker process."""
    return WordIds(definition, cached_words)


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """Lengths from the multiset ``counts`` whose sum is the largest within ``room``.

    ``lengths``: the distinct lengths in ascending order; longer ones are tried first.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        for _ in range(min(counts[length], room // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room:
            break
    best, taken = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> best & 1:
            taken.append(length)
            best -= length
    return taken


class Pool:
    """Remainders that wait for a window: (doc_id, start, ids, doc_tokens) by length."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens = capacity, 0
        self._waiting: dict[int, list[tuple]] = defaultdict(list)
        self._counts: dict[int, int] = {}
        self._lengths: list[int] = []

    def add(self, piece: tuple) -> None:
        length = len(piece[2]) // _ID_BYTES
        if not self._counts.get(length):
            insort(self._lengths, length)
        self._counts[length] = self._counts.get(length, 0) + 1
        self._waiting[length].append(piece)
        self.tokens += length

    def _take(self, length: int) -> tuple:
        self._counts[length] -= 1
        if not self._counts[length]:
            self._lengths.remove(length)
        self.tokens -= length
        return self._waiting[length].pop()

    def _take_part(self, length: int) -> tuple:
        """The first ``length`` ids of the longest remainder; the rest goes back."""
        doc_id, start, ids, total = self._take(self._lengths[-1])
        if len(ids) > length * _ID_BYTES:
            self.add((doc_id, start + length, ids[length * _ID_BYTES:], total))
        return doc_id, start, ids[:length * _ID_BYTES], total

    def window(self) -> list[tuple]:
        """The next full window; all that is left if it can't be filled."""
        pieces = [self._take(self._lengths[-1])]
        room = self.capacity - len(pieces[0][2]) // _ID_BYTES
        for length in closest_fill(self._counts, self._lengths, room):
            pieces.append(self._take(length))
            room -= length
        if room and self._lengths:
            pieces.append(self._take_part(room))
        return pieces


def _powers_of_two(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Deal the pieces out to sequences whose lengths are falling powers of two."""
    left = sum(len(p[2]) for p in pieces) // _ID_BYTES
    pieces = pieces[::-1]
    while left:
        room, sequence = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            doc_id, start, ids, total = pieces.pop()
            cut = min(room, len(ids) // _ID_BYTES)
            sequence.append((doc_id, start, ids[:cut * _ID_BYTES], total))
            if len(ids) > cut * _ID_BYTES:
                pieces.append((doc_id, start + cut, ids[cut * _ID_BYTES:], total))
            room -= cut
        yield sequence


def _sequences(batches: Iterator[pa.RecordBatch], words: WordIds, s: PackingSettings) -> Iterator[list[tuple]]:
    pool, window = Pool(s.capacity), s.capacity * _ID_BYTES
    end = s.end_id.to_bytes(_ID_BYTES, "little")
    for batch in batches:
        for at in range(0, len(batch), _DOCS_PER_STEP):
            part = batch.slice(at, _DOCS_PER_STEP)
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = words.encode(text) + end
                total, full = len(ids) // _ID_BYTES, len(ids) // window * window
                for low in range(0, full, window):
                    yield [(doc_id, low // _ID_BYTES, ids[low:low + window], total)]
                if full < len(ids):
                    pool.add((doc_id, full // _ID_BYTES, ids[full:], total))
            if pool.tokens > s.pool_tokens:
                while pool.tokens > s.pool_tokens // 2:
                    yield pool.window()
    while pool.tokens >= s.capacity:
        yield pool.window()
    if pool.tokens:
        yield from _powers_of_two(pool.window())


def _pack(definition, s: PackingSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in PIECES.split(", ")])
        number, rows = TaskContext.get().partitionId() << 40, []
        for sequence in _sequences(batches, _word_ids(definition.value, s.cached_words), s):
            offset = 0
            for doc_id, start, ids, total in sequence:
                length = len(ids) // _ID_BYTES
                rows.append((doc_id, start, length, ids, total, number, offset))
                offset += length
            number += 1
            if len(rows) > 4000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """``docs(doc_id, text)`` to pieces of sequences, with columns ``PIECES``.

    ``tokenizer``: definition (JSON text) of a tokenizer that ``WordIds``
    can use. ``ids`` holds the piece's ids as little-endian 32-bit integers,
    ``start`` its place in the document of ``doc_tokens`` ids, ``offset`` its
    place in the sequence. Sequence ids are unique but not dense. A null or
    empty text is a document of the end id alone; repeated rows and rows without
    a ``doc_id`` are packed like any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(_pack(spark.sparkContext.broadcast(tokenizer), settings), PIECES))
