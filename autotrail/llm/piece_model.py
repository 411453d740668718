"""Encoding and decoding with the pieces of a SentencePiece BPE model.

A word's segmentation is built from left to right by a Viterbi pass whose state
is the last piece of the best segmentation of each prefix. BPE merges allow
exactly one: a piece may follow another only if merging their joined text gives
these two again, and every segmentation in which all neighbours may follow each
other is the one that merging finds. The states of a prefix don't depend on what
follows, so words are sorted and walked as a trie, depth first: each word starts
from the states it shares with the one before. The vocabulary is a trie as well. It
is walked along, so only texts that begin a piece are looked at.

Pieces never continue past a word's end into the next word's mark, so a text's
ids are those of its marked words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from math import inf

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_ID_BYTES = 4
_Edges = tuple[list[tuple[str, float]], list[tuple[str, float]]]


@dataclass
class PieceModel:
    """``scores``: id and merge score of each normal piece; ``byte_ids``: the ids of bytes 0 to 255."""

    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    cached_words: int = 600_000
    _trie: dict = field(default_factory=dict)
    _follows: dict[str, dict[str, bool]] = field(default_factory=lambda: defaultdict(dict))
    _known_pairs: int = 0
    _edges: dict[str, _Edges | None] = field(default_factory=dict)
    _ids: dict[str, bytes] = field(default_factory=dict)
    _texts: dict[int, bytes] = field(default_factory=dict)
    _codes: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for piece in self.scores:
            node = self._trie
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = piece
        self._texts = {i: piece.replace(MARK, " ").encode() for piece, (i, _) in self.scores.items()}
        self._texts |= {i: bytes([value]) for value, i in enumerate(self.byte_ids)}
        self._codes = {piece: i.to_bytes(_ID_BYTES, "little") for piece, (i, _) in self.scores.items()}

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file with byte fallback, on the driver."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        scores = {model.id_to_piece(i): (i, model.get_score(i)) for i in range(len(model))
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        return cls(scores, [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])

    def _merged(self, text: str) -> tuple[list[str], _Edges]:
        """Merge the characters of a short text: the best-scored pair first, the leftmost of equals.

        Also gives what its first and last part were in turn, and the rank at which each arose.
        """
        parts = list(text)
        firsts, lasts = [(parts[0], -inf)], [(parts[-1], -inf)]
        while len(parts) > 1:
            pairs = [(-self.scores[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            rank, at = min(pairs)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                firsts.append((parts[0], rank))
            if at == len(parts) - 1:
                lasts.append((parts[-1], rank))
        return parts, (firsts, lasts)

    def _edges_of(self, piece: str) -> _Edges | None:
        """How a piece arises at its ends; None if merging doesn't give it."""
        if piece not in self._edges:
            parts, edges = self._merged(piece)
            self._edges[piece] = edges if len(parts) == 1 else None
        return self._edges[piece]

    def _stay_apart(self, last: str, piece: str) -> bool:
        """Whether merging the joined text of two pieces gives these two again.

        Each grows as it would alone until a part at the end of one joins a part at
        the start of the other. That happens if this pair ranks before the next
        merge on either side; of equal pairs the left one is merged first.
        """
        left, right = self._edges_of(last), self._edges_of(piece)
        if left is None or right is None:
            return False
        lasts, firsts = left[1], right[0]
        if any(a[1] > b[1] for edge in (lasts, firsts) for a, b in zip(edge, edge[1:])):
            return self._merged(last + piece)[0] == [last, piece]
        i = j = 0
        while True:
            next_left = lasts[i + 1][1] if i + 1 < len(lasts) else inf
            next_right = firsts[j + 1][1] if j + 1 < len(firsts) else inf
            joined = self.scores.get(lasts[i][0] + firsts[j][0])
            if joined and -joined[1] < next_left and -joined[1] <= next_right:
                return False
            if next_left == next_right == inf:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _may_follow(self, last: str, piece: str) -> bool:
        if self._known_pairs > 1_000_000:
            for known in self._follows.values():
                known.clear()
            self._known_pairs = 0
        fits = self._stay_apart(last, piece) if last else self._edges_of(piece) is not None
        self._follows[last][piece] = fits
        self._known_pairs += 1
        return fits

    def segment(self, words: Iterable[str]) -> dict[str, list[str]]:
        """Pieces of each distinct word; characters outside the vocabulary stand alone."""
        out, before, last = {}, "", [""]
        follows, trie = self._follows, self._trie
        # Per length of prefix: where each piece that has begun stands in the vocabulary, what
        # may follow the piece before it, and that piece; the earliest begun first.
        begun = [[(trie, follows[""], "")]]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], begun[shared + 1:]
            for letter in word[shared:]:
                going_on, found = [], None
                for node, known, previous in begun[-1]:
                    node = node.get(letter)
                    if node is None:
                        continue
                    if len(node) > 1 or "" not in node:
                        going_on.append((node, known, previous))
                    if found is None and "" in node:
                        piece = node[""]
                        fits = known.get(piece)
                        if fits or fits is None and self._may_follow(previous, piece):
                            found = piece
                if found is None:
                    if letter in self.scores or not self._may_follow(last[-1], letter):
                        raise ValueError(f"no segmentation of {word!r}")
                    found = letter
                last.append(found)
                going_on.append((trie, follows[found], found))
                begun.append(going_on)
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            out[word], before = pieces[::-1], word
        return out

    def _code(self, piece: str) -> bytes:
        """Ids of a piece; a character outside the vocabulary gives one for each of its bytes."""
        return self._codes.get(piece) or b"".join(
            self.byte_ids[b].to_bytes(_ID_BYTES, "little") for b in piece.encode("utf-8", "replace"))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each whole text; none for null and empty ones."""
        docs = [_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        words = set().union(*docs)
        new = words - self._ids.keys()
        if len(self._ids) + len(new) > self.cached_words:
            self._ids = {word: self._ids[word] for word in words - new}
        for word, pieces in self.segment(new).items():
            self._ids[word] = b"".join(map(self._code, pieces))
        return [b"".join(map(self._ids.__getitem__, doc)) for doc in docs]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids, without the mark that encoding put first; unknown ids give nothing."""
        text = b"".join([self._texts.get(i, b"") for i in ids])
        return text.removeprefix(b" ").decode("utf-8", "replace")
