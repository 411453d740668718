"""How two tokenizers cut the same text: groups of tokens and the links between them.

Tokenizer A works on bytes, B on SentencePiece pieces. Both always cut between a
character and a single space before another character. So a text is a row of
such words, each with its own tokens, and words seen before come from a cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np

MARK = "▁"
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_CHARS_PER_CALL = 50_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Word:
    """``groups`` as text, ``links`` as 64-bit pair numbers, and the counts of A tokens, B tokens and groups."""

    groups: str
    links: bytes
    counts: tuple[int, int, int]


@dataclass
class Aligned:
    """A whole text: ``links`` holds one pair number for each pair of tokens that overlap."""

    groups: str = ""
    links: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0


class TokenLinks:
    """Align texts under the tokenizer ``a`` (definition as JSON) and ``b`` (bytes of a SentencePiece model).

    A pair number is ``place[b] * n_a_ids + a``; ``place`` deals the ids of B out to
    ``parts`` ranges of equal width, so that frequent ids, which are neighbours in
    the vocabulary, don't meet in one range.
    """

    def __init__(self, a: str, b: bytes, parts: int, cached_words: int = 400_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
        self._a.encode_special_tokens = True
        letters = _byte_letters()
        vocabulary = json.loads(a)["model"]["vocab"]
        self.a_ids = 1 + max(self._a.get_vocab().values())
        self._a_bytes = [b""] * self.a_ids
        for token, i in vocabulary.items():
            self._a_bytes[i] = bytes(letters[c] for c in token)
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(MARK, " ").encode()
                         for i in range(len(self._b)) for p in [self._b.id_to_piece(i)]]
        self.width = -(-len(self._b) // parts)
        ids = np.arange(len(self._b), dtype=np.int64)
        self._place = ids % parts * self.width + ids // parts
        self._sizes = [np.array([len(t) for t in table], np.int64) for table in (self._a_bytes, self._b_bytes)]
        self._names = [str(i) for i in range(max(self.a_ids, len(self._b)))]
        self._most, self._known, self._before = cached_words, {}, {}

    def _align_words(self, words: list[str]) -> None:
        """Learn the tokens of new words, all in one call of each tokenizer; each word begins with a space."""
        text = "".join(words)
        a = np.array(self._a.encode(text, add_special_tokens=False).ids, np.int64)
        b = np.array(self._b.encode(text[1:]), np.int64)
        whole = text.encode("utf-8", "replace")
        ends_a, ends_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        same = all(b"".join(map(table.__getitem__, ids.tolist())) == whole
                   for table, ids in ((self._a_bytes, a), (self._b_bytes, b)))
        if not same:
            if len(words) == 1:
                self._known[words[0]] = None
            else:
                for half in (words[:len(words) // 2], words[len(words) // 2:]):
                    self._align_words(half)
            return
        # Every end of a token closes exactly one overlap of an A and a B token.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links = self._place[b[at_b]] * self.a_ids + a[at_a]
        common = np.flatnonzero((ends_a[at_a] == ends) & (ends_b[at_b] == ends))
        stops = np.cumsum([len(w.encode("utf-8", "replace")) for w in words])
        groups = np.searchsorted(ends[common], stops) + 1
        cuts = [(np.concatenate(([0], at[common] + 1))).tolist() for at in (at_a, at_b)]
        names_a, names_b = ([self._names[i] for i in ids.tolist()] for ids in (a, b))
        texts = [",".join(names_a[i:j]) + "|" + ",".join(names_b[k:m])
                 for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        data, low = links.tobytes(), 0
        link_stops = (common[groups - 1] + 1).tolist()
        first = 0
        for word, high, stop in zip(words, groups.tolist(), link_stops):
            counts = (cuts[0][high] - cuts[0][low], cuts[1][high] - cuts[1][low], high - low)
            self._known[word] = Word(";".join(texts[low:high]), data[8 * first:8 * stop], counts)
            low, first = high, stop

    def _learn(self, words: Iterable[str]) -> None:
        known, before = self._known, self._before
        new = [w for w in words if w not in known]
        if len(known) + len(new) > self._most // 2:
            # Words still in use come back from here; the others go next time.
            self._before = before = known
            self._known = known = {}
            new = list(words)
        chunk, size = [], 0
        for word in new:
            if word in before:
                known[word] = before[word]
                continue
            if word[1:2].isspace() or word[-1].isspace():
                # Only the ends of a text have these. Beside other words, tokens could run over several spaces.
                self._align_words([word])
                continue
            chunk.append(word)
            size += len(word)
            if size > _CHARS_PER_CALL:
                self._align_words(chunk)
                chunk, size = [], 0
        if chunk:
            self._align_words(chunk)

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """One result per text; null and empty texts, and those a tokenizer alters, have no tokens."""
        docs = [[f" {word}" for word in _BETWEEN.split(text)] if text else [] for text in texts]
        self._learn(set().union(*docs))
        out = []
        for doc in docs:
            words = list(map(self._known.__getitem__, doc))
            if not words or None in words:
                out.append(Aligned())
                continue
            links = np.frombuffer(b"".join([w.links for w in words]), np.int64)
            counts = [w.counts for w in words]
            out.append(Aligned(";".join([w.groups for w in words]), links,
                               *(sum(map(itemgetter(i), counts)) for i in range(3))))
        return out
