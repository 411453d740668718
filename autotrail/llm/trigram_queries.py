"""Which trigrams a text must hold for a regular expression to match it.

The answer is a list of alternatives, each a set of trigrams that all occur in
every text matching that way. Python's own parser reads the pattern; only
literal characters, small classes, groups, alternatives and repetitions matter,
and anything else just ends a literal stretch. Trigrams are in lower case.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser

_MOST = 64
_BREAK = "\0"


def _one_of(items: list) -> list[str] | None:
    """The characters of a small class, None for others."""
    found: list[str] = []
    for kind, value in items:
        if kind is op.LITERAL:
            found.append(chr(value))
        elif kind is op.RANGE and value[1] - value[0] < 8:
            found += map(chr, range(value[0], value[1] + 1))
        else:
            return None
    return found if len(found) <= 8 else None


def _literals(parsed) -> list[str]:
    """Every way through the pattern as its literal characters, with breaks for what isn't known."""
    ways = [""]
    for kind, value in parsed:
        if kind is op.LITERAL:
            step = [chr(value)]
        elif kind is op.IN:
            step = _one_of(value) or [_BREAK]
        elif kind is op.SUBPATTERN:
            step = _literals(value[-1])
        elif kind is op.BRANCH:
            step = [way for branch in value[1] for way in _literals(branch)]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, inner = value
            once = _literals(inner)
            if most == 1:
                step = once + [""] * (not least)
            elif least:
                step = once if least == most == 1 else [way + _BREAK for way in once]
            else:
                step = [_BREAK]
        elif kind is op.AT or kind in (op.ASSERT, op.ASSERT_NOT):
            continue
        else:
            step = [_BREAK]
        if len(ways) * len(step) > _MOST:
            step = [_BREAK]
        ways = [way + more for way in ways for more in step]
    return ways


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams that must all occur; [] if some match needs none, so every text must be scanned."""
    sets = set()
    for way in _literals(_parser.parse(pattern)):
        parts = way.lower().split(_BREAK)
        sets.add(frozenset(part[i:i + 3] for part in parts for i in range(len(part) - 2)))
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)
