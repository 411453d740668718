"""Weak supervision over counted vote patterns.

Labelers vote 1 (yes), -1 (no) or 0 (no opinion) on each candidate. Candidates
with equal votes and features are alike, so a table of distinct patterns and
their counts, whose size doesn't depend on the data, is all that training needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, log

VOTES = (-1, 0, 1)


@dataclass(frozen=True)
class Pattern:
    kind: str
    votes: tuple[int, ...]
    features: tuple[int, ...]
    count: int


def posteriors(patterns: Sequence[Pattern], rounds: int = 30) -> list[float]:
    """Probability that each pattern is a true one, by expectation-maximisation.

    Learns for every labeler how often it gives each vote on true and on false
    candidates. Starts from the mean vote; each count is smoothed by one.
    """
    belief = [min(0.95, max(0.05, 0.5 + 0.45 * sum(p.votes) / max(1, len(p.votes)))) for p in patterns]
    for _ in range(rounds):
        weight = {y: 1 + sum(p.count * (b if y else 1 - b) for p, b in zip(patterns, belief)) for y in (0, 1)}
        rate = {}
        for labeler in range(len(patterns[0].votes) if patterns else 0):
            for y in (0, 1):
                for vote in VOTES:
                    seen = sum(p.count * (b if y else 1 - b)
                               for p, b in zip(patterns, belief) if p.votes[labeler] == vote)
                    # A vote is at first taken to be right more often than wrong.
                    prior = 2 if vote == (1 if y else -1) else 1
                    rate[labeler, y, vote] = (seen + prior) / (weight[y] + 3)
        odds = log(weight[1] / weight[0])
        belief = [1 / (1 + exp(-max(-30, min(30, odds + sum(log(rate[j, 1, v] / rate[j, 0, v])
                                                          for j, v in enumerate(p.votes)))))) for p in patterns]
    return belief


def train_classifier(patterns: Sequence[Pattern], belief: Sequence[float], steps: int = 400) -> list[float]:
    """Logistic weights (offset first) of the features, fitted to the beliefs."""
    weights = [0.0] * (1 + len(patterns[0].features) if patterns else 1)
    total = sum(p.count for p in patterns) or 1
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for p, b in zip(patterns, belief):
            row = (1, *p.features)
            miss = 1 / (1 + exp(-sum(w * x for w, x in zip(weights, row)))) - b
            for i, x in enumerate(row):
                slope[i] += p.count / total * miss * x
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights
