from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from autotrail.llm.digests import id_list_digests
from autotrail.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, prefix string"


def plain_trie(rows, everyone):
    turns = {c: [] for c in everyone}
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members = defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children, leaves, saved = defaultdict(int), {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = leaves.get(p, 0) or 1
        saved[p] = saved.get(p, 0) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
        if p:
            children[p[:-1]] += 1
            leaves[p[:-1]] = leaves.get(p[:-1], 0) + leaves[p]
            saved[p[:-1]] = saved.get(p[:-1], 0) + saved[p]
    nodes = {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()}
    return nodes, {(min(members[path]), len(path), c) for c, path in paths.items()}


def test_equals_plain_trie(spark):
    # Made-up chats with few different turns, so that many share their start; ids far apart and close together.
    rng = random.Random(5)
    rows = []
    for conv in [*range(60), *range(5000, 300_000, 9000)]:
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", "user", None]), rng.choice(["hi", "é", None, "a b"]), "x"))
    rows += [(7, t, "user", "long", None) for t in range(10, 1200)] + [(None, 1, "user", "nobody", None)] + rows[:3]
    everyone = [3, 400_000, 400_001]
    want_nodes, want_ends = plain_trie(rows, everyone)
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in [*everyone, None]], "conv_id long"))
    found = nodes.collect()
    assert {tuple(r)[:7] for r in found} == want_nodes and len(found) == len(want_nodes)
    assert {tuple(r) for r in ends.collect()} == want_ends
    # The tour enters a node after its parent, and every subtree without a gap.
    place = {(r.conv_id, r.depth): r.entered_at for r in found}
    assert all(place[r.parent_conv_id, r.depth - 1] < r.entered_at for r in found if r.depth)


def test_empty_table(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and ends.collect() == []


def test_id_list_digests(spark):
    groups = {1: [5], 2: [*range(0, 9000, 7)], -3: [2**40, 3]}
    rows = [(k, i) for k, ids in groups.items() for i in ids] + [(1, 5)]
    got = id_list_digests(spark.createDataFrame(rows, "k long, i long"), ["k"], "i", "digest").collect()
    assert {tuple(r) for r in got} == {(k, hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()) for k, ids in groups.items()}
