"""A plain record-by-record fold of batch records into the listing state.

It applies the merge rules one record at a time, exactly as a single-machine
loader would, and serves as the brute-force check of the set-based fold.
"""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone

from autotrail.schema import ATTRIBUTES, KEY

_LEAD = re.compile(r"^[\s\ufeff]*([+-]?[0-9]+)")
_NAME = re.compile(r"^(.{19})-([0-9]+)")


def batch_time(name: str):
    m = _NAME.match(name or "")
    if not m:
        return None
    try:
        base = datetime.strptime(m.group(1), "%Y-%m-%dT%H-%M-%S")
    except ValueError:
        return None
    ms = int(m.group(2)[:3].ljust(3, "0"))
    return base + timedelta(milliseconds=ms)


def _iso(text):
    if not text:
        return None
    try:
        ts = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def coerce(rec: dict) -> dict:
    out = dict(rec)
    for c in ("year", "mileage"):
        out[c] = None if not rec.get(c) else int(rec[c])
    p = rec.get("price")
    out["price"] = None if p is None or p == 0 or (isinstance(p, float) and math.isnan(p)) \
        else int(math.trunc(p))
    cyl = rec.get("cylinders")
    m = _LEAD.match(cyl) if cyl else None
    out["cylinders"] = int(m.group(1)) if m else None
    out["createdAt"] = _iso(rec.get("createdAt"))
    out["added"] = _iso(rec.get("added"))
    return out


def fold(listings: list[dict], records: list[dict]):
    """Return (state by key, history rows, action by (batch_file, pos) list)."""
    state = {r[KEY]: dict(r) for r in listings}
    history = []
    actions = []
    far = datetime.max

    def order(r):
        ts = batch_time(r["batch_file"])
        return (ts is None, ts or far, r["batch_file"], r["pos"])

    for raw in sorted(records, key=order):
        key = raw.get(KEY)
        if key is None or key == "":
            actions.append((raw["batch_file"], raw["pos"], "skipped"))
            continue
        rec = coerce(raw)
        ts = batch_time(raw["batch_file"])
        if key not in state:
            row = {KEY: key, **{c: rec[c] for c in ATTRIBUTES}, "last_updated": ts}
            state[key] = row
            history.append((raw["batch_file"], raw["pos"], key, row["price"], row["mileage"], ts))
            actions.append((raw["batch_file"], raw["pos"], "new"))
            continue
        row = state[key]
        changed = [c for c in ATTRIBUTES if rec[c] is not None and rec[c] != row[c]]
        if not changed:
            actions.append((raw["batch_file"], raw["pos"], "unchanged"))
            continue
        for c in changed:
            row[c] = rec[c]
        row["last_updated"] = ts
        if "price" in changed or "mileage" in changed:
            history.append((raw["batch_file"], raw["pos"], key, row["price"], row["mileage"], ts))
        actions.append((raw["batch_file"], raw["pos"], "updated"))
    return state, history, actions
