"""Plain-Python versions of the comment extraction rules, row by row, for tests.

Slow and single-threaded on purpose: they restate the rules as directly as
possible so the Spark jobs can be checked against them on small tables.
"""

import datetime as dt
from collections import Counter, defaultdict

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:[-./][\p{L}\p{N}]+|[:,][0-9]+)*|\S")
KEYWORDS = ["put", "call", "pump", "dump"]
COLS = ["name", "id", "parent_id", "body", "author", "likes", "ups", "downs", "score", "created_utc",
        "permalink", "link_title"]


def clean_tokens(text: str) -> list[str]:
    out = []
    for t in TOKEN.findall(text):
        if ":" in t:
            t = t.split(":")[1]
        t = t.strip("()")
        if t:
            out.append(t)
    return out


def wall(epoch: float, shift_hours: float = -8) -> dt.datetime:
    micros = round((epoch + shift_hours * 3600) * 1_000_000)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def _key(r):
    def k(v, low):
        return (0, low) if v is None else (1, v)
    return (k(r["score"], 0), k(r["ups"], 0), k(r["id"], ""), k(r["body"], ""))


def comment_rows(raw: list[dict]) -> list[dict]:
    """Distinct rows with name and body, each with its context."""
    best = {}
    for r in raw:
        if r["name"] is None:
            continue
        if r["name"] not in best or _key(r) > _key(best[r["name"]]):
            best[r["name"]] = r
    seen, rows = set(), []
    for r in raw:
        if r["name"] is None or r["body"] is None:
            continue
        k = tuple(r[c] for c in COLS)
        if k in seen:
            continue
        seen.add(k)
        body = r["body"][:1000].strip()
        p = best.get(r["parent_id"]) if (r["parent_id"] or "").startswith("t1_") else None
        ctx = body if p is None or p["body"] is None else p["body"][:1000].strip() + " " + body
        rows.append({"row": k, "comment_id": r["id"], "author": r["author"], "created": wall(r["created_utc"]),
                     "context": ctx})
    return rows


def candidates(raw: list[dict], universe: set[str]) -> list[dict]:
    out = []
    for c in comment_rows(raw):
        toks = clean_tokens(c["context"])
        rh_ok = ("restoration hardware" in c["context"].lower()) or ("$" in c["context"]) or ("¢" in c["context"])
        for i, t in enumerate(toks):
            if t not in universe or (t == "RH" and not rh_ok):
                continue
            action = None
            for kw in KEYWORDS:
                for j in (i + 1, i - 1, i - 2):
                    if 0 <= j < len(toks) and kw in toks[j].lower():
                        action = kw
                        break
                if action:
                    break
            out.append({**c, "pos": i, "ticker": t, "action": action})
    return out


def comment_tokens(raw):
    return Counter((c["comment_id"], i, t) for c in comment_rows(raw) for i, t in enumerate(clean_tokens(c["context"])))


def ticker_actions(raw, universe):
    return Counter((c["comment_id"], c["pos"], c["ticker"], c["action"]) for c in candidates(raw, universe))


def comment_mentions(raw, universe):
    pairs = {(c["row"], c["ticker"]): c for c in candidates(raw, universe)}
    return Counter((c["comment_id"], t, c["created"], c["author"]) for (_, t), c in pairs.items())


def action_counts(raw, universe):
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for c in candidates(raw, universe):
        a = acc[(c["created"].date(), c["ticker"])]
        if c["action"]:
            a[KEYWORDS.index(c["action"])] += 1
    return Counter((d, t, *v) for (d, t), v in acc.items())


def first_ticker(raw, universe):
    cands = {c["comment_id"] for c in candidates(raw, universe)}
    firsts, ids = {}, set()
    for c in comment_rows(raw):
        toks = clean_tokens(c["context"])
        if not toks:
            continue
        ids.add(c["comment_id"])
        for i, t in enumerate(toks):
            if t in universe:
                cur = firsts.get(c["comment_id"])
                if cur is None or (i, t) < cur:
                    firsts[c["comment_id"]] = (i, t)
                break
    return Counter((i, firsts[i][1] if i in firsts else None) for i in ids - cands)
