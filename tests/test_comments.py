"""Comment records, parents, publishing, reply-chain roots and approximate counts."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from retailpulse.operators import comments as C
from retailpulse.operators import extraction as X
from retailpulse.schemas import COMMENT_RECORD, RAW_COMMENTS
from retailpulse.session import cut_lineage
from retailpulse.sources.tables import read_table
from tests.bruteforce import _key, wall
from tests.support import data_root


def _rows(root):
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM read_parquet('{root}/raw_comments.parquet')")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = data_root(request.param)
    return read_table(spark, root, "raw_comments"), _rows(root)


def test_attach_parent(case):
    raw, rows = case
    best_name, best_id = {}, {}
    for r in rows:
        if r["name"] is not None and (r["name"] not in best_name or _key(r) > _key(best_name[r["name"]])):
            best_name[r["name"]] = r
    for r in rows:
        k = (r["score"], r["ups"], r["name"], r["parent_id"])
        cur = best_id.get(r["id"])
        if cur is None or tuple((x is not None, x) for x in k) > tuple((x is not None, x) for x in cur[0]):
            best_id[r["id"]] = (k, r)
    want = set()
    for cid, (_, r) in best_id.items():
        p = best_name.get(r["parent_id"]) if (r["parent_id"] or "").startswith("t1_") else None
        want.add((cid, r["parent_id"], p and p["id"], p and p["body"], p and p["ups"]))
    got = {tuple(x) for x in C.attach_parent(raw).collect()}
    assert got == want


def test_normalize_comments(case):
    raw, rows = case
    got = Counter((r.comment_id, r.created_utc, r.comment_body, r.comment_permalink, r.submission_id)
                  for r in C.normalize_comments(raw).collect())
    best = {}
    for r in rows:
        if r["name"] is not None and (r["name"] not in best or _key(r) > _key(best[r["name"]])):
            best[r["name"]] = r
    want = Counter()
    for r in rows:
        if r["name"] is None or r["body"] is None:
            continue
        p = best.get(r["parent_id"]) if (r["parent_id"] or "").startswith("t1_") else None
        want[(r["id"], wall(r["created_utc"]), r["body"][:1000],
              None if r["permalink"] is None else "https://www.example.com" + r["permalink"], p and p["id"])] += 1
    assert got == want


def test_publish_round_trip(spark, case):
    raw, _ = case
    msgs = C.comment_messages(raw)
    back = msgs.select("key", C.parse_comment_message("value").alias("r")).select("key", "r.*")
    norm = C.normalize_comments(raw, keep=["parent_id"]).withColumnRenamed("parent_id", "key")
    cols = ["key"] + [f.name for f in COMMENT_RECORD.fields]
    assert Counter(map(tuple, back.select(*cols).collect())) == Counter(map(tuple, norm.select(*cols).collect()))


def test_thread_roots_with_cycle(spark):
    # made-up reply chains: a normal chain, a missing parent, a tail into a 2-cycle, a self loop
    links = [("t1_a", "t3_p"), ("t1_b", "t1_a"), ("t1_c", "t1_b"), ("t1_d", "t1_gone"),
             ("t1_x", "t1_y"), ("t1_y", "t1_x"), ("t1_t", "t1_x"), ("t1_u", "t1_t"), ("t1_s", "t1_s")]
    raw = spark.createDataFrame([(n, n[3:], p, "b", "u", None, 1, 0, 1, 0.0, "/p", "t") for n, p in links],
                                RAW_COMMENTS)
    got = {r.name: (r.root_id, r.depth, r.complete) for r in C.thread_roots(raw).collect()}
    assert got == {
        "t1_a": ("t3_p", 1, True), "t1_b": ("t3_p", 2, True), "t1_c": ("t3_p", 3, True),
        "t1_d": ("t1_gone", 1, False), "t1_x": ("t1_x", 2, False), "t1_y": ("t1_y", 2, False),
        "t1_t": ("t1_x", 3, False), "t1_u": ("t1_x", 4, False), "t1_s": ("t1_s", 1, False)}


def test_long_cycle_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(C, "cut_lineage", lambda df: rounds.append(1) or cut_lineage(df))
    # made-up replies: 600 comments in a circle, and 100 that lead into it
    rows = [(f"t1_{i}", f"t1_{(i + 1) % 600}") for i in range(600)] + [(f"t1_{i}", f"t1_{i + 1 if i < 699 else 7}") for i in range(600, 700)]
    got = {r.name: tuple(r)[1:] for r in C.thread_roots(spark.createDataFrame(rows, "name string, parent_id string")).collect()}
    assert got == ({f"t1_{i}": (f"t1_{i}", 600, False) for i in range(600)}
                   | {f"t1_{i}": ("t1_7", 600 + 700 - i, False) for i in range(600, 700)})
    assert len(rounds) < 40


def test_thread_roots_match_walk(spark):
    root = data_root("odd")
    rows = _rows(root)
    parent = {}
    for r in rows:
        if r["name"] is not None:
            cur = parent.get(r["name"], r["parent_id"])
            parent[r["name"]] = r["parent_id"] if cur is None else (
                cur if r["parent_id"] is None else min(cur, r["parent_id"]))
    want = {}
    for n in parent:
        seen, cur, depth = {n}, parent[n], 1
        while cur in parent and not (cur or "").startswith("t3_") and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        want[n] = (cur, depth, (cur or "").startswith("t3_"))
    got = {r.name: (r.root_id, r.depth, r.complete) for r in C.thread_roots(read_table(spark, root, "raw_comments")).collect()}
    assert got == want


def test_approximate_counts_within_bounds(spark):
    m = read_table(spark, data_root("sf0.1"), "mentions")
    exact = {(r.day, r.ticker): r.author_count for r in X.daily_mention_counts(m).collect()}
    approx = {(r.day, r.ticker): r.author_count for r in X.approx_daily_authors(m).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= (0.05 * v if v >= 100 else 2)
    top = X.trending_tickers_approx(m, k=5).collect()
    counts = X.daily_mention_counts(m)
    totals = {r.day: r.n for r in m.groupBy(F.to_date("created_utc").alias("day")).agg(F.count("*").alias("n")).collect()}
    exact_post = {(r.day, r.ticker): r.post_count for r in counts.collect()}
    for r in top:
        assert abs(r.est_count - exact_post[(r.day, r.ticker)]) <= 0.01 * totals[r.day] + 1e-9
