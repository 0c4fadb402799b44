"""Thread snapshot cases (posts and comments are made up for the tests)."""

import datetime as dt

from retailpulse.functions.times import wall_epoch
from retailpulse.operators import threads as TH
from retailpulse.schemas import THREADS

AS_OF = "2021-02-20 12:00:00"


def ep(text):
    return wall_epoch(text)


def post(pid, rank, created, fetched, comments):
    return (f"t3_{pid}", f"title, with \"quotes\"\nand a newline {pid}", None, "op", pid, f"/r/x/{pid}", 10, 0, 10,
            ep(created), rank, ep(fetched), comments)


def comment(cid, created, body="c"):
    return (f"t1_{cid}", cid, "t3_p", body, "u", None, 1, 0, 1, ep(created))


def test_flatten_keeps_repeats(spark):
    rows = [post("p", 1, "2021-02-19 06:00:00", "2021-02-20 05:00:00",
                 [comment("c1", "2021-02-19 07:00:00"), comment("c1", "2021-02-19 07:00:00")])]
    flat = TH.flatten_threads(spark.createDataFrame(rows, THREADS)).collect()
    assert [r.post_type for r in flat].count("comment") == 2
    assert flat[0].fetched_utc == dt.datetime(2021, 2, 20, 5, 0, 0)


def test_thread_mentions_count_items_once(spark):
    # made-up fetches: the same post and comment fetched on two days
    from retailpulse.schemas import SYMBOLS
    from retailpulse.sources.tables import symbol_universe
    fetches = [post("p", 1, "2021-02-19 06:00:00", f"2021-02-{d} 05:00:00",
                    [comment("c1", "2021-02-19 07:00:00", body="GME calls"),
                     ("t1_c2", "c2", "t1_c1", "more", "u", None, 1, 0, 1, ep("2021-02-19 08:00:00"))])
               for d in (20, 21)]
    rows = [(r[0], "AMC up " + r[1], *r[2:]) for r in fetches]
    threads = spark.createDataFrame(rows, THREADS)
    uni = symbol_universe(spark.createDataFrame([("GME", "x", "y"), ("AMC", "x", "y")], SYMBOLS))
    got = sorted((r.comment_id, r.post_type, r.ticker) for r in TH.thread_mentions(threads, uni).collect())
    assert got == [("c1", "comment", "GME"), ("c2", "comment", "GME"), ("p", "post", "AMC")]


def _snapshot_by_hand(rows, as_of):
    """Plain-Python restatement of the snapshot rules (test helper)."""
    limit = ep(as_of)
    fetches = [r for r in rows if r["fetched_utc"] <= limit]
    if not fetches:
        return set()
    last = max(r["fetched_utc"] for r in fetches)
    posts = {}
    for r in fetches:
        if r["fetched_utc"] == last:
            posts.setdefault(r["name"], r)
    top = sorted(posts.values(), key=lambda r: (r["listing_rank"] is None, r["listing_rank"] or 0,
                                                r["id"] is None, r["id"] or ""))[:10]
    a = dt.datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S")
    day_start = ep((a.date() - dt.timedelta(days=1)).isoformat() + " 00:00:00")
    out = set()
    for p in top:
        if p["created_utc"] >= day_start:
            out.add((p["name"], p["title"], p["id"], "post"))
        for c in p["comments"] or []:
            if c["created_utc"] >= ep(as_of) - 86400 and c["created_utc"] >= day_start:
                out.add((c["name"], c["body"], c["id"], "comment"))
    return out


def test_snapshot_matches_hand_rules_on_stored_fetches(spark):
    import duckdb
    from retailpulse.sources.tables import read_table
    from tests.support import data_root
    root = data_root("sf0.1")
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM read_parquet('{root}/threads.parquet')")
    cols = [d[0] for d in rel.description]
    rows = [dict(zip(cols, r)) for r in rel.fetchall()]
    fetch_times = sorted({r["fetched_utc"] for r in rows})
    threads = read_table(spark, root, "threads")
    for f in fetch_times[-3:] + fetch_times[len(fetch_times) // 2: len(fetch_times) // 2 + 1]:
        as_of = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=f + 3600)).strftime("%Y-%m-%d %H:%M:%S")
        got = {(r.name, r.body, r.id, r.post_type) for r in TH.thread_snapshot(threads, as_of).collect()}
        assert got == _snapshot_by_hand(rows, as_of), as_of
