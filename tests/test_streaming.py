"""Streaming jobs equal their batch counterparts across several micro-batches and a restart."""

import datetime as dt
import os
import shutil
from collections import defaultdict

import duckdb
from retailpulse.operators import alerts as A
from retailpulse.operators.episodes import episode_changes
from retailpulse.sources.tables import  symbol_universe

ROOT = "sf0.01"


def _split(spark, root, name, folder, parts=4):
    """Write a table as `parts` files in row order (a landing folder) and return their paths."""
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{root}/{name}.parquet')").fetchone()[0]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = f"{folder}/part-{i:03d}.parquet"
        con.execute(f"COPY (SELECT * FROM read_parquet('{root}/{name}.parquet') LIMIT {hi - lo} OFFSET {lo}) "
                    f"TO '{path}' (FORMAT PARQUET)")
        paths.append(path)
    return paths


def _arrivals(root):
    """Raw comment rows in arrival order, each flagged late if over a day behind the latest seen."""
    con = duckdb.connect()
    rows = con.execute(f"SELECT id, name, body, created_utc FROM read_parquet('{root}/raw_comments.parquet')").fetchall()
    out, high = [], None
    for r in rows:
        late = high is not None and r[3] is not None and r[3] < high - 86400
        out.append((r, late))
        if r[3] is not None:
            high = r[3] if high is None else max(high, r[3])
    return out


def _run_in_two_parts(src_paths, landing, start):
    """Land the first half of the files, run, land the rest, run again from the same checkpoint."""
    os.makedirs(landing, exist_ok=True)
    half = len(src_paths) // 2
    for p in src_paths[:half]:
        shutil.copy(p, landing)
    start().awaitTermination()
    for p in src_paths[half:]:
        shutil.copy(p, landing)
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def _plain_episodes(rows):
    """(ticker, start, end, comments, authors) of mentions in time order, cut at silences over six hours."""
    by_ticker, out = defaultdict(list), set()
    for r in sorted(rows, key=lambda r: r.created_utc):
        own = by_ticker[r.ticker]
        if not own or r.created_utc - own[-1][-1].created_utc > dt.timedelta(hours=6):
            own.append([])
        own[-1].append(r)
    for ticker, episodes in by_ticker.items():
        for e in episodes:
            out.add((ticker, e[0].created_utc, e[-1].created_utc, len({r.comment_id for r in e}), len({r.comment_author for r in e} - {None})))
    return out


def test_episodes_take_in_a_silence_of_exactly_the_gap(spark):
    at = lambda h, us=0: dt.datetime(2021, 1, 1) + dt.timedelta(hours=h, microseconds=us)
    new = spark.createDataFrame([("A", at(6)), ("A", at(24, 1))], "ticker string, created_utc timestamp_ntz")
    known = spark.createDataFrame([("A", at(0), at(0)), ("A", at(12), at(18)), ("B", at(6), at(6))],
                                  "ticker string, episode_start timestamp_ntz, episode_end timestamp_ntz")
    assert {tuple(r) for r in episode_changes(new, known).collect()} == {
        ("A", at(0), at(18), False), ("A", at(12), at(18), True), ("A", at(24, 1), at(24, 1), False)}
