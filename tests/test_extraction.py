"""Comment extraction jobs against a row-by-row Python restatement of the rules."""

import duckdb
import pytest

from retailpulse.operators import extraction as X
from retailpulse.sources.tables import read_table, symbol_universe
from tests import bruteforce as B
from tests.support import data_root


def _raw_rows(root):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{root}/raw_comments.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _universe(root):
    con = duckdb.connect()
    rows = con.sql(f"SELECT Symbol FROM read_parquet('{root}/symbols.parquet')").fetchall()
    out = set()
    for (s,) in rows:
        if s is not None and s.strip():
            out.add(s.strip())
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = data_root(request.param)
    return (read_table(spark, root, "raw_comments"), symbol_universe(read_table(spark, root, "symbols")),
            _raw_rows(root), _universe(root))


def _counter(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_tokens(case):
    raw, uni, rows, u = case
    assert _counter(X.comment_tokens(raw)) == B.comment_tokens(rows)


def test_ticker_actions(case):
    raw, uni, rows, u = case
    assert _counter(X.ticker_actions(raw, uni)) == B.ticker_actions(rows, u)


def test_comment_mentions(case):
    raw, uni, rows, u = case
    assert _counter(X.comment_mentions(raw, uni)) == B.comment_mentions(rows, u)


def test_action_counts(case):
    raw, uni, rows, u = case
    got = _counter(X.action_counts(raw, uni))
    assert got == B.action_counts(rows, u)


def test_first_ticker(case):
    raw, uni, rows, u = case
    assert _counter(X.first_ticker(raw, uni)) == B.first_ticker(rows, u)


def test_ticker_sets_are_sorted_json(case):
    raw, uni, rows, u = case
    sets = X.comment_ticker_sets(raw, uni)
    for r in sets.limit(200).collect():
        assert r.tickers == sorted(set(r.tickers))
        assert r.ticker_json == "[" + ",".join(f'"{t}"' for t in r.tickers) + "]"


def test_daily_mentions_build(case):
    raw, uni, rows, u = case
    mentions = B.comment_mentions(rows, u)
    posts, authors = {}, {}
    for (cid, t, created, author) in mentions:
        k = (created.date(), t)
        posts.setdefault(k, set()).add(cid)
        if author is not None:
            authors.setdefault(k, set()).add(author)
    acts = {(d, t): v for (d, t, *v) in B.action_counts(rows, u)}
    want = {(f"{d} 00:00:00.0000000", t, len(ids), len(authors.get((d, t), ())), *acts.get((d, t), [0, 0, 0, 0]))
            for (d, t), ids in posts.items()}
    got = {tuple(r) for r in X.daily_mentions_build(raw, uni).collect()}
    assert got == want


def test_mention_records_take_their_tickers_without_shuffling_text(spark):
    # comments made up for the test
    rows = [(1, "a", "buy puts on GME", "AMC and GME, GME calls"), (2, "b", None, "RH is cheap"), (3, "c", "$5", "RH"), (4, "d", None, "nothing")]
    records = spark.createDataFrame([(k, i, "x", None, p, b) for k, i, p, b in rows],
                                    "row_key long, comment_id string, comment_author string, created_utc timestamp_ntz, submission_body string, comment_body string")
    universe = spark.createDataFrame([("GME",), ("AMC",), ("RH",)], "symbol string")
    records = X.with_possible_tickers(records, universe)
    got = X.mentions_of_records(records, universe)
    assert sorted((r["comment_id"], r["ticker"]) for r in got.collect()) == [("a", "AMC"), ("a", "GME"), ("c", "RH")]
    assert "hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    found = X.candidates_of_records(records, universe).collect()
    assert sorted((r["comment_id"], r["ticker"]) for r in found) == [("a", "AMC")] + [("a", "GME")] * 3 + [("c", "RH")]
