"""Hand-built cases for the weekly reports (all rows are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from retailpulse.functions.numbers import int_text, pct_change, round2_fraction
from retailpulse.operators import trends as TR
from retailpulse.schemas import MENTIONS_DAILY, ORDER_FLOW, SHORT_INTEREST

AS_OF = "2021-03-01 00:00:00"  # T = 2021-02-22


def daily(spark, rows):
    """rows: (date text, ticker, posts text, put, call)."""
    full = [(d, p, "1", None, None, None, None, None, None, None, None, None, t, put, call, 0, 0)
            for d, t, p, put, call in rows]
    return spark.createDataFrame(full, MENTIONS_DAILY)


def si(spark, rows):
    return spark.createDataFrame([(b, s, "desc", "band", 0.1, 0.2, 0.3, 0.4, 0.5) for b, s in rows],
                                 SHORT_INTEREST)


def test_round_half_away_on_exact_fraction(spark):
    df = spark.createDataFrame([(229, 200), (29, 200), (-29, 200), (1001, 1000), (15, 10), (5, 0), (5, None)],
                               "c long, p long")
    got = [r[0] for r in df.select(pct_change("c", "p")).collect()]
    assert got == [0.15, -0.86, -1.15, 0.0, 0.5, None, None]
    got = [r[0] for r in df.select(round2_fraction("c", "p")).collect()]
    assert got[1] == 0.15 and got[2] == -0.15


def test_int_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.0",), ("",), ("-3",), ("+4",), (None,), ("n/a",)], "s string")
    assert [r[0] for r in df.select(int_text("s")).collect()] == [12, None, None, -3, 4, None, None]


def test_leaderboard_cases(spark):
    rows = [
        ("2021-02-23 00:00:00.0000000", "UP", "15", 3, 1), ("2021-02-16 00:00:00.0000000", "UP", "10", 2, 1),
        ("2021-02-24 00:00:00.0000000", "NEWT ", "12", 0, 0),
        ("2021-02-24 00:00:00.0000000", "DOWN", "10", 0, 0), ("2021-02-17 00:00:00.0000000", "DOWN", "20", 0, 0),
        ("2021-02-24 00:00:00.0000000", "FLAT", "1001", 0, 0), ("2021-02-17 00:00:00.0000000", "FLAT", "1000", 0, 0),
        ("2021-02-25 00:00:00.0000000", "TIE", "229", 0, 0), ("2021-02-18 00:00:00.0000000", "TIE", "200", 0, 0),
        ("2021-02-25 00:00:00.0000000", "MOON", "50", 0, 0),
        ("2021-02-10 00:00:00.0000000", "OLD", "50", 0, 0),
        ("2021-02-22 00:00:00.0000000", "EDGE", "11", 0, 0),
        ("bad date", "UP", "99", 0, 0), (None, "UP", "99", 0, 0), ("2021-02-23 00:00:00.0000000", None, "99", 0, 0),
        ("2021-02-23 00:00:00.0000000", "UP", "12.0", 0, 0),
    ]
    d = daily(spark, rows)
    s = si(spark, [("UP", "S1"), ("UP", "S2"), ("TIE", "S3")])
    out = {(r.ticker, r.sedol): r for r in TR.mention_leaderboard(d, s, AS_OF).collect()}
    assert set(out) == {("UP", "S1"), ("UP", "S2"), ("NEWT", None), ("FLAT", None), ("TIE", "S3"), ("EDGE", None)}
    assert out[("UP", "S1")].wow_post_count_change == 0.5 and out[("UP", "S1")].post_count == 15
    assert out[("NEWT", None)].wow_post_count_change is None
    assert out[("FLAT", None)].wow_post_count_change == 0.0
    assert out[("TIE", "S3")].wow_post_count_change == 0.15

    g = {(r.segment, r.ticker): r.segment_rank for r in TR.growth_movers(d, s, AS_OF).collect()}
    assert g[("rising", "UP")] == 1 and g[("rising", "TIE")] == 2
    assert g[("new", "NEWT")] == 1 and g[("new", "EDGE")] == 2
    assert g[("falling", "DOWN")] == 1
    assert not any(t == "FLAT" for _, t in g) and not any(t == "MOON" for _, t in g)


def test_blackout_only_in_current_week(spark):
    d = daily(spark, [("2020-09-16 00:00:00.0000000", "AB", "20", 0, 0),
                      ("2020-09-17 00:00:00.0000000", "AB", "5", 0, 0),
                      ("2020-09-10 00:00:00.0000000", "AB", "4", 0, 0)])
    w = {(r.ticker, r.period): r.post_count for r in TR.weekly_mentions(d, "2020-09-20 00:00:00").collect()}
    assert w == {("AB", "current"): 5, ("AB", "prior"): 4}
    w = {(r.ticker, r.period): r.post_count for r in TR.weekly_mentions(d, "2020-09-28 00:00:00").collect()}
    assert w == {("AB", "prior"): 25}


def test_history_equals_single_runs(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        day = dt.date(2020, 9, 1) + dt.timedelta(days=rnd.randrange(60))
        rows.append((f"{day} 00:00:00.0000000", rnd.choice(["AA", "BB", "CC ", "DD"]),
                     rnd.choice(["3", "7", "", None, "12.0"]), rnd.randrange(3), rnd.randrange(3)))
    d = daily(spark, rows)
    s = si(spark, [("AA", "X")])
    hist = TR.mention_leaderboard_history(d, s, "2020-09-15", "2020-10-20", min_posts=5, stop=[])
    for day in ["2020-09-15", "2020-09-23", "2020-10-05", "2020-10-20"]:
        single = TR.mention_leaderboard(d, s, f"{day} 00:00:00", min_posts=5, stop=[]).drop(
            "description", "utilization_band", "demand_1d", "demand_1w", "demand_1m", "demand_3m", "demand_ytd")
        h = hist.where(F.col("as_of") == F.lit(f"{day} 00:00:00").cast("timestamp_ntz")).drop("as_of")
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, h.collect())), day


def orders(spark, rows):
    """rows: (time text, rank, symbol, buys, sells)."""
    full = [(dt.datetime.fromisoformat(t), r, s, "CO", 0.0, 0.0, b, 0.5, 0.5, se, "n", "u") for t, r, s, b, se in rows]
    return spark.createDataFrame(full, ORDER_FLOW)


def test_order_flow_weekly_cases(spark):
    f = orders(spark, [
        ("2021-02-23 15:00:00", "3", "abc ", 100, 50), ("2021-02-24 15:00:00", " 4", "ABC", 100, 50),
        ("2021-02-16 15:00:00", "2", "ABC", 100, 100),
        ("2021-02-22 00:00:00", "1", "ABC", 999, 999),  # exactly at T: in neither week
        ("2021-02-23 15:00:00", "n/a", "ZER", 10, 0),
        ("2021-02-23 15:00:00", "5", "SPY", 10, 10), ("2021-02-23 15:00:00", "5", None, 10, 10),
    ])
    out = {r.symbol: r for r in TR.order_flow_weekly(f, AS_OF).collect()}
    assert set(out) == {"ABC", "ZER"}
    a = out["ABC"]
    assert a.average_rank == 3 and a.wow_rank_change == 0.75
    assert a.total_weekly_buy == 200 and a.wow_buy_change == 1.0
    assert a.buy_sell_ratio == 2.0 and a.wow_buy_sell_ratio_change == 1.0
    assert a.total_weekly_order == 300
    z = out["ZER"]
    assert z.buy_sell_ratio is None and z.average_rank is None and z.wow_rank_change is None

    hist = {r.symbol: r for r in TR.order_flow_weekly_history(f, "2021-03-01", "2021-03-01").collect()}
    assert hist["ABC"].average_rank == 3 and hist["ABC"].wow_rank_change == 0.75


def test_portfolio_attention_keeps_every_holding(spark):
    d = daily(spark, [("2021-02-23 00:00:00.0000000", "MOON", "12", 1, 0),
                      ("2021-02-23 00:00:00.0000000", "LOW", "4", 0, 0)])
    p = spark.createDataFrame([("MOON ", "A1", "LONG"), ("MOON", "A1", "LONG"), ("MOON", "A2", "WATCH"),
                               ("LOW", "A1", "LONG")], "SecurityID string, Analyst string, Position string")
    out = TR.portfolio_attention(d, p, si(spark, []), AS_OF).collect()
    assert [(r.position, r.analyst, r.ticker, r.segment_rank) for r in out] == [
        ("LONG", "A1", "MOON", 1), ("LONG", "A1", "MOON", 2)]


def test_order_history_equals_single_runs_on_stored_table(spark):
    from retailpulse.sources.tables import read_table
    from tests.support import data_root
    flow = read_table(spark, data_root("sf0.01"), "order_flow")
    hist = TR.order_flow_weekly_history(flow, "2020-10-01", "2021-01-31")
    cols = ["symbol", "average_rank", "wow_rank_change", "total_weekly_buy", "total_weekly_sell", "buy_sell_ratio",
            "wow_buy_sell_ratio_change"]
    for day in ["2020-10-01", "2020-11-17", "2020-12-24", "2021-01-31"]:
        single = TR.order_flow_weekly(flow, f"{day} 00:00:00").select(*cols)
        h = hist.where(F.col("as_of") == F.lit(f"{day} 00:00:00").cast("timestamp_ntz")).select(*cols)
        assert sorted(map(tuple, single.collect()), key=repr) == sorted(map(tuple, h.collect()), key=repr), day


def test_unusual_rank_texts_neither_stop_nor_round_the_order_report(spark):
    rows = [("2021-02-25 10:00:00", "2.99996", "NEAR", 1, 1), ("2021-02-26 10:00:00", "2.99996", "NEAR", 1, 1),
            ("2021-02-18 10:00:00", "1", "NEAR", 1, 1),
            ("2021-02-25 10:00:00", "1e30", "HUGE", 1, 1), ("2021-02-26 10:00:00", "3", "HUGE", 1, 1),
            ("2021-02-25 10:00:00", "3000000000", "WIDE", 1, 1), ("2021-02-18 10:00:00", "1e9999", "WIDE", 1, 1),
            ("2021-02-25 10:00:00", "2.29", "TIE", 1, 1), ("2021-02-18 10:00:00", "2", "TIE", 1, 1)]
    flow = orders(spark, rows)
    got = {r.symbol: (r.average_rank, r.wow_rank_change) for r in TR.order_flow_weekly(flow, AS_OF).collect()}
    assert got == {"NEAR": (2, 2.0), "HUGE": (None, None), "WIDE": (None, None), "TIE": (2, 0.15)}
    history = TR.order_flow_weekly_history(flow, "2021-03-01", "2021-03-01").collect()
    assert {r.symbol: (r.average_rank, r.wow_rank_change) for r in history} == got
