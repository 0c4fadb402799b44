"""Span-wide analyses against plain restatements over the typed tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import correlation, fmean, pstdev

import pytest
from pyspark.sql import functions as F

from retailpulse.operators.authors import coordinated_authors
from retailpulse.operators.forecast import order_list_forecast
from retailpulse.operators.orders import order_flow_clean
from retailpulse.plans import comments, reports, signals
from retailpulse.sources.tables import read_table, symbol_universe
from tests.support import data_root

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def _posts(spark, root):
    """Posts by (ticker, day), and the first and last valid day."""
    rows = [r for r in reports.typed_mentions_daily(spark, root).collect() if r.day]
    posts = Counter()
    for r in rows:
        if r.ticker is not None:
            posts[r.ticker, r.day] += r.post_count or 0
    return posts, min(r.day for r in rows), max(r.day for r in rows)


def _orders(spark, root):
    """Order rows by (symbol, day)."""
    found = defaultdict(list)
    for r in reports.order_flow_clean(spark, root).collect():
        found[r.symbol, r.process_datetime.date()].append(r)
    return found


def _around(day, shifts):
    return [day + dt.timedelta(days=s) for s in shifts]


@SCALES
def test_attention_spikes(spark, scale):
    root = data_root(scale)
    posts, first, _ = _posts(spark, root)
    want = {}
    for (ticker, day), n in posts.items():
        before = [posts.get((ticker, d), 0) for d in _around(day, range(-28, 0))]
        if n >= 10 and day >= first + dt.timedelta(days=28) and n > fmean(before) + 3 * pstdev(before):
            want[day, ticker] = (n, pytest.approx(fmean(before)), pytest.approx(pstdev(before)))
    got = signals.attention_spikes(spark, root).collect()
    assert want and len(got) == len(want)
    assert {(r.day, r.ticker): tuple(r)[2:] for r in got} == want


@SCALES
def test_attention_order_lag(spark, scale):
    root = data_root(scale)
    posts, first, last = _posts(spark, root)
    discussed = {ticker for ticker, _ in posts}
    pairs = defaultdict(list)
    for (ticker, day), rows in _orders(spark, root).items():
        buys = [r.buy_order_quantity for r in rows if r.buy_order_quantity is not None]
        for lag in range(6):
            d = day - dt.timedelta(days=lag)
            if buys and ticker in discussed and first <= d <= last:
                pairs[ticker, lag].append((posts.get((ticker, d), 0), fmean(buys)))
    want = {}
    for key, found in pairs.items():
        if len(found) >= 5:
            x, y = zip(*found)
            varied = min(x) < max(x) and min(y) < max(y)
            want[key] = (len(found), pytest.approx(correlation(x, y), abs=1e-9) if varied else None)
    got = signals.attention_order_lag(spark, root).collect()
    assert want and len(got) == len(want)
    assert {(r.ticker, r.lag): (r.days, r.correlation) for r in got} == want


@SCALES
def test_alert_outcomes(spark, scale):
    root = data_root(scale)
    posts, _, _ = _posts(spark, root)
    orders = _orders(spark, root)
    want = Counter()
    for r in read_table(spark, root, "alert_ledger").collect():
        key, sums = r.ticker.rstrip().upper(), []
        for shifts in (range(-7, 0), range(1, 8)):
            days = _around(r.alert_datetime.date(), shifts)
            rows = [o for d in days for o in orders.get((key, d), [])]
            sums.append((sum(posts.get((key, d), 0) for d in days), sum(o.buy_order_quantity or 0 for o in rows),
                         sum(o.sell_order_quantity or 0 for o in rows)))
        (p0, b0, s0), (p1, b1, s1) = sums
        change = float((Decimal(p1 - p0) / p0).quantize(Decimal("0.01"), ROUND_HALF_UP)) if p0 else None
        want[r.alert_datetime, r.analyst, r.position, r.ticker, p0, p1, change, b0, b1, s0, s1] += 1
    assert Counter(map(tuple, signals.alert_outcomes(spark, root).collect())) == want


@SCALES
def test_mention_leaderboard_by_thread(spark, scale):
    root = data_root(scale)
    titles = defaultdict(set)
    for r in read_table(spark, root, "raw_comments").where("name is not null and body is not null").collect():
        titles[r.id].add(r.link_title)
    ids, authors, totals = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in comments.comment_mentions(spark, root).collect():
        day = r.created_utc.date()
        week = day - dt.timedelta(days=day.weekday())
        totals[week, r.ticker].add(r.comment_id)
        for title in titles[r.comment_id]:
            ids[week, r.ticker, title].add(r.comment_id)
            authors[week, r.ticker, title] |= {r.comment_author} - {None}
    got = signals.mention_leaderboard_by_thread(spark, root).collect()
    have = {(r.week_start, r.ticker, r.link_title): (r.post_count, r.author_count, r.ticker_share) for r in got}
    # No comment of the tables was fetched again under another title.
    assert all(len(t) == 1 for t in titles.values()) and len(have) == len(got)
    assert have == {k: (len(v), len(authors[k]), len(v) / len(totals[k[:2]])) for k, v in ids.items()}
    ranked = defaultdict(list)
    for r in sorted(got, key=lambda r: r.thread_rank):
        ranked[r.week_start, r.ticker].append((r.thread_rank, -r.post_count, r.link_title))
    for rows in ranked.values():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


def test_weekly_authors_are_close_to_the_exact_count(spark):
    rows = read_table(spark, data_root("odd"), "mentions").select(F.to_date("created_utc"), "ticker", "comment_author").collect()
    last, exact = max(day for day, _, _ in rows), defaultdict(set)
    for day, ticker, author in rows:
        for k in range(7):
            if day + dt.timedelta(days=k) <= last:
                exact[day + dt.timedelta(days=k), ticker].add(author)
    got = {(r.day, r.ticker): r.author_count for r in signals.weekly_authors(spark, data_root("odd")).collect()}
    assert set(got) == set(exact)
    for key, authors in exact.items():
        n = len(authors - {None})
        assert abs(got[key] - n) <= (0.05 * n if n >= 100 else 2)


def test_mentions_meet_the_latest_capture_before_them(spark):
    root = data_root("odd")
    captures = defaultdict(dict)
    for r in order_flow_clean(read_table(spark, root, "order_flow")).collect():
        captures[r.symbol][r.process_datetime] = (r.rank_num, r.buy_order_quantity, r.sell_order_quantity)
    times = {t for own in captures.values() for t in own}
    want = Counter()
    for m in read_table(spark, root, "mentions").collect():
        own = captures[m.ticker.rstrip().upper()]
        at = max((t for t in own if t <= m.created_utc), default=None)
        on_list = at is not None and at == max(t for t in times if t <= m.created_utc)
        want[m.comment_id, m.ticker, m.created_utc, at, *(own[at] if at else (None, None, None)), on_list] += 1
    got = Counter(map(tuple, signals.mention_order_context(spark, root).collect()))
    assert got == want and {k[-1] for k in got} == {True, False}


@SCALES
def test_order_list_forecast_beats_the_usual_share_and_looks_only_back(spark, scale):
    root = data_root(scale)
    daily, flow = read_table(spark, root, "mentions_daily"), read_table(spark, root, "order_flow")
    universe = symbol_universe(read_table(spark, root, "symbols"))
    rows = order_list_forecast(daily, flow, universe, first_day="2020-09-01").collect()
    lists = {(r.process_datetime.date(), r.symbol) for r in order_flow_clean(flow).collect()}
    symbols = {r.symbol.upper() for r in universe.collect()}
    assert {(r.day, r.ticker) for r in rows} == {(d, s) for d, _ in lists for s in symbols} and len(rows) == len({r[:2] for r in rows})
    assert all(r.listed == ((r.day, r.ticker) in lists) and 0 <= r.probability <= 1 for r in rows)

    start = dt.date(2021, 1, 1)
    usual = fmean(r.listed for r in rows if r.day < start)
    judged = [r for r in rows if r.day >= start]
    error = fmean((r.probability - r.listed) ** 2 for r in judged)
    assert error <= 0.9 * fmean((usual - r.listed) ** 2 for r in judged)

    # Without anything dated from the last list on, but for one symbol that names the day, its forecast is the same.
    day = max(r.day for r in judged)
    kept = flow.where((F.to_date("process_datetime") < F.lit(day)) | (F.col("symbol") == "ZNTX"))
    past = order_list_forecast(daily.where(F.col("stock_match_date") < str(day)), kept, universe, first_day=day).collect()
    assert {(r.ticker, r.probability) for r in past} == {(r.ticker, r.probability) for r in judged if r.day == day}


def test_authors_an_hour_apart_are_together(spark):
    at = lambda day, minutes, us=0: dt.datetime(2021, 1, day, 10, 30) + dt.timedelta(minutes=minutes, microseconds=us)
    rows = [("b", "X", at(1, 0)), ("a", "X", at(1, 60)), ("c", "X", at(1, 60, 1)),
            ("a", "Y", at(2, 0)), ("b", "Y", at(2, 10)), ("c", "Y", at(2, 71)), ("b", "Y", at(2, 10)), ("b", "Z", at(3, 0)),
            ("[deleted]", "X", at(1, 0)), ("[deleted]", "Y", at(2, 0)), (None, "Y", at(2, 0))]
    mentions = spark.createDataFrame(rows, "comment_author string, ticker string, created_utc timestamp_ntz")
    assert [tuple(r) for r in coordinated_authors(mentions).collect()] == [
        ("a", "b", 2, 2, dt.date(2021, 1, 1), dt.date(2021, 1, 2), 2, 3, 2 / 3)]
