"""Week-over-week attention and order-flow reports.

Design
------
* One scan per report.  The current and prior week are tagged on the same rows
  and summed with conditional aggregates in a single groupBy, instead of two
  scans joined back together.  A ticker needs a current-week row to appear,
  which is what the left join of current to prior week means.
* A report for many ``as_of`` days (a backfill) takes both weeks' sums from running
  sums over each key's days (``_sums_per_as_of``), so its work grows with keys times
  days, as its result does.
* Counts are exact integers; changes and ratios are rounded half away from zero
  on the exact fraction (see ``functions.numbers``).
* Dimension tables (portfolio, short interest) are joined after aggregation and
  broadcast only behind a row-count check.
"""

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions.numbers import int_text, num_text, pct_change, round2_fraction, _floor_div
from retailpulse.functions.text import clean_key
from retailpulse.functions.times import ntz_lit, parse_wall, parse_day, text_day
from retailpulse.session import bounded_broadcast

# Index and ETF-like symbols, and common words, kept out of the weekly reports.
STOP_SYMBOLS = ["VXX", "USA", "YOLO", "IPO", "EV", "EOD", "SPY", "QQQ", "TQQQ", "SQQQ",
                "IWM", "HYG", "GLD", "LQD", "TLT", "XLU", "XLE"]
# The mention reports also drop these forum words that look like tickers.
STOP_SYMBOLS_EXTENDED = STOP_SYMBOLS + ["MOON", "UI", "DD", "HOLD"]
# A day whose mention counts are known to be broken; left out of the current week.
BLACKOUT_DAYS = ["2020-09-16"]

DEFAULT_AS_OF = "2021-03-01 00:00:00"
HOLDING_POSITIONS = ["LONG", "SHORT", "PIPELINE", "PASS"]

SI_COLUMNS = ["sedol", "description", "utilization_band", "demand_1d", "demand_1w",
              "demand_1m", "demand_3m", "demand_ytd"]
COUNT_COLUMNS = ["post_count", "author_count", "put_count", "call_count", "pump_count", "dump_count"]


# ---------------------------------------------------------------- typed daily table

def typed_mentions_daily(daily: DataFrame) -> DataFrame:
    """The daily mention table with numbers and dates stored as text made typed.

    day comes from the first 10 characters of stock_match_date (null when not a
    valid yyyy-MM-dd date); tickers are upper-cased and right-trimmed; counts are
    integers only when the text is an optional sign and digits.  bad_fields lists,
    sorted, the text columns that hold a value that could not be read.
    """
    day = text_day("stock_match_date")
    post = int_text("post_count")
    author = int_text("author_count")
    sentiment = num_text("avg_sentiment_score")

    def bad(name: str, parsed: Column) -> Column:
        return F.when(F.col(name).isNotNull() & parsed.isNull(), F.lit(name))

    bad_fields = F.array_compact(F.array(
        bad("author_count", author), bad("avg_sentiment_score", sentiment),
        bad("post_count", post), bad("stock_match_date", day)))
    return daily.select(
        day.alias("day"), clean_key("ticker").alias("ticker"),
        post.alias("post_count"), author.alias("author_count"), sentiment.alias("sentiment"),
        F.col("put").cast("long").alias("put"), F.col("call").cast("long").alias("call"),
        F.col("pump").cast("long").alias("pump"), F.col("dump").cast("long").alias("dump"),
        bad_fields.alias("bad_fields"))


def _report_rows(daily: DataFrame, first_day: _dt.date | None = None) -> DataFrame:
    """Typed daily rows the weekly reports read: valid day and non-null ticker.

    first_day, when given, also bounds the stored date text from below.  The text
    starts with an ISO date, so every row on or after first_day compares >= its
    ISO text; the bound drops nothing the report needs and reaches the Parquet
    scan, where row-group statistics skip older data.
    """
    if first_day is not None:
        daily = daily.where(F.col("stock_match_date") >= F.lit(first_day.isoformat()))
        if "day" in daily.columns:
            # a table written partitioned by day: the same bound prunes whole partitions
            daily = daily.where(F.col("day") >= F.lit(first_day))
    t = typed_mentions_daily(daily)
    return (t.where(F.col("day").isNotNull() & F.col("ticker").isNotNull())
             .select("ticker", "day",
                     F.col("post_count"), F.col("author_count"),
                     F.col("put").alias("put_count"), F.col("call").alias("call_count"),
                     F.col("pump").alias("pump_count"), F.col("dump").alias("dump_count")))


# ---------------------------------------------------------------- period tagging

def _date_lits(days) -> list:
    return [F.lit(parse_day(d)) for d in days]


def _prior_start(as_of) -> _dt.date:
    """First calendar day that can fall in the prior week of as_of."""
    return (parse_wall(as_of) - _dt.timedelta(days=14)).date()


def _tag_mentions_single(rows: DataFrame, as_of, blackout) -> DataFrame:
    """Rows tagged 'current' (day >= T, blackout excluded) or 'prior' (T-7d <= day < T)."""
    a = parse_wall(as_of)
    t = a - _dt.timedelta(days=7)
    day_time = F.col("day").cast("timestamp_ntz")
    cur = (day_time >= ntz_lit(t))
    if blackout:
        cur = cur & ~F.col("day").isin(*_date_lits(blackout))
    prior = (day_time >= ntz_lit(t - _dt.timedelta(days=7))) & (day_time < ntz_lit(t))
    period = F.when(cur, "current").when(prior, "prior")
    return (rows.withColumn("period", period).where(F.col("period").isNotNull())
                .withColumn("as_of", ntz_lit(a)))


_DAY = 86_400_000_000  # microseconds


def _sums_per_as_of(totals: DataFrame, key: str, start, end, edge_counts: bool, current: list[str], prior: list[str]) -> DataFrame:
    """Sums of both weeks for every midnight as_of from start to end and every key with a current row.

    totals: (key, at, n_rows, ...) rows with a wall time ``at``.  The as_of times join the
    rows of their key, and running sums in order of time give the current week, which has no
    upper bound, and the seven days before it.  So the work grows with keys times days, as
    the report does.  edge_counts tells whether a row at exactly as_of - 7d is current.
    Returns (as_of, key, cur_<c> for c in current, prior_<c> for c in prior).
    """
    start, end = parse_day(start), parse_day(end)
    last = F.least(F.to_date(F.timestamp_add("DAY", F.lit(7), F.max("at"))), F.lit(end))
    times = totals.groupBy(key).agg(last.alias("last")).where(F.col("last") >= F.lit(start)).select(
        key, F.explode(F.transform(F.sequence(F.lit(start), "last"), lambda day: day.cast("timestamp_ntz"))).alias("as_of"))
    rows = totals.unionByName(times.withColumn("at", F.col("as_of")), allowMissingColumns=True)
    rows = rows.withColumn("back", -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at")))
    by_time = Window.partitionBy(key).orderBy("back")
    this_week = by_time.rangeBetween(Window.unboundedPreceding, 7 * _DAY - (not edge_counts))
    week_before = by_time.rangeBetween(7 * _DAY + 1, 14 * _DAY)
    sums = rows.select("as_of", key, *[F.sum(c).over(this_week).alias(f"cur_{c.removeprefix('now_')}") for c in current],
                       *[F.sum(c).over(week_before).alias(f"prior_{c}") for c in prior])
    return sums.where(F.col("as_of").isNotNull() & (F.col("cur_n_rows") > 0))


# ---------------------------------------------------------------- mention reports

def weekly_mentions(daily: DataFrame, as_of=DEFAULT_AS_OF, blackout=BLACKOUT_DAYS) -> DataFrame:
    """Per ticker, this week's and last week's sums of the six daily counts.

    One row per (ticker, period) with at least one row; a sum is null when all of
    its values are null.  No stop list or threshold.
    """
    tagged = _tag_mentions_single(_report_rows(daily, _prior_start(as_of)), as_of, blackout)
    return (tagged.groupBy("ticker", "period")
                  .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]))


def _change_columns(g: DataFrame, keys: list[str]) -> DataFrame:
    out = g.where(F.col("cur_rows") > 0).select(
        *keys,
        F.col("cur_post_count").alias("post_count"),
        pct_change("cur_post_count", "prior_post_count").alias("wow_post_count_change"),
        F.col("cur_put_count").alias("put_count"),
        pct_change("cur_put_count", "prior_put_count").alias("wow_put_count_change"),
        F.col("cur_call_count").alias("call_count"),
        pct_change("cur_call_count", "prior_call_count").alias("wow_call_count_change"),
        F.col("cur_pump_count").alias("pump_count"),
        F.col("cur_dump_count").alias("dump_count"))
    return out


def _fused_change(tagged: DataFrame, keys: list[str]) -> DataFrame:
    is_cur = F.col("period") == "current"
    is_prior = F.col("period") == "prior"
    aggs = [F.count_if(is_cur).alias("cur_rows")]
    for c in ["post_count", "put_count", "call_count", "pump_count", "dump_count"]:
        aggs.append(F.sum(F.when(is_cur, F.col(c))).alias(f"cur_{c}"))
    for c in ["post_count", "put_count", "call_count"]:
        aggs.append(F.sum(F.when(is_prior, F.col(c))).alias(f"prior_{c}"))
    return _change_columns(tagged.groupBy(*keys).agg(*aggs), keys)


def weekly_mention_change(daily: DataFrame, as_of=DEFAULT_AS_OF, blackout=BLACKOUT_DAYS) -> DataFrame:
    """Week-over-week change of posts, puts and calls for every ticker discussed this week.

    Before any threshold, stop list or top-k.  A change is null when last week's
    sum is missing, null or 0; tickers seen only last week give no row.
    """
    return _fused_change(_tag_mentions_single(_report_rows(daily, _prior_start(as_of)), as_of, blackout),
                         ["ticker"])


def weekly_mention_change_grid(daily: DataFrame, start, end, blackout=BLACKOUT_DAYS) -> DataFrame:
    """weekly_mention_change for every midnight as_of from start to end, keyed by as_of."""
    rows = _report_rows(daily, parse_day(start) - _dt.timedelta(days=14))
    counted = ~F.col("day").isin(*_date_lits(blackout)) if blackout else F.lit(True)
    counts = ["post_count", "put_count", "call_count", "pump_count", "dump_count"]
    totals = rows.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("n_rows"), *[F.sum(c).alias(c) for c in counts])
    # a blackout day is missing from the current week only
    totals = totals.select("ticker", F.col("day").cast("timestamp_ntz").alias("at"), *counts,
                           *[F.when(counted, F.col(c)).alias(f"now_{c}") for c in ["n_rows", *counts]])
    sums = _sums_per_as_of(totals, "ticker", start, end, True, [f"now_{c}" for c in ["n_rows", *counts]], counts[:3])
    return _change_columns(sums.withColumnRenamed("cur_n_rows", "cur_rows"), ["as_of", "ticker"])


def _short_interest_side(si: DataFrame) -> DataFrame:
    side = si.select(clean_key("bbg").alias("si_key"), *SI_COLUMNS)
    return bounded_broadcast(side)


def attach_short_interest(df: DataFrame, si: DataFrame, key: str = "ticker") -> DataFrame:
    """Left join short interest on the cleaned ticker; each matching row gives an output row."""
    side = _short_interest_side(si)
    return df.join(side, df[key] == side["si_key"], "left").drop("si_key")


_LEADERBOARD_COLUMNS = ["ticker", "sedol", "description", "post_count", "wow_post_count_change",
                        "put_count", "wow_put_count_change", "call_count", "wow_call_count_change",
                        "pump_count", "dump_count", "utilization_band", "demand_1d", "demand_1w",
                        "demand_1m", "demand_3m", "demand_ytd"]


def mention_leaderboard(daily: DataFrame, si: DataFrame, as_of=DEFAULT_AS_OF,
                        min_posts: int = 10, stop=STOP_SYMBOLS_EXTENDED,
                        blackout=BLACKOUT_DAYS) -> DataFrame:
    """Tickers with more than min_posts posts this week, their WoW changes and short interest.

    Sorted by posts, puts and calls, all descending.
    """
    ch = weekly_mention_change(daily, as_of, blackout)
    ch = ch.where((F.col("post_count") > min_posts) & ~F.col("ticker").isin(*stop))
    out = attach_short_interest(ch, si).select(*_LEADERBOARD_COLUMNS)
    return out.orderBy(F.col("post_count").desc_nulls_last(), F.col("put_count").desc_nulls_last(),
                       F.col("call_count").desc_nulls_last(), "ticker")


def mention_leaderboard_history(daily: DataFrame, si: DataFrame, start="2020-09-15",
                                end="2021-03-01", min_posts: int = 10,
                                stop=STOP_SYMBOLS_EXTENDED, blackout=BLACKOUT_DAYS) -> DataFrame:
    """The leaderboard as it would have read at midnight of every day from start to end."""
    ch = weekly_mention_change_grid(daily, start, end, blackout)
    ch = ch.where((F.col("post_count") > min_posts) & ~F.col("ticker").isin(*stop))
    out = attach_short_interest(ch, si)
    return out.select("as_of", "ticker", "sedol", "post_count", "wow_post_count_change",
                      "put_count", "wow_put_count_change", "call_count", "wow_call_count_change",
                      "pump_count", "dump_count")


def growth_segment(change: Column) -> Column:
    """'new' when the rounded change is null, 'rising' when > 0, 'falling' when < 0; 0 is none."""
    return (F.when(change.isNull(), "new").when(change > 0, "rising")
             .when(change < 0, "falling"))


def growth_movers(daily: DataFrame, si: DataFrame, as_of=DEFAULT_AS_OF, k: int = 30,
                  min_posts: int = 10, stop=STOP_SYMBOLS_EXTENDED,
                  blackout=BLACKOUT_DAYS) -> DataFrame:
    """Top k new, rising and falling tickers by week-over-week post change.

    New tickers rank by posts descending, rising by change descending, falling by
    change ascending; ties by ticker.  segment_rank is kept before the short
    interest join, so a ticker with two short-interest rows keeps one rank.
    """
    ch = weekly_mention_change(daily, as_of, blackout)
    ch = ch.where((F.col("post_count") >= min_posts) & ~F.col("ticker").isin(*stop))
    ch = ch.withColumn("segment", growth_segment(F.col("wow_post_count_change")))
    ch = ch.where(F.col("segment").isNotNull())
    order_key = (F.when(F.col("segment") == "new", -F.col("post_count").cast("double"))
                  .when(F.col("segment") == "rising", -F.col("wow_post_count_change"))
                  .otherwise(F.col("wow_post_count_change")))
    w = Window.partitionBy("segment").orderBy(order_key.asc(), F.col("ticker").asc())
    top = ch.withColumn("segment_rank", F.row_number().over(w)).where(F.col("segment_rank") <= k)
    out = attach_short_interest(top, si)
    return out.select(*_LEADERBOARD_COLUMNS, "segment", F.col("segment_rank").cast("int"))


def _portfolio_side(portfolio: DataFrame) -> DataFrame:
    side = portfolio.select(clean_key("SecurityID").alias("holding_key"),
                            F.col("Analyst").alias("analyst"), F.col("Position").alias("position"))
    return bounded_broadcast(side)


def portfolio_attention(daily: DataFrame, portfolio: DataFrame, si: DataFrame,
                        as_of=DEFAULT_AS_OF, k: int = 100, min_posts: int = 5,
                        stop=STOP_SYMBOLS, positions=HOLDING_POSITIONS,
                        blackout=BLACKOUT_DAYS) -> DataFrame:
    """The k most discussed holdings per position, with WoW changes and short interest.

    Every portfolio row (repeats included) matches its ticker once.  Within a
    position holdings rank by posts, puts, calls descending, then analyst, ticker.
    """
    ch = weekly_mention_change(daily, as_of, blackout).where(~F.col("ticker").isin(*stop))
    side = _portfolio_side(portfolio)
    held = ch.join(side, ch["ticker"] == side["holding_key"], "inner").drop("holding_key")
    held = held.where((F.col("post_count") >= min_posts) & F.col("position").isin(*positions))
    w = Window.partitionBy("position").orderBy(
        F.col("post_count").desc_nulls_last(), F.col("put_count").desc_nulls_last(),
        F.col("call_count").desc_nulls_last(), F.col("analyst").asc_nulls_last(),
        F.col("ticker").asc())
    top = held.withColumn("segment_rank", F.row_number().over(w)).where(F.col("segment_rank") <= k)
    out = attach_short_interest(top, si)
    return out.select("position", "analyst", *_LEADERBOARD_COLUMNS,
                      F.col("segment_rank").cast("int"))


def portfolio_daily_attention(daily: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Daily post, put and call sums for every analyst holding (day, analyst, position, ticker)."""
    rows = _report_rows(daily)
    side = _portfolio_side(portfolio)
    held = rows.join(side, rows["ticker"] == side["holding_key"], "inner")
    return (held.groupBy("day", "analyst", "position", "ticker")
                .agg(F.sum("post_count").alias("post_count"),
                     F.sum("put_count").alias("put_count"),
                     F.sum("call_count").alias("call_count")))


def attention_summary(daily: DataFrame) -> DataFrame:
    """Per day: row count, distinct tickers, and sums of posts, calls and puts."""
    t = typed_mentions_daily(daily).where(F.col("day").isNotNull())
    return (t.groupBy("day")
             .agg(F.count(F.lit(1)).alias("record_count"),
                  F.count_distinct("ticker").alias("ticker_count"),
                  F.sum("post_count").alias("post_count"),
                  F.sum("call").alias("call_count"),
                  F.sum("put").alias("put_count")))


# ---------------------------------------------------------------- order-flow reports

_RANK_DIGITS = 8  # decimal places of a rank that count


def _order_rows(flow: DataFrame) -> DataFrame:
    # Decimals add up exactly; the few numbers too large for them are kept as doubles.
    exact = F.when(num_text("rank").isNotNull(), F.trim("rank").try_cast(f"decimal(18,{_RANK_DIGITS})"))
    return (flow.select(
        "process_datetime", clean_key("symbol").alias("symbol"), exact.alias("rank"),
        F.when(exact.isNull(), num_text("rank")).alias("huge_rank"),
        F.col("buy_order_quantity").cast("long").alias("buy"),
        F.col("sell_order_quantity").cast("long").alias("sell"))
        .where(F.col("symbol").isNotNull()))


def _tag_orders_single(rows: DataFrame, as_of, stop) -> DataFrame:
    a = parse_wall(as_of)
    t = a - _dt.timedelta(days=7)
    ts = F.col("process_datetime")
    cur = ts > ntz_lit(t)
    if stop:
        cur = cur & ~F.col("symbol").isin(*stop)
    prior = (ts >= ntz_lit(t - _dt.timedelta(days=7))) & (ts < ntz_lit(t))
    # the bound on the earliest week reaches the Parquet scan as a pushed filter
    rows = rows.where(ts >= ntz_lit(t - _dt.timedelta(days=7)))
    return (rows.withColumn("period", F.when(cur, "current").when(prior, "prior"))
                .where(F.col("period").isNotNull()).withColumn("as_of", ntz_lit(a)))


def round2_hundredths(n: Column, d: Column) -> Column:
    """n / d in hundredths, rounded half away from zero, as a long; null when d is 0 or null."""
    a = F.abs(n).cast("long")
    b = F.abs(d).cast("long")
    q = _floor_div(a * 200 + b, b * 2)
    return F.when(d != 0, (F.signum(n) * F.signum(d)).cast("long") * q)


def _rank_counts(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"n_rows": F.lit(1), "rank_n": F.when(F.coalesce("rank", "huge_rank").isNotNull(), 1).otherwise(0)})


_ORDER_SUMS = {"rank": "r", "huge_rank": "h", "rank_n": "c", "buy": "b", "sell": "s"}


def _order_weekly(tagged: DataFrame, keys: list[str]) -> DataFrame:
    def s(period, c):
        return F.sum(F.when(F.col("period") == period, F.col(c)))
    g = _rank_counts(tagged).groupBy(*keys).agg(
        s("current", "n_rows").alias("cur_n_rows"), *[s("current", c).alias(f"cur_{c}") for c in _ORDER_SUMS],
        *[s("prior", c).alias(f"prior_{c}") for c in _ORDER_SUMS])
    return _order_changes(g.where(F.col("cur_n_rows") > 0), keys)


def _order_changes(g: DataFrame, keys: list[str]) -> DataFrame:
    """The report's columns from both weeks' sums."""
    g = g.select(*keys, *[F.col(f"cur_{c}").alias(f"{short}1") for c, short in _ORDER_SUMS.items()],
                 *[F.col(f"prior_{c}").alias(f"{short}0") for c, short in _ORDER_SUMS.items()])
    t1 = F.col("b1") + F.col("s1")
    t0 = F.col("b0") + F.col("s0")
    k1 = round2_hundredths(F.col("b1"), F.col("s1"))
    k0 = round2_hundredths(F.col("b0"), F.col("s0"))
    whole = F.expr("r1 div c1")  # cut off, not rounded
    average = F.when(F.col("h1").isNull(), F.when(F.col("c1") > 0, whole)) \
               .otherwise(((F.coalesce("r1", F.lit(0)) + F.col("h1")) / F.col("c1")).try_cast("int"))

    def units(exact, huge):  # the sum of ranks in their last digit: a whole number, so that ties round right
        scale = 10.0**_RANK_DIGITS
        return F.round(F.coalesce(exact, F.lit(0)).cast("double") * scale) + F.coalesce(huge, F.lit(0.0)) * scale
    now, before = units("r1", "h1") * F.col("c0"), units("r0", "h0") * F.col("c1")
    rank_change = F.round(F.try_divide(now - before, before), 2)
    return g.select(
        *keys,
        average.try_cast("int").alias("average_rank"),
        F.when(F.abs(rank_change) < float("inf"), rank_change + 0.0).alias("wow_rank_change"),
        F.col("b1").alias("total_weekly_buy"), pct_change("b1", "b0").alias("wow_buy_change"),
        F.col("s1").alias("total_weekly_sell"), pct_change("s1", "s0").alias("wow_sell_change"),
        t1.alias("total_weekly_order"), pct_change(t1, t0).alias("wow_total_order_change"),
        (k1 / 100.0).alias("buy_sell_ratio"),
        round2_fraction(k1 - k0, k0).alias("wow_buy_sell_ratio_change"))


def order_flow_weekly(flow: DataFrame, as_of=DEFAULT_AS_OF, stop=STOP_SYMBOLS) -> DataFrame:
    """Per symbol: weekly average top-order rank, buy and sell totals and buy/sell ratio, with WoW.

    The current week is strictly after T = as_of - 7d (a capture exactly at T is in
    neither week).  average_rank truncates the current average; its change uses
    the untruncated averages and the ratio change the already rounded ratios.
    Sorted by average_rank.
    """
    tagged = _tag_orders_single(_order_rows(flow), as_of, stop)
    return _order_weekly(tagged, ["symbol"]).orderBy(F.col("average_rank").asc_nulls_first(), "symbol")


def order_flow_weekly_history(flow: DataFrame, start="2020-09-15", end="2021-03-01",
                              stop=STOP_SYMBOLS) -> DataFrame:
    """order_flow_weekly at midnight of every day from start to end, keyed by as_of."""
    rows = _rank_counts(_order_rows(flow).where(F.col("process_datetime") >= ntz_lit(parse_day(start) - _dt.timedelta(days=14))))
    if stop:
        rows = rows.where(~F.col("symbol").isin(*stop))
    totals = rows.groupBy("symbol", F.col("process_datetime").alias("at")).agg(*[F.sum(c).alias(c) for c in ["n_rows", *_ORDER_SUMS]])
    sums = _sums_per_as_of(totals, "symbol", start, end, False, ["n_rows", *_ORDER_SUMS], list(_ORDER_SUMS))
    return _order_changes(sums, ["as_of", "symbol"]).select(
        "as_of", "symbol", "average_rank", "wow_rank_change", "total_weekly_buy",
        "total_weekly_sell", "buy_sell_ratio", "wow_buy_sell_ratio_change")


def attention_flow_weekly(daily: DataFrame, flow: DataFrame, as_of=DEFAULT_AS_OF,
                          blackout=BLACKOUT_DAYS) -> DataFrame:
    """Discussion growth beside broker order flow, one row per ticker on either side."""
    m = weekly_mention_change(daily, as_of, blackout).select(
        "ticker", "post_count", "wow_post_count_change")
    o = order_flow_weekly(flow, as_of, stop=[]).select(
        F.col("symbol"), "total_weekly_buy", "total_weekly_sell", "buy_sell_ratio",
        "wow_buy_sell_ratio_change")
    j = m.join(o, m["ticker"] == o["symbol"], "full")
    return j.select(F.coalesce("ticker", "symbol").alias("ticker"), "post_count",
                    "wow_post_count_change", "total_weekly_buy", "total_weekly_sell",
                    "buy_sell_ratio", "wow_buy_sell_ratio_change")
