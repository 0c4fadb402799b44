"""Analyses of discussion over the whole span: what spikes, what goes together, what it leads to.

Counts are summed to one row per ticker and day first, so every later shuffle and window
works on that small table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions.numbers import pct_change
from retailpulse.functions.text import clean_key
from retailpulse.operators.extraction import candidate_rows, row_key
from retailpulse.operators.orders import order_flow_clean
from retailpulse.operators.trends import typed_mentions_daily


def daily_posts(daily: DataFrame) -> DataFrame:
    """(ticker, day, posts): post counts summed per ticker and valid day; null counts add nothing."""
    typed = typed_mentions_daily(daily).where(F.col("day").isNotNull() & F.col("ticker").isNotNull())
    return typed.groupBy("ticker", "day").agg(F.coalesce(F.sum("post_count"), F.lit(0)).alias("posts"))


def _edge_day(daily: DataFrame, edge) -> Column:
    """The first (F.min) or last (F.max) valid day of the daily mention table."""
    return typed_mentions_daily(daily).agg(edge("day")).scalar()


def attention_spikes(daily: DataFrame, window: int = 28, factor: int = 3, min_posts: int = 10) -> DataFrame:
    """Days on which a ticker's posts jump above its own level of the ``window`` days before.

    A day counts when its posts reach min_posts and exceed the mean by more than
    ``factor`` population standard deviations.  Days without rows count as 0 posts; the
    first ``window`` days of the table only serve as baseline.
    """
    before = (Window.partitionBy("ticker").orderBy(F.unix_date("day")).rangeBetween(-window, -1))
    posts = F.col("posts").cast("decimal(18,0)")
    rows = (daily_posts(daily)
            .withColumn("total", F.coalesce(F.sum(posts).over(before), F.lit(0)).cast("decimal(18,0)"))
            .withColumn("squares", F.coalesce(F.sum(posts * posts).over(before), F.lit(0)).cast("decimal(35,0)")))
    # Both sides times the window's length: whole numbers, so that ties are exact.
    excess = posts * window - F.col("total")
    spread = F.col("squares") * window - F.col("total") * F.col("total")
    return (rows.where(F.col("day") >= F.date_add(_edge_day(daily, F.min), window))
            .where((F.col("posts") >= min_posts) & (excess > 0) & (excess * excess > spread * factor * factor))
            .select("day", "ticker", F.col("posts").alias("post_count"),
                    (F.col("total").cast("double") / window).alias("baseline_mean"),
                    (F.sqrt(spread.cast("double")) / window).alias("baseline_sd")))


def ticker_co_mentions(mentions: DataFrame) -> DataFrame:
    """Pairs of tickers that comments mention together, and how far that exceeds chance (lift).

    Pairs are made within a comment, whose tickers are few.
    """
    comments = (mentions.groupBy("comment_id").agg(F.array_sort(F.collect_set("ticker")).alias("tickers")))
    counts = comments.select(F.explode("tickers").alias("ticker")).groupBy("ticker").count()
    pairs = (comments.where(F.size("tickers") > 1)
             .select("tickers", F.posexplode("tickers").alias("at", "ticker_a"))
             .select("ticker_a", F.explode(F.expr("slice(tickers, at + 2, size(tickers))")).alias("ticker_b"))
             .groupBy("ticker_a", "ticker_b").agg(F.count("*").alias("together_count")))
    n = mentions.agg(F.count_distinct("comment_id")).scalar()
    return (pairs.join(counts.toDF("ticker_a", "count_a"), "ticker_a").join(counts.toDF("ticker_b", "count_b"), "ticker_b")
            .select("ticker_a", "ticker_b", "together_count", "count_a", "count_b",
                    (F.col("together_count").cast("double") * n / (F.col("count_a").cast("double") * F.col("count_b")))
                    .alias("lift")))


def mention_leaderboard_by_thread(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Per week and ticker, the threads that mention it, by number of comments.

    Weeks start on Monday.  ticker_share is the thread's part of all comments on the
    ticker in that week.
    """
    found = (candidate_rows(raw, universe)
             .select("comment_id", "row_key", "ticker", "comment_author",
                     F.to_date(F.date_trunc("week", "created")).alias("week_start")).distinct())
    titles = raw.select(F.col("id").alias("comment_id"), row_key().alias("row_key"), "link_title").distinct()
    rows = found.join(titles, ["comment_id", "row_key"])
    totals = rows.groupBy("week_start", "ticker").agg(F.count_distinct("comment_id").alias("total"))
    threads = rows.groupBy("week_start", "ticker", "link_title").agg(
        F.count_distinct("comment_id").alias("post_count"), F.count_distinct("comment_author").alias("author_count"))
    order = Window.partitionBy("week_start", "ticker").orderBy(F.desc("post_count"), "link_title")
    return threads.join(totals, ["week_start", "ticker"]).select(
        "week_start", "ticker", "link_title", "post_count", "author_count",
        (F.col("post_count") / F.col("total")).alias("ticker_share"), F.row_number().over(order).alias("thread_rank"))


def attention_order_lag(daily: DataFrame, flow: DataFrame, max_lag: int = 5, min_days: int = 5) -> DataFrame:
    """Correlation of a ticker's daily posts with its broker buys 0 to max_lag days later.

    Days without posts count as 0; days without a known buy quantity are left out.  The
    correlation is null when all posts or all buys are equal.
    """
    posts = daily_posts(daily)
    buys = (order_flow_clean(flow).where(F.col("buy_order_quantity").isNotNull())
            .groupBy(F.col("symbol").alias("ticker"), F.to_date("process_datetime").alias("buy_day"))
            .agg(F.avg("buy_order_quantity").alias("buys")))
    lagged = (buys.join(posts.select("ticker").distinct(), "ticker", "left_semi")
              .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
              .withColumn("day", F.date_sub("buy_day", F.col("lag")))
              .where(F.col("day").between(_edge_day(daily, F.min), _edge_day(daily, F.max))))
    pairs = lagged.join(posts, ["ticker", "day"], "left").withColumn("posts", F.coalesce("posts", F.lit(0)).cast("double"))
    varied = (F.min("posts") < F.max("posts")) & (F.min("buys") < F.max("buys"))
    # F.corr fails on constant values in ANSI mode.
    correlation = F.covar_pop("posts", "buys") / (F.stddev_pop("posts") * F.stddev_pop("buys"))
    return (pairs.groupBy("ticker", "lag")
            .agg(F.count("*").alias("days"), F.when(varied, correlation).alias("correlation"))
            .where(F.col("days") >= min_days))


def alert_outcomes(ledger: DataFrame, daily: DataFrame, flow: DataFrame, days: int = 7) -> DataFrame:
    """Each past alert with posts, buys and sells of its ticker in the days before and after.

    The alert's own day is in neither period.  Repeated alerts are kept.
    """
    orders = (order_flow_clean(flow).groupBy(F.col("symbol").alias("ticker"), F.to_date("process_datetime").alias("day"))
              .agg(F.sum("buy_order_quantity").alias("buys"), F.sum("sell_order_quantity").alias("sells")))
    known = daily_posts(daily).join(orders, ["ticker", "day"], "full")
    # Every alerted ticker and day once, on the days around it: a fixed number of rows each.
    key, alert_day = clean_key("ticker"), F.to_date("alert_datetime")
    around = (ledger.select(key.alias("ticker"), alert_day.alias("alert_day")).distinct()
              .withColumn("shift", F.explode(F.array(*[F.lit(d) for d in range(-days, days + 1) if d])))
              .withColumn("day", F.date_add("alert_day", F.col("shift"))))
    sums = around.join(known, ["ticker", "day"]).groupBy(F.col("ticker").alias("key"), "alert_day").agg(
        *[F.sum(F.when(side, F.col(name))).alias(f"{name}_{period}") for name in ("posts", "buys", "sells")
          for period, side in (("before", F.col("shift") < 0), ("after", F.col("shift") > 0))])
    rows = ledger.join(sums, (key == F.col("key")) & (alert_day == F.col("alert_day")), "left").fillna(0, sums.columns[2:])
    return rows.select("alert_datetime", "analyst", "position", "ticker", "posts_before", "posts_after",
                       pct_change("posts_after", "posts_before").alias("post_change"),
                       "buys_before", "buys_after", "sells_before", "sells_after")
