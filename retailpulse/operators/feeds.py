"""Completeness of the landed feeds, day by day."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.functions.times import comment_time, parse_day
from retailpulse.operators.trends import typed_mentions_daily


def daily_feed_audit(raw: DataFrame, threads: DataFrame, mentions: DataFrame, daily: DataFrame, flow: DataFrame,
                     first_day="2020-09-01", last_day="2021-02-28") -> DataFrame:
    """What every feed delivered on each calendar day of a span, and which feeds delivered nothing.

    Days are local days.  A day without anything has a row too, with zeros.  silent_hours are
    its clock hours without a comment.  Each feed is counted by day on its own; only one row a
    day meets the calendar.
    """
    first, last = F.lit(parse_day(first_day)), F.lit(parse_day(last_day))

    def per_day(rows: DataFrame, day: Column, feed: str, **counts: Column) -> DataFrame:
        return (rows.withColumn("day", day).where(F.col("day").between(first, last))
                .groupBy("day").agg(F.lit(feed).alias(feed), *[c.alias(name) for name, c in counts.items()]))

    # One bit for each clock hour in which a comment was written.
    hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)")))
    comments = raw.select("id", comment_time("created_utc").alias("at")).withColumn("hour", F.hour("at"))
    feeds = [
        per_day(comments, F.to_date("at"), "raw_comments", comment_count=F.count_distinct("id"), spoken_hours=hours),
        per_day(threads.select("name", "fetched_utc"), F.to_date(comment_time("fetched_utc")), "threads", thread_count=F.count_distinct("name")),
        per_day(mentions.select("comment_id", "ticker", "created_utc"), F.to_date("created_utc"), "mentions",
                mention_count=F.count_distinct(F.struct("comment_id", "ticker"))),
        per_day(typed_mentions_daily(daily), F.col("day"), "mentions_daily", stored_posts=F.sum("post_count")),
        per_day(flow.select("process_datetime"), F.to_date("process_datetime"), "order_flow", capture_count=F.count_distinct("process_datetime")),
    ]
    calendar = raw.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    found = reduce(lambda days, feed: days.join(feed, "day", "left"), feeds, calendar)
    names = ["mentions", "mentions_daily", "order_flow", "raw_comments", "threads"]
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return found.select(
        "day", count("comment_count"), (24 - F.coalesce("spoken_hours", F.lit(0))).cast("int").alias("silent_hours"),
        count("thread_count"), count("mention_count"), count("stored_posts"), count("capture_count"),
        F.array_compact(F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in names])).alias("missing"))
