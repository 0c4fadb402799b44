"""How single authors behave: who names tickers early, and who posts together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.functions.text import clean_key
from retailpulse.functions.times import wall_micros
from retailpulse.operators.network import DELETED_AUTHOR
from retailpulse.operators.orders import order_flow_clean
from retailpulse.session import bounded_broadcast

HOUR_US = 3_600_000_000


def _known_author() -> Column:
    return F.col("comment_author").isNotNull() & (F.col("comment_author") != DELETED_AUTHOR)


def author_track_record(mentions: DataFrame, flow: DataFrame, days: int = 7) -> DataFrame:
    """Each author's early calls of tickers, and how many of them retail orders followed.

    A call is a day on which the author names a ticker that was on no broker list that day
    or in the ``days`` days before; it is a hit if the ticker gets on one in the ``days``
    days after.  Calls too late for that to be known don't count.  expected_hits is what
    the same calls would give at the hit rate that all authors have on each ticker.

    Every listing is spread over the days it decides, so the mentions are only looked up by
    ticker and day; they are summed per author and ticker before the next shuffle.
    """
    listed = (order_flow_clean(flow).select(F.col("symbol").alias("ticker"), F.to_date("process_datetime").alias("listed_on")).distinct())
    last = listed.agg(F.max("listed_on")).first()[0]
    # lead: days from a call to the listing; 0 and less mean that the ticker was already listed.
    decided = (listed.withColumn("lead", F.explode(F.sequence(F.lit(-days), F.lit(days))))
               .groupBy("ticker", F.date_sub("listed_on", F.col("lead")).alias("day"))
               .agg(F.min("lead").alias("lead")))
    calls = (mentions.where(_known_author()).select(F.col("comment_author").alias("author"), clean_key("ticker").alias("ticker"),
                                                    F.to_date("created_utc").alias("day"))
             .where(F.col("day") <= F.date_sub(F.lit(last).cast("date"), days)).where(F.col("ticker").isNotNull()).distinct())
    early = calls.join(bounded_broadcast(decided), ["ticker", "day"], "left").where("lead is null or lead > 0")
    own = early.groupBy("author", "ticker").agg(F.count("*").alias("calls"), F.count("lead").alias("hits"), F.sum("lead").alias("leads"))
    rates = own.groupBy("ticker").agg((F.sum("hits") / F.sum("calls")).alias("rate"))
    return (own.join(rates, "ticker").groupBy("author")
            .agg(F.sum("calls").alias("calls"), F.sum("hits").alias("hits"),
                 F.sum(F.col("calls") * F.col("rate")).alias("expected_hits"), F.sum("leads").alias("leads"))
            .select("author", "calls", "hits", (F.col("hits") / F.col("calls")).alias("hit_rate"), "expected_hits",
                    F.try_divide("leads", "hits").alias("avg_lead_days")))


def coordinated_authors(mentions: DataFrame, min_together: int = 2) -> DataFrame:
    """Pairs of authors who name the same ticker within an hour of each other, on several days.

    together_count is the number of (ticker, day) on which that happens, days_a and days_b
    are all those of each author, and overlap is the shared part of both.

    Mentions are reduced to the first and last one of each author, ticker and clock hour.
    Two in one clock hour are always close enough; of two in neighbouring hours the last of
    the earlier hour and the first of the later one decide.  So authors meet by ticker and
    hour only, in groups that the join can split, and those with too few ticker-days for a
    result don't enter it.
    """
    hours = (mentions.where(_known_author() & F.col("ticker").isNotNull() & F.col("created_utc").isNotNull())
             .select(F.col("comment_author").alias("author"), "ticker", F.to_date("created_utc").alias("day"), wall_micros("created_utc").alias("at"))
             .groupBy("author", "ticker", "day", F.floor(F.col("at") / HOUR_US).alias("hour"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    active = hours.select("author", "ticker", "day").distinct().groupBy("author").agg(F.count("*").alias("days"))
    active = active.where(F.col("days") >= min_together)
    hours = hours.join(active.select("author"), "author", "left_semi")

    earlier = hours.select("ticker", "day", "hour", F.col("author").alias("one"), "last")
    later = hours.select("ticker", "day", F.explode(F.array("hour", F.col("hour") - 1)).alias("hour"), F.col("hour").alias("own_hour"),
                         F.col("author").alias("other"), "first")
    same_hour = F.col("own_hour") == F.col("hour")
    near = F.when(same_hour, F.col("one") < F.col("other")).otherwise((F.col("one") != F.col("other")) & (F.col("first") - F.col("last") <= HOUR_US))
    met = (earlier.join(later, ["ticker", "day", "hour"]).where(near)
           .select(F.least("one", "other").alias("author_a"), F.greatest("one", "other").alias("author_b"), "ticker", "day").distinct())
    pairs = met.groupBy("author_a", "author_b").agg(
        F.count("*").alias("together_count"), F.count_distinct("ticker").alias("ticker_count"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day")).where(F.col("together_count") >= min_together)
    return (pairs.join(active.toDF("author_a", "days_a"), "author_a").join(active.toDF("author_b", "days_b"), "author_b")
            .select("author_a", "author_b", "together_count", "ticker_count", "first_day", "last_day", "days_a", "days_b",
                    (F.col("together_count") / (F.col("days_a") + F.col("days_b") - F.col("together_count"))).alias("overlap")))
