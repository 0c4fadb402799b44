"""Episodes of discussion: runs of a ticker's mentions without a long silence between them.

Episodes are found by their edges alone, so that new mentions can be joined to stored
episodes without the mentions these were made of; only the episodes they touch are counted
again.  A later mention can lengthen an episode or join several, but never split one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions.times import wall_micros
from retailpulse.session import bounded_broadcast

GAP_HOURS = 6


def episode_changes(new: DataFrame, known: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """(ticker, episode_start, episode_end, joined): the episodes that new mentions make or touch.

    new: (ticker, created_utc); known: the episodes so far, at least those within the gap of
    a new mention.  A known episode that now belongs to one with an earlier start has a row
    with joined = true, its own start and the end of that other one.

    Mentions are first reduced to the edges of those within one stretch of the gap's length,
    which always belong together; a ticker has only a few of these a day.
    """
    stretch = F.floor(wall_micros("created_utc") / F.lit(gap_hours * 3_600_000_000))
    pieces = (new.groupBy("ticker", stretch.alias("stretch")).agg(F.min("created_utc").alias("first"), F.max("created_utc").alias("last"))
              .select("ticker", "first", "last", F.lit(True).alias("new")))
    near = known.join(bounded_broadcast(pieces.select("ticker").distinct()), "ticker", "left_semi")
    pieces = pieces.unionByName(near.select("ticker", F.col("episode_start").alias("first"), F.col("episode_end").alias("last"), F.lit(False).alias("new")))

    in_order = Window.partitionBy("ticker").orderBy("first", "last", "new")
    so_far = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > so_far + F.make_dt_interval(hours=F.lit(gap_hours)), F.lit(True))
    episode = Window.partitionBy("ticker", "episode")
    rows = (pieces.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(in_order))
            .select("ticker", "first", "new", F.min("first").over(episode).alias("episode_start"),
                    F.max("last").over(episode).alias("episode_end"), F.bool_or("new").over(episode).alias("touched"))
            .where("touched"))
    swallowed = rows.where(~F.col("new") & (F.col("first") > F.col("episode_start")))
    return (rows.select("ticker", "episode_start", "episode_end", F.lit(False).alias("joined")).distinct()
            .unionByName(swallowed.select("ticker", F.col("first").alias("episode_start"), "episode_end", F.lit(True).alias("joined"))))


def episode_days(changes: DataFrame) -> DataFrame:
    """A row for each changed episode that still stands and each calendar day it covers."""
    days = F.sequence(F.to_date("episode_start"), F.to_date("episode_end"))
    return changes.where(~F.col("joined")).withColumn("day", F.explode(days))


def counted_episodes(changes: DataFrame, seen: DataFrame) -> DataFrame:
    """The changes with each standing episode's distinct comments and authors.

    seen: (ticker, created_utc, comment_id, comment_author, day) of all mentions on the
    episodes' days.  They meet by ticker and day, so no episode gathers in one task.
    """
    own = seen.join(bounded_broadcast(episode_days(changes)), ["ticker", "day"]).where("created_utc between episode_start and episode_end")
    counts = own.groupBy("ticker", "episode_start").agg(
        F.count_distinct("comment_id").alias("comment_count"), F.count_distinct("comment_author").alias("author_count"))
    standing = changes.where(~F.col("joined")).join(counts, ["ticker", "episode_start"])
    return standing.unionByName(changes.where("joined"), allowMissingColumns=True)


def latest_episodes(changes: DataFrame) -> DataFrame:
    """The episodes that stand after all changes, each as its latest batch left it."""
    last = F.max_by(F.struct("episode_end", "comment_count", "author_count", "joined"), "batch_id").alias("last")
    return (changes.groupBy("ticker", "episode_start").agg(last).where(~F.col("last.joined"))
            .select("ticker", "episode_start", "last.episode_end", "last.comment_count", "last.author_count"))
