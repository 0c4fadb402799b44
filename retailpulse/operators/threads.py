"""Hot-thread fetches: flattening posts and their comment lists, daily snapshot.

A fetch row holds a post and every comment of it (at any depth) as a flat array
linked by parent_id, so flattening is one narrow ``inline`` with no shuffle.
The snapshot finds the time of the latest fetch not after the run time, which
filters the scan, ranks the names of that fetch's posts, and reads and expands the
comments of the ten top ones only.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.functions.times import epoch_to_wall, ntz_lit, parse_wall, wall_epoch
from retailpulse.operators import extraction as X

SNAPSHOT_COLUMNS = ["name", "body", "likes", "author", "id", "permalink", "ups", "downs", "score",
                    "created_utc", "post_type"]
TOP_POSTS = 10


def _post_rows(threads: DataFrame) -> DataFrame:
    return threads.select(
        epoch_to_wall("fetched_utc").alias("fetched_utc"), "name", F.col("title").alias("body"),
        "likes", "author", "id", "permalink", "ups", "downs", "score",
        epoch_to_wall("created_utc").alias("created_utc"), F.lit("post").alias("post_type"))


def _comment_rows(threads: DataFrame) -> DataFrame:
    c = threads.select(F.col("fetched_utc").alias("f_utc"), F.inline("comments"))
    return c.select(
        epoch_to_wall("f_utc").alias("fetched_utc"), "name", "body", "likes", "author", "id",
        F.lit(None).cast("string").alias("permalink"), "ups", "downs", "score",
        epoch_to_wall("created_utc").alias("created_utc"), F.lit("comment").alias("post_type"))


def flatten_threads(threads: DataFrame) -> DataFrame:
    """One row per post (body = title) and one per comment element, for every fetch row."""
    return _post_rows(threads).unionByName(_comment_rows(threads))


def latest_fetch(threads: DataFrame, as_of) -> DataFrame:
    """Rows of the latest fetch whose fetch time is not after as_of (UTC wall time)."""
    limit = wall_epoch(as_of)
    eligible = threads.where(F.col("fetched_utc") <= F.lit(limit))
    last = eligible.agg(F.max("fetched_utc"))
    return threads.where(F.col("fetched_utc") == last.scalar())


def thread_snapshot(threads: DataFrame, as_of="2021-02-20 12:00:00", k: int = TOP_POSTS) -> DataFrame:
    """The latest fetch's top k posts (by listing rank, then id) and their recent comments.

    Comments must be at most 24 hours older than as_of; then posts and comments
    must be created on or after midnight of the day before as_of.  Copies of a
    post within one fetch count once, and exact repeated output rows appear once.
    """
    a = parse_wall(as_of)
    fetch = latest_fetch(threads, a)
    names = (fetch.groupBy(F.col("name").alias("top_name"))
             .agg(F.min(F.struct(F.col("listing_rank").isNull(), "listing_rank", F.col("id").isNull(), "id")).alias("place"))
             .orderBy("place").limit(k))
    # k names at most; each post is then expanded where its name hashes to
    top = (fetch.join(F.broadcast(names), F.col("name").eqNullSafe(F.col("top_name")), "left_semi")
           .dropDuplicates(["name"]))
    rows = flatten_threads(top).drop("fetched_utc")
    day_start = _dt.datetime(a.year, a.month, a.day) - _dt.timedelta(days=1)
    keep_comment = (F.col("post_type") != "comment") | (F.col("created_utc") >= ntz_lit(a - _dt.timedelta(hours=24)))
    rows = rows.where(keep_comment & (F.col("created_utc") >= ntz_lit(day_start)))
    return rows.select(*SNAPSHOT_COLUMNS).dropDuplicates()


def thread_rows_as_comments(threads: DataFrame) -> DataFrame:
    """Posts and comments of every fetch in the landed comment layout, fetch times dropped.

    A post's title is its body and it has no parent; comments keep their parent
    links, so a reply to another fetched comment gets that comment's text as
    context.  The same comment fetched on several days gives identical rows.
    """
    posts = threads.select(
        "name", "id", F.lit(None).cast("string").alias("parent_id"), F.col("title").alias("body"), "author",
        "likes", "ups", "downs", "score", "created_utc", "permalink", F.col("title").alias("link_title"),
        F.lit("post").alias("post_type"))
    comments = threads.select(F.col("title").alias("t_title"), F.inline("comments")).select(
        "name", "id", "parent_id", "body", "author", "likes", "ups", "downs", "score", "created_utc",
        F.lit(None).cast("string").alias("permalink"), F.col("t_title").alias("link_title"),
        F.lit("comment").alias("post_type"))
    return posts.unionByName(comments)


def thread_mentions(threads: DataFrame, universe: DataFrame) -> DataFrame:
    """Ticker mentions in hot-thread posts (titles) and their comments, one per item and ticker.

    Items fetched on several days count once.  The extraction rules are those of
    the comment stream (context from a parent comment, listing match, RH rule).
    """
    rows = thread_rows_as_comments(threads)
    kinds = rows.select(F.col("id").alias("comment_id"), "post_type").distinct()
    m = X.comment_mentions(rows.drop("post_type"), universe)
    return (m.join(kinds, "comment_id", "left")
             .select("comment_id", "post_type", "ticker", "created_utc", "comment_author").distinct())
