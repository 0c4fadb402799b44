"""Comment jobs: landed comments to mention tables, the daily mention table, publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions.times import COMMENT_CLOCK_SHIFT_HOURS, comment_time, parse_day, text_day, wall_epoch
from retailpulse.operators import comments as C
from retailpulse.operators import extraction as X
from retailpulse.schemas import MENTIONS_DAILY
from retailpulse.session import run_folder
from retailpulse.sources.sinks import append_table, write_keyed, write_version
from retailpulse.sources.tables import newest_version, read_newest, read_path, read_table, table_path
from retailpulse.sources.tables import symbol_universe as _universe


def _raw(spark, root):
    return read_table(spark, root, "raw_comments")


def _symbols(spark, root):
    return _universe(read_table(spark, root, "symbols"))


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listed symbols (trimmed, case kept) used for matching."""
    return _symbols(spark, root)


def normalize_comments(spark: SparkSession, root: str) -> DataFrame:
    """Landed comments as the 18-field comment record."""
    return C.normalize_comments(_raw(spark, root))


def attach_parent(spark: SparkSession, root: str) -> DataFrame:
    """Each comment id with its parent comment's id, body and ups."""
    return C.attach_parent(_raw(spark, root))


def distinct_comments(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row dedup of landed comments with copy counts."""
    return C.distinct_comments(_raw(spark, root))


def comment_publish(spark: SparkSession, root: str) -> DataFrame:
    """Every normalized comment as a JSON message keyed by its parent's name."""
    return C.comment_messages(_raw(spark, root))


def comment_thread_roots(spark: SparkSession, root: str) -> DataFrame:
    """Root post and depth of every comment's reply chain."""
    return C.thread_roots(_raw(spark, root))


def comment_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tokens with positions of every comment's context."""
    return X.comment_tokens(_raw(spark, root))


def ticker_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Token positions naming a listed symbol."""
    return X.ticker_candidates(_raw(spark, root), _symbols(spark, root))


def ticker_actions(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker occurrence with its trading intent."""
    return X.ticker_actions(_raw(spark, root), _symbols(spark, root))


def noun_gate(spark: SparkSession, root: str) -> DataFrame:
    """Ticker occurrences whose token the lexicon tags as a noun."""
    return X.noun_gate(_raw(spark, root), _symbols(spark, root), X.lexicon_frame(spark))


def custom_tagger_mentions(spark: SparkSession, root: str, tagger_factory=None) -> DataFrame:
    """Mentions gated by a caller's part-of-speech tagger (default: the lexicon tagger)."""
    factory = tagger_factory or X.lexicon_tagger_factory()
    return X.custom_tagger_mentions(_raw(spark, root), _symbols(spark, root), factory)


def comment_ticker_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct tickers per comment and their JSON text."""
    return X.comment_ticker_sets(_raw(spark, root), _symbols(spark, root))


def first_ticker(spark: SparkSession, root: str) -> DataFrame:
    """First listed token of comments without a ticker candidate."""
    return X.first_ticker(_raw(spark, root), _symbols(spark, root))


def comment_mentions(spark: SparkSession, root: str) -> DataFrame:
    """One mention per comment row and distinct ticker."""
    return X.comment_mentions(_raw(spark, root), _symbols(spark, root))


def action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily put, call, pump and dump counts per ticker."""
    return X.action_counts(_raw(spark, root), _symbols(spark, root))


def daily_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct comments and authors per day and ticker from stored mentions."""
    return X.daily_mention_counts(read_table(spark, root, "mentions"))


def approx_daily_authors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct authors per day and ticker over all stored mentions."""
    return X.approx_daily_authors(read_table(spark, root, "mentions"))


def trending_tickers_approx(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Approximately the k most mentioned tickers per day."""
    return X.trending_tickers_approx(read_table(spark, root, "mentions"), k)


def mention_sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    """Average comment sentiment per day and ticker."""
    return X.mention_sentiment_score(read_table(spark, root, "mentions"))


def daily_mentions_build(spark: SparkSession, root: str) -> DataFrame:
    """The daily mention table rebuilt from raw comments."""
    return X.daily_mentions_build(_raw(spark, root), _symbols(spark, root))


# ---------------------------------------------------------------- writing jobs

def run_comment_mentions(spark: SparkSession, comments_path: str, symbols_path: str,
                         mentions_out: str, counts_out: str) -> None:
    """Batch job: landed comments (declared schema) to the mentions table and daily action counts.

    Mentions are appended partitioned by day; action counts are appended per run,
    to be summed per (publish_date, ticker) by readers.  Both come from one set of
    ticker occurrences, kept in the cache between the two writes (a lost block is
    recomputed from the same input).
    """
    raw = read_path(spark, comments_path, "raw_comments")
    universe = _universe(read_path(spark, symbols_path, "symbols"))
    cands = X.candidate_rows(raw, universe).persist()
    m = X.mention_records(raw, universe, candidates=cands)
    append_table(m.withColumn("day", F.to_date("created_utc")), mentions_out, ["day"])
    append_table(X.counts_from_candidates(cands), counts_out)
    cands.unpersist()


def run_daily_mentions_build(spark: SparkSession, comments_path: str, symbols_path: str, daily_path: str,
                             first_day=None, last_day=None) -> None:
    """Rebuild the days from first_day to last_day of the stored daily mention table from raw comments.

    By default these are all days of the comments.  The range is replaced as a whole: a day
    that has no mentions any more loses its rows, and all other rows stay as they are, those
    without a readable date included.  The table has one row per day and ticker, so it is
    small beside the comments and is written anew as its next version; a run that stops
    midway leaves the current one in place.  Counts are stored as text, and versions are
    partitioned by day.
    """
    raw = read_path(spark, comments_path, "raw_comments")
    if first_day is None or last_day is None:
        span = raw.agg(F.to_date(comment_time(F.min("created_utc"))).alias("first"),
                       F.to_date(comment_time(F.max("created_utc"))).alias("last")).first()
        first_day, last_day = first_day or span["first"], last_day or span["last"]
    old = read_newest(spark, daily_path, "mentions_daily").select(MENTIONS_DAILY.names) if newest_version(spark, daily_path) else spark.createDataFrame([], MENTIONS_DAILY)
    if first_day is None:  # no comments
        return
    first, last = parse_day(first_day), parse_day(last_day)
    # Bounds on the stored time reach the scan; parents may be older.
    shift = COMMENT_CLOCK_SHIFT_HOURS * 3600
    of_days = raw.where((F.col("created_utc") >= wall_epoch(first) - shift - 1) & (F.col("created_utc") < wall_epoch(last) - shift + 86401))
    built = X.daily_mentions_with_sentiment(of_days, _universe(read_path(spark, symbols_path, "symbols")), parents_raw=raw)
    built = built.where(text_day("stock_match_date").between(F.lit(first), F.lit(last))).select(
        "stock_match_date", "ticker", F.col("post_count").cast("string"), F.col("author_count").cast("string"),
        F.format_string("%.4f", "avg_sentiment_score").alias("avg_sentiment_score"), *X.ACTION_KEYWORDS)
    kept = old.where(~F.coalesce(text_day("stock_match_date").between(F.lit(first), F.lit(last)), F.lit(False)))
    write_version(kept.unionByName(built, allowMissingColumns=True).withColumn("day", text_day("stock_match_date")), daily_path, "day")


def daily_mentions_backfill(spark: SparkSession, root: str, first_day="2021-02-01", last_day="2021-02-28") -> DataFrame:
    """A copy of the daily mention table after the days from first_day to last_day were rebuilt."""
    daily = f"{run_folder(spark, 'daily_mentions_backfill')}/mentions_daily"
    write_version(read_table(spark, root, "mentions_daily"), daily)
    run_daily_mentions_build(spark, table_path(root, "raw_comments"), table_path(root, "symbols"), daily, first_day, last_day)
    return read_newest(spark, daily, "mentions_daily").select(
        "stock_match_date", "ticker", "post_count", "author_count", "avg_sentiment_score", *X.ACTION_KEYWORDS)


def publish_comments(spark: SparkSession, comments_path: str, fmt: str, options: dict | None = None,
                     path: str | None = None) -> None:
    """Publish every normalized comment as a (parent key, JSON value) message."""
    write_keyed(C.comment_messages(read_path(spark, comments_path, "raw_comments")), fmt, options, path)
