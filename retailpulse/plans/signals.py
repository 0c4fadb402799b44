"""Analyses over the stored tables under `root`: spikes, pairs, threads, lags and outcomes."""

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import audience as AU
from retailpulse.operators import authors as P
from retailpulse.operators import feeds as FE
from retailpulse.operators import forecast as FO
from retailpulse.operators import network as N
from retailpulse.operators import orders as O
from retailpulse.operators import signals as S
from retailpulse.operators import topics as T
from retailpulse.operators import words as W
from retailpulse.session import run_folder
from retailpulse.sources.tables import read_table, symbol_universe


def attention_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a ticker's posts jump above its own level of the four weeks before."""
    return S.attention_spikes(read_table(spark, root, "mentions_daily"))


def ticker_co_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tickers discussed together, with their lift over chance."""
    return S.ticker_co_mentions(read_table(spark, root, "mentions"))


def mention_leaderboard_by_thread(spark: SparkSession, root: str) -> DataFrame:
    """Threads that drive a ticker's attention, per week."""
    return S.mention_leaderboard_by_thread(read_table(spark, root, "raw_comments"),
                                           symbol_universe(read_table(spark, root, "symbols")))


def attention_order_lag(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily posts with broker buys zero to five days later."""
    return S.attention_order_lag(read_table(spark, root, "mentions_daily"), read_table(spark, root, "order_flow"))


def alert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Posts and orders in the week before and the week after every alert."""
    return S.alert_outcomes(read_table(spark, root, "alert_ledger"), read_table(spark, root, "mentions_daily"),
                            read_table(spark, root, "order_flow"))


def ticker_key_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The words that most set a ticker's comments apart from those on other tickers."""
    return W.ticker_key_terms(read_table(spark, root, "mentions"), k)


def ambiguous_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers by how often people write them as ordinary words."""
    return W.ambiguous_symbols(read_table(spark, root, "raw_comments"), symbol_universe(read_table(spark, root, "symbols")))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every author in the reply network."""
    return N.author_influence(read_table(spark, root, "raw_comments"))


def weekly_authors(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Distinct people who discussed a ticker in the week that ends with each day, from stored daily sketches."""
    stored = f"{run_folder(spark, 'weekly_authors')}/daily_authors"
    AU.daily_author_sketches(read_table(spark, root, "mentions")).write.parquet(stored)
    return AU.authors_per_span(spark.read.parquet(stored), days)


def mention_order_context(spark: SparkSession, root: str) -> DataFrame:
    """Every stored mention with its ticker's latest broker capture at that moment."""
    return O.mention_order_context(read_table(spark, root, "mentions"), read_table(spark, root, "order_flow"))


def author_track_record(spark: SparkSession, root: str) -> DataFrame:
    """Who names tickers before retail orders arrive, beside what all authors' hits would give."""
    return P.author_track_record(read_table(spark, root, "mentions"), read_table(spark, root, "order_flow"))


def coordinated_authors(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts that repeatedly name the same ticker within an hour of each other."""
    return P.coordinated_authors(read_table(spark, root, "mentions"))


def daily_feed_audit(spark: SparkSession, root: str, first_day="2020-09-01", last_day="2021-02-28") -> DataFrame:
    """What every feed delivered on each day, so that reports can leave out incomplete days by evidence."""
    return FE.daily_feed_audit(*[read_table(spark, root, t) for t in ("raw_comments", "threads", "mentions", "mentions_daily", "order_flow")],
                               first_day, last_day)


def order_list_forecast(spark: SparkSession, root: str, first_day="2021-01-01") -> DataFrame:
    """How likely each ticker is to stand on the broker's list of each day, judged by what came before."""
    return FO.order_list_forecast(read_table(spark, root, "mentions_daily"), read_table(spark, root, "order_flow"),
                                  symbol_universe(read_table(spark, root, "symbols")), first_day)


def comment_topics(spark: SparkSession, root: str) -> DataFrame:
    """What the forum talks about: recurring topics with their typical words and weekly shares."""
    return T.comment_topics(read_table(spark, root, "raw_comments"))
