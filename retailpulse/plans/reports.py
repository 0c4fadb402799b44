"""Weekly attention and order-flow reports over the stored tables under `root`."""

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import orders as O
from retailpulse.operators import trends as TR
from retailpulse.sources.tables import read_table


def typed_mentions_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily mention table with typed values and a list of unreadable fields per row."""
    return TR.typed_mentions_daily(read_table(spark, root, "mentions_daily"))


def weekly_mentions(spark: SparkSession, root: str, as_of=TR.DEFAULT_AS_OF) -> DataFrame:
    """This week's and last week's count sums per ticker."""
    return TR.weekly_mentions(read_table(spark, root, "mentions_daily"), as_of)


def weekly_mention_change(spark: SparkSession, root: str, as_of=TR.DEFAULT_AS_OF) -> DataFrame:
    """Week-over-week change of posts, puts and calls for every ticker discussed this week."""
    return TR.weekly_mention_change(read_table(spark, root, "mentions_daily"), as_of)


def mention_leaderboard(spark: SparkSession, root: str, as_of=TR.DEFAULT_AS_OF) -> DataFrame:
    """Tickers with more than ten posts this week, WoW changes and short interest."""
    return TR.mention_leaderboard(read_table(spark, root, "mentions_daily"),
                                  read_table(spark, root, "short_interest"), as_of)


def mention_leaderboard_history(spark: SparkSession, root: str, start="2020-09-15",
                                end="2021-03-01") -> DataFrame:
    """The leaderboard as of midnight of every day in [start, end]."""
    return TR.mention_leaderboard_history(read_table(spark, root, "mentions_daily"),
                                          read_table(spark, root, "short_interest"), start, end)


def growth_movers(spark: SparkSession, root: str, as_of=TR.DEFAULT_AS_OF, k: int = 30) -> DataFrame:
    """Top k new, rising and falling tickers by WoW post change, with short interest."""
    return TR.growth_movers(read_table(spark, root, "mentions_daily"),
                            read_table(spark, root, "short_interest"), as_of, k)


def portfolio_attention(spark: SparkSession, root: str, as_of=TR.DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The k most discussed holdings per position with WoW changes and short interest."""
    return TR.portfolio_attention(read_table(spark, root, "mentions_daily"),
                                  read_table(spark, root, "portfolio"),
                                  read_table(spark, root, "short_interest"), as_of, k)


def portfolio_daily_attention(spark: SparkSession, root: str) -> DataFrame:
    """Daily post, put and call sums per analyst holding."""
    return TR.portfolio_daily_attention(read_table(spark, root, "mentions_daily"),
                                        read_table(spark, root, "portfolio"))


def attention_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows, distinct tickers, posts, calls and puts of the daily mention table."""
    return TR.attention_summary(read_table(spark, root, "mentions_daily"))


def order_flow_weekly(spark: SparkSession, root: str, as_of=TR.DEFAULT_AS_OF) -> DataFrame:
    """Weekly top-order rank, buys, sells, total and ratio per symbol with WoW changes."""
    return TR.order_flow_weekly(read_table(spark, root, "order_flow"), as_of)


def order_flow_weekly_history(spark: SparkSession, root: str, start="2020-09-15",
                              end="2021-03-01") -> DataFrame:
    """The weekly order-flow report as of midnight of every day in [start, end]."""
    return TR.order_flow_weekly_history(read_table(spark, root, "order_flow"), start, end)


def attention_flow_weekly(spark: SparkSession, root: str, as_of=TR.DEFAULT_AS_OF) -> DataFrame:
    """Weekly discussion growth beside broker order flow, per ticker on either side."""
    return TR.attention_flow_weekly(read_table(spark, root, "mentions_daily"),
                                    read_table(spark, root, "order_flow"), as_of)


def attention_vs_flow(spark: SparkSession, root: str, start="2020-12-16", symbols=None) -> DataFrame:
    """Chart data: rank, buys and sells beside post, call and put sums per day and ticker."""
    return O.attention_vs_flow(read_table(spark, root, "order_flow"),
                               read_table(spark, root, "mentions_daily"), start, symbols)


def flow_mention_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every top-order row lined up with every daily mention row of its symbol and date."""
    return O.flow_mention_alignment(read_table(spark, root, "order_flow"),
                                    read_table(spark, root, "mentions_daily"))


def latest_order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's rows from its latest top-order capture."""
    return O.latest_order_snapshot(read_table(spark, root, "order_flow"))


def order_snapshot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Days and symbols whose captures disagree on rank or quantities."""
    return O.order_snapshot_conflicts(read_table(spark, root, "order_flow"))


def order_flow_clean(spark: SparkSession, root: str) -> DataFrame:
    """The stored top-order table, one row per capture time and cleaned symbol."""
    return O.order_flow_clean(read_table(spark, root, "order_flow"))
