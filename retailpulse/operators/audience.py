"""How many people discuss a ticker, over any span of days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_author_sketches(mentions: DataFrame, precision: int = 14) -> DataFrame:
    """(day, ticker, authors): a HyperLogLog sketch of the authors of each day and ticker.

    Sketches of several days can be united, which daily counts can't, as people return.  A
    sketch has at most 2**precision bytes, far fewer for small groups, and its error is
    about 1 / sqrt(2**precision).
    """
    return mentions.groupBy(F.to_date("created_utc").alias("day"), "ticker").agg(F.hll_sketch_agg("comment_author", precision).alias("authors"))


def authors_per_span(sketches: DataFrame, days: int = 7) -> DataFrame:
    """(day, ticker, author_count): distinct authors in the ``days`` days that end with each day.

    There is a row for every day up to the last one on which the ticker was mentioned in
    that span.  Only the sketches are read.
    """
    last = F.lit(sketches.agg(F.max("day")).first()[0]).cast("date")
    counted_on = F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), last)))
    return (sketches.select(counted_on.alias("counted_on"), "ticker", "authors").groupBy(F.col("counted_on").alias("day"), "ticker")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("author_count")))
