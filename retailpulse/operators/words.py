"""What the words of comments say about tickers: key terms, and tickers that are ordinary words."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.operators.extraction import row_key, token_rows
from retailpulse.session import bounded_broadcast, spread


def ticker_key_terms(mentions: DataFrame, k: int = 20) -> DataFrame:
    """Per ticker, the k words that most set its comments apart from those on other tickers.

    Words are the longest runs of letters, lower-cased.  A word scores the number of the
    ticker's comments that hold it times ln(tickers / tickers whose comments hold it), so
    words in use for every ticker score 0 and are left out.  A comment counts once for a
    ticker and word, whatever the number of its stored copies: each row's words are made
    distinct before they become rows.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment_body", F.lit(r"\p{L}+"), 0), F.lower))
    used = spread(mentions.select("ticker", "comment_id", "comment_body")).select("ticker", "comment_id", F.explode(words).alias("word")).distinct()
    counts = used.groupBy("ticker", "word").agg(F.count("*").alias("comment_count"))
    spread_over = counts.groupBy("word").agg(F.count("*").alias("ticker_count"))
    tickers = mentions.agg(F.count_distinct("ticker")).first()[0]
    score = F.round(F.col("comment_count") * F.log(F.lit(float(tickers)) / F.col("ticker_count")), 6)
    first = Window.partitionBy("ticker").orderBy(F.desc("score"), "word")
    return (counts.join(spread_over.where(F.col("ticker_count") < tickers), "word").withColumn("score", score).where("score > 0")
            .withColumn("term_rank", F.row_number().over(first)).where(F.col("term_rank") <= k)
            .select("ticker", "term_rank", "word", "comment_count", "ticker_count", "score"))


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ambiguous_symbols(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """How often each listed symbol is written as a ticker and how often as an ordinary word.

    Whole bodies are cut into the matcher's tokens.  A token equal to the symbol is a ticker
    use (a cash use after '$'); one that differs only in the case of A to Z is a word use.
    Only tokens that match a symbol without regard to case leave the comments; copies of a
    row are dropped among those.  Symbols that never occur are kept, with zeros.
    """
    symbols = bounded_broadcast(universe.select("symbol", F.translate("symbol", _UPPER, _LOWER).alias("folded")))
    longest = universe.agg(F.max(F.length("symbol"))).first()[0] or 0
    rows = spread(raw.where(F.col("name").isNotNull() & F.col("body").isNotNull())).select(
        row_key().alias("row_key"), F.col("id").alias("comment_id"), F.col("author").alias("comment_author"),
        F.lit(None).cast("timestamp_ntz").alias("created"), F.col("body").alias("context"))
    found = token_rows(rows, keep=lambda t: F.length(t["token"]) <= longest)
    found = (found.withColumn("folded", F.translate("token", _UPPER, _LOWER)).join(symbols, "folded")
             .select("comment_id", "row_key", "pos", "symbol", (F.col("token") == F.col("symbol")).alias("exact"), (F.col("m1") == "$").alias("cash"))
             .dropDuplicates(["comment_id", "row_key", "pos", "symbol"]))
    counts = found.groupBy("symbol").agg(
        F.count_if("exact").alias("ticker_uses"), F.count_if(~F.col("exact")).alias("word_uses"),
        F.count_if(F.col("exact") & F.coalesce("cash", F.lit(False))).alias("cash_uses"),
        F.count_distinct(F.when(F.col("exact"), F.col("comment_id"))).alias("comment_count"))
    every = universe.join(counts, "symbol", "left").na.fill(0, ["ticker_uses", "word_uses", "cash_uses", "comment_count"])
    return every.withColumn("word_share", F.try_divide("word_uses", F.col("ticker_uses") + F.col("word_uses")))
