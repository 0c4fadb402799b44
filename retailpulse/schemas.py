"""Declared schemas of every stored table and stream payload.

Tables are read with these schemas instead of inferring one, so a stray file
with a different layout fails loudly and streaming sources get a fixed shape.
"""

from pyspark.sql import types as T

RAW_COMMENTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("likes", T.BooleanType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("link_title", T.StringType()),
])

THREAD_COMMENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("likes", T.BooleanType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
])

THREADS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("likes", T.BooleanType()),
    T.StructField("author", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("listing_rank", T.IntegerType()),
    T.StructField("fetched_utc", T.DoubleType()),
    T.StructField("comments", T.ArrayType(THREAD_COMMENT)),
])

# The 18-field comment record that the stream stores and publishes.
COMMENT_RECORD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("comment_body", T.StringType()),
    T.StructField("comment_likes", T.BooleanType()),
    T.StructField("comment_author", T.StringType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("comment_ups", T.LongType()),
    T.StructField("comment_downs", T.LongType()),
    T.StructField("comment_score", T.LongType()),
    T.StructField("created_utc", T.TimestampNTZType()),
    T.StructField("comment_permalink", T.StringType()),
    T.StructField("link_title", T.StringType()),
    T.StructField("submission_body", T.StringType()),
    T.StructField("submission_id", T.StringType()),
    T.StructField("submission_permalink", T.StringType()),
    T.StructField("submission_ups", T.LongType()),
    T.StructField("submission_downs", T.LongType()),
    T.StructField("submission_likes", T.BooleanType()),
    T.StructField("post_type", T.StringType()),
])

MENTIONS = T.StructType(COMMENT_RECORD.fields + [T.StructField("ticker", T.StringType())])

MENTIONS_DAILY = T.StructType([
    T.StructField("stock_match_date", T.StringType()),
    T.StructField("post_count", T.StringType()),
    T.StructField("author_count", T.StringType()),
    T.StructField("avg_sentiment_score", T.StringType()),
    T.StructField("PROCESS_DATE", T.TimestampNTZType()),
    T.StructField("LOOKBACK_HOURS", T.LongType()),
    T.StructField("SYMBOL", T.StringType()),
    T.StructField("NAME", T.StringType()),
    T.StructField("START_POPULARITY", T.LongType()),
    T.StructField("END_POPULARITY", T.LongType()),
    T.StructField("POPULARITY_CHANGE", T.DoubleType()),
    T.StructField("RELATIVE", T.BooleanType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("put", T.LongType()),
    T.StructField("call", T.LongType()),
    T.StructField("pump", T.LongType()),
    T.StructField("dump", T.LongType()),
])

ORDER_FLOW = T.StructType([
    T.StructField("process_datetime", T.TimestampNTZType()),
    T.StructField("rank", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("abs_price_change", T.DoubleType()),
    T.StructField("rel_price_change", T.DoubleType()),
    T.StructField("buy_order_quantity", T.IntegerType()),
    T.StructField("buy_ratio", T.DoubleType()),
    T.StructField("sell_ratio", T.DoubleType()),
    T.StructField("sell_order_quantity", T.IntegerType()),
    T.StructField("news_title", T.StringType()),
    T.StructField("new_url", T.StringType()),
])

ORDER_PAGES = T.StructType([
    T.StructField("page_file", T.StringType()),
    T.StructField("process_datetime", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

SYMBOLS = T.StructType([
    T.StructField("Symbol", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Exchange", T.StringType()),
])

PORTFOLIO = T.StructType([
    T.StructField("SecurityID", T.StringType()),
    T.StructField("Analyst", T.StringType()),
    T.StructField("Position", T.StringType()),
])

SHORT_INTEREST = T.StructType([
    T.StructField("bbg", T.StringType()),
    T.StructField("sedol", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("utilization_band", T.StringType()),
    T.StructField("demand_1d", T.DoubleType()),
    T.StructField("demand_1w", T.DoubleType()),
    T.StructField("demand_1m", T.DoubleType()),
    T.StructField("demand_3m", T.DoubleType()),
    T.StructField("demand_ytd", T.DoubleType()),
])

ALERT_LEDGER = T.StructType([
    T.StructField("alert_datetime", T.TimestampNTZType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("comment_num", T.LongType()),
])

ANALYSTS = T.StructType([
    T.StructField("analyst", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("email", T.StringType()),
])

ACTION_COUNTS = T.StructType([
    T.StructField("publish_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("put", T.LongType()),
    T.StructField("call", T.LongType()),
    T.StructField("pump", T.LongType()),
    T.StructField("dump", T.LongType()),
])

BY_NAME = {
    "raw_comments": RAW_COMMENTS,
    "threads": THREADS,
    "mentions": MENTIONS,
    "mentions_daily": MENTIONS_DAILY,
    "order_flow": ORDER_FLOW,
    "order_pages": ORDER_PAGES,
    "symbols": SYMBOLS,
    "portfolio": PORTFOLIO,
    "short_interest": SHORT_INTEREST,
    "alert_ledger": ALERT_LEDGER,
    "analysts": ANALYSTS,
}
