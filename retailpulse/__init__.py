"""retailpulse: retail-investor attention analytics on Spark.

Finds stock tickers and trading intent in forum comments, parses saved broker
top-order pages, reports week-over-week attention and order flow beside
portfolio and short-interest data, and raises once-a-day analyst alerts, as
DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
