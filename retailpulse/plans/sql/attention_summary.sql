-- Per day: rows, distinct cleaned tickers, and sums of posts, calls and puts.
WITH t AS (
  SELECT CASE WHEN regexp_matches(substr(stock_match_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(stock_match_date, 1, 10) AS DATE) END AS day,
         upper(rtrim(ticker)) AS ticker,
         CASE WHEN regexp_matches(post_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(post_count) AS BIGINT) END AS post_count,
         "call", put
  FROM mentions_daily)
SELECT day, count(*) AS record_count, count(DISTINCT ticker) AS ticker_count,
       CAST(sum(post_count) AS BIGINT) AS post_count, CAST(sum("call") AS BIGINT) AS call_count,
       CAST(sum(put) AS BIGINT) AS put_count
FROM t WHERE day IS NOT NULL GROUP BY day
