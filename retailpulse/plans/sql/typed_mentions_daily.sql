-- The daily mention table with its text columns read as typed values, and the unreadable ones listed.
WITH t AS (
  SELECT stock_match_date, post_count AS post_text, author_count AS author_text, avg_sentiment_score AS sentiment_text,
         CASE WHEN regexp_matches(substr(stock_match_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(stock_match_date, 1, 10) AS DATE) END AS day,
         upper(rtrim(ticker)) AS ticker,
         CASE WHEN regexp_matches(post_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(post_count) AS BIGINT) END AS post_count,
         CASE WHEN regexp_matches(author_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(author_count) AS BIGINT) END AS author_count,
         CASE WHEN regexp_matches(avg_sentiment_score, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim(avg_sentiment_score) AS DOUBLE) END AS sentiment,
         put, "call", pump, dump
  FROM mentions_daily)
SELECT day, ticker, post_count, author_count, sentiment, put, "call", pump, dump,
       list_filter([CASE WHEN author_text IS NOT NULL AND author_count IS NULL THEN 'author_count' END,
                    CASE WHEN sentiment_text IS NOT NULL AND sentiment IS NULL THEN 'avg_sentiment_score' END,
                    CASE WHEN post_text IS NOT NULL AND post_count IS NULL THEN 'post_count' END,
                    CASE WHEN stock_match_date IS NOT NULL AND day IS NULL THEN 'stock_match_date' END],
                   lambda x: x IS NOT NULL) AS bad_fields
FROM t
