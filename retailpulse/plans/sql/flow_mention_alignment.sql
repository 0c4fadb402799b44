-- Every order row beside every daily mention row of the same cleaned symbol and date.
WITH o AS (
  SELECT CAST(process_datetime AS DATE) AS order_day, upper(rtrim(symbol)) AS symbol, process_datetime, rank,
         buy_order_quantity, sell_order_quantity FROM order_flow),
m AS (
  SELECT CASE WHEN regexp_matches(substr(stock_match_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(stock_match_date, 1, 10) AS DATE) END AS mention_day,
         upper(rtrim(ticker)) AS ticker,
         CASE WHEN regexp_matches(post_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(post_count) AS BIGINT) END AS post_count,
         put, "call" FROM mentions_daily)
SELECT order_day, symbol, process_datetime, rank, buy_order_quantity, sell_order_quantity, mention_day, ticker,
       post_count, put, "call"
FROM o FULL OUTER JOIN m ON o.symbol = m.ticker AND o.order_day = m.mention_day
