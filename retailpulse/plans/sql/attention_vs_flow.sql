-- Chart data from 2020-12-16 for all symbols.
WITH o AS (
  SELECT CAST(process_datetime AS DATE) AS order_day, upper(rtrim(symbol)) AS symbol,
         CASE WHEN regexp_matches(rank, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(rank) AS INTEGER) END AS rank_i,
         buy_order_quantity, sell_order_quantity FROM order_flow),
m AS (
  SELECT CASE WHEN regexp_matches(substr(stock_match_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(stock_match_date, 1, 10) AS DATE) END AS mention_day,
         upper(rtrim(ticker)) AS ticker,
         CASE WHEN regexp_matches(post_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(post_count) AS BIGINT) END AS post_count,
         "call", put FROM mentions_daily),
j AS (SELECT * FROM o FULL OUTER JOIN m ON o.symbol = m.ticker AND o.order_day = m.mention_day)
SELECT mention_day AS day, ticker,
       CASE WHEN min(rank_i) = max(rank_i) THEN min(rank_i) END AS rank,
       CASE WHEN min(buy_order_quantity) = max(buy_order_quantity) THEN min(buy_order_quantity) END AS buy_order_quantity,
       CASE WHEN min(sell_order_quantity) = max(sell_order_quantity) THEN min(sell_order_quantity) END AS sell_order_quantity,
       CAST(sum(post_count) AS BIGINT) AS post_count, CAST(sum("call") AS BIGINT) AS call_count,
       CAST(sum(put) AS BIGINT) AS put_count
FROM j WHERE mention_day >= DATE '2020-12-16' GROUP BY mention_day, ticker
