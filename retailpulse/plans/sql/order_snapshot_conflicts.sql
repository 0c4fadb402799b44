-- (day, symbol) groups whose captures disagree on rank, buys or sells.
WITH f AS (
  SELECT CAST(process_datetime AS DATE) AS day, upper(rtrim(symbol)) AS symbol, process_datetime,
         CASE WHEN regexp_matches(rank, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(rank) AS INTEGER) END AS rank_i,
         buy_order_quantity, sell_order_quantity
  FROM order_flow WHERE symbol IS NOT NULL),
g AS (
  SELECT day, symbol, count(DISTINCT process_datetime) AS captures,
         list_sort(list_distinct(list(rank_i))) AS rank_values,
         list_sort(list_distinct(list(buy_order_quantity))) AS buy_values,
         list_sort(list_distinct(list(sell_order_quantity))) AS sell_values
  FROM f GROUP BY day, symbol)
SELECT * FROM g WHERE len(rank_values) > 1 OR len(buy_values) > 1 OR len(sell_values) > 1
