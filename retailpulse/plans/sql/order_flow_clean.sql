-- One row per (capture time, cleaned symbol): most filled columns, then smallest rank, buys, sells.
WITH f AS (
  SELECT *, upper(rtrim(symbol)) AS sym,
         (process_datetime IS NOT NULL)::INT + (rank IS NOT NULL)::INT + (symbol IS NOT NULL)::INT
         + (company_name IS NOT NULL)::INT + (abs_price_change IS NOT NULL)::INT + (rel_price_change IS NOT NULL)::INT
         + (buy_order_quantity IS NOT NULL)::INT + (buy_ratio IS NOT NULL)::INT + (sell_ratio IS NOT NULL)::INT
         + (sell_order_quantity IS NOT NULL)::INT + (news_title IS NOT NULL)::INT + (new_url IS NOT NULL)::INT AS filled
  FROM order_flow WHERE symbol IS NOT NULL AND process_datetime IS NOT NULL)
SELECT process_datetime, sym AS symbol, CASE WHEN regexp_matches(rank, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(rank) AS INTEGER) END AS rank_num, buy_order_quantity,
       sell_order_quantity, buy_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY process_datetime, sym ORDER BY filled DESC, rank ASC NULLS LAST,
             buy_order_quantity ASC NULLS LAST, sell_order_quantity ASC NULLS LAST) AS rn FROM f)
WHERE rn = 1
