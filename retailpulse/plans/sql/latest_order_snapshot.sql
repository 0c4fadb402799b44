-- Each cleaned symbol's rows from its latest capture.
WITH f AS (SELECT process_datetime, rank, upper(rtrim(symbol)) AS symbol, buy_order_quantity,
                  sell_order_quantity, buy_ratio FROM order_flow WHERE symbol IS NOT NULL)
SELECT f.* FROM f JOIN (SELECT symbol, max(process_datetime) AS m FROM f GROUP BY symbol) l
  ON f.symbol = l.symbol AND f.process_datetime = l.m
