-- Weekly order flow as of 2021-03-01 00:00:00 (T = 2021-02-22 00:00:00); ranks are whole numbers.
WITH rows AS (
  SELECT process_datetime, upper(rtrim(symbol)) AS symbol,
         TRY_CAST(trim(rank) AS DOUBLE) AS rank_num,
         CAST(buy_order_quantity AS BIGINT) AS buy, CAST(sell_order_quantity AS BIGINT) AS sell
  FROM order_flow WHERE symbol IS NOT NULL),
cur AS (
  SELECT symbol, CAST(sum(rank_num) AS BIGINT) AS rs, count(rank_num) AS rc,
         CAST(sum(buy) AS BIGINT) AS b, CAST(sum(sell) AS BIGINT) AS s
  FROM rows WHERE process_datetime > TIMESTAMP '2021-02-22 00:00:00'
    AND symbol NOT IN ('VXX', 'USA', 'YOLO', 'IPO', 'EV', 'EOD', 'SPY', 'QQQ', 'TQQQ', 'SQQQ', 'IWM',
                       'HYG', 'GLD', 'LQD', 'TLT', 'XLU', 'XLE')
  GROUP BY symbol),
prior AS (
  SELECT symbol, CAST(sum(rank_num) AS BIGINT) AS rs, count(rank_num) AS rc,
         CAST(sum(buy) AS BIGINT) AS b, CAST(sum(sell) AS BIGINT) AS s
  FROM rows WHERE process_datetime >= TIMESTAMP '2021-02-15 00:00:00' AND process_datetime < TIMESTAMP '2021-02-22 00:00:00'
  GROUP BY symbol),
j AS (
  SELECT c.symbol, c.rs AS r1, c.rc AS c1, p.rs AS r0, p.rc AS c0, c.b AS b1, c.s AS s1, p.b AS b0, p.s AS s0,
         c.b + c.s AS t1, p.b + p.s AS t0,
         CASE WHEN c.s <> 0 THEN sign(c.b) * sign(c.s) * ((200 * abs(c.b) + abs(c.s)) // (2 * abs(c.s))) END AS k1,
         CASE WHEN p.s <> 0 THEN sign(p.b) * sign(p.s) * ((200 * abs(p.b) + abs(p.s)) // (2 * abs(p.s))) END AS k0
  FROM cur c LEFT JOIN prior p ON c.symbol = p.symbol)
SELECT symbol,
       CASE WHEN c1 > 0 THEN CAST(trunc(r1 / c1) AS INTEGER) END AS average_rank,
       CASE WHEN c1 > 0 AND r0 <> 0 THEN sign(r1 * c0 - r0 * c1) * sign(r0 * c1)
            * ((200 * abs(r1 * c0 - r0 * c1) + abs(r0 * c1)) // (2 * abs(r0 * c1))) / 100.0 END AS wow_rank_change,
       b1 AS total_weekly_buy,
       CASE WHEN b0 <> 0 THEN sign(b1 - b0) * sign(b0) * ((200 * abs(b1 - b0) + abs(b0)) // (2 * abs(b0))) / 100.0 END AS wow_buy_change,
       s1 AS total_weekly_sell,
       CASE WHEN s0 <> 0 THEN sign(s1 - s0) * sign(s0) * ((200 * abs(s1 - s0) + abs(s0)) // (2 * abs(s0))) / 100.0 END AS wow_sell_change,
       t1 AS total_weekly_order,
       CASE WHEN t0 <> 0 THEN sign(t1 - t0) * sign(t0) * ((200 * abs(t1 - t0) + abs(t0)) // (2 * abs(t0))) / 100.0 END AS wow_total_order_change,
       k1 / 100.0 AS buy_sell_ratio,
       CASE WHEN k0 <> 0 THEN sign(k1 - k0) * sign(k0) * ((200 * abs(k1 - k0) + abs(k0)) // (2 * abs(k0))) / 100.0 END AS wow_buy_sell_ratio_change
FROM j
