-- Weekly mention leaderboard as of 2021-03-01 00:00:00 (T = 2021-02-22 00:00:00).
WITH typed AS (
  SELECT upper(rtrim(ticker)) AS ticker,
         CASE WHEN regexp_matches(substr(stock_match_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(stock_match_date, 1, 10) AS DATE) END AS day,
         CASE WHEN regexp_matches(post_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(post_count) AS BIGINT) END AS post_count,
         put, "call", pump, dump
  FROM mentions_daily),
valid AS (SELECT * FROM typed WHERE ticker IS NOT NULL AND day IS NOT NULL),
cur AS (
  SELECT ticker, CAST(sum(post_count) AS BIGINT) AS post_count, CAST(sum(put) AS BIGINT) AS put_count,
         CAST(sum("call") AS BIGINT) AS call_count, CAST(sum(pump) AS BIGINT) AS pump_count,
         CAST(sum(dump) AS BIGINT) AS dump_count
  FROM valid WHERE CAST(day AS TIMESTAMP) >= TIMESTAMP '2021-02-22 00:00:00' AND day <> DATE '2020-09-16'
  GROUP BY ticker),
prior AS (
  SELECT ticker, CAST(sum(post_count) AS BIGINT) AS post_count, CAST(sum(put) AS BIGINT) AS put_count,
         CAST(sum("call") AS BIGINT) AS call_count
  FROM valid WHERE CAST(day AS TIMESTAMP) >= TIMESTAMP '2021-02-15 00:00:00'
                AND CAST(day AS TIMESTAMP) < TIMESTAMP '2021-02-22 00:00:00'
  GROUP BY ticker),
ch AS (
  SELECT c.ticker, c.post_count,
         CASE WHEN p.post_count <> 0 THEN sign(c.post_count - p.post_count) * sign(p.post_count)
              * ((200 * abs(c.post_count - p.post_count) + abs(p.post_count)) // (2 * abs(p.post_count))) / 100.0 END
           AS wow_post_count_change,
         c.put_count,
         CASE WHEN p.put_count <> 0 THEN sign(c.put_count - p.put_count) * sign(p.put_count)
              * ((200 * abs(c.put_count - p.put_count) + abs(p.put_count)) // (2 * abs(p.put_count))) / 100.0 END
           AS wow_put_count_change,
         c.call_count,
         CASE WHEN p.call_count <> 0 THEN sign(c.call_count - p.call_count) * sign(p.call_count)
              * ((200 * abs(c.call_count - p.call_count) + abs(p.call_count)) // (2 * abs(p.call_count))) / 100.0 END
           AS wow_call_count_change,
         c.pump_count, c.dump_count
  FROM cur c LEFT JOIN prior p ON c.ticker = p.ticker
  WHERE c.post_count > 10
    AND c.ticker NOT IN ('VXX', 'USA', 'YOLO', 'IPO', 'EV', 'EOD', 'SPY', 'QQQ', 'TQQQ', 'SQQQ', 'IWM',
                         'HYG', 'GLD', 'LQD', 'TLT', 'XLU', 'XLE', 'MOON', 'UI', 'DD', 'HOLD'))
SELECT ch.ticker, si.sedol, si.description, ch.post_count, ch.wow_post_count_change, ch.put_count,
       ch.wow_put_count_change, ch.call_count, ch.wow_call_count_change, ch.pump_count, ch.dump_count,
       si.utilization_band, si.demand_1d, si.demand_1w, si.demand_1m, si.demand_3m, si.demand_ytd
FROM ch LEFT JOIN short_interest si ON upper(rtrim(si.bbg)) = ch.ticker
