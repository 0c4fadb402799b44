-- This week's and last week's sums per ticker as of 2021-03-01 00:00:00.
WITH typed AS (
  SELECT upper(rtrim(ticker)) AS ticker,
         CASE WHEN regexp_matches(substr(stock_match_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(stock_match_date, 1, 10) AS DATE) END AS day,
         CASE WHEN regexp_matches(post_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(post_count) AS BIGINT) END AS post_count,
         CASE WHEN regexp_matches(author_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(author_count) AS BIGINT) END AS author_count,
         put, "call", pump, dump
  FROM mentions_daily),
tagged AS (
  SELECT *, CASE WHEN CAST(day AS TIMESTAMP) >= TIMESTAMP '2021-02-22 00:00:00' AND day <> DATE '2020-09-16' THEN 'current'
                 WHEN CAST(day AS TIMESTAMP) >= TIMESTAMP '2021-02-15 00:00:00'
                  AND CAST(day AS TIMESTAMP) < TIMESTAMP '2021-02-22 00:00:00' THEN 'prior' END AS period
  FROM typed WHERE ticker IS NOT NULL AND day IS NOT NULL)
SELECT ticker, period, CAST(sum(post_count) AS BIGINT) AS post_count, CAST(sum(author_count) AS BIGINT) AS author_count,
       CAST(sum(put) AS BIGINT) AS put_count, CAST(sum("call") AS BIGINT) AS call_count,
       CAST(sum(pump) AS BIGINT) AS pump_count, CAST(sum(dump) AS BIGINT) AS dump_count
FROM tagged WHERE period IS NOT NULL GROUP BY ticker, period
