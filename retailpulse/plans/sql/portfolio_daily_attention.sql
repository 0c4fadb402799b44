-- Daily post, put and call sums per analyst holding.
WITH t AS (
  SELECT CASE WHEN regexp_matches(substr(stock_match_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(stock_match_date, 1, 10) AS DATE) END AS day,
         upper(rtrim(ticker)) AS ticker,
         CASE WHEN regexp_matches(post_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(post_count) AS BIGINT) END AS post_count,
         put, "call"
  FROM mentions_daily)
SELECT t.day, p.Analyst AS analyst, p.Position AS position, t.ticker,
       CAST(sum(t.post_count) AS BIGINT) AS post_count, CAST(sum(t.put) AS BIGINT) AS put_count,
       CAST(sum(t."call") AS BIGINT) AS call_count
FROM t JOIN portfolio p ON upper(rtrim(p.SecurityID)) = t.ticker
WHERE t.day IS NOT NULL GROUP BY ALL
