-- Daily alert job replayed for every day from 2020-09-01 to 2021-02-28.
WITH c AS (
  SELECT CAST(m.created_utc AS DATE) AS day, p.Analyst AS analyst, p.Position AS position, m.ticker,
         count(DISTINCT m.comment_id) AS ticker_count
  FROM mentions m JOIN portfolio p ON upper(rtrim(p.SecurityID)) = m.ticker
  WHERE CAST(m.created_utc AS DATE) BETWEEN DATE '2020-09-01' AND DATE '2021-02-28'
  GROUP BY ALL HAVING count(DISTINCT m.comment_id) >= 5),
q AS (SELECT * FROM c WHERE upper(rtrim(ticker)) NOT IN ('TV', 'RH')
        AND (day, analyst, ticker) NOT IN (SELECT (CAST(alert_datetime AS DATE), analyst, ticker) FROM alert_ledger))
SELECT day, analyst, position, ticker, ticker_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day, analyst, ticker ORDER BY position ASC NULLS LAST) AS rn FROM q)
WHERE rn = 1
