-- Candidates on 2021-02-26 not alerted that day, lowest position per analyst and ticker.
WITH c AS (
  SELECT p.Analyst AS analyst, p.Position AS position, m.ticker, count(DISTINCT m.comment_id) AS ticker_count
  FROM mentions m JOIN portfolio p ON upper(rtrim(p.SecurityID)) = m.ticker
  WHERE CAST(m.created_utc AS DATE) = DATE '2021-02-26'
  GROUP BY ALL HAVING count(DISTINCT m.comment_id) >= 5),
q AS (SELECT * FROM c WHERE upper(rtrim(ticker)) NOT IN ('TV', 'RH')
        AND (analyst, ticker) NOT IN (SELECT (analyst, ticker) FROM alert_ledger
                                      WHERE CAST(alert_datetime AS DATE) = DATE '2021-02-26'))
SELECT analyst, position, ticker, ticker_count FROM (
  SELECT *, row_number() OVER (PARTITION BY analyst, ticker ORDER BY position ASC NULLS LAST) AS rn FROM q)
WHERE rn = 1
